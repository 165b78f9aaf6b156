"""Documents drawn to resemble a target set, by importance resampling over hashed features.

The features of both sets are counted in buckets. A bucket's gain says how much more frequent it is in the target,
and a document's weight is the sum of its features' gains, looked up in one array. Random noise added to the weights
turns the highest scores into a weighted sample without repeats. The score at which the sample ends is found exactly:
every task reports the median of its rows that are still open, and the median of these, each counting as much as its
task has open rows, rules out at least a quarter of them, until few are left. Only the drawn rows are sorted.
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import ROWS_AT_ONCE, Memo, per_value
from corvid.operators.ranking import rank_within_groups
from corvid.session import checkpoint_dir
from corvid.sources.tables import scan_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
OPEN_ROWS = 10_000
#: Digits, a-z and all bytes of letters beyond ASCII stand for themselves, A-Z for a-z, anything else for a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: str | None, longest_run: int = 1) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest_run`` words, joined by a space."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    return len(words), words + [b" ".join(words[i:i + n]) for n in range(2, longest_run + 1) for i in range(len(words) - n + 1)]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, longest_run: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one row per bucket that they met."""
    def count(batches):
        bucket, total = Memo(lambda feature: crc32(feature) % buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = chain.from_iterable(features(t, longest_run)[1] for t in batch.column(0).slice(i, ROWS_AT_ONCE).to_pylist())
                total += np.bincount(np.fromiter(map(bucket.__getitem__, found), np.int64), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": met, "n": total[met]})
    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    source, target = source.astype(float), target.astype(float)
    ratio = (target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: str | Column, gains: np.ndarray, longest_run: int = 1) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains; all 0 without words."""
    def start():
        gain = Memo(lambda feature: int(gains[crc32(feature) % len(gains)]))

        def one(text: str | None) -> dict:
            words, found = features(text, longest_run)
            return {"n_words": words, "n_features": len(found), "weight": sum(map(gain.__getitem__, found))}
        return lambda texts: list(map(one, texts))
    return per_value(text, {name: ("bigint", pa.int64()) for name in ("n_words", "n_features", "weight")}, start)


def noise(key: str | Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, from a hash of ``seed`` and the key (null: empty)."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _medians(batches):
    """Size and median of a task's rows on each ``side``, the highest score first, then the lowest key."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    for side in pc.unique(rows["side"]).to_pylist():
        part = rows.filter(pc.equal(rows["side"], side))
        middle = pc.sort_indices(part, [("score", "descending"), ("tie", "ascending")])[len(part) // 2].as_py()
        yield pa.RecordBatch.from_pylist([{**part.slice(middle, 1).to_pylist()[0], "n": len(part)}])


def _weighted_median(medians: list) -> tuple[int, int]:
    ordered = sorted((-r.score, r.tie, r.n) for r in medians)
    at = np.searchsorted(np.cumsum([n for _, _, n in ordered]), sum(n for _, _, n in ordered) / 2)
    return -ordered[at][0], ordered[at][1]


def _before(score: int, tie: int) -> Column:
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") < tie))


def cutoff(scores: DataFrame, n: int, open_rows: int = OPEN_ROWS) -> tuple[int, int]:
    """``score`` and ``tie`` of the ``n``-th row of ``scores``, the highest score first, then the lowest ``tie``.

    ``scores`` is read once per round and should be stored. Up to ``open_rows`` rows are sorted on the driver.
    """
    side = F.lit(1)
    while True:
        medians = scores.select(side.cast("long").alias("side"), "score", "tie").mapInArrow(
            _medians, "side bigint, score bigint, tie bigint, n bigint").collect()
        size = lambda of: sum(r.n for r in medians if r.side == of)
        if n > size(-1) + size(0):
            n, kept = n - size(-1) - size(0), 1
        elif n > size(-1):
            return pivot
        else:
            kept = -1
        scores = scores.where(side == kept)
        if size(kept) <= open_rows:
            last = sorted((-r.score, r.tie) for r in scores.select("score", "tie").collect())[n - 1]
            return -last[0], last[1]
        pivot = _weighted_median([r for r in medians if r.side == kept])
        side = F.when(_before(*pivot), -1).when((F.col("score") == pivot[0]) & (F.col("tie") == pivot[1]), 0).otherwise(1)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS, longest_run: int = 1, seed: int = SEED,
             open_rows: int = OPEN_ROWS) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; only drawn ones have a rank.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down: those with the highest
    scores, on a tie those with the smaller key. ``key`` must be an integer; a null key comes last. A null or empty text
    has no features and the weight 0. Repeated rows count, and are drawn, one by one. An empty target or an empty
    ``docs`` is allowed. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, buckets, longest_run), bucket_counts(target, text, buckets, longest_run))
    found = docs.select(F.col(key).alias("key"), weighed(text, gains, longest_run).alias("found")).select("key", "found.*")
    scored = found.select(
        "key", F.coalesce(F.col("key").cast("long"), F.lit(2 ** 63 - 1)).alias("tie"), "n_features", "weight",
        (F.col("weight") + noise("key", seed)).alias("score"), (F.col("n_words") >= least_words).alias("eligible")).checkpoint()
    drawn = scored.where("eligible").count() * percent // 100
    result = lambda rows, rank: rows.select(F.col("key").alias(key), "n_features", "weight", "score", rank.cast("long").alias("rank"))
    if not drawn:
        return result(scored, F.lit(None))
    score, tie = cutoff(scored.where("eligible"), drawn, open_rows)
    high = F.col("eligible") & (_before(score, tie) | ((F.col("score") == score) & (F.col("tie") == tie)))
    ranked = rank_within_groups(scored.where(high), [], [F.desc("score"), F.asc("tie")])
    return result(scored.where(~high), F.lit(None)).unionByName(result(ranked, F.when(F.col("rank") <= drawn, F.col("rank"))))


def run_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "benchmark"))
