"""Vector codes, piece tokens and importance resampling against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import importance, part_codes, piece_bpe

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def plain_codes(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    whole = np.floor(4096 * np.array([vectors[i] for i in ids])).astype(np.int64).reshape(len(ids), parts, -1)
    books = [whole[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        squared = [((whole[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        nearest = [s.argmin(axis=1) for s in squared]
        if turn < rounds:
            for p in range(parts):
                for e in set(nearest[p].tolist()):
                    books[p][e] = whole[nearest[p] == e, p].sum(axis=0) // (nearest[p] == e).sum()
    return {i: ("".join(f"{n[k]:02x}" for n in nearest), int(sum(s[k].min() for s in squared))) for k, i in enumerate(ids)}, np.array(books)


def test_vector_codes_equal_comparison_with_every_entry(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.standard_normal(16).round(2) for i in range(5, 400)} | {i: np.repeat(0.25, 16) for i in range(400, 500)}
    odd = [(1, None, "a"), (2, [], "a"), (3, [0.5] * 15 + [None], "b"), (4, [0.5] * 15 + [float("nan")], "b"), (600, [float("inf")] * 16, None)]
    table = spark.createDataFrame([(i, v.tolist(), None if i % 3 else "b") for i, v in rows.items()] + odd, "vec_id bigint, embedding array<double>, label string")
    found = {r.vec_id: r for r in part_codes.compress_vectors(table.withColumn("code", F.lit(1)).repartition(7)).collect()}
    want, books = plain_codes(rows, 8, 16, 6)
    assert {i: (r.code, r.error) for i, r in found.items()} == want
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    assert {r.label_error for i, r in found.items() if i % 3} == {sum(want[i][1] for i in rows if i % 3)}


def test_vector_codes_of_few_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 10, "a"), (1, [0.5] * 10, "a"), (2, [-0.1] * 10, None)], "vec_id bigint, embedding array<float>, label string")
    assert sorted((r.vec_id, r.code, r.error) for r in part_codes.compress_vectors(table).collect()) == [
        (1, "00" * 8, 0), (1, "00" * 8, 0), (2, "02" * 5 + "00" * 3, 0)]
    assert part_codes.compress_vectors(table.limit(0)).count() == 0
    with pytest.raises(Exception, match="must lie within"):
        part_codes.compress_vectors(spark.createDataFrame([(1, [1e9], "a")], table.schema)).count()


def test_only_entries_that_can_be_nearest_are_compared():
    rng = np.random.default_rng(0)
    entries = rng.integers(-4096, 4096, (16, 4))
    entries[7] = entries[3]
    points = np.vstack([rng.integers(-9000, 9000, (5_000, 4)), entries])
    nearest = part_codes.NearestEntry(entries)
    index, squared = nearest(points)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()
    assert np.mean([np.unpackbits(np.frombuffer(marks, np.uint8)).sum() for marks in nearest.known.values()]) < 6


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_piece_tokens_equal_the_library(spark):
    import sentencepiece
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    signs = [chr(c) for c in [*range(0x250), *range(0x2580, 0x2590), *range(0x3040, 0x3060), *range(0x1F600, 0x1F610), 0xFFFD, 0xAC00]]
    texts = [None, "", " ", "▁▁ a", "  two  spaces ", "a" * 3_000, "x²_{ij} __init__(self)\n\n\tdone.", "ﬁne ①½"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(1_500)]
    texts += ["".join(rng.choices(" \n▁_aeinrstTh.,²1", k=rng.randint(1, 40))) for _ in range(1_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").select("doc_id", piece_bpe.encoded("text", model).alias("e"))
    rows = docs.select("doc_id", "e", piece_bpe.decoded("e.ids", model).alias("d")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.e.ids == library.encode(texts[r.doc_id] or "", add_eos=True) and r.d.text == library.decode(r.e.ids)
        assert r.e.as_library and r.d.as_library
    assert spark.sql("SELECT CAST(NULL AS array<int>) AS ids").select(piece_bpe.decoded("ids", model)["text"].alias("t")).first().t == ""


def plain_resample(docs: list[tuple], target: list[str], percent: int, least: int) -> dict:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = lambda text: word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    count = lambda texts: np.bincount([zlib.crc32(w.encode()) % 10_000 for t in texts for w in found(t)], minlength=10_000).tolist()
    s, t = count([text for _, text in docs]), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) for b in range(10_000)]
    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(w.encode()) % 10_000] for w in found(text))
        rows.append((i, len(found(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("open_rows", [10_000, 3])
def test_resampling_equals_sorting_all_scores(spark, open_rows):
    rng = random.Random(8)
    words = ["Straße", "ÉTÉ", "été", "a1", "Model", "MODEL", "it's", "x_y", "日本", "data", "graph", "tree"]
    docs = [(i, " ".join(rng.choices(words[:4 + i % 9], k=rng.randint(0, 60)))) for i in range(900)] + [(900, None), (901, ""), (902, "?! ")]
    target = ["data graph tree"] * 30 + [""]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, score string").repartition(9)
    drawn = importance.resample(table, spark.createDataFrame([(t,) for t in target] + [(None,)], "text string"), open_rows=open_rows)
    assert {r[0]: tuple(r[1:]) for r in drawn.collect()} == plain_resample(docs, target, 10, 20)


def test_resampling_draws_repeated_rows_one_by_one(spark):
    text = "one two three four five"
    table = spark.createDataFrame([(1, text)] * 25 + [(None, text)] * 5, "doc_id bigint, text string")
    drawn = importance.resample(table, table.limit(0), percent=50, least_words=5, open_rows=2).toPandas()
    assert len(drawn) == 30 and sorted(drawn["rank"].dropna()) == list(range(1, 16)) and drawn.score.isna().sum() == 0
    assert importance.resample(table.limit(0), table).count() == 0


def test_runs_of_words():
    assert importance.features("A b-C", 3) == (3, [b"a", b"b", b"c", b"a b", b"b c", b"a b c"])
    assert importance.features(None) == (0, [])
