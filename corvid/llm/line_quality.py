"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from its own shape and that of its neighbours; forward-backward
marginals, weighted by line length, give the bad share of a document, and a logistic curve turns
that share into the probability of good quality.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import per_value
from corvid.llm.chain import ChainModel, fit_chain, fit_logistic, sigmoid
from corvid.llm.rules import STOP_WORDS
from corvid.llm.sampling import labelled_texts
from corvid.sources.tables import scan_table

DOCS_PER_LABEL = 1_000
LINES_PER_DOC = 400
#: Nine of a line itself and nine of its neighbours.
FEATURES = 18
STOPS = frozenset(STOP_WORDS)
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>=@^~_{}[]\\"
LOUD = b"!?"


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row per line with a word, and the lines' lengths; a text without any has one empty line."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        raw = line.encode("utf-8", "replace")
        n, size = len(words), len(raw)
        share = lambda signs: (size - len(raw.translate(None, signs))) / size
        rows.append((np.log(n), min(size / n, 40) / 10, len(set(words)) / n, sum(map(STOPS.__contains__, words)) / n,
                     share(CAPITALS), share(DIGITS), share(SYMBOLS), share(LOUD), float(line in seen)))
        sizes.append(len(line))
        seen.add(line)
    own = np.array(rows or [(0.0,) * (FEATURES // 2)])
    near = (np.vstack([own[:1], own[:-1]]) + np.vstack([own[1:], own[-1:]])) / 2
    return np.hstack([own, near]), np.array(sizes or [1], float)


def _window(rows: np.ndarray, size: int, text: str) -> np.ndarray:
    start = crc32(text.encode("utf-8", "replace")) % max(1, len(rows) - size + 1)
    return rows[start:start + size]


def _bad_shares(model: ChainModel, texts: list[str | None]) -> np.ndarray:
    parts = [line_features(text or "") for text in texts]
    lengths = np.array([len(x) for x, _ in parts])
    bad = model.marginals(np.vstack([x for x, _ in parts]), lengths)
    weight = np.concatenate([size for _, size in parts])
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(bad * weight, starts) / np.add.reduceat(weight, starts)


def _spread(share: np.ndarray) -> np.ndarray:
    return np.log((share + 1e-3) / (1 - share + 1e-3))[:, None]


class LineQuality:
    """The ``chain`` over lines and the ``curve`` from bad shares to scores; without a chain, the curve is the score."""

    def __init__(self, chain: ChainModel | None, curve: np.ndarray):
        self.chain, self.curve = chain, curve

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.chain is None:
            return np.full(len(texts), self.curve[0])
        x = _spread(_bad_shares(self.chain, texts))
        return sigmoid(x @ self.curve[:-1] + self.curve[-1])


def fit_line_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
                     docs_per_label: int = DOCS_PER_LABEL, lines: int = LINES_PER_DOC) -> LineQuality:
    """Learn from about ``docs_per_label`` documents of each label (1 good, 0 bad), picked by a hash of ``key``.

    Of a text with more than ``lines`` lines, so many in a row are learned from, from a place that depends on the
    text. Texts stay on Spark; only numbers come to the driver. Lines start with their document's label;
    after a first fit, lines of bad documents that look good are relabelled, except each document's worst.
    If only one label occurs, every text gets it as its score (0.5 if there is none).
    """
    sample = labelled_texts(docs, labels, label, text, key, docs_per_label).persist()
    numbers = lambda of: sample.select(F.col("label").alias("y"), per_value("text", {"x": ("binary", pa.binary())}, lambda: of)["x"].alias("x")).collect()
    rows = numbers(lambda texts: [{"x": _window(line_features(t)[0], lines, t).tobytes()} for t in texts])
    good = np.array([r.y for r in rows], float)
    if len(set(good)) < 2:
        sample.unpersist()
        return LineQuality(None, np.array([good[0] if len(good) else 0.5]))
    parts = [np.frombuffer(r.x).reshape(-1, FEATURES) for r in rows]
    lengths, x = np.array([len(p) for p in parts]), np.vstack(parts)
    inherited = np.repeat(1 - good, lengths)
    first = fit_chain(x, inherited, lengths)
    alone = sigmoid(first.fields(x))
    worst = np.maximum.reduceat(alone, np.cumsum(lengths) - lengths)
    chain = fit_chain(x, inherited * ((alone > 0.5) | (alone >= np.repeat(worst, lengths))), lengths)
    shares = numbers(lambda texts: [{"x": share.tobytes()} for share in _bad_shares(chain, texts)])
    sample.unpersist()
    return LineQuality(chain, fit_logistic(_spread(np.array([np.frombuffer(r.x)[0] for r in shares])), np.array([r.y for r in shares], float)))


def line_quality(text: str | Column, model: LineQuality) -> Column:
    """The probability (0 to 1) that a text is of good quality; null counts as empty, equal texts score alike."""
    def start():
        return lambda texts: [{"score": float(s)} for s in model.score(texts)]
    return per_value(text, {"score": ("double", pa.float64())}, start)["score"]


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, learned from two thirds of the labelled ones."""
    docs = scan_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = scan_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_line_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), line_quality("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
