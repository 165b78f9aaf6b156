"""Toxic spans and document scores from a conditional random field over words.

Words and their beginnings are weighed by how much more often they occur in toxic documents than
in others. That evidence, of a word and of its neighbours, feeds a two-label chain; its marginals
mark toxic words, whose certainty, number and share of the text score the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import Memo, per_value
from corvid.llm.chain import ChainModel, fit_chain, fit_logistic, sigmoid
from corvid.llm.sampling import labelled_texts, sample_per_label
from corvid.sources.tables import scan_table

DOCS_PER_LABEL = 4_000
CHAIN_DOCS_PER_LABEL = 700
CHAIN_WORDS = 600
STEMS = 20_000
TOXIC_FROM = 0.3
STEM_LENGTHS = (3, 4, 5, 6)
SUPPORT = 30
word_pattern = re.compile(r"\w+")


def _stems(word: str) -> set[str]:
    """The word itself (marked with =) and its beginnings."""
    low = word.lower()
    return {"=" + low, *(low[:n] for n in STEM_LENGTHS if len(low) >= n)}


def _count_stems(batches):
    """Documents of each label that contain a stem, counted per batch."""
    for batch in batches:
        counts: dict[int, Counter] = {}
        for label, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = set()
            for word in set(word_pattern.findall(text)):
                found |= _stems(word)
            counts.setdefault(label, Counter()).update(found)
        rows = [(label, stem, n) for label, c in counts.items() for stem, n in c.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.string()),
             pa.array([r[2] for r in rows], pa.int64())], names=["label", "stem", "n"])


def fit_evidence(sample: DataFrame, stems: int = STEMS) -> dict[str, float]:
    """Log-odds of the stems that speak for toxicity, drawn towards 0 where few documents have them."""
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = (sample.select(F.col("label").cast("int"), "text").mapInArrow(_count_stems, "label int, stem string, n bigint")
              .groupBy("stem").agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")))
    odds = lambda n, of: F.log((F.col(n) + 0.5) / (F.lit(of) - F.col(n) + 0.5))
    weighed = counts.where("toxic >= 3").select(
        "stem", ((odds("toxic", size[1]) - odds("clean", size[0])) * F.col("toxic") / (F.col("toxic") + SUPPORT)).alias("weight"))
    return {r.stem: r.weight for r in weighed.where("weight > 0.5").orderBy(F.desc("weight"), "stem").limit(stems).collect()}


class ToxicityModel:
    """``evidence`` by stem, the ``chain`` over words, and the ``curve`` from a document's marginals to its score.

    A model without a curve gives every text the score ``constant``.
    """

    def __init__(self, evidence: dict[str, float], constant: float = 0.0):
        self.evidence, self.constant = evidence, constant
        self.chain: ChainModel | None = None
        self.curve: np.ndarray | None = None

    def score(self, odds: dict[int, float], words: int) -> float:
        if self.curve is None:
            return self.constant
        x = self.document(odds, words)
        return float(sigmoid(np.dot(x, self.curve[:-1]) + self.curve[-1]))

    def word(self, word: str) -> float:
        return max((self.evidence.get(stem, 0.0) for stem in _stems(word)), default=0.0)

    def strongest(self, text: str, words: int) -> list[float]:
        """Evidence of the words of a text; of a text with more than ``words`` words, those around its strongest."""
        evidence = list(map(self.word, word_pattern.findall(text)))
        middle = evidence.index(max(evidence)) if evidence else 0
        start = max(0, min(middle - words // 2, len(evidence) - words))
        return evidence[start:start + words]

    def features(self, text: str) -> list[float]:
        evidence = list(map(self.word, word_pattern.findall(text)))
        return self.document(self.marginal_odds(evidence), len(evidence))

    def marginal_odds(self, evidence: list[float]) -> dict[int, float]:
        """Log-odds of the words that have evidence or stand beside such a word.

        Between them all fields are equal, so messages settle within a few steps and long gaps are free.
        """
        own, before, after, constant = self.chain.weights.tolist()
        coupling, n = self.chain.coupling, len(evidence)
        places = sorted({j for i, e in enumerate(evidence) if e for j in (i - 1, i, i + 1) if 0 <= j < n})
        at = lambda i: evidence[i] if 0 <= i < n else 0.0
        field = {i: constant + own * evidence[i] + before * at(i - 1) + after * at(i + 1) for i in places}

        def sweep(order: list[int], edge: int) -> dict[int, float]:
            message, last, out = 0.0, edge, {}
            for i in order:
                for _ in range(abs(i - last) - 1):
                    new = _pass_on(constant + message, coupling)
                    settled, message = abs(new - message) < 1e-12, new
                    if settled:
                        break
                out[i] = message
                message, last = _pass_on(field[i] + message, coupling), i
            return out
        left, right = sweep(places, -1), sweep(places[::-1], n)
        return {i: field[i] + left[i] + right[i] for i in places}

    def document(self, odds: dict[int, float], words: int) -> list[float]:
        """What scores a document: its most certain word, how many words are likely toxic, and their share."""
        expected = sum(1 / (1 + math.exp(-max(o, -50.0))) for o in odds.values())
        most = max(-10.0, min(10.0, max(odds.values(), default=-10.0)))
        return [most, math.log(expected + 0.1), math.log((expected + 0.1) / (words + 10))]


def _pass_on(odds: float, coupling: float) -> float:
    soft = lambda x: x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))
    return soft(odds + coupling) - soft(odds)


def _numbers(text: str, of) -> Column:
    """The numbers that the function ``of`` gives for a text."""
    return per_value(text, {"x": ("array<double>", pa.list_(pa.float64()))}, lambda: lambda texts: [{"x": of(t)} for t in texts])["x"]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
                 docs_per_label: int = DOCS_PER_LABEL) -> ToxicityModel:
    """Learn from about ``docs_per_label`` documents of each label (1 toxic, 0 clean), picked by a hash of ``key``.

    Equal texts count once. The chain learns from the words of some documents, in long ones from ``CHAIN_WORDS``
    around the strongest evidence: all words of clean documents are clean; in toxic ones, those with over half
    of the strongest evidence are toxic. Texts stay on Spark; only numbers come to the driver. If only one label
    occurs, every text gets it as its score (0 if there is none); if no labelled text has a word, the share of toxic ones.
    """
    sample = labelled_texts(docs, labels, label, text, key, docs_per_label).dropDuplicates(["label", "text"]).persist()
    found = [r.label for r in sample.select("label").distinct().collect()]
    if len(found) < 2:
        sample.unpersist()
        return ToxicityModel({}, constant=float(sum(found)))
    model = ToxicityModel(fit_evidence(sample))
    rows = sample_per_label(sample, "label", "key", CHAIN_DOCS_PER_LABEL, salt=1)
    numbers = lambda of: [(r.y, np.array(r.x)) for r in rows.select(F.col("label").alias("y"), _numbers("text", of).alias("x")).collect()]
    windows = [(y, e) for y, e in numbers(lambda text: model.strongest(text, CHAIN_WORDS)) if len(e)]
    if not windows:
        model.constant = sample.agg(F.avg("label")).first()[0]
        sample.unpersist()
        return model
    features = np.vstack([np.column_stack([e, np.append(0, e[:-1]), np.append(e[1:], 0)]) for _, e in windows])
    toxic = np.concatenate([(y * (e > max(0.5, e.max() / 2))).astype(float) for y, e in windows])
    model.chain = fit_chain(features, toxic, np.array([len(e) for _, e in windows]), steps=100)
    scored = numbers(model.features)
    sample.unpersist()
    model.curve = fit_logistic(np.array([x for _, x in scored]), np.array([y for y, _ in scored], float))
    return model


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``, the character ranges [start, end) of toxic words.

    A null or empty text scores as one without any toxic word; equal texts score alike.
    """
    def start():
        evidence = Memo(model.word)

        def one(text: str) -> dict:
            words = [evidence[w] for w in word_pattern.findall(text)]
            odds = model.marginal_odds(words) if any(words) else {}
            toxic = {i for i, o in odds.items() if o > 0}
            spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(word_pattern.finditer(text)) if i in toxic] if toxic else []
            return {"score": model.score(odds, len(words)), "spans": spans}
        return lambda texts: [one(text or "") for text in texts]
    return per_value(text, {"score": ("double", pa.float64()), "spans": (
        "array<struct<start:int,end:int>>", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))}, start)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and toxic spans of every document, learned from three quarters of the labelled ones."""
    docs = scan_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = scan_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"))
