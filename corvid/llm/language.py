"""Language identification by known words, with backoff to character n-grams.

A word seen in training scores by its log frequency in each language. An unseen word is scored by
its character n-grams of the longest length at which any was seen, down to single letters.
The model is learned from a bounded number of documents per language; the counting runs on Spark.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import Memo, per_value
from corvid.llm.sampling import sample_per_label
from corvid.operators.ranking import top_k_per_group
from corvid.sources.tables import scan_table

DOCS_PER_LANGUAGE = 2_000
ENTRIES_PER_LANGUAGE = 20_000
LONGEST = 4
UNKNOWN = "und"
letters = re.compile(r"[^\W\d_]+").findall


def _grams(word: str, n: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


def _count(batches):
    """Words (size 0) and n-grams (size n) of labelled texts, counted per batch."""
    for batch in batches:
        words = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words.setdefault(lang, Counter()).update(letters(text.lower()))
        rows = Counter()
        for lang, counts in words.items():
            for word, n in counts.items():
                rows[lang, 0, word] += n
                for size in range(1, LONGEST + 1):
                    for gram in _grams(word, size):
                        rows[lang, size, gram] += n
        yield pa.RecordBatch.from_pydict({
            "lang": [k[0] for k in rows], "size": pa.array([k[1] for k in rows], pa.int32()),
            "part": [k[2] for k in rows], "n": pa.array(rows.values(), pa.int64())},
            schema=pa.schema([("lang", pa.string()), ("size", pa.int32()), ("part", pa.string()), ("n", pa.int64())]))


class LanguageModel:
    """Log frequencies of words and n-grams for each of ``languages``: a row of ``logs[size]`` for each of ``parts[size]``.

    Every task loads the model, and a few large arrays load much faster than one for each part.
    """

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        self.languages = sorted({lang for lang, *_ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        self.parts: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        for _, size, part, _ in counts:
            self.parts[size].setdefault(part, len(self.parts[size]))
        seen = [np.zeros((len(parts), len(place))) for parts in self.parts]
        for lang, size, part, n in counts:
            seen[size][self.parts[size][part], place[lang]] += n
        self.logs = [np.log((table + 0.5) / (table.sum(axis=0) + 1)) for table in seen]

    def word(self, word: str) -> np.ndarray:
        if (known := self.parts[0].get(word)) is not None:
            return self.logs[0][known]
        for size in range(LONGEST, 0, -1):
            if seen := [row for g in _grams(word, size) if (row := self.parts[size].get(g)) is not None]:
                return self.logs[size][seen].mean(axis=0)
        return np.zeros(len(self.languages))


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                  docs_per_language: int = DOCS_PER_LANGUAGE, entries: int = ENTRIES_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``docs_per_language`` documents of each language, picked by a hash of ``key``.

    Keeps the ``entries`` most frequent words and n-grams of each length and language, so the model's
    size doesn't grow with the data. Rows with a null language or text are left out.
    """
    texts = sample_per_label(docs.where(F.col(text).isNotNull()), lang, key, docs_per_language)
    counts = (texts.select(F.col(lang), F.col(text)).mapInArrow(_count, "lang string, size int, part string, n bigint")
              .groupBy("lang", "size", "part").agg(F.sum("n").alias("n")))
    top = top_k_per_group(counts, ["lang", "size"], [F.desc("n"), F.col("part")], entries)
    return LanguageModel([tuple(r) for r in top.select("lang", "size", "part", "n").collect()])


def language(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1, the probability of that language among those learned).

    A null text, one without letters or an empty model gives ``und`` with score 0. The evidence of long texts
    is averaged and counted as that of 20 words, so that the score tells mixed texts from plain ones.
    """
    def start():
        size = 200_000
        table = np.zeros((size + 1, len(model.languages)))

        def place(word: str) -> int:
            at = len(rows) % size
            table[at] = model.word(word)
            return at
        rows = Memo(place, size)

        def score(texts):
            out = []
            for text in texts:
                words = letters((text or "").lower())
                if not model.languages or not any(map(str.isalpha, text or "")):
                    out.append({"lang": UNKNOWN, "score": 0.0})
                    continue
                total = np.zeros(len(model.languages))
                for i in range(0, len(words), size // 4):
                    part = words[i:i + size // 4]
                    if len(rows) + len(part) > size:
                        rows.clear()
                    total += table[list(map(rows.__getitem__, part))].sum(axis=0)
                mean = total / len(words) * min(len(words), 20)
                odds = np.exp(mean - mean.max())
                best = int(odds.argmax())
                out.append({"lang": model.languages[best], "score": float(odds[best] / odds.sum())})
            return out
        return score
    return per_value(text, {"lang": ("string", pa.string()), "score": ("double", pa.float64())}, start)


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = scan_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
