"""Bounded training samples, drawn without moving or sorting the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int, salt: int = 0) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all, if there are fewer), picked by a hash of ``key``.

    Rows with a null label are left out. Labels must be few: their counts come to the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    ticket = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(BUCKETS))
    chosen = F.lit(False)
    for row in counts:
        chosen = chosen | ((F.col(label) == F.lit(row[0])) & (ticket < int(BUCKETS * min(1.0, per_label / row["n"]))))
    return rows.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, text: str, key: str, per_label: int) -> DataFrame:
    """Texts of about ``per_label`` documents of each label 0 and 1: columns ``key``, ``label`` and ``text``.

    ``per_label`` bounds the chosen labels, so they are sent to the documents rather than joined by shuffling texts.
    """
    chosen = sample_per_label(labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label")),
                              "label", "key", per_label)
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "key"))
