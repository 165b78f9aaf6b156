"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_dir


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, group)`` for every id of ``a`` and ``b`` that is linked to another; ``group`` is the smallest id it can reach.

    Links are rewired to ever smaller ids until each id points straight at its group's smallest (alternating large and
    small stars, Kiveris et al. 2014). That takes few rounds for long chains too, and never gathers a group in one task.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("group")).where("id > group").distinct().checkpoint()
    mark = None
    while mark != (mark := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "group"))).first()):
        both = edges.unionByName(edges.select(F.col("group").alias("id"), F.col("id").alias("group")))
        lowest = both.groupBy("id").agg(F.least("id", F.min("group")).alias("low"))
        large = both.join(lowest, "id").where("group > id").select(F.col("group").alias("id"), F.col("low").alias("group")).distinct().checkpoint()
        lowest = large.groupBy("id").agg(F.min("group").alias("low"))
        small = large.join(lowest, "id").where("group > low").select(F.col("group").alias("id"), F.col("low").alias("group"))
        edges = small.unionByName(lowest.withColumnRenamed("low", "group")).distinct().checkpoint()
    return edges
