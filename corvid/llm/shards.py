"""Balanced contiguous shards from global prefix sums of byte sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.ranking import cumulative_within_groups
from corvid.sources.tables import scan_table

#: A group of equal texts stays whole while it is at most this share of a shard.
WHOLE_GROUP_SHARE = 0.02


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    whole_group_share: float = WHOLE_GROUP_SHARE) -> DataFrame:
    """Cut all documents into ``shards`` contiguous runs of nearly equal size.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus one; a null text has none), ``text_crc32``,
    ``shard`` and ``slot`` (the place in the shard, from 0 without gaps). Documents are ordered by the
    checksum of their text, then by key: that mixes sources and brings equal texts together. Sizes are
    summed within range partitions, each partition adds the totals of those before it, and a document's
    shard follows from where its running total stands between 0 and the grand total. Equal texts share
    a shard unless they would fill more than ``whole_group_share`` of one; such groups are cut like
    everything else, so one hot text can't unbalance the shards. A greater share keeps more copies together,
    0 balances best. Keys must be unique.
    """
    sized = docs.select(F.col(key).alias("doc"),
                        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("crc"))
    placed = cumulative_within_groups(sized, [], [F.col("crc"), F.col("doc")],
                                      {"bytes_to": F.col("size"), "rows_to": F.lit(1).cast("long")}).checkpoint()
    total = placed.agg(F.max("bytes_to")).first()[0] or 0
    groups = placed.groupBy("crc").agg(F.sum("size").alias("group_bytes"), F.count(F.lit(1)).alias("n"),
                                       F.min(F.col("bytes_to") - F.col("size")).alias("group_from")).where("n > 1").drop("n").checkpoint()
    share = F.lit(max(total, 1) / shards)
    begins = F.when(F.col("group_bytes") <= share * whole_group_share, F.col("group_from")).otherwise(
        F.col("bytes_to") - F.col("size"))
    cut = (placed.join(groups, "crc", "left")
           .withColumn("shard", F.least(F.floor(begins / share), F.lit(shards - 1)).cast("int")).drop("group_bytes", "group_from"))
    firsts = cut.groupBy("shard").agg(F.min("rows_to").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        F.col("doc").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("rows_to") - F.col("first")).alias("slot"))


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal byte size."""
    cut = balanced_shards(scan_table(spark, data_dir, "documents"), 8)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
