"""Ranking within groups.

``top_k_per_group`` is a filtered ``row_number`` window, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle, so even a single huge group is cut
to k rows per map task before it moves.

``rank_within_groups`` numbers *every* row of each group. A plain window partitioned by
the group key would send a hot group (say a third of the data) to one task. Instead the
rows are range-partitioned on (group key, order), which splits a hot group over several
consecutive partitions; rows are numbered inside each (partition, group) slice, and each
slice gets the sizes of the slices before it as an offset.

The slice ids come from one range shuffle whose bounds are sampled at run time, so the
sliced rows are checkpointed (to the session's shared checkpoint folder) before they are
used twice: both uses then see the same slices, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import checkpoint_dir


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k by ``order``; ties are cut by ``order`` itself."""
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def cumulative_within_groups(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, Column],
                             partitions: int | None = None) -> DataFrame:
    """Running sums of ``sums`` (name -> value column) over each group's rows in ``order``, current row included.

    ``order`` must make rows unique within a group for the sums to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = _cols(keys)
    checkpoint_dir(spark)
    values = df.select("*", *[col.alias(f"_v_{name}") for name, col in sums.items()])
    ranged = (values.repartitionByRange(n, *key_cols, *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    upto = Window.partitionBy("_slice", *key_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(f"_v_{name}").over(upto).alias(f"_l_{name}") for name in sums])
    sizes = local.groupBy("_slice", *keys).agg(*[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums])
    before = Window.partitionBy(*key_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *keys, *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0))
                                               .alias(f"_o_{name}") for name in sums])
    joined = local.join(offsets, ["_slice", *keys])
    out = joined.select(*df.columns, *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).alias(name) for name in sums])
    return out


def rank_within_groups(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` numbering each group's rows by ``order`` (dense positions, no gaps).

    ``order`` must make rows unique within a group for the numbering to be deterministic.
    """
    ranked = cumulative_within_groups(df, keys, order, {rank_col: F.lit(1)}, partitions)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def head_and_tail(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first and the last ``n`` rows in ascending ``order``: ``part`` (head or tail), ``position`` within it, and all columns.

    Every task passes on at most ``n`` rows of each part. ``order`` must make rows unique for the choice to be deterministic.
    """
    down = [F.desc(c) for c in order]
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ends = (df.orderBy(*order).limit(n).select(F.lit("head").alias("part"), "*")
            .unionByName(df.orderBy(*down).limit(n).select(F.lit("tail").alias("part"), "*")))
    return ends.select("part", place.alias("position"), *df.columns)
