"""The missing ticks of each source, kept up to date while ticks arrive in any order.

What is known of a source is kept as edges: a step up at the first tick of each unbroken run and a step down just after
its last. The edges are as many as the gaps, however many ticks have passed, and a late tick only adds two steps of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.ordered import last_known
from corvid.operators.ranking import cumulative_within_groups
from corvid.streaming.core import VersionedTable, read_stream, run
from corvid.streaming.ticks import TICK_SCHEMA

EDGE_SCHEMA = "source string, seq long, step int"


def run_edges(ticks: DataFrame, edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """``edges`` with the runs of ``ticks`` worked in; repeated and known ticks change nothing.

    Neighbouring ticks cancel out when steps are added up by place, so mostly the ends of runs are left to be sorted.
    """
    steps = ticks.select("source", F.inline(F.array(F.struct("seq", F.lit(1).alias("step")), F.struct((F.col("seq") + 1).alias("seq"), F.lit(-1).alias("step")))))
    places = (steps.distinct().unionByName(edges.select("source", "seq", "step")).groupBy("source", "seq")
              .agg(F.sum("step").alias("step")).where(F.col("step") != 0))
    covered = cumulative_within_groups(places, ["source"], [F.col("seq")], {"runs": F.col("step")}, partitions)
    before = F.col("runs") - F.col("step")
    return (covered.where((F.col("runs") == 0) | (before == 0))
            .select("source", "seq", F.when(before == 0, 1).otherwise(-1).alias("step")))


def missing_runs(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(source, first_missing, last_missing, missing)``: what lies between the end of a run and the start of the next."""
    ended = edges.withColumn("end", F.when(F.col("step") < 0, F.col("seq")))
    starts = last_known(ended, ["source"], ["seq"], {"first_missing": "end"}, this_row=False, partitions=partitions)
    return (starts.where((F.col("step") > 0) & F.col("first_missing").isNotNull())
            .select("source", "first_missing", (F.col("seq") - 1).alias("last_missing"), (F.col("seq") - F.col("first_missing")).alias("missing")))


def tick_gap_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                    schema: str = TICK_SCHEMA, files_per_batch: int | None = None):
    """After every batch, publish the current list of missing ticks as a new version of ``sink``/gaps.

    The edges are a versioned table too, ``sink``/edges. A replayed batch starts from the version before its own.
    """
    state, gaps = VersionedTable(spark, f"{sink}/edges"), VersionedTable(spark, f"{sink}/gaps")

    def update(batch: DataFrame, batch_id: int) -> None:
        state.publish(run_edges(batch, state.current(before=batch_id, schema=EDGE_SCHEMA)), batch_id)
        gaps.publish(missing_runs(state.current()), batch_id)

    writer = read_stream(spark, source, schema, files_per_batch).select("source", "seq").writeStream.foreachBatch(update)
    return run(writer.option("checkpointLocation", checkpoint), available_now)


def read_gaps(spark: SparkSession, sink: str) -> DataFrame:
    """The missing ticks after the last finished batch."""
    return VersionedTable(spark, f"{sink}/gaps").current()
