"""Numbered tick values from several sources: landing, filtering, fan-out, zipping, counting, summaries.

A tick is identified by (source, seq); a re-sent tick is an identical row. Streams drop
re-sent ticks with a keyed de-duplication whose state lives in the checkpoint, so a copy
arriving in any later batch, or after a restart, is still dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.session import checkpoint_dir
from corvid.streaming.core import VersionedTable, read_if_present, read_stream, run, versioned_sink

TICK_SCHEMA = "source string, seq long, value int, emitted_at timestamp_ntz"


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.dropDuplicates(["source", "seq"])


def even_values(ticks: DataFrame) -> DataFrame:
    """Ticks whose value is non-NULL and even (negative even values and zero included)."""
    return ticks.where(F.col("value").isNotNull() & (F.col("value") % 2 == 0))


def tick_stream_copy(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, schema: str = TICK_SCHEMA,
                     files_per_batch: int | None = None):
    """Land each distinct tick once in an append-only Parquet table."""
    ticks = distinct_ticks(read_stream(spark, source, schema, files_per_batch))
    writer = ticks.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return run(writer.outputMode("append"), available_now)


def tick_even_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, schema: str = TICK_SCHEMA,
                     files_per_batch: int | None = None):
    """Append the even-valued distinct ticks to a Parquet table (exactly once through the file sink)."""
    ticks = even_values(distinct_ticks(read_stream(spark, source, schema, files_per_batch))).select("source", "seq", "value")
    writer = ticks.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return run(writer.outputMode("append"), available_now)


def tick_fan_out(spark: SparkSession, source: str, sink_all: str, sink_even: str, checkpoint: str,
                 available_now: bool = True, schema: str = TICK_SCHEMA,
                 files_per_batch: int | None = None):
    """Feed each micro-batch, read once, to two sinks; each write is keyed by batch id, so a replay overwrites."""
    ticks = distinct_ticks(read_stream(spark, source, schema, files_per_batch)).select("source", "seq", "value")

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{sink_all}/batch={batch_id}")
        even_values(batch).write.mode("overwrite").parquet(f"{sink_even}/batch={batch_id}")
        batch.unpersist()

    writer = ticks.writeStream.foreachBatch(both).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def read_fan_out(spark: SparkSession, sink_all: str, sink_even: str) -> DataFrame:
    cols = ["source", "seq", "value"]
    return (spark.read.parquet(sink_all).select(F.lit("all").alias("sink"), *cols)
            .unionByName(spark.read.parquet(sink_even).select(F.lit("even").alias("sink"), *cols)))


def first_ticks(ticks: DataFrame, limit: int) -> DataFrame:
    """Per source, the ``limit`` smallest distinct seqs with their 1-based position ``n``."""
    window = Window.partitionBy("source").orderBy("seq")
    return (ticks.dropDuplicates(["source", "seq"]).withColumn("n", F.row_number().over(window))
            .where(F.col("n") <= limit).select("source", "seq", "value", "n"))


def tick_counter_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, limit: int = 10,
                        available_now: bool = True, schema: str = TICK_SCHEMA,
                        files_per_batch: int | None = None):
    """Keep, per source, the first ``limit`` ticks by seq; late small seqs take their place.

    The state is the current result itself (at most ``limit`` rows per source), kept as a
    versioned table: each batch merges its ticks into the previous version.
    """
    table = VersionedTable(spark, sink)
    result_schema = "source string, seq long, value int, n int"

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        previous = table.current(before=batch_id, schema=result_schema).select("source", "seq", "value")
        # a partial top-k per source cuts each batch to ``limit`` rows per source before the merge
        return first_ticks(first_ticks(batch, limit).select("source", "seq", "value").unionByName(previous), limit)

    ticks = read_stream(spark, source, schema, files_per_batch).select("source", "seq", "value")
    writer = ticks.writeStream.foreachBatch(versioned_sink(table, merge)).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def source_summary(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("source").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.sum(F.col("value").cast("bigint")).alias("value_sum"), F.max("seq").alias("max_seq"))


def tick_source_summary_drain(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              schema: str = TICK_SCHEMA,
                              files_per_batch: int | None = None):
    """One drain run: all available ticks into the per-source summary, state kept for the next run."""
    table = VersionedTable(spark, sink)
    summary = source_summary(distinct_ticks(read_stream(spark, source, schema, files_per_batch)))
    writer = (summary.writeStream.outputMode("complete")
              .foreachBatch(versioned_sink(table, lambda batch, _id: batch))
              .option("checkpointLocation", checkpoint))
    return run(writer, True)


ZIPPED = ["seq", "value_left", "value_right", "emitted_left", "emitted_right"]
HOUR = 3600


def tick_zip_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, left: str = "a",
                    right: str = "b", max_skew_seconds: int = 7200, available_now: bool = True,
                    schema: str = TICK_SCHEMA, files_per_batch: int | None = None):
    """Join the two sources' ticks with the same seq emitted at most ``max_skew_seconds`` apart, however late they arrive.

    Ticks are kept by the hour of their emission under ``sink``/ticks. A batch reads back only the hours in which its own
    ticks can have a partner or an earlier copy, so its work is bounded by the skew and not by the age of the stream,
    and a late tick still meets its partner. Folders are keyed by batch id: a replayed batch overwrites its own.
    """
    reach = -(-max_skew_seconds // HOUR)
    stored_schema = f"{schema}, batch long, hour long"

    def join(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.col("emitted_at").cast("timestamp").cast("long") / HOUR)
        ticks = distinct_ticks(batch.where(F.col("source").isin(left, right))).withColumn("hour", hour).checkpoint()
        stored = read_if_present(spark, f"{sink}/ticks", stored_schema)
        if stored is None:
            stored = spark.createDataFrame([], stored_schema)
        near = ticks.select(F.explode(F.sequence(F.col("hour") - reach, F.col("hour") + reach)).alias("hour")).distinct()
        stored = stored.where(F.col("batch") < batch_id).join(near, "hour", "left_semi").drop("batch").checkpoint()
        new = ticks.join(stored, ["source", "seq"], "left_anti").select(*ticks.columns).checkpoint()
        new.write.mode("overwrite").partitionBy("hour").parquet(f"{sink}/ticks/batch={batch_id}")
        pairs = (zip_ticks(new, left, right, max_skew_seconds)
                 .unionByName(zip_ticks(new.where(F.col("source") == left).unionByName(stored.where(F.col("source") == right)), left, right, max_skew_seconds))
                 .unionByName(zip_ticks(stored.where(F.col("source") == left).unionByName(new.where(F.col("source") == right)), left, right, max_skew_seconds)))
        pairs.write.mode("overwrite").parquet(f"{sink}/zipped/batch={batch_id}")

    checkpoint_dir(spark)
    writer = read_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(join)
    return run(writer.option("checkpointLocation", checkpoint), available_now)


def read_zipped(spark: SparkSession, sink: str) -> DataFrame:
    """All pairs that ``tick_zip_stream`` has found."""
    return spark.read.parquet(f"{sink}/zipped").select(*ZIPPED)


def zip_ticks(ticks: DataFrame, left: str = "a", right: str = "b", max_skew_seconds: int = 7200) -> DataFrame:
    """The same rule on a whole table at once."""
    t = distinct_ticks(ticks)
    a = t.where(F.col("source") == left).select(F.col("seq"), F.col("value").alias("value_left"),
                                                F.col("emitted_at").alias("emitted_left"))
    b = t.where(F.col("source") == right).select(F.col("seq"), F.col("value").alias("value_right"),
                                                 F.col("emitted_at").alias("emitted_right"))
    skew = F.abs(F.col("emitted_left").cast("timestamp").cast("double")
                 - F.col("emitted_right").cast("timestamp").cast("double"))
    return a.join(b, "seq").where(skew <= max_skew_seconds).select(
        *ZIPPED)


def custom_stage(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply user code ``fn(pandas.DataFrame) -> pandas.DataFrame`` with declared output types.

    Works on a table or a stream; each input batch may give zero or more rows per input row.
    Runs as Arrow batches in Python workers, partition by partition, with no shuffle.
    """
    def apply(batches):
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out
    return df.mapInPandas(apply, schema)


def value_digits(pdf):
    """Example stage: one row per decimal digit of each tick value (sign dropped); no row for NULL."""
    known = pdf[pdf["value"].notna()]
    digits = known["value"].astype("int64").abs().astype(str)
    rows = known[["source", "seq"]].assign(digit=digits.map(list), position=digits.map(len).map(range)).explode(["digit", "position"])
    return rows.astype({"digit": "int32", "position": "int32"})[["source", "seq", "position", "digit"]]


VALUE_DIGITS_SCHEMA = "source string, seq long, position int, digit int"
