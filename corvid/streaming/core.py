"""Stream sources, triggers and versioned result tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files in ``path`` (oldest first), all new ones or ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(writer, available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; in drain mode wait until all available input is done."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet folder, or None if it doesn't exist yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    """A result table rewritten per micro-batch as ``<path>/version=<batch id>``.

    ``publish`` writes the batch's full result (overwriting a half-written attempt of the
    same batch), then records the version in ``<path>/_commits``. ``current`` reads the
    newest recorded version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/_commits", "version long")

    def latest(self, before: int | None = None) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max("version")).collect()[0][0]

    def current(self, before: int | None = None, schema: str | None = None) -> DataFrame | None:
        version = self.latest(before)
        if version is None:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        marker = self.spark.createDataFrame([(int(version),)], "version long")
        marker.write.mode("overwrite").parquet(f"{self.path}/_commits/at={version}")


def versioned_sink(table: VersionedTable, compute: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function publishing ``compute(batch, batch_id)`` as version ``batch_id``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.publish(compute(batch, batch_id), batch_id)
    return handle
