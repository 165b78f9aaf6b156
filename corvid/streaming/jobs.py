"""Check-in probabilities and headline term frequencies maintained from streams, plus the daily upsert job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.grouping import share_of_group
from corvid.plans.checkins import SEPARATORS
from corvid.plans.headlines import _has_comma, _has_year, stop_word_set, term_weights, top_terms
from corvid.functions.text import distinct_tokens
from corvid.session import checkpoint_dir
from corvid.streaming.core import VersionedTable, read_if_present, read_stream, run, versioned_sink

CHECKIN_SCHEMA = "line_id long, line string, file_name string, loaded_at timestamp_ntz"
HEADLINE_SCHEMA = "headline_id long, line string"


def parsed_checkin_columns(lines: DataFrame) -> DataFrame:
    """Parse without de-duplication (the caller de-duplicates on line_id)."""
    parts = F.split(F.lower(F.col("line")), SEPARATORS, 3)
    return (lines.select("line_id", F.get(parts, 0).alias("user"), F.get(parts, 1).alias("location"))
            .where((F.length("user") > 0) & (F.length("location") > 0)))


def probabilities_from_counts(counts: DataFrame) -> DataFrame:
    return (share_of_group(counts, "user", "visits", "user_visits", "probability")
            .select("location", "user", "visits", "user_visits", "probability"))


def checkin_probability_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               available_now: bool = True,
                               files_per_batch: int | None = None):
    """Visit counts kept in streaming state; each batch publishes the full probability table as a new version.

    Line ids are de-duplicated in checkpointed state, so a re-delivered line counts once
    in any later batch or after a restart.
    """
    table = VersionedTable(spark, sink)
    lines = read_stream(spark, source, CHECKIN_SCHEMA, files_per_batch).dropDuplicates(["line_id"])
    counts = parsed_checkin_columns(lines).groupBy("location", "user").agg(F.count(F.lit(1)).alias("visits"))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(versioned_sink(table, lambda batch, _id: probabilities_from_counts(batch)))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def term_frequency_stream(spark: SparkSession, source: str, stop_words: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True,
                          files_per_batch: int | None = None):
    """Per-year term frequencies kept in streaming state, published per batch; stop words are a static table."""
    table = VersionedTable(spark, sink)
    writer = (_streamed_term_frequency(spark, source, stop_words, files_per_batch).writeStream.outputMode("complete")
              .foreachBatch(versioned_sink(table, lambda batch, _id: batch))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def _streamed_term_frequency(spark: SparkSession, source: str, stop_words: DataFrame, files_per_batch: int | None) -> DataFrame:
    lines = read_stream(spark, source, HEADLINE_SCHEMA, files_per_batch).dropDuplicates(["headline_id"])
    heads = lines.where(_has_comma() & _has_year()).select(
        F.substring("line", 1, 4).cast("int").alias("year"), F.get(F.split(F.col("line"), ",", 3), 1).alias("text"))
    terms = heads.select("year", F.explode(distinct_tokens("text")).alias("term"))
    words = stop_word_set(stop_words).withColumnRenamed("word", "term")
    return terms.join(words, "term", "left_anti").groupBy("year", "term").agg(F.count(F.lit(1)).alias("tf"))


def top_terms_stream(spark: SparkSession, source: str, stop_words: DataFrame, sink: str, checkpoint: str, k: int = 3,
                     available_now: bool = True, files_per_batch: int | None = None):
    """Each year's ``k`` highest-weighted terms, published anew after every batch.

    State holds how often each term occurs in each year, so a batch adds only its own headlines. The weights are worked
    out from all counts each time: a term that turns up in one more year, or a new year, moves the ranks of all others.
    """
    table = VersionedTable(spark, sink)
    checkpoint_dir(spark)
    writer = (_streamed_term_frequency(spark, source, stop_words, files_per_batch).writeStream.outputMode("complete")
              .foreachBatch(versioned_sink(table, lambda batch, _id: top_terms(term_weights(batch.checkpoint()), k)))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


class DailyCheckinMerge:
    """Standing visit-count table upserted with each day's newly loaded lines.

    Layout under ``path``: ``counts`` holds the standing table of visits per (location, user), one
    version per merge, and ``lines/version=<n>`` the ids of the lines merged in version n. Ids are
    written before the version is recorded and count only once it is, so a failed merge is redone
    in full. A line counts once whichever increment or merge brings it, also if it arrives after
    other lines of its day. The last version stays readable while a merge runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.counts = VersionedTable(spark, f"{self.path}/counts")

    def merge(self, lines: DataFrame, key: F.Column) -> int:
        """Upsert the new lines among ``lines``; returns how many increments (values of ``key``) had any."""
        last = self.counts.latest()
        new = lines.select(key.cast("string").alias("increment"), "line_id", "line").dropDuplicates(["line_id"])
        seen = read_if_present(self.spark, f"{self.path}/lines", "line_id long, version long")
        if last is not None and seen is not None:
            new = new.join(seen.where(F.col("version") <= last), "line_id", "left_anti")
        checkpoint_dir(self.spark)
        new = new.checkpoint()
        increments = new.select("increment").distinct().count()
        if increments:
            version = 0 if last is None else last + 1
            new.select("line_id").write.mode("overwrite").parquet(f"{self.path}/lines/version={version}")
            added = parsed_checkin_columns(new).groupBy("location", "user").agg(F.count(F.lit(1)).alias("visits"))
            standing = self.counts.current(schema="location string, user string, visits long")
            self.counts.publish(standing.unionByName(added).groupBy("location", "user").agg(F.sum("visits").alias("visits")), version)
        return increments

    def table(self) -> DataFrame:
        """Current (location, user, visits, user_visits, probability)."""
        return probabilities_from_counts(self.counts.current(schema="location string, user string, visits long"))


def load_date(col: str = "loaded_at") -> F.Column:
    """Increment key of a check-in line: the calendar date it was loaded."""
    return F.to_date(F.col(col))
