"""Audit of the links between the academic tables, which files don't enforce as a database would."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from corvid.session import checkpoint_dir, scratch_path
from corvid.sources.tables import scan_table

# Each column that refers to another table, and the column it refers to.
LINKS = {
    "course_enrolments.student": "people.id",
    "course_enrolments.course": "courses.id",
    "courses.subject": "subjects.id",
    "courses.staff": "people.id",
    "program_enrolments.student": "people.id",
    "affiliations.staff": "people.id",
    "affiliations.orgunit": "orgunits.id",
    "subjects.offeredby": "orgunits.id",
}


def _referring(df: DataFrame, sources: list[str]) -> DataFrame:
    """``(source, value)`` for every value of the given columns, list elements included, in one scan."""
    values = []
    for source in sources:
        column = source.split(".")[1]
        is_list = isinstance(df.schema[column].dataType, ArrayType)
        elements = F.coalesce(F.col(column), F.array().cast("array<bigint>")) if is_list else F.array(column)
        values.append(F.transform(elements, lambda v: F.struct(F.lit(source).alias("source"), v.cast("long").alias("value"))))
    return df.select(F.inline(F.concat(*values)))


def link_audit(tables: dict[str, DataFrame], quarantine_path: str, links: dict[str, str] = LINKS) -> DataFrame:
    """Counts of each link's values, NULLs, broken values and unused targets; broken values go to ``quarantine_path``.

    Referring and referred-to values of all links are counted together by value, so a value that a third of all rows hold
    is one row per task before it moves, and nothing is joined. The quarantine table has ``(source, target, value, rows)``.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_dir(spark)
    parts = []
    for name, df in tables.items():
        sources = [s for s in links if s.split(".")[0] == name]
        if sources:
            parts.append(_referring(df, sources).select("*", F.lit(1).alias("used"), F.lit(0).alias("present")))
        for column in sorted({t.split(".")[1] for t in links.values() if t.split(".")[0] == name}):
            users = F.array(*[F.lit(s) for s, t in links.items() if t == f"{name}.{column}"])
            parts.append(df.select(F.explode(users).alias("source"), F.col(column).cast("long").alias("value"), F.lit(0).alias("used"), F.lit(1).alias("present")))
    counted = (reduce(DataFrame.unionByName, parts).groupBy("source", "value")
               .agg(F.sum("used").alias("used"), F.sum("present").alias("present")).checkpoint())
    known = F.broadcast(spark.createDataFrame(list(links.items()), "source string, target string"))
    broken = F.col("value").isNotNull() & (F.col("present") == 0)
    (counted.where(broken).join(known, "source").select("source", "target", "value", F.col("used").alias("rows"))
     .write.parquet(quarantine_path))
    figures = counted.groupBy("source").agg(
        F.sum("used").alias("link_values"), F.sum(F.when(F.col("value").isNull(), F.col("used"))).alias("nulls"),
        F.sum(F.when(broken, F.col("used"))).alias("broken"), F.sum(F.when(F.col("used") == 0, F.col("present"))).alias("unused"))
    return known.join(figures, "source", "left").na.fill(0).select("source", "target", "link_values", "nulls", "broken", "unused")


def run_academic_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    names = sorted({column.split(".")[0] for link in LINKS.items() for column in link})
    return link_audit({name: scan_table(spark, data_dir, name) for name in names}, scratch_path(spark, "broken_links"))


# --- DuckDB statement of the expected result -----------------------------------------------

def _link_sql(source: str, target: str) -> str:
    table, column = source.split(".")
    values = f"SELECT {'unnest(staff)' if source == 'courses.staff' else column} AS v FROM {table}"
    ids = f"SELECT id FROM {target.split('.')[0]}"
    return f"""SELECT '{source}' AS source, '{target}' AS target, count(*) AS link_values, count(*) - count(v) AS nulls,
        count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN ({ids})) AS broken,
        (SELECT count(*) FROM ({ids}) WHERE id NOT IN (SELECT v FROM ({values}) WHERE v IS NOT NULL)) AS unused FROM ({values})"""


ACADEMIC_LINK_AUDIT_SQL = " UNION ALL ".join(_link_sql(*link) for link in LINKS.items())
