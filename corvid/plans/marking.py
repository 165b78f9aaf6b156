"""How generously courses are marked, allowing for how strong their students are elsewhere.

A result is taken as a student level plus a course level, fitted by least squares over all results. For given course
levels the best student level is a mean, so only the course levels are solved for, by conjugate gradients: each step
sends a course's value to its students and the students' means back. Both are partial sums before they move, and the
program that runs the job sees three sums per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.components import linked_groups
from corvid.plans.study import course_results
from corvid.session import checkpoint_dir
from corvid.sources.tables import scan_table

# What may be left of the squared results when the fit ends.
TOLERANCE = 1e-23


def _students_share(results: DataFrame, value: DataFrame | None, name: str) -> DataFrame:
    """``(course, <name>)``: for each course, the sum over its students of their mean value (of their mean result, if no value is given)."""
    valued = results.withColumn("value", F.col("result")) if value is None else results.join(value, "course")
    means = valued.groupBy("student").agg(F.avg("value").alias("mean"))
    return results.join(means, "student").groupBy("course").agg(F.sum("mean").alias(name))


def course_levels(results: DataFrame) -> DataFrame:
    """``(course, results, total, level)``: levels that fit best together with student levels, up to a constant per linked group."""
    totals = results.groupBy("course").agg(F.count(F.lit(1)).alias("results"), F.sum("result").cast("double").alias("total"))
    scale = results.agg(F.sum(F.col("result").cast("double") * F.col("result"))).first()[0] or 0.0
    rest = F.col("total") - F.col("expected")
    state = totals.join(_students_share(results, None, "expected"), "course").select(
        "course", "results", "total", F.lit(0.0).alias("level"), rest.alias("rest"), (rest / F.col("results")).alias("step")).checkpoint()
    while True:
        shared = _students_share(results, state.select("course", F.col("step").alias("value")), "shared")
        state = state.join(shared, "course").withColumn("image", F.col("results") * F.col("step") - F.col("shared")).drop("shared").checkpoint()
        left, along, crossed, squared = state.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in (
            F.col("rest") * F.col("rest") / F.col("results"), F.col("step") * F.col("image"),
            F.col("rest") * F.col("image") / F.col("results"), F.col("image") * F.col("image") / F.col("results"))]).first()
        if left <= TOLERANCE * scale or along <= 0:
            return state.select("course", "results", "total", "level")
        stride = left / along
        kept = max(left - 2 * stride * crossed + stride * stride * squared, 0.0) / left
        rest = F.col("rest") - stride * F.col("image")
        state = state.select("course", "results", "total", (F.col("level") + stride * F.col("step")).alias("level"), rest.alias("rest"),
                             (rest / F.col("results") + kept * F.col("step")).alias("step"))


def adjusted_course_marks(enrolments: DataFrame) -> DataFrame:
    """``(course, group_course, results, mean_mark, adjusted_mark)`` of every course with a result.

    Adjusted marks compare only within a group of courses linked by shared students, named by its smallest course. Over a
    group's results their mean is the mean result.
    """
    checkpoint_dir(enrolments.sparkSession)
    results = course_results(enrolments).checkpoint()
    levels = course_levels(results)
    first = results.groupBy("student").agg(F.min("course").alias("first"))
    groups = linked_groups(results.join(first, "student").select("course", "first"), "course", "first")
    grouped = levels.join(groups.withColumnRenamed("id", "course"), "course", "left").withColumn("group", F.coalesce("group", "course")).checkpoint()
    shifts = grouped.groupBy("group").agg((F.sum(F.col("total") - F.col("results") * F.col("level")) / F.sum("results")).alias("shift"))
    return grouped.join(shifts, "group").select(
        "course", F.col("group").alias("group_course"), "results", (F.col("total") / F.col("results")).alias("mean_mark"),
        (F.col("level") + F.col("shift")).alias("adjusted_mark"))


def run_adjusted_course_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_course_marks(scan_table(spark, data_dir, "course_enrolments"))
