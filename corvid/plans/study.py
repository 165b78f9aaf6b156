"""How students get on: yearly progress, retention of each intake, prerequisites not passed before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.sources.tables import scan_table

PASS_MARK = 50


def course_results(enrolments: DataFrame) -> DataFrame:
    """``(student, course, result)``: the best mark of each student in each course; without a mark of 0 or more there is none."""
    return enrolments.where(F.col("mark") >= 0).groupBy("student", "course").agg(F.max("mark").alias("result"))


def student_progress(enrolments: DataFrame, courses: DataFrame, subjects: DataFrame) -> DataFrame:
    """Courses, credits passed and mean mark of every student and year, with credits and mean mark to date.

    Results are summed up per year first, so the running figures go over a student's years, not over the results.
    """
    offers = courses.select(F.col("id").alias("course"), "subject", "year")
    credits = subjects.select(F.col("id").alias("subject"), F.coalesce("uoc", F.lit(0)).alias("uoc"))
    earned = F.when(F.col("result") >= PASS_MARK, F.col("uoc")).otherwise(0)
    years = (course_results(enrolments).join(offers, "course").join(credits, "subject").groupBy("student", "year")
             .agg(F.count(F.lit(1)).alias("courses"), F.sum(earned).alias("credits_passed"), F.sum("result").alias("marks")))
    to_date = Window.partitionBy("student").orderBy("year")
    return years.select("student", "year", "courses", "credits_passed", (F.col("marks") / F.col("courses")).alias("mean_mark"),
                        F.sum("credits_passed").over(to_date).alias("credits_to_date"),
                        (F.sum("marks").over(to_date) / F.sum("courses").over(to_date)).alias("mean_to_date"))


def cohort_retention(program_enrolments: DataFrame) -> DataFrame:
    """Of the students who entered a programme in a year, how many are enrolled in it ``years_on`` years later.

    Windows hold the years of one student in a programme, or of one intake; neither grows with the number of students.
    """
    years = program_enrolments.select("program", "student", "year").distinct()
    entry = F.min("year").over(Window.partitionBy("program", "student"))
    kept = (years.withColumn("entry_year", entry).groupBy("program", "entry_year", (F.col("year") - F.col("entry_year")).alias("years_on"))
            .agg(F.count(F.lit(1)).alias("students")))
    size = F.max(F.when(F.col("years_on") == 0, F.col("students"))).over(Window.partitionBy("program", "entry_year"))
    return kept.withColumn("cohort_size", size).withColumn("retention", F.col("students") / F.col("cohort_size"))


def named_codes(subjects: DataFrame) -> DataFrame:
    """``(subject, code)``: the subject codes that each subject's prerequisite text contains anywhere, in any case.

    Every piece of a text that is as long as some code is looked up among the codes, so codes of any form are found
    without comparing each text with each code.
    """
    codes = subjects.select("code", F.upper("code").alias("piece")).distinct()
    lengths = codes.select(F.collect_set(F.length("piece"))).scalar()
    texts = subjects.where(F.col("_prereq").isNotNull()).select(F.col("id").alias("subject"), F.upper("_prereq").alias("text"), lengths.alias("lengths"))
    sized = texts.select("subject", "text", F.explode("lengths").alias("size")).where(F.length("text") >= F.col("size"))
    placed = sized.select("*", F.explode(F.sequence(F.lit(1), F.length("text") - F.col("size") + 1)).alias("at"))
    return placed.select("subject", F.substr("text", "at", "size").alias("piece")).distinct().join(codes, "piece").select("subject", "code")


def prerequisite_check(enrolments: DataFrame, courses: DataFrame, subjects: DataFrame) -> DataFrame:
    """``(student, course, named, missing)``: codes named as prerequisites and those that the student had not passed earlier.

    A student's first pass of each code decides for all later enrolments, so no history is compared row by row.
    """
    offers = courses.select(F.col("id").alias("course"), "subject", F.struct("year", "term").alias("semester"))
    taken = enrolments.groupBy("student", "course").agg(F.max("mark").alias("mark")).join(offers, "course")
    passed = (taken.where(F.col("mark") >= PASS_MARK).join(subjects.select(F.col("id").alias("subject"), "code"), "subject")
              .groupBy("student", "code").agg(F.min("semester").alias("first_pass")))
    needed = taken.select("student", "course", "subject", "semester").join(named_codes(subjects), "subject").join(passed, ["student", "code"], "left")
    open_code = F.when(F.col("first_pass").isNull() | (F.col("first_pass") >= F.col("semester")), F.col("code"))
    return needed.groupBy("student", "course").agg(F.count(F.lit(1)).alias("named"), F.array_sort(F.collect_list(open_code)).alias("missing"))


# --- bindings to a folder of tables -------------------------------------------------------

def _tables(spark, data_dir):
    return [scan_table(spark, data_dir, name) for name in ("course_enrolments", "courses", "subjects")]


def run_student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_progress(*_tables(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(scan_table(spark, data_dir, "program_enrolments"))


def run_prerequisite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prerequisite_check(*_tables(spark, data_dir))


# --- DuckDB statements of the expected results ---------------------------------------------

STUDENT_PROGRESS_SQL = """
WITH r AS (SELECT e.student, c.year, max(e.mark) AS result, coalesce(any_value(s.uoc), 0) AS uoc
           FROM course_enrolments e JOIN courses c ON c.id = e.course JOIN subjects s ON s.id = c.subject
           WHERE e.mark >= 0 GROUP BY e.student, e.course, c.year)
SELECT student, year, count(*) AS courses, coalesce(sum(uoc) FILTER (WHERE result >= 50), 0)::BIGINT AS credits_passed, avg(result) AS mean_mark,
       (SELECT coalesce(sum(uoc), 0)::BIGINT FROM r p WHERE p.student = r.student AND p.year <= r.year AND p.result >= 50) AS credits_to_date,
       (SELECT avg(result) FROM r p WHERE p.student = r.student AND p.year <= r.year) AS mean_to_date
FROM r GROUP BY student, year
"""

COHORT_RETENTION_SQL = """
WITH e AS (SELECT program, student, min(year) AS entry_year FROM program_enrolments GROUP BY ALL),
n AS (SELECT program, entry_year, count(*) AS cohort_size FROM e GROUP BY ALL)
SELECT program, entry_year, p.year - entry_year AS years_on, count(DISTINCT student) AS students, any_value(cohort_size) AS cohort_size,
       count(DISTINCT student) / any_value(cohort_size) AS retention
FROM e JOIN program_enrolments p USING (program, student) JOIN n USING (program, entry_year) GROUP BY ALL
"""

PREREQUISITE_CHECK_SQL = """
WITH codes AS (SELECT DISTINCT code FROM subjects),
needs AS (SELECT s.id, codes.code FROM subjects s JOIN codes ON contains(upper(s._prereq), upper(codes.code))),
t AS (SELECT e.student, e.course, c.subject, c.year, c.term, max(e.mark) AS mark
      FROM course_enrolments e JOIN courses c ON c.id = e.course GROUP BY ALL),
p AS (SELECT t.student, s.code, t.year, t.term FROM t JOIN subjects s ON s.id = t.subject WHERE t.mark >= 50),
w AS (SELECT t.student, t.course, n.code, EXISTS (SELECT 1 FROM p WHERE p.student = t.student AND p.code = n.code
        AND (p.year < t.year OR (p.year = t.year AND p.term < t.term))) AS passed
      FROM t JOIN needs n ON n.id = t.subject)
SELECT student, course, count(*) AS named, coalesce(list(code ORDER BY code) FILTER (WHERE NOT passed), []) AS missing FROM w GROUP BY ALL
"""
