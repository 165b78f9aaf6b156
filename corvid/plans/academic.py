"""Relational reports over university records.

The raw tables keep some relations nested (``courses.classes``, ``courses.staff``,
``orgunits.streams``). Reports read them in place with array functions when a per-row
answer suffices (distinct class types or buildings of one course need no shuffle), and
flatten them with ``explode`` only when rows must meet other tables.

Lookups that SQL writes as ``= (subquery)`` are scalar subqueries: no match gives an empty
report, several matches fail the job, as the reports require.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.ranking import rank_within_groups
from corvid.operators.relational import checked_broadcast, single_value
from corvid.session import checkpoint_dir, scratch_path
from corvid.sources.tables import define_view, scan_table

# Default report parameters. Unit names come from the fixed unit catalogue.
DEFAULT_UNIT = "School of Mineral Sciences"
DEFAULT_BUILDING_UNIT = "School of Mineral Systems and Data"
DEFAULT_BASELINE_SCHOOL = "School of Data Computing"
DEFAULT_CODE_A = "HUSK2111"
DEFAULT_CODE_B = "JASP6600"
DEFAULT_FAIL_RATE_CODE = "HUSK2111"
DEFAULT_STAFF_ID = 0
DEFAULT_DEPENDENT_CODE = "kvrt6085"

# Subject codes mentioned in free prerequisite text: four letters then four digits.
CODE_MENTION = r"\p{L}{4}[0-9]{4}"


def _unit_id(orgunits: DataFrame, unit_pattern: str):
    return single_value(orgunits.where(F.col("longname").contains(unit_pattern)), "id")


def _distinct_non_null(array_col, field: str):
    values = F.transform(array_col, lambda c: c[field])
    return F.coalesce(F.size(F.array_distinct(F.filter(values, lambda v: v.isNotNull()))), F.lit(0))


def round_rate(fails, total, digits: int = 4):
    """fails / total rounded half-up to ``digits`` decimals, exactly, as decimal(10, digits)."""
    scale = 10 ** digits
    units = F.floor((F.lit(2 * scale) * fails + total) / (F.lit(2) * total))
    return (units.cast("decimal(20,0)") / F.lit(scale)).cast(f"decimal(10,{digits})")


def heavy_subjects(subjects: DataFrame, orgunits: DataFrame, unit_pattern: str, career: str = "PG",
                   above_uoc: int = 12) -> DataFrame:
    """Codes of the unit's subjects in ``career`` with more than ``above_uoc`` credits (one row per subject row)."""
    unit = _unit_id(orgunits, unit_pattern)
    return (subjects.where((F.col("offeredby") == unit) & (F.col("career") == career) & (F.col("uoc") > above_uoc))
            .select(F.col("code").alias("subject_code")))


def multi_format_courses(courses: DataFrame, year: int = 2002, term: str = "S1", min_types: int = 3) -> DataFrame:
    """Courses of one semester whose class meetings span at least ``min_types`` distinct class types."""
    return (courses.where((F.col("year") == year) & (F.col("term") == term))
            .where(_distinct_non_null(F.col("classes"), "ctype") >= min_types)
            .select(F.col("id").alias("course_id")))


def co_enrolled_students(enrolments: DataFrame, courses: DataFrame, subjects: DataFrame, people: DataFrame,
                         code_a: str, code_b: str, stype: str = "local") -> DataFrame:
    """Students of ``stype`` enrolled in subjects ``code_a`` and ``code_b`` in the same semester."""
    subj = subjects.where(F.col("code").isin(code_a, code_b)).select(F.col("id").alias("subject"), "code")
    offers = courses.select(F.col("id").alias("course"), "subject", "semester").join(subj, "subject")
    hits = enrolments.select("student", "course").join(offers, "course")
    both = (hits.groupBy("student", "semester")
            .agg(F.max((F.col("code") == code_a).cast("int")).alias("has_a"),
                 F.max((F.col("code") == code_b).cast("int")).alias("has_b"))
            .where((F.col("has_a") == 1) & (F.col("has_b") == 1))
            .select("student"))
    return (people.where(F.col("stype") == stype)
            .join(both, people["id"] == both["student"], "left_semi")
            .select("univ_id", "name"))


def _offering_stats(enrolments: DataFrame) -> DataFrame:
    marked = enrolments.distinct().where(F.col("mark").isNotNull())
    return marked.groupBy("course").agg(F.count(F.lit(1)).alias("total"),
                                        F.count_if(F.col("mark") < 50).alias("fails"))


def fail_rate_by_offering(enrolments: DataFrame, courses: DataFrame, subjects: DataFrame) -> DataFrame:
    """Fail rate of every offering with marked enrolments (repeated rows once, re-marks twice)."""
    stats = _offering_stats(enrolments)
    offers = courses.select(F.col("id").alias("course"), "subject", "semester_name")
    codes = subjects.select(F.col("id").alias("subject"), F.col("code").alias("subject_code"))
    return (stats.join(offers, "course").join(codes, "subject", "left")
            .select(F.col("course").alias("course_id"), "subject_code", "semester_name", "total", "fails",
                    round_rate(F.col("fails"), F.col("total")).alias("fail_rate")))


def worst_fail_rate(enrolments: DataFrame, courses: DataFrame, subjects: DataFrame, code: str,
                    first_year: int = 2009, last_year: int = 2012) -> DataFrame:
    """Offerings of ``code`` in the year range with the highest fail share (ties kept); empty without fails."""
    subj = subjects.where(F.col("code") == code).select(F.col("id").alias("subject"))
    offers = (courses.where(F.col("year").between(first_year, last_year))
              .join(subj, "subject", "left_semi")
              .select(F.col("id").alias("course"), "semester_name"))
    stats = (_offering_stats(enrolments.join(offers.select("course"), "course", "left_semi"))
             .where(F.col("fails") >= 1)
             .join(offers, "course")
             .withColumn("exact", F.col("fails").cast("decimal(20,0)") / F.col("total").cast("decimal(20,0)")))
    best = stats.select(F.max("exact")).scalar()
    return (stats.where(F.col("exact") == best)
            .select(F.col("semester_name").alias("term"),
                    round_rate(F.col("fails"), F.col("total")).alias("max_fail_rate")))


def all_top_grade_students(enrolments: DataFrame, people: DataFrame, stype: str = "intl",
                           grade: str = "HD") -> DataFrame:
    """Students of ``stype`` with at least one enrolment, all of them with exactly ``grade``."""
    per = (enrolments.groupBy("student")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("grade") == grade).alias("g"))
           .where(F.col("n") == F.col("g")))
    return (people.where(F.col("stype") == stype)
            .join(per, people["id"] == per["student"], "left_semi")
            .select("univ_id", F.col("name").alias("student_name")))


def school_stream_counts(orgunits: DataFrame) -> DataFrame:
    """Streams per school from the nested stream lists (0 for NULL or empty)."""
    count = F.when(F.col("streams").isNull(), F.lit(0)).otherwise(F.size("streams")).cast("bigint")
    return (orgunits.where(F.col("utype") == "School")
            .select(F.col("id").alias("school_id"), F.col("longname").alias("school_name"),
                    count.alias("stream_count")))


def schools_above_baseline(orgunits: DataFrame, baseline: str) -> DataFrame:
    """Schools with more streams than the named baseline school; empty if it offers none."""
    schools = school_stream_counts(orgunits)
    base = single_value(schools.where(F.col("school_name") == baseline), "stream_count")
    positive_base = F.when(base > 0, base)
    return (schools.where((F.col("stream_count") > 0) & (F.col("stream_count") > positive_base))
            .select("school_name", "stream_count"))


def multi_building_staff(courses: DataFrame, subjects: DataFrame, orgunits: DataFrame, people: DataFrame,
                         unit_pattern: str, year: int = 2010, term: str = "S2", above: int = 3) -> DataFrame:
    """Staff of the unit's courses in one semester whose classes use more than ``above`` buildings."""
    unit = _unit_id(orgunits, unit_pattern)
    subj = subjects.where(F.col("offeredby") == unit).select(F.col("id").alias("subject"))
    wide = (courses.where((F.col("year") == year) & (F.col("term") == term))
            .where(_distinct_non_null(F.col("classes"), "building") > above)
            .join(subj, "subject", "left_semi"))
    staff = wide.select(F.col("id").alias("course_id"), F.explode("staff").alias("pid"))
    names = people.select(F.col("id").alias("pid"), F.col("name").alias("staff_name"))
    return staff.join(names, "pid").select("course_id", "staff_name")


def course_classes_flat(courses: DataFrame) -> DataFrame:
    """One row per class meeting of every course."""
    flat = courses.select("id", "semester", "year", "term", F.explode("classes").alias("c"))
    return flat.select(F.col("id").alias("course_id"), F.col("c.id").alias("class_id"), F.col("c.room").alias("room"),
                       F.col("c.building").alias("building"), F.col("c.ctype").alias("ctype"),
                       "semester", "year", "term")


def _high_average_ids(program_enrolments: DataFrame, enrolments: DataFrame, courses: DataFrame, degree: str,
                      year: int, term: str, min_avg: float) -> DataFrame:
    in_degree = (program_enrolments
                 .where((F.col("year") == year) & (F.col("term") == term) & (F.col("abbrev") == degree))
                 .select("student"))
    offers = courses.select(F.col("id").alias("course"), F.col("year").alias("cyear"), F.col("term").alias("cterm"))
    marks = enrolments.join(in_degree, "student", "left_semi").distinct().join(offers, "course")
    passed_then = (F.col("cyear") == year) & (F.col("cterm") == term) & (F.col("mark") >= 50)
    per = (marks.groupBy("student")
           .agg(F.max(passed_then.cast("int")).alias("passed"),
                F.avg(F.when(F.col("cyear") <= year, F.col("mark"))).alias("mean_mark"))
           .where((F.col("passed") == 1) & (F.col("mean_mark") >= min_avg)))
    return per.select("student")


def high_average_students(program_enrolments: DataFrame, enrolments: DataFrame, courses: DataFrame,
                          people: DataFrame, degree: str = "MSc", year: int = 2012, term: str = "S2",
                          min_avg: float = 80) -> DataFrame:
    """Degree students of the semester who passed a course then, with mean mark >= ``min_avg`` up to that year."""
    ids = _high_average_ids(program_enrolments, enrolments, courses, degree, year, term, min_avg)
    return people.join(ids, people["id"] == ids["student"], "left_semi").select("univ_id", "name")


def high_average_credits(program_enrolments: DataFrame, enrolments: DataFrame, courses: DataFrame,
                         subjects: DataFrame, degree: str = "MSc", year: int = 2012, term: str = "S2",
                         min_avg: float = 80, people: DataFrame | None = None) -> DataFrame:
    """Enrolments (through ``year``) and subject credits of the high-average students."""
    ids = _high_average_ids(program_enrolments, enrolments, courses, degree, year, term, min_avg)
    if people is not None:
        ids = ids.join(people.select(F.col("id").alias("student")), "student", "left_semi")
    offers = (courses.where(F.col("year") <= year)
              .select(F.col("id").alias("course"), "subject", "semester"))
    credits = subjects.select(F.col("id").alias("subject"), "uoc")
    return (enrolments.distinct().join(ids, "student", "left_semi")
            .join(offers, "course").join(credits, "subject", "left")
            .select("student", "subject", "semester", "uoc"))


def academic_standing(enrolments: DataFrame, courses: DataFrame, people: DataFrame, year: int = 2012,
                      term: str = "S1", id_prefix: str = "313") -> DataFrame:
    """Good / Referral / Probation per student of the semester from distinct courses marked and passed."""
    offers = courses.where((F.col("year") == year) & (F.col("term") == term)).select(F.col("id").alias("course"))
    best = (enrolments.join(offers, "course", "left_semi")
            .groupBy("student", "course").agg(F.max("mark").alias("best")))
    per = (best.groupBy("student")
           .agg(F.count_if(F.col("best") >= 0).alias("n"), F.count_if(F.col("best") >= 50).alias("p"))
           .where(F.col("n") > 0))
    standing = (F.when((F.col("p") == 0) & (F.col("n") > 1), "Probation")
                .when(F.col("p") * 2 <= F.col("n"), "Referral")
                .otherwise("Good"))
    return (people.where(F.col("univ_id").cast("string").startswith(id_prefix))
            .join(per, people["id"] == per["student"])
            .select("univ_id", "name", standing.alias("academic_standing"))
            .orderBy("univ_id"))


def _history_rows(affiliations: DataFrame, orgunits: DataFrame) -> DataFrame:
    units = orgunits.select(F.col("id").alias("orgunit"), "longname")
    rows = affiliations.distinct().join(units, "orgunit")
    line = F.concat(F.col("longname"), F.lit("/"), F.col("role_name"), F.lit("/"),
                    F.date_format("starting", "yyyy-MM-dd"))
    return rows.withColumn("line", line)


def staff_history_all(affiliations: DataFrame, orgunits: DataFrame) -> DataFrame:
    """Every staff member's ordered ``unit/role/start`` lines (NULL if any part is NULL)."""
    order = [F.col("starting").asc_nulls_last(), F.col("role_name").asc(), F.col("longname").asc()]
    ranked = rank_within_groups(_history_rows(affiliations, orgunits), ["staff"], order, "position")
    return ranked.select("staff", "position", "line")


def staff_history(affiliations: DataFrame, orgunits: DataFrame, staff_id: int) -> DataFrame:
    """One staff member's ordered ``unit/role/start`` lines."""
    return (staff_history_all(affiliations.where(F.col("staff") == staff_id), orgunits)
            .select("position", "line"))


def dependent_subjects(subjects: DataFrame, code: str) -> DataFrame:
    """Subjects with the same 4-letter area whose prerequisite text names ``code`` (upper-cased)."""
    c = F.upper(F.lit(code))
    return (subjects.where((F.substring("code", 1, 4) == F.substring(c, 1, 4)) & F.col("_prereq").contains(c))
            .select("code"))


def dependent_subjects_all(subjects: DataFrame) -> DataFrame:
    """For every code, the distinct codes of same-area subjects whose prerequisite text contains it.

    Code mentions are pulled out of each text with a regex and equi-joined to the codes,
    so no pair of subjects is ever formed by area alone. Two mentions of the code form
    cannot overlap, so the regex finds every occurrence; codes of any other shape are
    matched by a substring test against the (small) set of such codes.
    """
    codes = subjects.select("code").distinct()
    mentions = subjects.select(F.col("code").alias("dependent_code"),
                               F.explode(F.array_distinct(F.regexp_extract_all("_prereq", F.lit(CODE_MENTION), 0)))
                               .alias("code"))
    regular = codes.where(F.col("code").rlike(f"^{CODE_MENTION}$"))
    by_mention = mentions.join(regular, "code")
    odd = codes.where(~F.col("code").rlike(f"^{CODE_MENTION}$")).withColumnRenamed("code", "odd_code")
    texts = subjects.select(F.col("code").alias("dependent_code"), "_prereq", F.substring("code", 1, 4).alias("area"))
    by_text = (texts.join(checked_broadcast(odd), F.substring("odd_code", 1, 4) == F.col("area"))
               .where(F.col("_prereq").contains(F.col("odd_code")))
               .select(F.col("odd_code").alias("code"), "dependent_code"))
    same_area = F.substring("code", 1, 4) == F.substring("dependent_code", 1, 4)
    return (by_mention.where(same_area).select("code", "dependent_code")
            .unionByName(by_text).distinct())


def subject_dependency_chain(links: DataFrame) -> DataFrame:
    """``(code, reached_code, steps)``: every code reached over one or more ``(code, dependent_code)`` links, by the shortest way.

    Each round goes one link further from the pairs that the round before found for the first time, so circles end
    and there is no limit on steps. Every pair is joined with the links once.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col("code").alias("via"), F.col("dependent_code").alias("next")).distinct().checkpoint()
    found = links.select(F.col("via").alias("code"), F.col("next").alias("reached_code"), F.lit(1).alias("steps"))
    rounds, known = [found], found.select("code", "reached_code")
    while not rounds[-1].isEmpty():
        further = (rounds[-1].join(links, F.col("reached_code") == F.col("via")).select("code", F.col("next").alias("reached_code")).distinct()
                   .join(known, ["code", "reached_code"], "left_anti").checkpoint())
        rounds.append(further.select("*", F.lit(len(rounds) + 1).alias("steps")))
        known = known.unionByName(further)
    return reduce(DataFrame.unionByName, rounds)


def unit_handbook(affiliations: DataFrame, orgunits: DataFrame, subjects: DataFrame) -> DataFrame:
    """``(orgunit, section, entry, position, line)``: each unit's staff with their positions, and its subjects with their dependants.

    ``staff_history`` and ``dependent_subjects`` are called from SQL for every row; Spark turns the calls into joins.
    Staff appear with their positions in all units, in each of their units.
    """
    register_table_functions(affiliations, orgunits, subjects)
    spark = affiliations.sparkSession
    units = orgunits.select(F.col("id").alias("orgunit"))
    define_view(affiliations.select("orgunit", "staff").distinct().join(units, "orgunit", "left_semi"), "unit_staff")
    define_view(subjects.select(F.col("offeredby").alias("orgunit"), "code").distinct().join(units, "orgunit", "left_semi"), "unit_subjects")
    return spark.sql("""
        SELECT orgunit, 'staff' AS section, CAST(staff AS STRING) AS entry, position, line
        FROM unit_staff, LATERAL staff_history(staff)
        UNION ALL
        SELECT orgunit, 'subject', unit_subjects.code, row_number() OVER (PARTITION BY orgunit, unit_subjects.code ORDER BY d.code), d.code
        FROM unit_subjects, LATERAL dependent_subjects(unit_subjects.code) AS d""")


def register_table_functions(affiliations: DataFrame, orgunits: DataFrame, subjects: DataFrame) -> None:
    """Make ``staff_history(staff_id)`` and ``dependent_subjects(subject_code)`` callable in the session's SQL.

    They read the given tables through temporary views, so a call's argument filters the scan.
    """
    spark = affiliations.sparkSession
    define_view(_history_rows(affiliations, orgunits), "staff_history_rows")
    define_view(subjects, "subject_prerequisites")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION staff_history(staff_id BIGINT)
        RETURNS TABLE (position INT, line STRING)
        RETURN SELECT row_number() OVER (PARTITION BY staff ORDER BY starting NULLS LAST, role_name, longname), line
               FROM staff_history_rows WHERE staff = staff_history.staff_id""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION dependent_subjects(subject_code STRING)
        RETURNS TABLE (code STRING)
        RETURN SELECT code FROM subject_prerequisites
               WHERE substring(code, 1, 4) = substring(upper(subject_code), 1, 4) AND contains(_prereq, upper(subject_code))""")


def academic_load(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the normalised tables the reports read and return ``(table, rows)`` for each.

    students, semesters, classes, rooms, course_staff, streams, degrees and roles are
    derived from people, courses, orgunits, program_enrolments and affiliations.
    """
    people, courses, orgunits = tables["people"], tables["courses"], tables["orgunits"]
    programs, affiliations = tables["program_enrolments"], tables["affiliations"]
    classes = course_classes_flat(courses)
    derived = {
        "students": people.where(F.col("stype").isNotNull()).select("id", "univ_id", "name", "stype"),
        "semesters": courses.select(F.col("semester").alias("id"), "year", "term",
                                    F.col("semester_name").alias("name")).distinct(),
        "classes": classes.select(F.col("class_id").alias("id"), F.col("course_id").alias("course"), "room", "ctype"),
        "rooms": classes.where(F.col("room").isNotNull()).select(F.col("room").alias("id"), "building").distinct(),
        "course_staff": courses.select(F.col("id").alias("course"), F.explode("staff").alias("staff")).distinct(),
        "streams": orgunits.select(F.col("id").alias("offeredby"), F.explode("streams").alias("s"))
                           .select("s.id", "s.code", "s.name", "offeredby", "s.stype"),
        "degrees": programs.where(F.col("abbrev").isNotNull()).select("program", "abbrev").distinct(),
        "roles": affiliations.select(F.col("role").alias("id"), F.col("role_name").alias("name")).distinct(),
    }
    summaries = []
    for name, df in derived.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        summaries.append(spark.read.parquet(path).groupBy().count()
                         .select(F.lit(name).alias("table"), F.col("count").alias("rows")))
    result = summaries[0]
    for more in summaries[1:]:
        result = result.unionByName(more)
    return result


# --- bindings to a folder of tables -------------------------------------------------------

def _t(spark, data_dir, *names):
    return [scan_table(spark, data_dir, n) for n in names]


def run_heavy_subjects(spark: SparkSession, data_dir: str, unit_pattern: str = DEFAULT_UNIT) -> DataFrame:
    return heavy_subjects(*_t(spark, data_dir, "subjects", "orgunits"), unit_pattern)


def run_multi_format_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_format_courses(*_t(spark, data_dir, "courses"))


def run_co_enrolled_students(spark: SparkSession, data_dir: str, code_a: str = DEFAULT_CODE_A,
                             code_b: str = DEFAULT_CODE_B) -> DataFrame:
    return co_enrolled_students(*_t(spark, data_dir, "course_enrolments", "courses", "subjects", "people"),
                                code_a, code_b)


def run_fail_rate_by_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_rate_by_offering(*_t(spark, data_dir, "course_enrolments", "courses", "subjects"))


def run_worst_fail_rate(spark: SparkSession, data_dir: str, code: str = DEFAULT_FAIL_RATE_CODE) -> DataFrame:
    return worst_fail_rate(*_t(spark, data_dir, "course_enrolments", "courses", "subjects"), code)


def run_all_top_grade_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_top_grade_students(*_t(spark, data_dir, "course_enrolments", "people"))


def run_school_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_stream_counts(*_t(spark, data_dir, "orgunits"))


def run_schools_above_baseline(spark: SparkSession, data_dir: str,
                               baseline: str = DEFAULT_BASELINE_SCHOOL) -> DataFrame:
    return schools_above_baseline(*_t(spark, data_dir, "orgunits"), baseline)


def run_multi_building_staff(spark: SparkSession, data_dir: str,
                             unit_pattern: str = DEFAULT_BUILDING_UNIT) -> DataFrame:
    return multi_building_staff(*_t(spark, data_dir, "courses", "subjects", "orgunits", "people"), unit_pattern)


def run_course_classes_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flattened classes table and returns it."""
    out = scratch_path(spark, "course_classes")
    course_classes_flat(*_t(spark, data_dir, "courses")).write.parquet(out)
    return spark.read.parquet(out)


def run_high_average_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_average_students(*_t(spark, data_dir, "program_enrolments", "course_enrolments", "courses", "people"))


def run_high_average_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    pe, ce, co, su, pp = _t(spark, data_dir, "program_enrolments", "course_enrolments", "courses", "subjects", "people")
    return high_average_credits(pe, ce, co, su, people=pp)


def run_academic_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    return academic_standing(*_t(spark, data_dir, "course_enrolments", "courses", "people"))


def run_staff_history(spark: SparkSession, data_dir: str, staff_id: int = DEFAULT_STAFF_ID) -> DataFrame:
    return staff_history(*_t(spark, data_dir, "affiliations", "orgunits"), staff_id)


def run_staff_history_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_history_all(*_t(spark, data_dir, "affiliations", "orgunits"))


def run_dependent_subjects(spark: SparkSession, data_dir: str, code: str = DEFAULT_DEPENDENT_CODE) -> DataFrame:
    return dependent_subjects(*_t(spark, data_dir, "subjects"), code)


def run_dependent_subjects_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependent_subjects_all(*_t(spark, data_dir, "subjects"))


def run_academic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["people", "courses", "orgunits", "program_enrolments", "affiliations"]
    return academic_load(spark, dict(zip(names, _t(spark, data_dir, *names))), scratch_path(spark, "academic"))


def run_subject_dependency_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_dependency_chain(run_dependent_subjects_all(spark, data_dir))


def run_unit_handbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_handbook(*_t(spark, data_dir, "affiliations", "orgunits", "subjects"))


# --- DuckDB statements of the expected results, with the default parameters ---------------

HEAVY_SUBJECTS_SQL = f"""
SELECT code AS subject_code FROM subjects
WHERE offeredby = (SELECT id FROM orgunits WHERE contains(longname, '{DEFAULT_UNIT}'))
  AND career = 'PG' AND uoc > 12
"""

MULTI_FORMAT_COURSES_SQL = """
SELECT id AS course_id FROM courses
WHERE year = 2002 AND term = 'S1'
  AND coalesce(len(list_distinct(list_filter(list_transform(classes, lambda c: c.ctype),
                                             lambda t: t IS NOT NULL))), 0) >= 3
"""

CO_ENROLLED_STUDENTS_SQL = f"""
WITH hits AS (
  SELECT e.student, c.semester, s.code FROM course_enrolments e
  JOIN courses c ON e.course = c.id JOIN subjects s ON c.subject = s.id
  WHERE s.code IN ('{DEFAULT_CODE_A}', '{DEFAULT_CODE_B}'))
SELECT univ_id, name FROM people
WHERE stype = 'local' AND id IN (
  SELECT a.student FROM hits a JOIN hits b ON a.student = b.student AND a.semester = b.semester
  WHERE a.code = '{DEFAULT_CODE_A}' AND b.code = '{DEFAULT_CODE_B}')
"""

FAIL_RATE_BY_OFFERING_SQL = """
WITH e AS (SELECT DISTINCT * FROM course_enrolments),
st AS (SELECT course, count(*) AS total, count(*) FILTER (WHERE mark < 50) AS fails
       FROM e WHERE mark IS NOT NULL GROUP BY course)
SELECT st.course AS course_id, s.code AS subject_code, c.semester_name, total, fails,
       (((20000 * fails + total) // (2 * total))::DECIMAL(20,0) / 10000)::DECIMAL(10,4) AS fail_rate
FROM st JOIN courses c ON c.id = st.course LEFT JOIN subjects s ON s.id = c.subject
"""

WORST_FAIL_RATE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM course_enrolments),
offers AS (SELECT c.id, c.semester_name FROM courses c
           WHERE c.year BETWEEN 2009 AND 2012
             AND c.subject IN (SELECT id FROM subjects WHERE code = '{DEFAULT_FAIL_RATE_CODE}')),
st AS (SELECT o.id, o.semester_name, count(*) AS total, count(*) FILTER (WHERE mark < 50) AS fails
       FROM e JOIN offers o ON e.course = o.id WHERE mark IS NOT NULL GROUP BY o.id, o.semester_name),
f AS (SELECT *, fails::DOUBLE / total AS r FROM st WHERE fails >= 1)
SELECT semester_name AS term,
       (((20000 * fails + total) // (2 * total))::DECIMAL(20,0) / 10000)::DECIMAL(10,4) AS max_fail_rate
FROM f WHERE r = (SELECT max(r) FROM f)
"""

ALL_TOP_GRADE_STUDENTS_SQL = """
SELECT univ_id, name AS student_name FROM people
WHERE stype = 'intl' AND id IN (
  SELECT student FROM course_enrolments GROUP BY student
  HAVING count(*) = count(*) FILTER (WHERE grade = 'HD'))
"""

SCHOOL_STREAM_COUNTS_SQL = """
SELECT id AS school_id, longname AS school_name, coalesce(len(streams), 0)::BIGINT AS stream_count
FROM orgunits WHERE utype = 'School'
"""

SCHOOLS_ABOVE_BASELINE_SQL = f"""
WITH s AS ({SCHOOL_STREAM_COUNTS_SQL}),
b AS (SELECT (SELECT stream_count FROM s WHERE school_name = '{DEFAULT_BASELINE_SCHOOL}') AS n)
SELECT school_name, stream_count FROM s, b WHERE b.n > 0 AND stream_count > 0 AND stream_count > b.n
"""

MULTI_BUILDING_STAFF_SQL = f"""
WITH wide AS (
  SELECT c.id, c.staff FROM courses c JOIN subjects s ON c.subject = s.id
  WHERE c.year = 2010 AND c.term = 'S2'
    AND s.offeredby = (SELECT id FROM orgunits WHERE contains(longname, '{DEFAULT_BUILDING_UNIT}'))
    AND coalesce(len(list_distinct(list_filter(list_transform(c.classes, lambda x: x.building),
                                               lambda b: b IS NOT NULL))), 0) > 3),
st AS (SELECT id AS course_id, unnest(staff) AS pid FROM wide)
SELECT course_id, p.name AS staff_name FROM st JOIN people p ON p.id = st.pid
"""

COURSE_CLASSES_FLAT_SQL = """
WITH f AS (SELECT id, semester, year, term, unnest(classes) AS c FROM courses)
SELECT id AS course_id, c.id AS class_id, c.room AS room, c.building AS building, c.ctype AS ctype,
       semester, year, term FROM f
"""

_HIGH_AVERAGE_IDS_SQL = """
SELECT pe.student FROM (SELECT DISTINCT student FROM program_enrolments
                        WHERE year = 2012 AND term = 'S2' AND abbrev = 'MSc') pe
WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM course_enrolments) e JOIN courses c ON e.course = c.id
              WHERE e.student = pe.student AND c.year = 2012 AND c.term = 'S2' AND e.mark >= 50)
  AND (SELECT avg(e.mark) FROM (SELECT DISTINCT * FROM course_enrolments) e JOIN courses c ON e.course = c.id
       WHERE e.student = pe.student AND c.year <= 2012) >= 80
"""

HIGH_AVERAGE_STUDENTS_SQL = f"""
SELECT univ_id, name FROM people WHERE id IN ({_HIGH_AVERAGE_IDS_SQL})
"""

HIGH_AVERAGE_CREDITS_SQL = f"""
SELECT e.student, c.subject, c.semester, s.uoc
FROM (SELECT DISTINCT * FROM course_enrolments) e JOIN courses c ON e.course = c.id
LEFT JOIN subjects s ON s.id = c.subject
WHERE c.year <= 2012 AND e.student IN ({_HIGH_AVERAGE_IDS_SQL}) AND e.student IN (SELECT id FROM people)
"""

ACADEMIC_STANDING_SQL = """
WITH e AS (SELECT e.student, e.course, e.mark FROM course_enrolments e JOIN courses c ON e.course = c.id
           WHERE c.year = 2012 AND c.term = 'S1'),
per AS (SELECT student, count(DISTINCT course) FILTER (WHERE mark >= 0) AS n,
               count(DISTINCT course) FILTER (WHERE mark >= 50) AS p FROM e GROUP BY student)
SELECT univ_id, name,
       CASE WHEN p = 0 AND n > 1 THEN 'Probation' WHEN p::DOUBLE / n <= 0.5 THEN 'Referral' ELSE 'Good' END
         AS academic_standing
FROM people JOIN per ON people.id = per.student
WHERE n > 0 AND univ_id::VARCHAR LIKE '313%'
"""

STAFF_HISTORY_ALL_SQL = """
WITH a AS (SELECT DISTINCT * FROM affiliations),
r AS (SELECT a.staff, o.longname || '/' || a.role_name || '/' || strftime(a.starting, '%Y-%m-%d') AS line,
             row_number() OVER (PARTITION BY a.staff ORDER BY a.starting NULLS LAST, a.role_name, o.longname)
               AS position
      FROM a JOIN orgunits o ON o.id = a.orgunit)
SELECT staff, position::INTEGER AS position, line FROM r
"""

STAFF_HISTORY_SQL = f"""
SELECT position, line FROM ({STAFF_HISTORY_ALL_SQL}) WHERE staff = {DEFAULT_STAFF_ID}
"""

DEPENDENT_SUBJECTS_SQL = f"""
SELECT code FROM subjects
WHERE substr(code, 1, 4) = substr(upper('{DEFAULT_DEPENDENT_CODE}'), 1, 4)
  AND contains(_prereq, upper('{DEFAULT_DEPENDENT_CODE}'))
"""

DEPENDENT_SUBJECTS_ALL_SQL = """
SELECT DISTINCT c.code, d.code AS dependent_code
FROM (SELECT DISTINCT code FROM subjects) c JOIN subjects d
  ON substr(c.code, 1, 4) = substr(d.code, 1, 4) AND contains(d._prereq, c.code)
"""

UNIT_HANDBOOK_SQL = f"""
SELECT o.id AS orgunit, 'staff' AS section, h.staff::VARCHAR AS entry, h.position, h.line
FROM orgunits o JOIN (SELECT DISTINCT orgunit, staff FROM affiliations) a ON a.orgunit = o.id JOIN ({STAFF_HISTORY_ALL_SQL}) h USING (staff)
UNION ALL
SELECT o.id, 'subject', c.code, (row_number() OVER (PARTITION BY o.id, c.code ORDER BY d.code))::INTEGER, d.code
FROM orgunits o JOIN (SELECT DISTINCT offeredby, code FROM subjects) c ON c.offeredby = o.id
JOIN subjects d ON substr(c.code, 1, 4) = substr(d.code, 1, 4) AND contains(d._prereq, c.code)
"""
