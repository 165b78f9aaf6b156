import pytest
from pyspark.sql import functions as F

from corvid.plans import academic as A
from corvid.sources.tables import scan_table
from tests.compare import assert_same

CASES = [
    ("heavy_subjects", A.run_heavy_subjects, A.HEAVY_SUBJECTS_SQL, ["subject_code"]),
    ("multi_format_courses", A.run_multi_format_courses, A.MULTI_FORMAT_COURSES_SQL, ["course_id"]),
    ("co_enrolled_students", A.run_co_enrolled_students, A.CO_ENROLLED_STUDENTS_SQL, ["univ_id", "name"]),
    ("fail_rate_by_offering", A.run_fail_rate_by_offering, A.FAIL_RATE_BY_OFFERING_SQL,
     ["course_id", "subject_code", "semester_name", "total", "fails", "fail_rate"]),
    ("worst_fail_rate", A.run_worst_fail_rate, A.WORST_FAIL_RATE_SQL, ["term", "max_fail_rate"]),
    ("all_top_grade_students", A.run_all_top_grade_students, A.ALL_TOP_GRADE_STUDENTS_SQL,
     ["univ_id", "student_name"]),
    ("school_stream_counts", A.run_school_stream_counts, A.SCHOOL_STREAM_COUNTS_SQL,
     ["school_id", "school_name", "stream_count"]),
    ("schools_above_baseline", A.run_schools_above_baseline, A.SCHOOLS_ABOVE_BASELINE_SQL,
     ["school_name", "stream_count"]),
    ("multi_building_staff", A.run_multi_building_staff, A.MULTI_BUILDING_STAFF_SQL, ["course_id", "staff_name"]),
    ("course_classes_flat", A.run_course_classes_flat, A.COURSE_CLASSES_FLAT_SQL,
     ["course_id", "class_id", "room", "building", "ctype", "semester", "year", "term"]),
    ("high_average_students", A.run_high_average_students, A.HIGH_AVERAGE_STUDENTS_SQL, ["univ_id", "name"]),
    ("high_average_credits", A.run_high_average_credits, A.HIGH_AVERAGE_CREDITS_SQL,
     ["student", "subject", "semester", "uoc"]),
    ("academic_standing", A.run_academic_standing, A.ACADEMIC_STANDING_SQL,
     ["univ_id", "name", "academic_standing"]),
    ("staff_history", A.run_staff_history, A.STAFF_HISTORY_SQL, ["position", "line"]),
    ("staff_history_all", A.run_staff_history_all, A.STAFF_HISTORY_ALL_SQL, ["staff", "position", "line"]),
    ("dependent_subjects", A.run_dependent_subjects, A.DEPENDENT_SUBJECTS_SQL, ["code"]),
    ("dependent_subjects_all", A.run_dependent_subjects_all, A.DEPENDENT_SUBJECTS_ALL_SQL,
     ["code", "dependent_code"]),
    ("unit_handbook", A.run_unit_handbook, A.UNIT_HANDBOOK_SQL, ["orgunit", "section", "entry", "position", "line"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, duck, request, folder, name, job, sql, columns):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql, columns)


def test_reports_are_not_trivially_empty(spark, sf01):
    for job in (A.run_heavy_subjects, A.run_co_enrolled_students, A.run_worst_fail_rate,
                A.run_multi_building_staff, A.run_staff_history,
                A.run_dependent_subjects, A.run_schools_above_baseline, A.run_academic_standing):
        assert job(spark, sf01).count() > 0, job.__name__


@pytest.mark.parametrize("name", ["all_top_grade_students", "high_average_students", "high_average_credits"])
def test_rare_students_are_found_in_the_larger_tables(spark, duck, sf1, name):
    _, job, sql, columns = next(case for case in CASES if case[0] == name)
    found = job(spark, sf1)
    assert not found.isEmpty()
    assert_same(found, duck(sf1), sql, columns)


def _units(spark):
    rows = [(1, "School", "Unit Alpha", [(1, "a", "x", "s")]), (2, "School", "Unit Alpha Two", None),
            (3, "School", "Unit Beta", []), (4, "School", "Unit Gamma", [(1, "a", "x", "s"), (2, "b", "y", "s")])]
    return spark.createDataFrame(rows, "id long, utype string, longname string, "
                                       "streams array<struct<id:long,code:string,name:string,stype:string>>")


def test_unit_lookup_rules(spark):
    units = _units(spark)
    subjects = spark.createDataFrame([(1, "AAAA1000", 18, "PG", 4)],
                                     "id long, code string, uoc int, career string, offeredby long")
    assert A.heavy_subjects(subjects, units, "Gamma").collect()[0].subject_code == "AAAA1000"
    assert A.heavy_subjects(subjects, units, "Nothing").count() == 0
    with pytest.raises(Exception):
        A.heavy_subjects(subjects, units, "Alpha").collect()


def test_baseline_rules(spark):
    units = _units(spark)
    assert A.schools_above_baseline(units, "Unit Beta").count() == 0       # baseline offers none
    assert A.schools_above_baseline(units, "Unknown").count() == 0
    assert [r.school_name for r in A.schools_above_baseline(units, "Unit Alpha").collect()] == ["Unit Gamma"]


def test_standing_boundaries(spark):
    people = spark.createDataFrame([(i, 313000000 + i, f"p{i}", "local") for i in range(1, 6)],
                                   "id long, univ_id long, name string, stype string")
    courses = spark.createDataFrame([(c, 2012, "S1") for c in range(1, 4)], "id long, year int, term string")
    marks = [(1, 1, 10), (2, 1, 10), (2, 2, 20), (3, 1, 70), (3, 2, 10), (4, 1, 60), (4, 2, 60), (4, 3, 10),
             (5, 1, None), (5, 2, -1)]
    enrol = spark.createDataFrame(marks, "student long, course long, mark int")
    got = {r.name: r.academic_standing for r in A.academic_standing(enrol, courses, people).collect()}
    assert got == {"p1": "Referral", "p2": "Probation", "p3": "Referral", "p4": "Good"}


def test_fail_rate_rounding(spark):
    enrol = spark.createDataFrame([(s, 1, 10 if s <= 1 else 90) for s in range(1, 161)] +
                                  [(1, 1, 10)], "student long, course long, mark int")
    courses = spark.createDataFrame([(1, 7, "Sem1 2010")], "id long, subject long, semester_name string")
    subjects = spark.createDataFrame([(7, "AAAA1000")], "id long, code string")
    row = A.fail_rate_by_offering(enrol, courses, subjects).collect()[0]
    # the repeated row counts once: 1 fail in 160 = 0.00625 -> 0.0063 half-up
    assert (row.total, row.fails, str(row.fail_rate)) == (160, 1, "0.0063")


def test_all_top_grade_rules(spark):
    people = spark.createDataFrame([(1, 11, "one", "intl"), (2, 22, "two", "intl"), (3, 33, "three", "local"), (4, 44, "four", "intl")],
                                   "id long, univ_id long, name string, stype string")
    enrol = spark.createDataFrame([(1, 1, "HD"), (1, 2, "HD"), (2, 1, "HD"), (2, 2, None), (3, 1, "HD")],
                                  "student long, course long, grade string")
    # two has an ungraded course, three is local, four has no enrolment
    assert [tuple(r) for r in A.all_top_grade_students(enrol, people).collect()] == [(11, "one")]


def test_high_average_rules(spark):
    ids = [1, 2, 3, 4, 5]
    people = spark.createDataFrame([(i, 10 * i, f"p{i}") for i in ids], "id long, univ_id long, name string")
    degrees = spark.createDataFrame([(i, 2012, "S2", "MSc") for i in ids[:4]] + [(5, 2012, "S2", "BSc")],
                                    "student long, year int, term string, abbrev string")
    courses = spark.createDataFrame([(1, 7, 1, 2012, "S2"), (2, 7, 2, 2011, "S1"), (3, 8, 3, 2013, "S1")],
                                    "id long, subject long, semester long, year int, term string")
    marks = [(1, 1, 70), (1, 2, 90), (1, 3, 0),     # mean 80 up to 2012; the later mark doesn't count
             (2, 1, 70), (2, 2, 89),                # mean 79.5
             (3, 1, 49), (3, 2, 100), (3, 2, 100),  # failed then
             (4, 2, 95),                            # took nothing then
             (5, 1, 99)]                            # another degree
    enrol = spark.createDataFrame(marks, "student long, course long, mark int")
    subjects = spark.createDataFrame([(7, 6), (8, 12)], "id long, uoc int")
    assert [tuple(r) for r in A.high_average_students(degrees, enrol, courses, people).collect()] == [(10, "p1")]
    credits = A.high_average_credits(degrees, enrol, courses, subjects).collect()
    assert sorted(tuple(r) for r in credits) == [(1, 7, 1, 6), (1, 7, 2, 6)]


def test_table_functions_equal_the_reports(spark, sf01):
    A.register_table_functions(*[scan_table(spark, sf01, name) for name in ("affiliations", "orgunits", "subjects")])
    history = spark.sql("SELECT * FROM staff_history(0)")
    assert sorted(history.collect()) == sorted(A.run_staff_history(spark, sf01, 0).collect()) != []
    dependents = spark.sql(f"SELECT * FROM dependent_subjects('{A.DEFAULT_DEPENDENT_CODE}')")
    assert sorted(dependents.collect()) == sorted(A.run_dependent_subjects(spark, sf01).collect()) != []


def shortest_chains(links: set) -> dict:
    following, found = {}, {}
    for a, b in links:
        following.setdefault(a, set()).add(b)
    for start in following:
        edge, steps = {start}, 0
        while edge:
            steps += 1
            edge = {n for c in edge for n in following.get(c, ())} - {b for a, b in found if a == start}
            found |= {(start, n): steps for n in edge}
    return found


def test_chains_may_be_long_and_run_in_circles(spark):
    links = {(f"a{i}", f"a{i + 1}") for i in range(12)} | {("a4", "a2"), ("a9", "a9"), ("b1", "b2"), ("b2", "b1"), ("a0", "a3")}
    found = A.subject_dependency_chain(spark.createDataFrame([*links, ("b1", "b2")], "code string, dependent_code string"))
    assert {(r.code, r.reached_code): r.steps for r in found.collect()} == shortest_chains(links)
    assert A.subject_dependency_chain(spark.createDataFrame([], "code string, dependent_code string")).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_chains_of_all_subjects(spark, request, folder):
    path = request.getfixturevalue(folder)
    links = {tuple(r) for r in A.run_dependent_subjects_all(spark, path).collect()}
    found = A.run_subject_dependency_chain(spark, path).collect()
    assert {(r.code, r.reached_code): r.steps for r in found} == shortest_chains(links) and len(found) == len({r[:2] for r in found}) > 0


def test_normalised_tables_hold_what_the_raw_ones_nest(spark, duck, sf001, tmp_path):
    names = ["people", "courses", "orgunits", "program_enrolments", "affiliations"]
    loaded = A.academic_load(spark, {n: scan_table(spark, sf001, n) for n in names}, str(tmp_path))
    want = {
        "students": "SELECT count(*) FROM people WHERE stype IS NOT NULL",
        "semesters": "SELECT count(*) FROM (SELECT DISTINCT semester, year, term, semester_name FROM courses)",
        "classes": "SELECT coalesce(sum(len(classes)), 0) FROM courses",
        "rooms": "SELECT count(*) FROM (SELECT DISTINCT c.room, c.building FROM (SELECT unnest(classes) AS c FROM courses) WHERE c.room IS NOT NULL)",
        "course_staff": "SELECT coalesce(sum(len(list_distinct(staff))), 0) FROM courses",
        "streams": "SELECT coalesce(sum(len(streams)), 0) FROM orgunits",
        "degrees": "SELECT count(*) FROM (SELECT DISTINCT program, abbrev FROM program_enrolments WHERE abbrev IS NOT NULL)",
        "roles": "SELECT count(*) FROM (SELECT DISTINCT role, role_name FROM affiliations)"}
    assert {r.table: r.rows for r in loaded.collect()} == {name: duck(sf001).execute(sql).fetchone()[0] for name, sql in want.items()}
    building = spark.read.parquet(str(tmp_path / "rooms")).groupBy("id").count()
    assert building.where("count > 2").isEmpty()


def test_a_view_renames_its_leading_columns(spark):
    from corvid.sources.tables import define_view
    define_view(spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"), "renamed", ["x", "y"])
    assert spark.sql("SELECT x, y, c FROM renamed").first() == (1, 2, 3)
