import pytest

from corvid.plans import links as L
from corvid.plans import study as S
from tests.compare import assert_same, spark_rows

CASES = [
    (S.run_student_progress, S.STUDENT_PROGRESS_SQL,
     ["student", "year", "courses", "credits_passed", "mean_mark", "credits_to_date", "mean_to_date"]),
    (S.run_cohort_retention, S.COHORT_RETENTION_SQL, ["program", "entry_year", "years_on", "students", "cohort_size", "retention"]),
    (S.run_prerequisite_check, S.PREREQUISITE_CHECK_SQL, ["student", "course", "named", "missing"]),
    (L.run_academic_link_audit, L.ACADEMIC_LINK_AUDIT_SQL, ["source", "target", "link_values", "nulls", "broken", "unused"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, duck, request, folder, job, sql, columns):
    path = request.getfixturevalue(folder)
    found = job(spark, path)
    assert not found.isEmpty()
    assert_same(found, duck(path), sql, columns)


def test_progress_counts_the_best_mark_and_carries_credits_over_a_pause(spark):
    enrolments = spark.createDataFrame([(1, 1, 40), (1, 1, 60), (1, 2, 30), (1, 3, 90), (1, 4, 70), (1, 9, 99), (2, 1, -1), (2, 2, None)],
                                       "student long, course long, mark int")
    courses = spark.createDataFrame([(1, 7, 2010), (2, 8, 2010), (3, 8, 2013), (4, 6, 2013)], "id long, subject long, year int")
    subjects = spark.createDataFrame([(7, 6), (8, None)], "id long, uoc int")
    # course 4 has an unknown subject, course 9 is unknown, student 2 has no result
    assert spark_rows(S.student_progress(enrolments, courses, subjects)) == [(1, 2010, 2, 6, 45.0, 6, 45.0), (1, 2013, 1, 0, 90.0, 6, 60.0)]


def test_retention_counts_students_who_come_back(spark):
    rows = [(5, 1, 2010), (5, 1, 2010), (5, 1, 2012), (5, 2, 2010), (5, 3, 2012), (6, 1, 2012)]
    found = S.cohort_retention(spark.createDataFrame(rows, "program long, student long, year int"))
    assert spark_rows(found) == [(5, 2010, 0, 2, 2, 1.0), (5, 2010, 2, 1, 2, 0.5), (5, 2012, 0, 1, 1, 1.0), (6, 2012, 0, 1, 1, 1.0)]


def test_prerequisites_count_only_if_passed_in_an_earlier_semester(spark):
    subjects = spark.createDataFrame([(1, "AAAA1000", None), (2, "B-2", "none"), (3, "CCCC3000", "xaaaa1000 or b-2, CCCC3000; B-2")],
                                     "id long, code string, _prereq string")
    courses = spark.createDataFrame([(10, 1, 2010, "S1"), (20, 2, 2010, "S2"), (30, 3, 2010, "S2"), (31, 3, 2011, "S1")],
                                    "id long, subject long, year int, term string")
    marks = [(1, 10, 50), (1, 20, 80), (1, 30, 20), (1, 30, 55), (1, 31, None), (2, 10, 49), (2, 31, 90), (2, 99, 90)]
    found = S.prerequisite_check(spark.createDataFrame(marks, "student long, course long, mark int"), courses, subjects)
    assert {(r.student, r.course): (r.named, r.missing) for r in found.collect()} == {
        (1, 30): (3, ["B-2", "CCCC3000"]), (1, 31): (3, []), (2, 31): (3, ["AAAA1000", "B-2", "CCCC3000"])}


def test_broken_links_are_quarantined(spark, tmp_path):
    tables = {"courses": spark.createDataFrame([(1, 5, [7, 7, None]), (2, 6, None), (3, None, [])], "id long, subject long, staff array<long>"),
              "subjects": spark.createDataFrame([(5,), (8,)], "id long"), "people": spark.createDataFrame([], "id long")}
    links = {"courses.subject": "subjects.id", "courses.staff": "people.id", "people.id": "courses.id"}
    report = L.link_audit(tables, str(tmp_path / "broken"), links)
    assert spark_rows(report) == [("courses.staff", "people.id", 3, 1, 2, 0), ("courses.subject", "subjects.id", 3, 1, 1, 1), ("people.id", "courses.id", 0, 0, 0, 3)]
    assert spark_rows(spark.read.parquet(str(tmp_path / "broken"))) == [("courses.staff", "people.id", 7, 2), ("courses.subject", "subjects.id", 6, 1)]
