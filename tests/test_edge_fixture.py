"""Exact answers on a small hand-built registry (made up for the test), with and without odd rows."""

import pytest
from pyspark.sql import functions as F

from nestframe.plans import documents as d
from nestframe.plans import queries as q
from nestframe.plans.university import University

DEPARTMENTS = [(1, "Astronomy", "AS"), (2, "Botany", "BO"), (3, "Cartography", "CA")]
COURSES = [(1, "AS101", "Orbits", 1, True), (2, "AS102", "Optics", 1, True), (3, "AS201", "Comets", 1, False), (4, "BO101", "Ferns", 2, False)]
STUDENTS = [(1, "Ada", "Ng", "s1@example.edu", 1), (2, "Bo", "Li", "s2@example.edu", 1), (3, "Cy", "Oz", "s3@example.edu", 2)]
INSTRUCTORS = [(1, "Di", "Wu", "i1@example.edu", 2), (2, "Ed", "Yu", "i2@example.edu", 1), (3, "Ed", "Yu", "i3@example.edu", 1), (4, "Flo", "Ek", "i4@example.edu", 2)]
ENROLLMENTS = [(1, 1, 2, "Fall", 2021), (2, 1, 1, "Fall", 2021), (3, 1, 1, "Spring", 2022), (4, 2, 1, "Fall", 2021), (5, 2, 4, "Summer", 2022)]
ASSIGNMENTS = [(1, 1, 1, "Fall", 2021), (2, 1, 1, "Fall", 2021), (3, 1, 2, "Spring", 2023), (4, 2, 1, "Spring", 2022), (5, 3, 2, "Fall", 2021)]

# Odd rows that must change none of the answers below: a re-delivered copy, rows of a
# student without a department, rows naming unknown courses or students, and a
# student whose department does not exist.
ODD_STUDENTS = [(4, "Dee", None, None, None), (5, "Eve", "Ro", "s5@example.edu", 99)]
ODD_ENROLLMENTS = [(2, 1, 1, "Fall", 2021), (6, 4, 1, "Fall", 2021), (7, 5, 1, "Fall", 2021), (8, 1, 77, "Fall", 2021), (9, 66, 1, None, None)]

SCHEMAS = {
    "departments": "department_id bigint, department_name string, department_code string",
    "courses": "course_id bigint, course_code string, course_name string, department_id bigint, is_core boolean",
    "students": "student_id bigint, first_name string, last_name string, email string, department_id bigint",
    "instructors": "instructor_id bigint, first_name string, last_name string, email string, department_id bigint",
    "enrollments": "enrollment_id bigint, student_id bigint, course_id bigint, semester string, year int",
    "teaching_assignments": "assignment_id bigint, instructor_id bigint, course_id bigint, semester string, year int",
}


@pytest.fixture(params=["clean", "with_odd_rows"])
def u(spark, request):
    odd = request.param == "with_odd_rows"
    rows = {
        "departments": DEPARTMENTS,
        "courses": COURSES,
        "students": STUDENTS + (ODD_STUDENTS if odd else []),
        "instructors": INSTRUCTORS,
        "enrollments": ENROLLMENTS + (ODD_ENROLLMENTS if odd else []),
        "teaching_assignments": ASSIGNMENTS,
    }
    return University.of({t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()})


def test_childless_parents_get_empty_arrays(u):
    deps = {r["_id"]: r for r in d.department_documents(u).collect()}
    assert deps[3]["courses"] == [] and deps[3]["total_students"] == 0
    assert [deps[i]["total_students"] for i in (1, 2)] == [2, 1]
    courses = {r["_id"]: r for r in d.course_documents(u).collect()}
    assert [courses[i]["total_enrollments"] for i in (1, 2, 3, 4)] == [3, 1, 0, 1]
    assert courses[3]["offerings"] == []
    assert [tuple(o) for o in courses[1]["offerings"]] == [("Fall", 2021, 2), ("Spring", 2022, 1)]
    assert [tuple(o) for o in courses[2]["offerings"]] == [("Fall", 2021, 1)]
    students = {r["_id"]: r for r in d.student_documents(u).collect()}
    assert set(students) == {1, 2, 3} and students[3]["enrollments"] == []
    instructors = {r["_id"]: r for r in d.instructor_documents(u).collect()}
    assert instructors[4]["courses_taught"] == []
    first = instructors[1]["courses_taught"]
    assert [c["course_id"] for c in first] == [1, 2]
    assert [tuple(t) for t in first[0]["semesters"]] == [("Fall", 2021, 2), ("Fall", 2021, 2)]
    assert [tuple(t) for t in first[1]["semesters"]] == [("Spring", 2023, 0)]


def test_students_in_course_keeps_all_codes_in_order(u):
    got = {r.first_name: r.course_code for r in q.students_in_course(u, "AS101").collect()}
    assert got == {"Ada": ["AS102", "AS101", "AS101"], "Bo": ["AS101", "BO101"]}
    assert q.students_in_course(u, "ZZ999").count() == 0


@pytest.mark.parametrize("instructor,filled,unfilled", [(1, 4 / 3, 0.0), (4, None, None), (99, None, None)])
def test_instructor_average(u, instructor, filled, unfilled):
    got = q.instructor_average_class_size(u, instructor).collect()
    assert len(got) == 1 and (got[0].avg_students == pytest.approx(filled) if filled is not None else got[0].avg_students is None)
    got = q.instructor_average_class_size_unfilled(u, instructor).collect()
    assert len(got) == 1 and got[0].avg_students == unfilled


def test_department_courses(u):
    assert sorted(r.code for r in q.department_courses(u, "AS").collect()) == ["AS101", "AS102", "AS201"]
    assert q.department_courses(u, "CA").count() == 0


def test_totals_sum_to_counted_enrollments(u):
    courses = d.course_documents(u)
    per_course = courses.select("total_enrollments", F.aggregate("offerings", F.lit(0).cast("long"), lambda a, o: a + o["num_students"]).alias("s"))
    assert per_course.where(F.col("total_enrollments") != F.col("s")).count() == 0
    assert courses.agg(F.sum("total_enrollments")).first()[0] == u.enrollments_counted().count()


def test_migration_in_both_class_size_modes(spark, u):
    import tempfile

    from nestframe.sources.documents import read_collection

    for fill, expected in ((True, [2, 2, 0]), (False, [0, 0, 0])):
        paths = d.migrate(u, tempfile.mkdtemp(prefix="migrate-"), fill_class_sizes=fill)
        instructors = {r["_id"]: r for r in read_collection(spark, paths["instructors"], "instructors").collect()}
        sizes = [t["num_students"] for c in instructors[1]["courses_taught"] for t in c["semesters"]]
        assert sizes == expected
        deps = read_collection(spark, paths["departments"], "departments")
        assert deps.agg(F.sum("total_students")).first()[0] == u.students_belonging().count()
        courses = read_collection(spark, paths["courses"], "courses")
        assert courses.agg(F.sum("total_enrollments")).first()[0] == u.enrollments_counted().count()
        assert spark.read.parquet(paths["departments"].rsplit("/", 1)[0] + "/_violations").count() == 58
