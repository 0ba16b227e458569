import pytest

from nestframe import jobs
from nestframe.plans import checks as c
from nestframe.plans.university import University
from tests.oracle import assert_same

NAMES = [
    "check_primary_keys", "check_unique_columns", "check_required_columns", "check_max_lengths",
    "check_foreign_keys", "constraint_violation_summary", "quarantine_invalid_rows",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_check_matches_reference_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(c, name.upper() + "_SQL"))


def test_injected_violations_are_found(spark):
    # Small made-up registry, valid except for one injected fault per rule.
    t = {
        "departments": spark.createDataFrame([(1, "Astronomy", "AS"), (2, "Botany", "BOTANYDEPT1")], "department_id bigint, department_name string, department_code string"),
        "courses": spark.createDataFrame([(1, "AS101", "Orbits", 1, True), (2, "AS101", "Optics", 1, None)], "course_id bigint, course_code string, course_name string, department_id bigint, is_core boolean"),
        "students": spark.createDataFrame([(1, "Ada", "Ng", "s1@example.edu", 1), (1, "Bo", None, "s2@example.edu", 9)], "student_id bigint, first_name string, last_name string, email string, department_id bigint"),
        "instructors": spark.createDataFrame([(1, "Di", "Wu", "i1@example.edu", 2)], "instructor_id bigint, first_name string, last_name string, email string, department_id bigint"),
        "enrollments": spark.createDataFrame([(1, 1, 99, "Fall", 2021), (1, 1, 99, "Fall", 2021)], "enrollment_id bigint, student_id bigint, course_id bigint, semester string, year int"),
        "teaching_assignments": spark.createDataFrame([(1, 1, 1, "Fall", 2021)], "assignment_id bigint, instructor_id bigint, course_id bigint, semester string, year int"),
    }
    u = University.of(t)
    pk = {(r.table_name, r.key_value) for r in c.check_primary_keys(u).collect()}
    assert pk == {("students", 1), ("enrollments", 1)}
    uq = {(r.table_name, r.column_name, r.value) for r in c.check_unique_columns(u).collect()}
    assert uq == {("courses", "course_code", "AS101")}
    nn = {(r.table_name, r.column_name): r.null_count for r in c.check_required_columns(u).collect()}
    assert nn[("students", "last_name")] == 1 and nn[("courses", "is_core")] == 1 and sum(nn.values()) == 2
    ml = {(r.table_name, r.row_key, r.column_name) for r in c.check_max_lengths(u).collect()}
    assert ml == {("departments", 2, "department_code")}
    fk = {(r.table_name, r.column_name, r.missing_value) for r in c.check_foreign_keys(u).collect()}
    assert fk == {("students", "department_id", 9), ("enrollments", "course_id", 99)}
    flagged = {r.table_name: (r.kept_rows, r.rejected_rows) for r in c.quarantine_counts({k: c.flag_invalid_rows(u, k) for k in t}).collect()}
    assert flagged == {"departments": (1, 1), "courses": (0, 2), "students": (0, 2), "instructors": (1, 0), "enrollments": (0, 1), "teaching_assignments": (1, 0)}
