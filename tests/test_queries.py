import pytest

from nestframe import jobs
from nestframe.plans import queries as q
from tests.oracle import assert_same

CASES = [
    ("students_in_course", q.STUDENTS_IN_COURSE_SQL),
    ("instructor_average_class_size", q.INSTRUCTOR_AVERAGE_CLASS_SIZE_SQL),
    ("instructor_average_class_size_unfilled", q.INSTRUCTOR_AVERAGE_CLASS_SIZE_UNFILLED_SQL),
    ("instructor_class_size_averages", q.INSTRUCTOR_CLASS_SIZE_AVERAGES_SQL),
    ("department_courses", q.DEPARTMENT_COURSES_SQL),
    ("department_student_totals", q.DEPARTMENT_STUDENT_TOTALS_SQL),
    ("instructors_covering_core", q.INSTRUCTORS_COVERING_CORE_SQL),
    ("instructors_covering_core_by_name", q.INSTRUCTORS_COVERING_CORE_BY_NAME_SQL),
    ("top_courses", q.TOP_COURSES_SQL),
    ("course_roster", q.COURSE_ROSTER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, dataset, name, sql):
    source = request.getfixturevalue(dataset)
    assert_same(getattr(jobs, name)(spark, source), source, sql)
