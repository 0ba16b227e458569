import pytest

from nestframe import jobs
from nestframe.plans import reports as r
from tests.oracle import assert_same

NAMES = [
    "rollup_course_enrollments", "rollup_course_offerings", "rollup_instructor_class_sizes", "enrollment_with_course",
    "assignment_with_course", "flatten_student_enrollments", "flatten_instructor_terms", "email_collisions",
    "course_code_collisions", "namesake_instructors", "semester_label_report", "department_core_courses",
    "core_coverage_by_department", "students_covering_core", "courses_never_taught", "courses_without_enrollments",
    "students_without_enrollments", "instructors_without_assignments", "taught_terms_without_enrollments",
    "enrolled_terms_without_instructor", "top_courses_per_department", "course_distinct_students", "course_retakes",
    "enrollment_term_trend", "department_term_enrollments", "cross_department_enrollment_share", "student_cohort_sizes", "cohort_retention",
    "student_course_load", "late_recorded_enrollments", "instructor_teaching_load", "top_instructors_by_students",
    "instructors_teaching_outside_department", "department_average_class_size", "class_size_histogram",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(r, name.upper() + "_SQL"))
