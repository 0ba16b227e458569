"""Results must not depend on how many partitions the shuffles use."""

import pytest

from nestframe import jobs
from tests.oracle import normalize

JOBS = ["build_student_documents", "build_instructor_documents", "flatten_student_enrollments", "dense_enrollment_keys",
        "co_teaching_groups", "top_courses_per_department", "late_recorded_enrollments", "instructors_covering_core"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_for_any_partition_count(spark, odd, name):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalize(getattr(jobs, name)(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
