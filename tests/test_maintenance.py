import contextlib
import io

import pytest
from pyspark.sql import functions as F

from nestframe import jobs

NAMES = ["dedupe_enrollments", "dense_enrollment_keys", "write_clustered_enrollments", "course_code_lookup", "students_in_courses_by_lookup"]


def test_clustered_lookup_prunes_scan(spark, sf001):
    lookup = jobs.course_code_lookup(spark, sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lookup.where(F.col("course_code") == "GEN100").explain(mode="formatted")
    assert "PushedFilters: [IsNotNull(course_code), EqualTo(course_code,GEN100)]" in out.getvalue()
