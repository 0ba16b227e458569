"""Streams whose copies arrive in different batches (made-up rows)."""

import os
import tempfile

import pytest

from nestframe.session import TASK_SIZES
from nestframe.streaming import enrollments as s

ENROLLMENTS = "enrollment_id bigint, student_id bigint, course_id bigint, semester string, year int"
FIRST = [(1, 1, 1, "Fall", 2020), (2, 2, 1, None, 2020), (3, 9, 1, "Fall", 2020), (4, 1, 7, "Fall", 2021)]
SECOND = [(1, 1, 1, "Fall", 2020), (2, 2, 1, None, 2020), (3, 9, 1, "Fall", 2020), (5, 1, 1, "Fall", 2020), (5, 1, 1, "Fall", 2020), (6, 2, 2, None, 2020)]


@pytest.fixture
def deliver(spark):
    """Runs a stream after each of two deliveries; gives its last result, after checking that executors keep no keys in memory."""
    work = tempfile.mkdtemp(prefix="stream-batches-")
    spark.createDataFrame([(1,), (2,)], "student_id bigint").write.parquet(f"{work}/students.parquet")
    spark.createDataFrame([(1,), (2,)], "course_id bigint").write.parquet(f"{work}/courses.parquet")

    def run(stream, *tables):
        for rows in (FIRST, SECOND):
            spark.createDataFrame(rows, ENROLLMENTS).write.mode("append").parquet(f"{work}/feed")
            result = stream(spark, f"{work}/feed", *[work for _ in tables], f"{work}/out")
        kept = [f for f, folders, _ in os.walk(f"{work}/out") if "state" in folders]
        assert not kept, "keys lie in tables, not in a state store"
        return sorted(map(tuple, result.collect()), key=str)

    return run


def test_course_totals(deliver):
    assert deliver(s.stream_course_enrollment_totals, "courses") == [(1, 4), (2, 1)]


def test_quarantine(deliver):
    assert deliver(s.stream_enrollment_quarantine, "tables") == [(2, "null_column"), (3, "unknown_student"), (4, "unknown_course"), (6, "null_column")]


def test_offering_counts(deliver):
    assert deliver(s.stream_course_offering_counts, "courses") == [(1, "Fall", 2020, 3), (1, None, 2020, 1), (2, None, 2020, 1)]


def test_term_counts(deliver):
    assert deliver(s.stream_term_enrollment_counts) == [("Fall", 2020, 3, 2), ("Fall", 2021, 1, 1), (None, 2020, 2, 1)]


def test_a_batch_is_exchanged_once(spark):
    """Removing copies within the batch and rows of earlier batches takes one exchange of the batch and one of the earlier keys."""
    batch, seen = spark.createDataFrame(SECOND, ENROLLMENTS), spark.createDataFrame(FIRST, ENROLLMENTS).select("enrollment_id")
    fresh = s._fresh(batch, seen.hint("merge"), ["enrollment_id"])
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(r.enrollment_id for r in fresh.collect()) == [5, 6]


def test_a_stream_sizes_its_tasks(spark, tmp_path):
    spark.createDataFrame(FIRST, ENROLLMENTS).write.parquet(f"{tmp_path}/feed")
    before = {name: spark.conf.get(name, None) for name in TASK_SIZES}
    try:
        for name in TASK_SIZES:
            spark.conf.unset(name)
        s.read_stream(spark, f"{tmp_path}/feed", "enrollments")
        assert {name: spark.conf.get(name, None) for name in TASK_SIZES} == TASK_SIZES
    finally:
        for name, size in before.items():
            spark.conf.set(name, size) if size else spark.conf.unset(name)
