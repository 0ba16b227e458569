"""Incremental maintenance of stored collections from enrollments recorded after a cutoff.

The plans take the stored collection as it was before the new rows.  Only
the parents touched by new rows change, and no history before the cutoff is
rescanned.  ``update_stored`` applies a plan to the affected documents of a
collection where it is stored and notes the last row applied, so a rerun applies
nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.nesting import nest
from nestframe.operators.rollups import update_push, update_set
from nestframe.plans.university import University
from nestframe.schemas import COLLECTIONS
from nestframe.sources.buckets import DOCUMENTS_PER_BUCKET, read_buckets, stored_state, update_buckets


def new_enrollments(u: University, cutoff: int) -> DataFrame:
    """Distinct enrollment rows recorded after ``cutoff`` (late-recorded rows of old terms included)."""
    return u.enrollments.where(F.col("enrollment_id") > F.lit(cutoff)).dropDuplicates(["enrollment_id"])


def merge_new_enrollments(students: DataFrame, u: University, cutoff: int) -> DataFrame:
    """Student documents with every new enrollment appended after the stored ones, in enrollment_id order.

    New rows whose course is unknown are dropped; rows of students without a
    document are ignored, and no document is added or removed.
    """
    rows = new_enrollments(u, cutoff).join(u.courses.select("course_id", "course_code", "course_name"), "course_id")
    fields = {c: c for c in ("course_id", "course_code", "course_name", "semester", "year")}
    return update_push(students, rows, "_id", "enrollments", fields, order_by=["enrollment_id"], additions_key="student_id")


def upsert_course_rollups(courses: DataFrame, u: University, cutoff: int) -> DataFrame:
    """Course documents with totals and offerings updated by the counted enrollments recorded after ``cutoff``.

    The new rows are counted per course and exact term and merged into the
    stored offerings of the courses they touch: stored and new counts of the
    same term are added, new terms are inserted, and the array is re-sorted
    by year then semester text.  The total is the sum of the merged offerings.
    """
    new = (
        new_enrollments(u, cutoff)
        .join(u.belonging_student_ids(), "student_id", "left_semi")
        .join(u.course_ids(), "course_id", "left_semi")
        .groupBy("course_id", "semester", "year")
        .agg(F.count(F.lit(1)).alias("num_students"))
    )
    touched = courses.join(new.select(F.col("course_id").alias("_id")), "_id", "left_semi")
    stored = touched.select(F.col("_id").alias("course_id"), F.explode("offerings").alias("o")).select(
        "course_id", "o.semester", "o.year", "o.num_students"
    )
    merged = (
        stored.unionByName(new.join(touched.select(F.col("_id").alias("course_id")), "course_id", "left_semi"))
        .groupBy("course_id", "semester", "year")
        .agg(F.sum("num_students").cast("long").alias("num_students"))
    )
    offerings = nest(merged, "course_id", "offerings", {"semester": "semester", "year": "year", "num_students": "num_students"}, ["year", "semester"])
    offerings = offerings.withColumn(
        "total_enrollments", F.aggregate("offerings", F.lit(0).cast("long"), lambda acc, x: acc + x["num_students"])
    ).withColumn("offerings", F.col("offerings").cast(COLLECTIONS["courses"]["offerings"].dataType))
    return update_set(courses, offerings.withColumnRenamed("course_id", "_id"), "_id", {"total_enrollments": "total_enrollments", "offerings": "offerings"})


def update_stored(
    u: University, path: str, name: str, key: str, merge: Callable[[DataFrame, University, int], DataFrame], cutoff: int, per_bucket: int = DOCUMENTS_PER_BUCKET
) -> DataFrame:
    """Apply ``merge`` to the stored collection ``name`` at ``path`` for the enrollments after ``cutoff``; returns the collection.

    ``key`` is the enrollment column that holds the document id.  Only buckets of documents
    with new rows are merged.  Rows that an earlier update has applied are left out, whatever the cutoff.  Do not mix these
    updates with rebuilt documents in one collection, as those hold new rows already.
    """
    spark, through = u.spark, stored_state(u.spark, path).through
    applied = cutoff if through is None else max(cutoff, through)
    new = u.enrollments.where(F.col("enrollment_id") > applied)
    last = new.agg(F.max("enrollment_id")).first()[0]
    if last is not None:
        ids = new.select(F.col(key).alias("_id")).where("_id IS NOT NULL")
        update_buckets(ids, lambda docs: merge(docs, u, applied), path, name, per_bucket, last)
    return read_buckets(spark, path, name)


def merge_stored_students(u: University, path: str, cutoff: int, per_bucket: int = DOCUMENTS_PER_BUCKET) -> DataFrame:
    """Append the enrollments after ``cutoff`` to the student documents stored at ``path``."""
    return update_stored(u, path, "students", "student_id", merge_new_enrollments, cutoff, per_bucket)


def upsert_stored_courses(u: University, path: str, cutoff: int, per_bucket: int = DOCUMENTS_PER_BUCKET) -> DataFrame:
    """Bring totals and offerings of the course documents stored at ``path`` up to date with the enrollments after ``cutoff``."""
    return update_stored(u, path, "courses", "course_id", upsert_course_rollups, cutoff, per_bucket)
