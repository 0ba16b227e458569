"""Streaming roll-ups of the enrollment feed (and of the student feed).

Rows arrive as Parquet files in a folder, read with the declared schema.
Each batch is worked on like a table: rows whose key an earlier batch held are
left out by an anti join with the written keys, so a copy arriving in a later
batch counts once; late-recorded rows simply update their old term.  What a
stream knows lies in tables beside its result, in one folder for each batch, and
not in the memory of the executors.  A batch reads the folders of earlier batches
only and replaces its own, so a restarted query resumes where it stopped without
losing or double counting rows.  Totals are small (one row per course, term
or department), so each batch rewrites them whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestframe.schemas import TABLES
from nestframe.session import size_tasks
from nestframe.sources.tables import read_table, stored_bytes


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``table`` rows from the Parquet files arriving in ``folder``, all new files at once unless limited."""
    size_tasks(spark, stored_bytes(spark.read.schema(TABLES[table]).parquet(folder)))
    stream = spark.readStream.schema(TABLES[table])
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


def _start(df: DataFrame, write, checkpoint: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _batches(like: DataFrame, path: str, which: str) -> DataFrame:
    """Rows with the columns of ``like`` that the batches ``which`` have written below ``path``."""
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in like.schema), T.StructField("batch", T.IntegerType())])
    return like.sparkSession.read.schema(schema).parquet(path).where(which).drop("batch")


def _fresh(batch: DataFrame, seen: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """The different rows of ``batch`` whose ``keys`` are not in ``seen``; null keys are equal.

    A single key, which is never null, is exchanged once for both steps.  Rows
    with several keys repeat more often, so their copies are collapsed before the exchange.
    """
    rows = (batch.repartition(*keys) if len(keys) == 1 else batch).distinct()
    if seen is None:
        return rows
    known = seen.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = [F.col(k) == F.col(f"__{k}") if len(keys) == 1 else F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return rows.join(known, reduce(lambda a, b: a & b, same), "left_anti")


def run_totals(rows: DataFrame, keys: Sequence[str], by: Sequence[str], count: str, table_path: str, checkpoint: str, available_now: bool = True):
    """Start a stream that keeps ``table_path`` holding, for each ``by``, how many different ``keys`` have arrived in ``rows``.

    Rows with equal keys are copies; a single key must not be null.  The keys seen so far and the totals after
    each batch are written beside the table, in ``<table_path>_seen`` and ``<table_path>_totals``.
    """
    seen_path, totals_path = f"{table_path}_seen", f"{table_path}_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _fresh(batch, _batches(batch, seen_path, f"batch < {batch_id}") if batch_id else None, keys)
        fresh.write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        totals = _batches(fresh, seen_path, f"batch = {batch_id}").groupBy(*by).agg(F.count(F.lit(1)).alias(count))
        if batch_id:
            totals = totals.unionByName(_batches(totals, totals_path, f"batch = {batch_id - 1}")).groupBy(*by).agg(F.sum(count).alias(count))
        totals.write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")
        _batches(totals, totals_path, f"batch = {batch_id}").write.mode("overwrite").parquet(table_path)

    return _start(rows, write, checkpoint, available_now)


def _known(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Streaming rows whose ``key`` matches a row of the fixed table ``parents``."""
    return rows.join(parents.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def course_enrollments_stream(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Streaming (enrollment_id, course_id) of known courses."""
    return _known(enrollments.where("enrollment_id IS NOT NULL").select("enrollment_id", "course_id"), courses, "course_id")


def offering_enrollments_stream(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Streaming (enrollment_id, course_id, semester, year) of known courses."""
    return _known(enrollments.where("enrollment_id IS NOT NULL").select("enrollment_id", "course_id", "semester", "year"), courses, "course_id")


def term_streams(enrollments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Streaming (enrollment_id, semester, year), and (semester, year, student_id) without null students."""
    rows = enrollments.where("enrollment_id IS NOT NULL")
    return rows.select("enrollment_id", "semester", "year"), rows.where("student_id IS NOT NULL").select("semester", "year", "student_id")


def department_students_stream(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Streaming (student_id, department_id) of known departments."""
    return _known(students.where("student_id IS NOT NULL").select("student_id", "department_id"), departments, "department_id")


# Maximum declared length of a semester label.
SEMESTER_LIMIT = 20


def with_reason(rows: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments with ``reason``: the first failed check, or null for an accepted row."""
    known_students = students.select(F.col("student_id").alias("__s")).where(F.col("__s").isNotNull()).distinct()
    known_courses = courses.select(F.col("course_id").alias("__c")).where(F.col("__c").isNotNull()).distinct()
    cols = TABLES["enrollments"].fieldNames()
    joined = rows.join(known_students, F.col("student_id") == F.col("__s"), "left").join(
        known_courses, F.col("course_id") == F.col("__c"), "left"
    )
    reason = (
        F.when(F.greatest(*[F.col(c).isNull() for c in cols]), F.lit("null_column"))
        .when(F.char_length("semester") > SEMESTER_LIMIT, F.lit("too_long"))
        .when(F.col("__s").isNull(), F.lit("unknown_student"))
        .when(F.col("__c").isNull(), F.lit("unknown_course"))
    )
    return joined.select(*cols, reason.alias("reason"))


def run_quarantine(enrollments: DataFrame, students: DataFrame, courses: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Write accepted rows to ``clean_path`` and rejected rows with their reason to ``quarantine_path``.

    Each batch writes into folders named by its batch id, replacing them on
    a retry, so a batch replayed after a failure neither loses nor repeats rows.
    Both tables together tell which enrollments have arrived before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ids, seen = batch.select("enrollment_id"), None
        if batch_id:
            seen = _batches(ids, clean_path, f"batch < {batch_id}").unionByName(_batches(ids, quarantine_path, f"batch < {batch_id}"))
        checked = with_reason(_fresh(batch, seen, ["enrollment_id"]), students, courses).persist()  # both writes read the checked batch
        try:
            checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{clean_path}/batch={batch_id}")
            checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            checked.unpersist()

    return _start(enrollments.where("enrollment_id IS NOT NULL"), write, checkpoint, available_now)


# -- runnable jobs: a feed folder in, a written table out ------------------------------


def stream_course_enrollment_totals(spark: SparkSession, feed: str, tables_dir: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``<out>/totals`` current from the enrollment feed; returns the table as written."""
    rows = course_enrollments_stream(read_stream(spark, feed, "enrollments", files_per_batch), read_table(spark, tables_dir, "courses"))
    run_totals(rows, ["enrollment_id"], ["course_id"], "total_enrollments", f"{out_dir}/totals", f"{out_dir}/_checkpoint", available_now).awaitTermination()
    return spark.read.parquet(f"{out_dir}/totals")


def stream_course_offering_counts(spark: SparkSession, feed: str, tables_dir: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``<out>/offerings`` current from the enrollment feed; returns the table as written."""
    rows = offering_enrollments_stream(read_stream(spark, feed, "enrollments", files_per_batch), read_table(spark, tables_dir, "courses"))
    run_totals(rows, ["enrollment_id"], ["course_id", "semester", "year"], "num_students", f"{out_dir}/offerings", f"{out_dir}/_checkpoint", available_now).awaitTermination()
    return spark.read.parquet(f"{out_dir}/offerings")


def stream_term_enrollment_counts(spark: SparkSession, feed: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-term enrollment and distinct-student counts current from the feed; returns them joined."""
    per_id, per_student = term_streams(read_stream(spark, feed, "enrollments", files_per_batch))
    a = run_totals(per_id, ["enrollment_id"], ["semester", "year"], "enrollments", f"{out_dir}/enrollments", f"{out_dir}/_checkpoint_ids", available_now)
    b = run_totals(per_student, ["semester", "year", "student_id"], ["semester", "year"], "distinct_students", f"{out_dir}/students", f"{out_dir}/_checkpoint_students", available_now)
    a.awaitTermination()
    b.awaitTermination()
    ids = spark.read.parquet(f"{out_dir}/enrollments")
    students = spark.read.parquet(f"{out_dir}/students")
    return ids.join(students, ids["semester"].eqNullSafe(students["semester"]) & ids["year"].eqNullSafe(students["year"]), "left").select(
        ids["semester"], ids["year"], ids["enrollments"], F.coalesce(students["distinct_students"], F.lit(0)).alias("distinct_students")
    )


def stream_enrollment_quarantine(spark: SparkSession, feed: str, tables_dir: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Write clean and quarantined rows from the feed; returns (enrollment_id, reason) of the quarantined rows."""
    rows, students, courses = read_stream(spark, feed, "enrollments", files_per_batch), read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "courses")
    run_quarantine(rows, students, courses, f"{out_dir}/clean", f"{out_dir}/quarantine", f"{out_dir}/_checkpoint", available_now).awaitTermination()
    schema = "enrollment_id bigint, student_id bigint, course_id bigint, semester string, year int, reason string, batch int"
    return spark.read.schema(schema).parquet(f"{out_dir}/quarantine").select("enrollment_id", "reason")


def stream_department_student_totals(spark: SparkSession, feed: str, tables_dir: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Keep department student totals current from the student feed; every department, zeros included."""
    departments = read_table(spark, tables_dir, "departments")
    rows = department_students_stream(read_stream(spark, feed, "students", files_per_batch), departments)
    run_totals(rows, ["student_id", "department_id"], ["department_id"], "total_students", f"{out_dir}/totals", f"{out_dir}/_checkpoint", available_now).awaitTermination()
    written = spark.read.schema("department_id bigint, total_students bigint").parquet(f"{out_dir}/totals")
    return departments.select("department_id").join(written, "department_id", "left").select(
        "department_id", F.coalesce("total_students", F.lit(0)).cast("long").alias("total_students")
    )
