"""Check and hand over a finished migration: account for every source row, and export the stored documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.plans.university import University
from nestframe.schemas import COLLECTIONS
from nestframe.sources.documents import read_collections


def _stored_rows(collections: dict[str, DataFrame]) -> DataFrame:
    """(table_name, in_documents): source rows that the stored collections hold."""
    held: dict[str, tuple[str, Column]] = {name: (name, F.count(F.lit(1))) for name in COLLECTIONS}
    held["enrollments"] = ("students", F.sum(F.size("enrollments")))
    terms = F.aggregate("courses_taught", F.lit(0), lambda n, course: n + F.size(course["semesters"]))
    held["teaching_assignments"] = ("instructors", F.sum(terms))
    counts = [collections[c].agg(F.coalesce(n, F.lit(0)).cast("long").alias("in_documents")).select(F.lit(t).alias("table_name"), "in_documents") for t, (c, n) in held.items()]
    return reduce(DataFrame.unionByName, counts)


def _source_rows(u: University) -> DataFrame:
    """(table_name, source_rows, missing_parent, parent_left_out) of the distinct rows of each table."""
    departments = u.department_ids().distinct().select("department_id", F.lit(True).alias("known"))
    courses = u.course_ids().distinct().select("course_id", F.lit(True).alias("course_known"))

    def counts(table: str, rows: DataFrame, missing: Column, left_out: Column) -> DataFrame:
        counted = rows.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(missing).alias("missing_parent"), F.count_if(~missing & left_out).alias("parent_left_out"))
        return counted.select(F.lit(table).alias("table_name"), "*")

    never = F.lit(False)
    found = [counts("departments", u.departments.distinct(), never, never)]
    for table in ("courses", "students", "instructors"):
        found.append(counts(table, u.table(table).distinct().join(departments, "department_id", "left"), F.col("known").isNull(), never))
    for table, parent, key in (("enrollments", "students", "student_id"), ("teaching_assignments", "instructors", "instructor_id")):
        parents = u.table(parent).select(key, "department_id").join(departments, "department_id", "left")
        parents = parents.groupBy(key).agg(F.coalesce(F.bool_or("known"), F.lit(False)).alias("has_document"))
        rows = u.table(table).distinct().join(courses, "course_id", "left").join(parents, key, "left")
        found.append(counts(table, rows, F.col("course_known").isNull() | F.col("has_document").isNull(), ~F.col("has_document")))
    return reduce(DataFrame.unionByName, found)


def reconcile_migration(u: University, collections_dir: str) -> DataFrame:
    """One row per source table: its distinct rows, those found in the stored collections, and why the others are not there.

    ``missing_parent`` counts rows with a null or unknown reference.
    ``parent_left_out`` counts rows whose references all match, but whose
    student or instructor has no document.  The stored rows are counted from the
    collections alone, so ``source_rows`` equals the sum of the other three
    only if the migration lost and invented nothing.
    """
    stored = _stored_rows(read_collections(u.spark, collections_dir))
    return _source_rows(u).join(stored, "table_name").select("table_name", "source_rows", "in_documents", "missing_parent", "parent_left_out")


def export_documents(spark: SparkSession, collections_dir: str, out_dir: str) -> DataFrame:
    """Write each stored collection as JSON Lines, replacing earlier exports; returns (collection, _id, document) as written.

    A line is one whole document with its fields in declared order, nulls
    included and no white space between tokens, as bulk imports of document
    databases take it.  The files are compressed, as the names of fields repeat in every line.
    """
    written = []
    for name, docs in read_collections(spark, collections_dir).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        docs.select(F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path, compression="gzip")
        lines = spark.read.text(path)
        written.append(lines.select(F.lit(name).alias("collection"), F.from_json("value", "_id long")["_id"].alias("_id"), F.col("value").alias("document")))
    return reduce(DataFrame.unionByName, written)


RECONCILE_MIGRATION_SQL = """
WITH d AS (SELECT department_id FROM departments),
e AS (SELECT DISTINCT * FROM enrollments),
t AS (SELECT DISTINCT * FROM teaching_assignments),
ev AS (SELECT * FROM e WHERE student_id IN (SELECT student_id FROM students) AND course_id IN (SELECT course_id FROM courses)),
tv AS (SELECT * FROM t WHERE instructor_id IN (SELECT instructor_id FROM instructors) AND course_id IN (SELECT course_id FROM courses)),
found AS (
  SELECT 'departments' AS table_name, count(*) AS n, count(*) AS kept, count(*) AS valid FROM departments
  UNION ALL SELECT 'courses', count(*), count(*) FILTER (department_id IN (FROM d)), count(*) FILTER (department_id IN (FROM d)) FROM courses
  UNION ALL SELECT 'students', count(*), count(*) FILTER (department_id IN (FROM d)), count(*) FILTER (department_id IN (FROM d)) FROM students
  UNION ALL SELECT 'instructors', count(*), count(*) FILTER (department_id IN (FROM d)), count(*) FILTER (department_id IN (FROM d)) FROM instructors
  UNION ALL SELECT 'enrollments', (SELECT count(*) FROM e),
    (SELECT count(*) FROM ev WHERE student_id IN (SELECT student_id FROM students WHERE department_id IN (FROM d))), (SELECT count(*) FROM ev)
  UNION ALL SELECT 'teaching_assignments', (SELECT count(*) FROM t),
    (SELECT count(*) FROM tv WHERE instructor_id IN (SELECT instructor_id FROM instructors WHERE department_id IN (FROM d))), (SELECT count(*) FROM tv)
)
SELECT table_name, n AS source_rows, kept AS in_documents, n - valid AS missing_parent, valid - kept AS parent_left_out FROM found
"""
