"""Single building blocks of the document pipeline, each applied to the registry tables.

These are the steps the collection builders compose (relational extracts,
struct embedding, nesting, element counts, keyed updates), exposed one at a
time so each can be run and checked on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import full_name as full_name_column
from nestframe.operators.nesting import embed_struct as embed_struct_op
from nestframe.operators.nesting import lookup
from nestframe.operators.rollups import count_by
from nestframe.operators.rollups import update_set as keyed_update
from nestframe.plans import documents as d
from nestframe.plans.university import University

# The relational extract of enrollments with their course, as SQL the source evaluates.
ENROLLMENT_EXTRACT_QUERY = """
SELECT e.enrollment_id, e.student_id, e.course_id, e.semester, e.year, c.course_code, c.course_name
FROM {enrollments} e JOIN {courses} c ON e.course_id = c.course_id
"""


def scan_query(u: University) -> DataFrame:
    """Evaluate the extract's SQL text over the tables, registered under names private to this call."""
    suffix = uuid.uuid4().hex[:8]
    names = {"enrollments": f"enrollments_{suffix}", "courses": f"courses_{suffix}"}
    u.enrollments.createOrReplaceTempView(names["enrollments"])
    u.courses.createOrReplaceTempView(names["courses"])
    return u.spark.sql(ENROLLMENT_EXTRACT_QUERY.format(**names))


def _with_department(df: DataFrame, u: University) -> DataFrame:
    return lookup(df, u.departments, "department_id", {"department_name": "department_name", "department_code": "department_code"})


def join_course_department(u: University) -> DataFrame:
    """Courses with their department's name and code; courses of a null or unknown department drop out."""
    return _with_department(u.courses, u).select(*u.courses.columns, "department_name", "department_code")


def join_student_department(u: University) -> DataFrame:
    return _with_department(u.students, u).select(*u.students.columns, "department_name", "department_code")


def join_instructor_department(u: University) -> DataFrame:
    return _with_department(u.instructors, u).select(*u.instructors.columns, "department_name", "department_code")


def join_enrollment_course(u: University) -> DataFrame:
    """Every enrollment row (copies included) with its course's code and name."""
    return lookup(u.enrollments, u.courses, "course_id", {"course_code": "course_code", "course_name": "course_name"}).select(
        *u.enrollments.columns, "course_code", "course_name"
    )


def embed_struct(u: University) -> DataFrame:
    """Belonging students with their department embedded as a struct (id, name, code)."""
    joined = u.students.join(u.departments, "department_id")
    return embed_struct_op(joined, "department", {"_id": "department_id", "name": "department_name", "code": "department_code"}).select(
        F.col("student_id").alias("_id"), "first_name", "last_name", "email", "department"
    )


def nest(u: University) -> DataFrame:
    """(student_id, enrollments): every student's distinct enrollments with an existing course, in recording order."""
    return d.student_enrollment_arrays(d.enrollments_with_course(u))


def nest_two_level(u: University) -> DataFrame:
    """(instructor_id, courses_taught): distinct courses by first assignment, each with its terms and class sizes."""
    return d.instructor_course_arrays(u)


def count_by_element(u: University) -> DataFrame:
    """(course_id, count): enrollment elements per course over the student documents."""
    return count_by(d.student_documents(u), ["course_id"], "count", array="enrollments")


def count_by_nested_key(u: University) -> DataFrame:
    """(department_id, count): student documents per embedded department id."""
    return count_by(d.student_documents(u), [F.col("department._id").alias("department_id")], "count")


def count_by_composite_key(u: University) -> DataFrame:
    """(course_id, semester, year, count): enrollment elements per course and exact term over the student documents."""
    return count_by(d.student_documents(u), ["course_id", "semester", "year"], "count", array="enrollments")


def update_set(u: University) -> DataFrame:
    """Course documents stored with zero totals, then brought to their counts by a keyed update."""
    zero = d.course_documents(u).withColumn("total_enrollments", F.lit(0).cast("long"))
    counts = count_by_element(u).withColumnRenamed("course_id", "_id").withColumnRenamed("count", "total")
    return keyed_update(zero, counts, "_id", {"total_enrollments": "total"})


def first_row(u: University, department_code: str = "CS") -> DataFrame:
    """The single department row with this code (the first by id if the code repeats)."""
    return u.departments.where(F.col("department_code") == F.lit(department_code)).orderBy("department_id").limit(1)


def full_name(u: University) -> DataFrame:
    """(instructor_id, name): first and last name joined by a space, a missing part left out."""
    return u.instructors.select("instructor_id", full_name_column().alias("name"))


def filter_elements(u: University) -> DataFrame:
    """(_id, core_codes): the codes of the core elements of every department document's course array."""
    docs = d.department_documents(u)
    return docs.select("_id", F.transform(F.filter("courses", lambda c: c["is_core"]), lambda c: c["code"]).alias("core_codes"))


def array_length(u: University) -> DataFrame:
    """(_id, enrollments): number of enrollment elements of every student document."""
    return d.student_documents(u).select("_id", F.size("enrollments").cast("long").alias("enrollments"))


# -- reference SQL (DuckDB, over the six tables registered as views) -----------------

_DISTINCT = """
WITH ed AS (SELECT DISTINCT * FROM enrollments),
bs AS (SELECT * FROM students WHERE department_id IN (SELECT department_id FROM departments)),
counted AS (SELECT * FROM ed WHERE student_id IN (SELECT student_id FROM bs) AND course_id IN (SELECT course_id FROM courses))
"""

SCAN_QUERY_SQL = """
SELECT e.enrollment_id, e.student_id, e.course_id, e.semester, e.year, c.course_code, c.course_name
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
"""

JOIN_COURSE_DEPARTMENT_SQL = "SELECT c.*, d.department_name, d.department_code FROM courses c JOIN departments d USING (department_id)"
JOIN_STUDENT_DEPARTMENT_SQL = "SELECT s.*, d.department_name, d.department_code FROM students s JOIN departments d USING (department_id)"
JOIN_INSTRUCTOR_DEPARTMENT_SQL = "SELECT i.*, d.department_name, d.department_code FROM instructors i JOIN departments d USING (department_id)"
JOIN_ENROLLMENT_COURSE_SQL = SCAN_QUERY_SQL

EMBED_STRUCT_SQL = """
SELECT s.student_id AS _id, s.first_name, s.last_name, s.email,
       {'_id': d.department_id, 'name': d.department_name, 'code': d.department_code} AS department
FROM students s JOIN departments d USING (department_id)
"""

NEST_SQL = _DISTINCT + """
SELECT ed.student_id, list({'course_id': ed.course_id, 'course_code': c.course_code, 'course_name': c.course_name,
                            'semester': ed.semester, 'year': ed.year} ORDER BY ed.enrollment_id) AS enrollments
FROM ed JOIN courses c USING (course_id) WHERE ed.student_id IS NOT NULL GROUP BY ed.student_id
"""

NEST_TWO_LEVEL_SQL = _DISTINCT + """,
sizes AS (SELECT course_id, semester, year, count(*) AS n FROM counted GROUP BY ALL),
sized AS (SELECT ta.*, coalesce(s.n, 0)::BIGINT AS n FROM teaching_assignments ta
          LEFT JOIN sizes s ON ta.course_id = s.course_id AND ta.semester = s.semester AND ta.year = s.year
          WHERE ta.course_id IN (SELECT course_id FROM courses) AND ta.instructor_id IS NOT NULL),
per AS (SELECT instructor_id, course_id, min(assignment_id) AS fa,
               list({'semester': semester, 'year': year, 'num_students': n} ORDER BY assignment_id) AS semesters
        FROM sized GROUP BY ALL)
SELECT p.instructor_id, list({'course_id': p.course_id, 'course_code': c.course_code, 'course_name': c.course_name,
                              'is_core': c.is_core, 'semesters': p.semesters} ORDER BY p.fa) AS courses_taught
FROM per p JOIN courses c USING (course_id) GROUP BY p.instructor_id
"""

COUNT_BY_ELEMENT_SQL = _DISTINCT + "SELECT course_id, count(*)::BIGINT AS count FROM counted GROUP BY course_id"

COUNT_BY_NESTED_KEY_SQL = "SELECT department_id, count(*)::BIGINT AS count FROM students WHERE department_id IN (SELECT department_id FROM departments) GROUP BY department_id"

COUNT_BY_COMPOSITE_KEY_SQL = _DISTINCT + "SELECT course_id, semester, year, count(*)::BIGINT AS count FROM counted GROUP BY ALL"

FIRST_ROW_SQL = "SELECT * FROM departments WHERE department_code = 'CS' ORDER BY department_id LIMIT 1"

FULL_NAME_SQL = "SELECT instructor_id, concat_ws(' ', first_name, last_name) AS name FROM instructors"

FILTER_ELEMENTS_SQL = """
SELECT d.department_id AS _id,
       coalesce((SELECT list(c.course_code ORDER BY c.course_id) FROM courses c
                 WHERE c.department_id = d.department_id AND c.is_core), []::VARCHAR[]) AS core_codes
FROM departments d
"""

ARRAY_LENGTH_SQL = _DISTINCT + """
SELECT s.student_id AS _id, (SELECT count(*) FROM ed JOIN courses c USING (course_id) WHERE ed.student_id = s.student_id)::BIGINT AS enrollments
FROM bs s
"""
