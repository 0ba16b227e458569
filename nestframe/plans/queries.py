"""The six analytical queries of the registry, and close variants.

Each query is written twice where it helps: over the flat tables, with the
selective predicate applied before anything is nested (so only matching
parents are ever grouped), and over stored document collections, as a
reader of the collections runs it.  Both return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import full_name
from nestframe.operators.nesting import nest, unnest_two_level
from nestframe.plans.university import University


# -- students in a course ------------------------------------------------------


def students_in_course(u: University, course_code: str = "GEN100") -> DataFrame:
    """Belonging students with an enrollment in a course of this exact code, once each, with all their codes.

    The code predicate selects the matching students first; only their
    enrollments are then nested, so the array build never touches the rest.
    """
    matching_courses = u.courses.where(F.col("course_code") == F.lit(course_code)).select("course_id")
    matching_students = (
        u.enrollments.join(matching_courses, "course_id", "left_semi").select("student_id").where(F.col("student_id").isNotNull())
    )
    enriched = (
        u.enrollments.select("enrollment_id", "student_id", "course_id")
        .join(matching_students, "student_id", "left_semi")
        .dropDuplicates(["enrollment_id"])
        .join(u.courses.select("course_id", "course_code"), "course_id", "inner")
    )
    # Copies are collapsed map-side by key first; only the code travels into the array.
    arrays = nest(enriched, "student_id", "course_code", {"c": "course_code"}, order_by=["enrollment_id"])
    return (
        u.students_belonging()
        .join(arrays, "student_id", "inner")
        .select("first_name", "last_name", "email", F.transform("course_code", lambda x: x["c"]).alias("course_code"))
    )


def students_in_course_from_documents(students: DataFrame, course_code: str = "GEN100") -> DataFrame:
    """The same query over the students collection: an array-containment filter on the code path."""
    return students.where(F.array_contains(F.col("enrollments.course_code"), F.lit(course_code))).select(
        "first_name", "last_name", "email", F.col("enrollments.course_code").alias("course_code")
    )


# -- instructor average class size ---------------------------------------------


def _sized_assignments_of(u: University, instructor_id: int) -> DataFrame:
    """Sized assignments of one belonging instructor; only that instructor's terms are counted."""
    instructor = u.instructors_belonging().where(F.col("instructor_id") == F.lit(instructor_id)).select("instructor_id")
    mine = (
        u.teaching_assignments.where(F.col("instructor_id") == F.lit(instructor_id))
        .join(instructor, "instructor_id", "left_semi")
        .join(u.course_ids(), "course_id", "left_semi")
    )
    terms = mine.select("course_id", "semester", "year").where(F.col("semester").isNotNull() & F.col("year").isNotNull())
    sizes = (
        u.enrollments_counted(restrict=terms)
        .groupBy("course_id", "semester", "year")
        .agg(F.count(F.lit(1)).alias("num_students"))
    )
    return mine.join(sizes, ["course_id", "semester", "year"], "left").withColumn(
        "num_students", F.coalesce(F.col("num_students"), F.lit(0)).cast("long")
    )


def instructor_average_class_size(u: University, instructor_id: int = 1) -> DataFrame:
    """One row: the mean filled class size over every term the instructor taught (null without terms)."""
    return _sized_assignments_of(u, instructor_id).agg(F.avg("num_students").cast("double").alias("avg_students"))


def instructor_average_class_size_unfilled(u: University, instructor_id: int = 1) -> DataFrame:
    """One row: the same mean over stored class sizes that were never filled in, so 0.0 or null."""
    instructor = u.instructors_belonging().where(F.col("instructor_id") == F.lit(instructor_id)).select("instructor_id")
    terms = (
        u.teaching_assignments.where(F.col("instructor_id") == F.lit(instructor_id))
        .join(instructor, "instructor_id", "left_semi")
        .join(u.course_ids(), "course_id", "left_semi")
    )
    return terms.agg(F.avg(F.lit(0).cast("long")).cast("double").alias("avg_students"))


def instructor_average_class_size_from_documents(instructors: DataFrame, instructor_id: int = 1) -> DataFrame:
    """The same mean over the instructors collection: filter by key, unnest two levels, average."""
    mine = instructors.where(F.col("_id") == F.lit(instructor_id))
    terms = unnest_two_level(mine, "courses_taught", "semesters", inner_fields=["num_students"])
    return terms.agg(F.avg("num_students").cast("double").alias("avg_students"))


def instructor_class_size_averages(u: University) -> DataFrame:
    """Every belonging instructor: number of terms taught and mean filled class size."""
    sized = u.assignment_class_sizes().groupBy("instructor_id").agg(
        F.count(F.lit(1)).alias("terms_taught"), F.avg("num_students").alias("avg_students")
    )
    return u.instructors_belonging().select("instructor_id").join(sized, "instructor_id", "left").select(
        "instructor_id",
        F.coalesce(F.col("terms_taught"), F.lit(0)).cast("long").alias("terms_taught"),
        F.col("avg_students").cast("double").alias("avg_students"),
    )


# -- department courses and totals ----------------------------------------------


def department_courses(u: University, department_code: str = "CS") -> DataFrame:
    """Code and name of every course of the department with this exact code."""
    dept = u.departments.where(F.col("department_code") == F.lit(department_code)).select("department_id")
    return u.courses.join(dept, "department_id", "left_semi").select(
        F.col("course_code").alias("code"), F.col("course_name").alias("name")
    )


def department_courses_from_documents(departments: DataFrame, department_code: str = "CS") -> DataFrame:
    """The same listing over the departments collection: filter by code, then unnest the course summaries."""
    return (
        departments.where(F.col("code") == F.lit(department_code))
        .select(F.explode(F.arrays_zip(F.col("courses.code").alias("code"), F.col("courses.name").alias("name"))).alias("c"))
        .select("c.code", "c.name")
    )


def department_student_totals(u: University) -> DataFrame:
    """Every department with the number of student rows that name it, zeros included."""
    totals = u.students.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(F.count(F.lit(1)).alias("n"))
    return u.departments.join(totals, "department_id", "left").select(
        F.col("department_id").alias("_id"),
        F.col("department_name").alias("name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_students"),
    )


def department_student_totals_from_documents(departments: DataFrame) -> DataFrame:
    """The stored totals of the departments collection."""
    return departments.select("_id", "name", "total_students")


# -- core coverage -------------------------------------------------------------


def core_codes(u: University, department_code: str) -> DataFrame:
    """(department_id, course_code): the distinct core codes of the department with this code."""
    dept = u.departments.where(F.col("department_code") == F.lit(department_code)).select("department_id")
    return (
        u.courses.where(F.col("is_core") == F.lit(True))
        .join(dept, "department_id", "inner")
        .select("department_id", "course_code")
        .where(F.col("course_code").isNotNull())
        .distinct()
    )


def _taught_codes(u: University) -> DataFrame:
    """(instructor_id, course_code) for every assignment of a belonging instructor whose course exists."""
    return (
        u.teaching_assignments.select("instructor_id", "course_id")
        .join(u.courses.select("course_id", "course_code"), "course_id", "inner")
        .select("instructor_id", "course_code")
    )


# -- top courses ---------------------------------------------------------------


def course_totals(u: University) -> DataFrame:
    """(course_id, total_enrollments) for every belonging course, zeros included."""
    counted = u.enrollments_counted(columns=[]).groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    return u.courses_belonging().select("course_id").join(counted, "course_id", "left").select(
        "course_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_enrollments")
    )


# -- course roster -------------------------------------------------------------


def course_roster(u: University, course_code: str = "GEN100", semester: str = "Fall", year: int = 2024) -> DataFrame:
    """Students of one course offering (every course with the code, exact term), once each."""
    courses = u.courses.where(F.col("course_code") == F.lit(course_code)).select("course_id")
    ids = (
        u.enrollments.where((F.col("semester") == F.lit(semester)) & (F.col("year") == F.lit(year)))
        .join(courses, "course_id", "left_semi")
        .select("student_id")
        .where(F.col("student_id").isNotNull())
    )
    return u.students.join(ids, "student_id", "left_semi").select("student_id", "first_name", "last_name", "email")


# -- reference SQL (DuckDB, over the six tables registered as views) -----------------
# Each states a query's result directly from the flat tables with the default
# parameters; tests compare the Spark plans above with them.

_COMMON = """
WITH ed AS (SELECT DISTINCT * FROM enrollments),
bs AS (SELECT * FROM students WHERE department_id IN (SELECT department_id FROM departments)),
bi AS (SELECT * FROM instructors WHERE department_id IN (SELECT department_id FROM departments)),
counted AS (SELECT * FROM ed WHERE student_id IN (SELECT student_id FROM bs)
            AND course_id IN (SELECT course_id FROM courses)),
sizes AS (SELECT course_id, semester, year, count(*) AS n FROM counted GROUP BY ALL),
sized AS (SELECT ta.*, coalesce(s.n, 0) AS n FROM teaching_assignments ta
          LEFT JOIN sizes s ON ta.course_id = s.course_id AND ta.semester = s.semester AND ta.year = s.year
          WHERE ta.course_id IN (SELECT course_id FROM courses))
"""

STUDENTS_IN_COURSE_SQL = _COMMON + """,
ec AS (SELECT ed.*, c.course_code FROM ed JOIN courses c USING (course_id)),
arr AS (SELECT student_id, list(course_code ORDER BY enrollment_id) AS course_code,
               bool_or(course_code = 'GEN100') AS hit FROM ec GROUP BY student_id)
SELECT bs.first_name, bs.last_name, bs.email, arr.course_code FROM bs JOIN arr USING (student_id) WHERE hit
"""

INSTRUCTOR_AVERAGE_CLASS_SIZE_SQL = _COMMON + """
SELECT avg(n)::DOUBLE AS avg_students FROM sized
WHERE instructor_id = 1 AND instructor_id IN (SELECT instructor_id FROM bi)
"""

INSTRUCTOR_AVERAGE_CLASS_SIZE_UNFILLED_SQL = _COMMON + """
SELECT avg(0)::DOUBLE AS avg_students FROM sized
WHERE instructor_id = 1 AND instructor_id IN (SELECT instructor_id FROM bi)
"""

INSTRUCTOR_CLASS_SIZE_AVERAGES_SQL = _COMMON + """
SELECT bi.instructor_id, count(sized.assignment_id)::BIGINT AS terms_taught, avg(sized.n)::DOUBLE AS avg_students
FROM bi LEFT JOIN sized USING (instructor_id) GROUP BY bi.instructor_id
"""

DEPARTMENT_COURSES_SQL = """
SELECT c.course_code AS code, c.course_name AS name FROM courses c JOIN departments d USING (department_id)
WHERE d.department_code = 'CS'
"""

DEPARTMENT_STUDENT_TOTALS_SQL = """
SELECT d.department_id AS _id, d.department_name AS name,
       (SELECT count(*) FROM students s WHERE s.department_id = d.department_id)::BIGINT AS total_students
FROM departments d
"""

_CORE = _COMMON + """,
core AS (SELECT DISTINCT c.course_code FROM courses c JOIN departments d USING (department_id)
         WHERE d.department_code = 'GEN' AND c.is_core),
taught AS (SELECT DISTINCT bi.instructor_id, concat_ws(' ', bi.first_name, bi.last_name) AS name, c.course_code
           FROM teaching_assignments ta JOIN courses c USING (course_id) JOIN bi USING (instructor_id))
"""

INSTRUCTORS_COVERING_CORE_SQL = _CORE + """
SELECT instructor_id, any_value(name) AS name, list_sort(list(DISTINCT course_code)) AS taught_courses
FROM taught WHERE course_code IN (SELECT course_code FROM core)
GROUP BY instructor_id HAVING count(DISTINCT course_code) = (SELECT count(*) FROM core)
"""

INSTRUCTORS_COVERING_CORE_BY_NAME_SQL = _CORE + """
SELECT name, list_sort(list(DISTINCT course_code)) AS taught_courses
FROM taught WHERE course_code IN (SELECT course_code FROM core)
GROUP BY name HAVING count(DISTINCT course_code) = (SELECT count(*) FROM core)
"""

TOP_COURSES_SQL = _COMMON + """
SELECT c.course_id AS _id, c.course_code AS code, c.course_name AS name,
       (SELECT count(*) FROM counted WHERE counted.course_id = c.course_id)::BIGINT AS total_enrollments
FROM courses c WHERE c.department_id IN (SELECT department_id FROM departments)
ORDER BY total_enrollments DESC, _id LIMIT 10
"""

COURSE_ROSTER_SQL = """
SELECT s.student_id, s.first_name, s.last_name, s.email FROM students s
WHERE s.student_id IN (SELECT e.student_id FROM enrollments e JOIN courses c USING (course_id)
                       WHERE c.course_code = 'GEN100' AND e.semester = 'Fall' AND e.year = 2024)
"""
