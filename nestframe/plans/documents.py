"""The four document collections and the migration that writes them.

* departments: each department with its student total and course summaries;
* courses: each course with its department, enrollment total and per-term offerings;
* students: each student with its department and ordered enrollments;
* instructors: each instructor with the distinct courses taught and, inside
  each, every term taught with its class size.

Counts are joined in before a collection is written, so no collection is ever
published with placeholder zeros, and every array is ``[]`` rather than null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.nesting import attach_children, nest, nest_two_level
from nestframe.schemas import COLLECTIONS
from nestframe.plans.university import University


def _element(collection: str, array: str):
    return COLLECTIONS[collection][array].dataType.elementType


def department_documents(u: University) -> DataFrame:
    """One document per departments row: student total (all matching student rows) and its courses by course_id."""
    totals = u.students.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_students")
    )
    courses = nest(
        u.courses.where(F.col("department_id").isNotNull()),
        "department_id",
        "courses",
        {"_id": "course_id", "code": "course_code", "name": "course_name", "is_core": "is_core"},
        order_by=["course_id", "course_code", "course_name", "is_core"],
    )
    docs = u.departments.join(totals, "department_id", "left").withColumn(
        "total_students", F.coalesce(F.col("total_students"), F.lit(0)).cast("long")
    )
    docs = attach_children(docs, courses, "department_id", "courses", _element("departments", "courses"))
    return docs.select(
        F.col("department_id").alias("_id"),
        F.col("department_name").alias("name"),
        F.col("department_code").alias("code"),
        "total_students",
        "courses",
    )


def course_documents(u: University, offering_sizes: DataFrame | None = None) -> DataFrame:
    """One document per belonging course with its department, enrollment total and offerings.

    Offerings are the counted enrollments per exact (semester, year), ordered
    by year then semester text, nulls first; the total is their sum, so the
    two can never disagree.
    """
    sizes = offering_sizes if offering_sizes is not None else u.offering_sizes()
    offerings = nest(
        sizes,
        "course_id",
        "offerings",
        {"semester": "semester", "year": "year", "num_students": "num_students"},
        order_by=["year", "semester"],
    ).withColumn("total_enrollments", F.aggregate("offerings", F.lit(0).cast("long"), lambda acc, x: acc + x["num_students"]))
    docs = u.courses.join(u.department_ref(), "department_id", "inner")
    docs = docs.join(offerings, "course_id", "left").select(
        F.col("course_id").alias("_id"),
        F.col("course_code").alias("code"),
        F.col("course_name").alias("name"),
        "department",
        "is_core",
        F.coalesce(F.col("total_enrollments"), F.lit(0)).cast("long").alias("total_enrollments"),
        F.coalesce(F.col("offerings"), F.array().cast(COLLECTIONS["courses"]["offerings"].dataType)).alias("offerings"),
    )
    return docs


def enrollments_with_course(u: University, enrollments: DataFrame | None = None) -> DataFrame:
    """Enrollment rows whose course exists, with that course's code and name (copies not yet removed)."""
    e = enrollments if enrollments is not None else u.enrollments
    return e.join(u.courses.select("course_id", "course_code", "course_name"), "course_id", "inner")


def enrollments_by_student(u: University, enrollments: DataFrame, copies: bool = False) -> DataFrame:
    """Distinct enrollment rows with their course, partitioned by student.

    The rows are exchanged before the course's text is joined in, so a shuffle
    carries keys and terms only, as long as the courses are few enough to broadcast.
    ``copies`` says that ``enrollments`` may hold copies; they have the same student, so the same exchange serves to remove them.
    """
    rows = enrollments.where(F.col("student_id").isNotNull()).repartition("student_id")
    return enrollments_with_course(u, rows.distinct() if copies else rows)


def student_enrollment_arrays(enriched: DataFrame, distinct: bool = True) -> DataFrame:
    """(student_id, enrollments): each student's enrollments in enrollment_id order.

    Re-delivered copies are identical elements, so collecting a set removes
    them inside the same aggregation that nests, with no extra shuffle.  Rows
    already de-duplicated, as ``enrollments_by_student`` gives them, can be
    collected as a plain list (``distinct=False``).
    """
    return nest(
        enriched.where(F.col("student_id").isNotNull()),
        "student_id",
        "enrollments",
        {"course_id": "course_id", "course_code": "course_code", "course_name": "course_name", "semester": "semester", "year": "year"},
        order_by=["enrollment_id"],
        distinct=distinct,
        exchanged=not distinct,
    )


def student_documents(u: University, enriched: DataFrame | None = None, distinct_rows: bool = False) -> DataFrame:
    """One document per belonging student with its department and ordered enrollments.

    ``enriched`` defaults to the distinct enrollments with their course,
    nested as plain lists; pass ``distinct_rows=False`` for input that may hold copies.
    """
    if enriched is None:
        enriched, distinct_rows = enrollments_by_student(u, u.enrollments, copies=True), True
    arrays = student_enrollment_arrays(enriched, distinct=not distinct_rows)
    docs = u.students.join(u.department_ref(), "department_id", "inner")
    docs = attach_children(docs, arrays, "student_id", "enrollments", _element("students", "enrollments"))
    return docs.select(
        F.col("student_id").alias("_id"), "first_name", "last_name", "email", "department", "enrollments"
    )


def instructor_course_arrays(u: University, sized_assignments: DataFrame | None = None) -> DataFrame:
    """(instructor_id, courses_taught): distinct courses by first assignment, each with its terms by assignment_id."""
    sized = sized_assignments if sized_assignments is not None else u.assignment_class_sizes()
    return nest_two_level(
        sized.where(F.col("instructor_id").isNotNull()),
        by="instructor_id",
        child="course_id",
        name="courses_taught",
        inner="semesters",
        inner_fields={"semester": "semester", "year": "year", "num_students": "num_students"},
        inner_order=["assignment_id"],
        child_fields={"course_id": "course_id", "course_code": "course_code", "course_name": "course_name", "is_core": "is_core"},
        child_details=u.courses.select("course_id", "course_code", "course_name", "is_core"),
    )


def instructor_documents(u: University, sized_assignments: DataFrame | None = None) -> DataFrame:
    """One document per belonging instructor with courses taught and per-term class sizes."""
    arrays = instructor_course_arrays(u, sized_assignments)
    docs = u.instructors.join(u.department_ref(), "department_id", "inner")
    docs = attach_children(docs, arrays, "instructor_id", "courses_taught", _element("instructors", "courses_taught"))
    return docs.select(
        F.col("instructor_id").alias("_id"), "first_name", "last_name", "email", "department", "courses_taught"
    )


def unfilled_instructor_documents(u: University) -> DataFrame:
    """Instructor documents with every class size left at 0, as a migration that never fills them stores them."""
    sized = u.teaching_assignments.join(u.course_ids(), "course_id", "left_semi").withColumn("num_students", F.lit(0).cast("long"))
    return instructor_documents(u, sized)


def migrate(
    u: University, out_dir: str, fill_class_sizes: bool = True, mode: str = "overwrite", parallel_writes: int = 4
) -> dict[str, str]:
    """Validate the tables and write the four finished collections under ``out_dir``.

    The distinct enrollments, with a flag telling whether the student
    belongs, are staged once as Parquet in the shared checkpoint folder;
    students, offerings, course totals and class sizes all derive from that
    one pass over the enrollment table.  The constraint report is written
    beside the collections.  The independent writes are submitted together
    (up to ``parallel_writes`` Spark jobs at a time) so that they share the
    cluster instead of queueing.  Each collection is overwritten as a whole,
    so a rerun after a stop never duplicates a document.  Returns the folder
    of each collection.
    """
    from concurrent.futures import ThreadPoolExecutor

    from nestframe.plans.checks import constraint_violation_summary
    from nestframe.session import materialize
    from nestframe.sources.documents import write_collection

    base = out_dir.rstrip("/")
    pool, sizes = ThreadPoolExecutor(max_workers=max(1, parallel_writes)), None
    try:
        report = pool.submit(
            lambda: constraint_violation_summary(u).coalesce(1).write.mode("overwrite").parquet(f"{base}/_violations")
        )
        belonging = u.belonging_student_ids().distinct().withColumn("belongs", F.lit(True))
        # Only keys, terms and the belonging flag are staged; course text is joined
        # in after staging, where the students collection needs it.
        staged = materialize(
            u.enrollments_distinct()
            .join(u.course_ids(), "course_id", "left_semi")
            .join(belonging, "student_id", "left")
            .withColumn("belongs", F.coalesce(F.col("belongs"), F.lit(False))),
            "migration-enrollments",
        )
        # One small row per course and term, used by two collections; if a cached
        # block is lost it is recomputed from the staged files.
        sizes = staged.where(F.col("belongs")).groupBy("course_id", "semester", "year").agg(F.count(F.lit(1)).alias("num_students")).persist()
        valid_sizes = sizes.where(F.col("semester").isNotNull() & F.col("year").isNotNull())
        assignments = u.teaching_assignments.join(u.course_ids(), "course_id", "left_semi")
        if fill_class_sizes:
            sized = assignments.join(valid_sizes, ["course_id", "semester", "year"], "left").withColumn(
                "num_students", F.coalesce(F.col("num_students"), F.lit(0)).cast("long")
            )
        else:
            sized = assignments.withColumn("num_students", F.lit(0).cast("long"))
        collections = {
            "students": student_documents(u, enrollments_by_student(u, staged), distinct_rows=True),
            "courses": course_documents(u, sizes),
            "instructors": instructor_documents(u, sized),
            "departments": department_documents(u),
        }
        paths = {name: f"{base}/{name}" for name in collections}
        writes = [pool.submit(write_collection, df, paths[name], name, mode) for name, df in collections.items()]
        for w in writes + [report]:
            w.result()
    finally:
        pool.shutdown(wait=True)
        if sizes is not None:
            sizes.unpersist()
    return paths


def collection_counts(spark, paths: dict[str, str]) -> DataFrame:
    """(collection, documents) counted from what was written."""
    from functools import reduce

    from nestframe.sources.documents import read_collection

    frames = [
        read_collection(spark, p, n).agg(F.count(F.lit(1)).alias("documents")).select(F.lit(n).alias("collection"), "documents")
        for n, p in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- reference SQL (DuckDB, over the six tables registered as views) -----------------

_DOC_BASE = """
WITH ed AS (SELECT DISTINCT * FROM enrollments),
bd AS (SELECT department_id FROM departments),
bs AS (SELECT * FROM students WHERE department_id IN (SELECT department_id FROM bd)),
counted AS (SELECT * FROM ed WHERE student_id IN (SELECT student_id FROM bs)
            AND course_id IN (SELECT course_id FROM courses)),
sizes AS (SELECT course_id, semester, year, count(*) AS n FROM counted GROUP BY ALL),
dref AS (SELECT department_id, {'_id': department_id, 'name': department_name, 'code': department_code} AS department FROM departments)
"""

BUILD_DEPARTMENT_DOCUMENTS_SQL = """
SELECT d.department_id AS _id, d.department_name AS name, d.department_code AS code,
       (SELECT count(*) FROM students s WHERE s.department_id = d.department_id)::BIGINT AS total_students,
       coalesce((SELECT list({'_id': c.course_id, 'code': c.course_code, 'name': c.course_name, 'is_core': c.is_core} ORDER BY c.course_id)
                 FROM courses c WHERE c.department_id = d.department_id), []) AS courses
FROM departments d
"""

BUILD_COURSE_DOCUMENTS_SQL = _DOC_BASE + """
SELECT c.course_id AS _id, c.course_code AS code, c.course_name AS name, dref.department, c.is_core,
       coalesce((SELECT sum(n) FROM sizes s WHERE s.course_id = c.course_id), 0)::BIGINT AS total_enrollments,
       coalesce((SELECT list({'semester': s.semester, 'year': s.year, 'num_students': s.n::BIGINT}
                             ORDER BY s.year NULLS FIRST, s.semester NULLS FIRST)
                 FROM sizes s WHERE s.course_id = c.course_id), []) AS offerings
FROM courses c JOIN dref USING (department_id)
"""

BUILD_STUDENT_DOCUMENTS_SQL = _DOC_BASE + """,
ec AS (SELECT ed.*, c.course_code, c.course_name FROM ed JOIN courses c USING (course_id))
SELECT s.student_id AS _id, s.first_name, s.last_name, s.email, dref.department,
       coalesce((SELECT list({'course_id': ec.course_id, 'course_code': ec.course_code, 'course_name': ec.course_name,
                              'semester': ec.semester, 'year': ec.year} ORDER BY ec.enrollment_id)
                 FROM ec WHERE ec.student_id = s.student_id), []) AS enrollments
FROM students s JOIN dref USING (department_id)
"""

BUILD_INSTRUCTOR_DOCUMENTS_SQL = _DOC_BASE + """,
sized AS (SELECT ta.*, coalesce(s.n, 0)::BIGINT AS n FROM teaching_assignments ta
          LEFT JOIN sizes s ON ta.course_id = s.course_id AND ta.semester = s.semester AND ta.year = s.year
          WHERE ta.course_id IN (SELECT course_id FROM courses)),
per AS (SELECT instructor_id, course_id, min(assignment_id) AS fa,
               list({'semester': semester, 'year': year, 'num_students': n} ORDER BY assignment_id) AS semesters
        FROM sized GROUP BY ALL),
taught AS (SELECT p.instructor_id, list({'course_id': p.course_id, 'course_code': c.course_code, 'course_name': c.course_name,
                                         'is_core': c.is_core, 'semesters': p.semesters} ORDER BY p.fa) AS courses_taught
           FROM per p JOIN courses c USING (course_id) GROUP BY p.instructor_id)
SELECT i.instructor_id AS _id, i.first_name, i.last_name, i.email, dref.department,
       coalesce(taught.courses_taught, []) AS courses_taught
FROM instructors i JOIN dref USING (department_id) LEFT JOIN taught USING (instructor_id)
"""

MIGRATE_UNIVERSITY_SQL = """
SELECT 'departments' AS collection, count(*)::BIGINT AS documents FROM departments
UNION ALL SELECT 'courses', count(*)::BIGINT FROM courses WHERE department_id IN (SELECT department_id FROM departments)
UNION ALL SELECT 'students', count(*)::BIGINT FROM students WHERE department_id IN (SELECT department_id FROM departments)
UNION ALL SELECT 'instructors', count(*)::BIGINT FROM instructors WHERE department_id IN (SELECT department_id FROM departments)
"""
