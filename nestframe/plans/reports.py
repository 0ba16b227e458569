"""Reports over the flat registry tables: roll-ups, extracts, gaps, coverage and distributions.

Each report is one lazy plan of grouped aggregations and semi/anti joins.
Counts are pre-aggregated before any join, so the popular first-year course
never fans out; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.functions.columns import normalized_key, term_rank
from nestframe.operators.division import divide
from nestframe.operators.numbering import number_within_groups
from nestframe.operators.ranking import top_k, top_k_per_group
from nestframe.plans.university import University


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _term() -> F.Column:
    """A (semester, year) pair as one value; a null part stays a value of its own."""
    return F.struct("semester", "year")


# -- roll-ups the migration stores -----------------------------------------------


def rollup_course_enrollments(u: University) -> DataFrame:
    """Enrollment total of every belonging course: counted enrollments, retakes included, 0 if none."""
    counted = u.enrollments_counted(columns=[]).groupBy("course_id").agg(F.count(F.lit(1)).alias("total_enrollments"))
    return u.courses_belonging().select("course_id").join(counted, "course_id", "left").select("course_id", _zero("total_enrollments"))


def rollup_course_offerings(u: University) -> DataFrame:
    """Counted enrollments per belonging course and exact term, the offerings stored on course documents."""
    return u.offering_sizes().join(u.courses_belonging().select("course_id"), "course_id", "left_semi").select(
        "course_id", "semester", "year", "num_students"
    )


def rollup_instructor_class_sizes(u: University) -> DataFrame:
    """Class size of every assignment of a belonging instructor whose course exists."""
    return u.assignment_class_sizes().join(u.instructors_belonging().select("instructor_id"), "instructor_id", "left_semi").select(
        "assignment_id", "instructor_id", "course_id", "semester", "year", "num_students"
    )


# -- flat extracts ---------------------------------------------------------------


def enrollment_with_course(u: University) -> DataFrame:
    """Distinct enrollments whose course exists, with its code and name: the flat extract behind student documents."""
    return u.enrollments_distinct().join(u.courses.select("course_id", "course_code", "course_name"), "course_id", "inner").select(
        "enrollment_id", "student_id", "course_id", "semester", "year", "course_code", "course_name"
    )


def assignment_with_course(u: University) -> DataFrame:
    """Assignments whose course exists, with its code, name and core flag: the extract behind instructor documents."""
    return u.teaching_assignments.join(u.courses.select("course_id", "course_code", "course_name", "is_core"), "course_id", "inner").select(
        "assignment_id", "instructor_id", "course_id", "semester", "year", "course_code", "course_name", "is_core"
    )


def flatten_student_enrollments(u: University) -> DataFrame:
    """One row per element of the student documents' enrollment arrays, with its 1-based position.

    Positions are numbered within each student without a per-student window,
    so a student with a very long history is numbered by many tasks.  Course
    texts are joined after that, so only narrow rows are sorted and stored.
    """
    numbered = number_within_groups(u.enrollments_counted(), ["student_id"], ["enrollment_id"], "position")
    return numbered.join(u.courses.select("course_id", "course_code", "course_name"), "course_id").select(
        "student_id", F.col("position").cast("int").alias("position"), "course_id", "course_code", "course_name", "semester", "year"
    )


def flatten_instructor_terms(u: University) -> DataFrame:
    """One row per (course, term) element of the instructor documents, two levels unnested.

    Terms are numbered within (instructor, course) without a per-group window.
    The first term of each course then ranks the courses of an instructor.
    """
    sized = u.assignment_class_sizes().join(u.instructors_belonging().select("instructor_id"), "instructor_id", "left_semi")
    terms = number_within_groups(sized, ["instructor_id", "course_id"], ["assignment_id"], "term_position")
    firsts = terms.where(F.col("term_position") == 1).withColumn(
        "course_position", F.row_number().over(Window.partitionBy("instructor_id").orderBy("assignment_id")).cast("int")
    )
    return (
        terms.join(firsts.select("instructor_id", "course_id", "course_position"), ["instructor_id", "course_id"])
        .join(u.courses.select("course_id", "course_code"), "course_id")
        .select(
            "instructor_id",
            "course_position",
            F.col("term_position").cast("int").alias("term_position"),
            "course_id",
            "course_code",
            "semester",
            "year",
            "num_students",
        )
    )


# -- keys and spelling ---------------------------------------------------------------


def _collisions(df: DataFrame, column: str, key: str, id_col: str, count_name: str, ids_name: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(normalized_key(column).alias(key))
        .agg(F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list(id_col)).alias(ids_name))
        .where(F.col(count_name) > 1)
    )


def email_collisions(u: University) -> DataFrame:
    """Student e-mails that collide once case and surrounding white space are ignored, with the students holding them."""
    return _collisions(u.students, "email", "email_key", "student_id", "students", "student_ids")


def course_code_collisions(u: University) -> DataFrame:
    """Course codes that collide once case and surrounding white space are ignored, with the courses holding them."""
    return _collisions(u.courses, "course_code", "code_key", "course_id", "courses", "course_ids")


def namesake_instructors(u: University) -> DataFrame:
    """Exact (first, last) names held by several instructors, which a name-keyed query would merge."""
    return (
        u.instructors.groupBy("first_name", "last_name")
        .agg(F.count(F.lit(1)).alias("instructors"), F.sort_array(F.collect_list("instructor_id")).alias("instructor_ids"))
        .where(F.col("instructors") > 1)
    )


def semester_label_report(u: University) -> DataFrame:
    """Every stored semester label of both tables with its row count, flagging the non-canonical spellings."""
    def labels(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("semester").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "semester", "row_count"
        )

    canonical = F.coalesce(F.col("semester").isin("Spring", "Summer", "Fall"), F.lit(False))
    return (
        labels(u.enrollments, "enrollments")
        .unionByName(labels(u.teaching_assignments, "teaching_assignments"))
        .withColumn("canonical", canonical)
    )


# -- catalog and coverage ------------------------------------------------------------


def department_core_courses(u: University) -> DataFrame:
    """The core course ids and distinct core codes of every department, [] when it has none."""
    core = u.courses.where(F.col("is_core") == F.lit(True)).groupBy("department_id").agg(
        F.sort_array(F.collect_list("course_id")).alias("core_course_ids"),
        F.sort_array(F.collect_set("course_code")).alias("core_codes"),
    )
    empty_ids = F.array().cast("array<bigint>")
    empty_codes = F.array().cast("array<string>")
    return u.departments.join(core, "department_id", "left").select(
        "department_id",
        "department_code",
        F.coalesce("core_course_ids", empty_ids).alias("core_course_ids"),
        F.coalesce("core_codes", empty_codes).alias("core_codes"),
    )


def _core_sets(u: University) -> DataFrame:
    """(department_id, course_id) for the core courses of every departments row."""
    return (
        u.courses.where(F.col("is_core") == F.lit(True))
        .join(u.department_ids(), "department_id", "left_semi")
        .select("department_id", "course_id")
        .where(F.col("course_id").isNotNull())
    )


def core_coverage_by_department(u: University) -> DataFrame:
    """For every department with core courses, the instructors who taught all of them (matched by course id)."""
    links = u.teaching_assignments.join(
        u.instructors.select("instructor_id").where(F.col("instructor_id").isNotNull()), "instructor_id", "left_semi"
    ).select("instructor_id", "course_id")
    return divide(links, _core_sets(u), by="instructor_id", value="course_id", group=["department_id"], size="core_courses")


def students_covering_core(u: University) -> DataFrame:
    """Belonging students with an enrollment in every core course of their own department."""
    core = _core_sets(u).distinct()
    sizes = core.groupBy("department_id").agg(F.count(F.lit(1)).alias("core_courses"))
    taken = (
        u.enrollments.select("student_id", "course_id")
        .where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
        .distinct()
        .join(u.students_belonging().select("student_id", "department_id"), "student_id")
        .join(core, ["department_id", "course_id"], "left_semi")
    )
    have = taken.groupBy("student_id", "department_id").agg(F.count(F.lit(1)).alias("have"))
    return have.join(sizes, "department_id").where(F.col("have") == F.col("core_courses")).select(
        "student_id", "department_id", F.col("core_courses").cast("long").alias("core_courses")
    )


def courses_never_taught(u: University) -> DataFrame:
    """Catalog courses that no teaching assignment names."""
    taught = u.teaching_assignments.select("course_id").where(F.col("course_id").isNotNull()).distinct()
    return u.courses.join(taught, "course_id", "left_anti").select("course_id", "course_code")


def courses_without_enrollments(u: University) -> DataFrame:
    """Catalog courses that no enrollment names."""
    enrolled = u.enrollments.select("course_id").where(F.col("course_id").isNotNull()).distinct()
    return u.courses.join(enrolled, "course_id", "left_anti").select("course_id", "course_code")


def students_without_enrollments(u: University) -> DataFrame:
    """Students with no enrollment row, the parents that get empty arrays in documents."""
    enrolled = u.enrollments.select("student_id").where(F.col("student_id").isNotNull())
    return u.students.join(enrolled, "student_id", "left_anti").select("student_id", "department_id")


def instructors_without_assignments(u: University) -> DataFrame:
    """Instructors with no teaching assignment."""
    teaching = u.teaching_assignments.select("instructor_id").where(F.col("instructor_id").isNotNull())
    return u.instructors.join(teaching, "instructor_id", "left_anti").select("instructor_id", "department_id")


def taught_terms_without_enrollments(u: University) -> DataFrame:
    """Course terms taught but without any enrollment, so without an offering entry."""
    taught = (
        u.teaching_assignments.where(F.col("semester").isNotNull() & F.col("year").isNotNull())
        .join(u.course_ids(), "course_id", "left_semi")
        .groupBy("course_id", "semester", "year")
        .agg(F.count(F.lit(1)).alias("assignments"))
    )
    enrolled = u.enrollments.select("course_id", "semester", "year").distinct()
    return taught.join(enrolled, ["course_id", "semester", "year"], "left_anti")


def enrolled_terms_without_instructor(u: University) -> DataFrame:
    """Course terms with enrollments but no teaching assignment."""
    enrolled = (
        u.enrollments_distinct()
        .where(F.col("semester").isNotNull() & F.col("year").isNotNull())
        .join(u.course_ids(), "course_id", "left_semi")
        .groupBy("course_id", "semester", "year")
        .agg(F.count(F.lit(1)).alias("enrollments"))
    )
    taught = u.teaching_assignments.select("course_id", "semester", "year").distinct()
    return enrolled.join(taught, ["course_id", "semester", "year"], "left_anti")


# -- enrollment volume -----------------------------------------------------------------


def top_courses_per_department(u: University, k: int = 3) -> DataFrame:
    """The k most enrolled courses of every department, ranked 1..k, zero counts included."""
    counts = u.enrollments_valid().groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    candidates = (
        u.courses.join(u.department_ids(), "department_id", "left_semi")
        .select("department_id", "course_id")
        .join(counts, "course_id", "left")
        .select("department_id", "course_id", _zero("n").alias("enrollments"))
    )
    ranked = top_k_per_group(candidates, ["department_id"], [F.col("enrollments").desc(), F.col("course_id").asc()], k)
    return ranked.select("department_id", F.col("rank").cast("int").alias("rank"), "course_id", "enrollments")


def course_distinct_students(u: University) -> DataFrame:
    """Valid enrollments and distinct students per course, showing how far retakes inflate totals."""
    per = u.enrollments_valid().groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"), F.countDistinct("student_id").alias("distinct_students")
    )
    return u.courses.select("course_id").join(per, "course_id", "left").select("course_id", _zero("enrollments"), _zero("distinct_students"))


def course_retakes(u: University) -> DataFrame:
    """Student-course pairs enrolled more than once, with how often and in how many exact terms."""
    return (
        u.enrollments_valid()
        .groupBy("student_id", "course_id")
        .agg(F.count(F.lit(1)).alias("times"), F.countDistinct(_term()).alias("terms"))
        .where(F.col("times") >= 2)
    )


def enrollment_term_trend(u: University) -> DataFrame:
    """Valid enrollments, active students and active courses per exact term."""
    return u.enrollments_valid().groupBy("semester", "year").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.countDistinct("student_id").alias("distinct_students"),
        F.countDistinct("course_id").alias("distinct_courses"),
    )


def department_term_enrollments(u: University) -> DataFrame:
    """Enrollments per offering department and exact term, with the part in core courses."""
    courses = u.courses.join(u.department_ids(), "department_id", "left_semi").select("course_id", "department_id", "is_core")
    return (
        u.enrollments_distinct()
        .join(u.student_ids(), "student_id", "left_semi")
        .join(courses, "course_id", "inner")
        .groupBy("department_id", "semester", "year")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.sum(F.when(F.col("is_core") == F.lit(True), 1).otherwise(0)).cast("long").alias("core_enrollments"),
        )
    )


def cross_department_enrollment_share(u: University) -> DataFrame:
    """Per home department, the share of its students' enrollments taken in other departments' courses."""
    courses = u.courses.where(F.col("department_id").isNotNull()).select("course_id", F.col("department_id").alias("course_dept"))
    students = u.students.select("student_id", "department_id")
    per = (
        u.enrollments_distinct()
        .join(courses, "course_id", "inner")
        .join(students, "student_id", "inner")
        .where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.sum(F.when(F.col("course_dept") != F.col("department_id"), 1).otherwise(0)).alias("outside_enrollments"),
        )
    )
    out = u.departments.select("department_id").join(per, "department_id", "left").select(
        "department_id", _zero("enrollments"), _zero("outside_enrollments")
    )
    return out.withColumn(
        "outside_share", F.when(F.col("enrollments") > 0, F.col("outside_enrollments") / F.col("enrollments")).cast("double")
    )


def student_cohort_sizes(u: University) -> DataFrame:
    """Students per entry cohort, the year of their first valid enrollment."""
    firsts = u.enrollments_valid().where(F.col("year").isNotNull()).groupBy("student_id").agg(F.min("year").alias("cohort_year"))
    return firsts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("students"))


def cohort_retention(u: University) -> DataFrame:
    """Share of each entry cohort that enrolls again one, two and more years after its first year.

    A student's years are collected as a set, so neither copies nor many
    enrollments in one year travel or count more than once.
    """
    known = u.enrollments.where(F.col("year").isNotNull()).join(u.student_ids(), "student_id", "left_semi").join(u.course_ids(), "course_id", "left_semi")
    years = known.groupBy("student_id").agg(F.collect_set("year").alias("years"))
    active = years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    counts = active.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_after")).agg(F.count(F.lit(1)).alias("students"))
    whole = F.max("students").over(Window.partitionBy("cohort_year"))  # all are active in the entry year
    return counts.withColumn("retention", F.col("students") / whole)


def student_course_load(u: University) -> DataFrame:
    """Enrollments, distinct courses and distinct terms of every belonging student."""
    per = (
        u.enrollments_distinct()
        .join(u.course_ids(), "course_id", "left_semi")
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.countDistinct("course_id").alias("distinct_courses"),
            F.countDistinct(_term()).alias("distinct_terms"),
        )
    )
    return u.students_belonging().select("student_id").join(per, "student_id", "left").select(
        "student_id", _zero("enrollments"), _zero("distinct_courses"), _zero("distinct_terms")
    )


def late_recorded_enrollments(u: University) -> DataFrame:
    """Rows with a canonical term recorded after a row of a strictly later term.

    For each term the smallest enrollment_id holding it is one small
    aggregate row; a suffix minimum over later terms gives the id after which
    a row of this term is late.  The large table is then filtered by a join
    with that per-term table, with no window over all rows.
    """
    rows = u.enrollments_distinct().withColumn("__t", term_rank()).where(F.col("__t").isNotNull())
    firsts = rows.groupBy("__t").agg(F.min("enrollment_id").alias("__first"))
    later = Window.orderBy(F.col("__t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = firsts.select("__t", F.min("__first").over(later).alias("__bound")).where(F.col("__bound").isNotNull())
    return rows.join(bounds, "__t").where(F.col("enrollment_id") > F.col("__bound")).select("enrollment_id", "semester", "year")


# -- teaching ------------------------------------------------------------------------


def instructor_teaching_load(u: University) -> DataFrame:
    """Assignments, distinct courses and distinct complete terms of every instructor."""
    per = u.teaching_assignments.where(F.col("instructor_id").isNotNull()).groupBy("instructor_id").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.countDistinct("course_id").alias("distinct_courses"),
        F.countDistinct("semester", "year").alias("distinct_terms"),
    )
    return u.instructors.select("instructor_id").join(per, "instructor_id", "left").select(
        "instructor_id", _zero("assignments"), _zero("distinct_courses"), _zero("distinct_terms")
    )


def top_instructors_by_students(u: University, k: int = 10) -> DataFrame:
    """The k belonging instructors with the largest summed class sizes, ties by smaller id."""
    totals = u.assignment_class_sizes().groupBy("instructor_id").agg(F.sum("num_students").alias("students_taught"))
    candidates = u.instructors_belonging().select("instructor_id").join(totals, "instructor_id", "left").select(
        "instructor_id", _zero("students_taught")
    )
    return top_k(candidates, [F.col("students_taught").desc(), F.col("instructor_id").asc()], k)


def instructors_teaching_outside_department(u: University) -> DataFrame:
    """Per belonging instructor, how many assignments fall in other departments' courses."""
    courses = u.courses.where(F.col("department_id").isNotNull()).select("course_id", F.col("department_id").alias("course_dept"))
    people = u.instructors_belonging().select("instructor_id", "department_id")
    per = (
        u.teaching_assignments.join(courses, "course_id", "inner")
        .join(people, "instructor_id", "inner")
        .groupBy("instructor_id")
        .agg(
            F.count(F.lit(1)).alias("assignments"),
            F.sum(F.when(F.col("course_dept") != F.col("department_id"), 1).otherwise(0)).alias("outside_assignments"),
        )
    )
    out = people.select("instructor_id").join(per, "instructor_id", "left").select(
        "instructor_id", _zero("assignments"), _zero("outside_assignments")
    )
    return out.withColumn(
        "outside_share", F.when(F.col("assignments") > 0, F.col("outside_assignments") / F.col("assignments")).cast("double")
    )


# -- offering sizes --------------------------------------------------------------------


def department_average_class_size(u: University) -> DataFrame:
    """Offerings and their mean size per department, null mean when it has none."""
    sizes = u.offering_sizes().join(u.courses.select("course_id", "department_id"), "course_id")
    per = sizes.groupBy("department_id").agg(F.count(F.lit(1)).alias("offerings"), F.avg("num_students").alias("avg_class_size"))
    return u.departments.select("department_id").join(per, "department_id", "left").select(
        "department_id", _zero("offerings"), F.col("avg_class_size").cast("double")
    )


# Lower bounds of the offering-size bands; each band runs up to the next bound, the last is open.
SIZE_BANDS = [1, 2, 5, 10, 20, 50, 100, 200, 500, 1000]


def class_size_histogram(u: University) -> DataFrame:
    """Offerings and their enrollments per fixed size band, all bands included."""
    sizes = u.offering_sizes().join(u.courses_belonging().select("course_id"), "course_id", "left_semi")
    band = F.lit(None).cast("long")
    for b in SIZE_BANDS:
        band = F.when(F.col("num_students") >= b, F.lit(b).cast("long")).otherwise(band)
    per = sizes.groupBy(band.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("offerings"), F.sum("num_students").alias("enrollments")
    )
    bands = u.spark.createDataFrame([(b,) for b in SIZE_BANDS], "bucket_low bigint")
    return bands.join(per, "bucket_low", "left").select("bucket_low", _zero("offerings"), _zero("enrollments"))


# -- reference SQL (DuckDB, over the six tables registered as views) -----------------

_BASE = """
WITH ed AS (SELECT DISTINCT * FROM enrollments),
bd AS (SELECT department_id FROM departments),
bs AS (SELECT * FROM students WHERE department_id IN (SELECT department_id FROM bd)),
bi AS (SELECT * FROM instructors WHERE department_id IN (SELECT department_id FROM bd)),
bc AS (SELECT * FROM courses WHERE department_id IN (SELECT department_id FROM bd)),
valid AS (SELECT * FROM ed WHERE student_id IN (SELECT student_id FROM students)
          AND course_id IN (SELECT course_id FROM courses)),
counted AS (SELECT * FROM ed WHERE student_id IN (SELECT student_id FROM bs)
            AND course_id IN (SELECT course_id FROM courses)),
sizes AS (SELECT course_id, semester, year, count(*) AS n FROM counted GROUP BY ALL),
sized AS (SELECT ta.*, coalesce(s.n, 0) AS n FROM teaching_assignments ta
          LEFT JOIN sizes s ON ta.course_id = s.course_id AND ta.semester = s.semester AND ta.year = s.year
          WHERE ta.course_id IN (SELECT course_id FROM courses))
"""

ROLLUP_COURSE_ENROLLMENTS_SQL = _BASE + """
SELECT bc.course_id, count(counted.enrollment_id)::BIGINT AS total_enrollments
FROM bc LEFT JOIN counted USING (course_id) GROUP BY bc.course_id
"""

ROLLUP_COURSE_OFFERINGS_SQL = _BASE + """
SELECT course_id, semester, year, n::BIGINT AS num_students FROM sizes WHERE course_id IN (SELECT course_id FROM bc)
"""

ROLLUP_INSTRUCTOR_CLASS_SIZES_SQL = _BASE + """
SELECT assignment_id, instructor_id, course_id, semester, year, n::BIGINT AS num_students FROM sized
WHERE instructor_id IN (SELECT instructor_id FROM bi)
"""

ENROLLMENTS_SQL = "SELECT enrollment_id, student_id, course_id, semester, year FROM enrollments"

ENROLLMENT_WITH_COURSE_SQL = _BASE + """
SELECT ed.enrollment_id, ed.student_id, ed.course_id, ed.semester, ed.year, c.course_code, c.course_name
FROM ed JOIN courses c USING (course_id)
"""

ASSIGNMENT_WITH_COURSE_SQL = """
SELECT ta.assignment_id, ta.instructor_id, ta.course_id, ta.semester, ta.year, c.course_code, c.course_name, c.is_core
FROM teaching_assignments ta JOIN courses c USING (course_id)
"""

FLATTEN_STUDENT_ENROLLMENTS_SQL = _BASE + """
SELECT ed.student_id, (row_number() OVER (PARTITION BY ed.student_id ORDER BY ed.enrollment_id))::INT AS position,
       ed.course_id, c.course_code, c.course_name, ed.semester, ed.year
FROM ed JOIN courses c USING (course_id) WHERE ed.student_id IN (SELECT student_id FROM bs)
"""

FLATTEN_INSTRUCTOR_TERMS_SQL = _BASE + """,
mine AS (SELECT * FROM sized WHERE instructor_id IN (SELECT instructor_id FROM bi)),
firsts AS (SELECT instructor_id, course_id, min(assignment_id) AS fa FROM mine GROUP BY ALL),
pos AS (SELECT *, (row_number() OVER (PARTITION BY instructor_id ORDER BY fa))::INT AS course_position FROM firsts)
SELECT m.instructor_id, p.course_position,
       (row_number() OVER (PARTITION BY m.instructor_id, m.course_id ORDER BY m.assignment_id))::INT AS term_position,
       m.course_id, c.course_code, m.semester, m.year, m.n::BIGINT AS num_students
FROM mine m JOIN pos p USING (instructor_id, course_id) JOIN courses c ON c.course_id = m.course_id
"""

EMAIL_COLLISIONS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, count(*)::BIGINT AS students,
       list_sort(list(student_id)) AS student_ids
FROM students WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

COURSE_CODE_COLLISIONS_SQL = """
SELECT lower(regexp_replace(course_code, '^\\s+|\\s+$', '', 'g')) AS code_key, count(*)::BIGINT AS courses,
       list_sort(list(course_id)) AS course_ids
FROM courses WHERE course_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

NAMESAKE_INSTRUCTORS_SQL = """
SELECT first_name, last_name, count(*)::BIGINT AS instructors, list_sort(list(instructor_id)) AS instructor_ids
FROM instructors GROUP BY ALL HAVING count(*) > 1
"""

SEMESTER_LABEL_REPORT_SQL = """
SELECT 'enrollments' AS table_name, semester, count(*)::BIGINT AS row_count,
       coalesce(semester IN ('Spring', 'Summer', 'Fall'), false) AS canonical FROM enrollments GROUP BY semester
UNION ALL
SELECT 'teaching_assignments', semester, count(*)::BIGINT,
       coalesce(semester IN ('Spring', 'Summer', 'Fall'), false) FROM teaching_assignments GROUP BY semester
"""

DEPARTMENT_CORE_COURSES_SQL = """
SELECT d.department_id, d.department_code,
       coalesce((SELECT list_sort(list(c.course_id)) FROM courses c WHERE c.department_id = d.department_id AND c.is_core), []::BIGINT[]) AS core_course_ids,
       coalesce((SELECT list_sort(list(DISTINCT c.course_code)) FROM courses c WHERE c.department_id = d.department_id AND c.is_core), []::VARCHAR[]) AS core_codes
FROM departments d
"""

CORE_COVERAGE_BY_DEPARTMENT_SQL = _BASE + """,
core AS (SELECT DISTINCT department_id, course_id FROM courses WHERE is_core AND department_id IN (SELECT department_id FROM bd)),
need AS (SELECT department_id, count(*) AS k FROM core GROUP BY ALL),
taught AS (SELECT DISTINCT instructor_id, course_id FROM teaching_assignments WHERE instructor_id IN (SELECT instructor_id FROM instructors))
SELECT core.department_id, taught.instructor_id, any_value(need.k)::BIGINT AS core_courses
FROM core JOIN taught USING (course_id) JOIN need USING (department_id)
GROUP BY ALL HAVING count(*) = any_value(need.k)
"""

STUDENTS_COVERING_CORE_SQL = _BASE + """,
core AS (SELECT DISTINCT department_id, course_id FROM courses WHERE is_core AND department_id IN (SELECT department_id FROM bd)),
need AS (SELECT department_id, count(*) AS k FROM core GROUP BY ALL),
taken AS (SELECT DISTINCT e.student_id, e.course_id, s.department_id FROM enrollments e JOIN bs s USING (student_id))
SELECT t.student_id, t.department_id, any_value(need.k)::BIGINT AS core_courses
FROM taken t JOIN core ON core.department_id = t.department_id AND core.course_id = t.course_id
JOIN need ON need.department_id = t.department_id
GROUP BY ALL HAVING count(*) = any_value(need.k)
"""

COURSES_NEVER_TAUGHT_SQL = """
SELECT course_id, course_code FROM courses c
WHERE NOT EXISTS (SELECT 1 FROM teaching_assignments ta WHERE ta.course_id = c.course_id)
"""

COURSES_WITHOUT_ENROLLMENTS_SQL = """
SELECT course_id, course_code FROM courses c WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.course_id = c.course_id)
"""

STUDENTS_WITHOUT_ENROLLMENTS_SQL = """
SELECT student_id, department_id FROM students s WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id)
"""

INSTRUCTORS_WITHOUT_ASSIGNMENTS_SQL = """
SELECT instructor_id, department_id FROM instructors i
WHERE NOT EXISTS (SELECT 1 FROM teaching_assignments ta WHERE ta.instructor_id = i.instructor_id)
"""

TAUGHT_TERMS_WITHOUT_ENROLLMENTS_SQL = """
SELECT course_id, semester, year, count(*)::BIGINT AS assignments FROM teaching_assignments ta
WHERE semester IS NOT NULL AND year IS NOT NULL AND course_id IN (SELECT course_id FROM courses)
  AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.course_id = ta.course_id AND e.semester = ta.semester AND e.year = ta.year)
GROUP BY ALL
"""

ENROLLED_TERMS_WITHOUT_INSTRUCTOR_SQL = _BASE + """
SELECT course_id, semester, year, count(*)::BIGINT AS enrollments FROM ed
WHERE semester IS NOT NULL AND year IS NOT NULL AND course_id IN (SELECT course_id FROM courses)
  AND NOT EXISTS (SELECT 1 FROM teaching_assignments ta WHERE ta.course_id = ed.course_id AND ta.semester = ed.semester AND ta.year = ed.year)
GROUP BY ALL
"""

TOP_COURSES_PER_DEPARTMENT_SQL = _BASE + """,
cnt AS (SELECT c.department_id, c.course_id, (SELECT count(*) FROM valid v WHERE v.course_id = c.course_id)::BIGINT AS enrollments
        FROM courses c WHERE c.department_id IN (SELECT department_id FROM bd)),
r AS (SELECT *, (row_number() OVER (PARTITION BY department_id ORDER BY enrollments DESC, course_id))::INT AS rank FROM cnt)
SELECT department_id, rank, course_id, enrollments FROM r WHERE rank <= 3
"""

COURSE_DISTINCT_STUDENTS_SQL = _BASE + """
SELECT c.course_id, count(v.enrollment_id)::BIGINT AS enrollments, count(DISTINCT v.student_id)::BIGINT AS distinct_students
FROM courses c LEFT JOIN valid v USING (course_id) GROUP BY c.course_id
"""

COURSE_RETAKES_SQL = _BASE + """
SELECT student_id, course_id, count(*)::BIGINT AS times, count(DISTINCT (semester, year))::BIGINT AS terms
FROM valid GROUP BY ALL HAVING count(*) >= 2
"""

ENROLLMENT_TERM_TREND_SQL = _BASE + """
SELECT semester, year, count(*)::BIGINT AS enrollments, count(DISTINCT student_id)::BIGINT AS distinct_students,
       count(DISTINCT course_id)::BIGINT AS distinct_courses FROM valid GROUP BY ALL
"""

DEPARTMENT_TERM_ENROLLMENTS_SQL = _BASE + """
SELECT c.department_id, e.semester, e.year, count(*)::BIGINT AS enrollments,
       count(*) FILTER (WHERE c.is_core)::BIGINT AS core_enrollments
FROM ed e JOIN bc c USING (course_id) WHERE e.student_id IN (SELECT student_id FROM students) GROUP BY ALL
"""

CROSS_DEPARTMENT_ENROLLMENT_SHARE_SQL = _BASE + """,
v AS (SELECT s.department_id AS sd, c.department_id AS cd FROM ed e JOIN students s USING (student_id)
      JOIN courses c USING (course_id) WHERE c.department_id IS NOT NULL),
per AS (SELECT d.department_id, count(v.sd)::BIGINT AS enrollments, count(*) FILTER (WHERE v.cd <> v.sd)::BIGINT AS outside_enrollments
        FROM departments d LEFT JOIN v ON v.sd = d.department_id GROUP BY d.department_id)
SELECT department_id, enrollments, outside_enrollments,
       CASE WHEN enrollments > 0 THEN outside_enrollments / enrollments END::DOUBLE AS outside_share FROM per
"""

STUDENT_COHORT_SIZES_SQL = _BASE + """
SELECT cohort_year, count(*)::BIGINT AS students
FROM (SELECT student_id, min(year) AS cohort_year FROM valid WHERE year IS NOT NULL GROUP BY student_id) GROUP BY cohort_year
"""

COHORT_RETENTION_SQL = _BASE + """,
entry AS (SELECT student_id, min(year) AS cohort_year FROM valid GROUP BY student_id HAVING min(year) IS NOT NULL),
size AS (SELECT cohort_year, count(*) AS n FROM entry GROUP BY cohort_year)
SELECT cohort_year, year - cohort_year AS years_after, count(DISTINCT student_id) AS students, count(DISTINCT student_id) / any_value(n) AS retention
FROM valid JOIN entry USING (student_id) JOIN size USING (cohort_year) WHERE year IS NOT NULL GROUP BY ALL
"""

STUDENT_COURSE_LOAD_SQL = _BASE + """,
mine AS (SELECT * FROM ed WHERE course_id IN (SELECT course_id FROM courses))
SELECT s.student_id, count(m.enrollment_id)::BIGINT AS enrollments, count(DISTINCT m.course_id)::BIGINT AS distinct_courses,
       count(DISTINCT CASE WHEN m.enrollment_id IS NOT NULL THEN (m.semester, m.year) END)::BIGINT AS distinct_terms
FROM bs s LEFT JOIN mine m USING (student_id) GROUP BY s.student_id
"""

LATE_RECORDED_ENROLLMENTS_SQL = _BASE + """,
t AS (SELECT enrollment_id, semester, year,
             year * 3 + CASE semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END AS r
      FROM ed WHERE semester IN ('Spring', 'Summer', 'Fall') AND year IS NOT NULL)
SELECT enrollment_id, semester, year FROM (
  SELECT *, max(r) OVER (ORDER BY enrollment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM t)
WHERE prior_max > r
"""

INSTRUCTOR_TEACHING_LOAD_SQL = """
SELECT i.instructor_id, count(ta.assignment_id)::BIGINT AS assignments, count(DISTINCT ta.course_id)::BIGINT AS distinct_courses,
       count(DISTINCT CASE WHEN ta.semester IS NOT NULL AND ta.year IS NOT NULL THEN (ta.semester, ta.year) END)::BIGINT AS distinct_terms
FROM instructors i LEFT JOIN teaching_assignments ta USING (instructor_id) GROUP BY i.instructor_id
"""

TOP_INSTRUCTORS_BY_STUDENTS_SQL = _BASE + """
SELECT bi.instructor_id, coalesce(sum(sized.n), 0)::BIGINT AS students_taught
FROM bi LEFT JOIN sized USING (instructor_id) GROUP BY bi.instructor_id
ORDER BY students_taught DESC, instructor_id LIMIT 10
"""

INSTRUCTORS_TEACHING_OUTSIDE_DEPARTMENT_SQL = _BASE + """,
per AS (SELECT bi.instructor_id, count(c.course_id)::BIGINT AS assignments,
               count(*) FILTER (WHERE c.department_id <> bi.department_id)::BIGINT AS outside_assignments
        FROM bi LEFT JOIN teaching_assignments ta USING (instructor_id)
        LEFT JOIN courses c ON c.course_id = ta.course_id AND c.department_id IS NOT NULL
        GROUP BY bi.instructor_id)
SELECT instructor_id, assignments, outside_assignments,
       CASE WHEN assignments > 0 THEN outside_assignments / assignments END::DOUBLE AS outside_share FROM per
"""

DEPARTMENT_AVERAGE_CLASS_SIZE_SQL = _BASE + """
SELECT d.department_id, count(s.n)::BIGINT AS offerings, avg(s.n)::DOUBLE AS avg_class_size
FROM departments d LEFT JOIN courses c USING (department_id) LEFT JOIN sizes s ON s.course_id = c.course_id
GROUP BY d.department_id
"""

CLASS_SIZE_HISTOGRAM_SQL = _BASE + """,
bands AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100, 200, 500, 1000])::BIGINT AS bucket_low),
b AS (SELECT n, (SELECT max(bucket_low) FROM bands WHERE bucket_low <= n) AS bucket_low FROM sizes
      WHERE course_id IN (SELECT course_id FROM bc))
SELECT bands.bucket_low, count(b.n)::BIGINT AS offerings, coalesce(sum(b.n), 0)::BIGINT AS enrollments
FROM bands LEFT JOIN b USING (bucket_low) GROUP BY bands.bucket_low
"""
