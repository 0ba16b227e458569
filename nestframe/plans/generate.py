"""Reproducible random registry tables at any size.

Every row is a function of (seed, tag, row number) through an md5-based
draw, computed by ``spark.range`` tasks, so the same parameters give the same
rows on any cluster layout.  Foreign keys are drawn as positions 1..N of the
parent's keys; the parent is numbered with a distributed dense key and the
draws meet it in an equi-join, so no parent list passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.functions.columns import uniform_draw
from nestframe.operators.integrity import assign_surrogate_key
from nestframe.operators.sampling import draw_weighted
from nestframe.schemas import SEMESTERS, TABLES
from nestframe.sources.tables import read_table, table_path

# Invented name parts for generated people.
FIRST_NAMES = [
    "Avel", "Brina", "Corin", "Dalia", "Eskel", "Fenna", "Galen", "Hesta", "Ilan", "Jorna",
    "Kestin", "Lira", "Maren", "Nolen", "Orla", "Pell", "Quilla", "Rowan", "Sela", "Tamsin",
]
LAST_NAMES = [
    "Ashvale", "Brightwater", "Carrow", "Dunmere", "Ellory", "Fairholm", "Greaves", "Hollin", "Ivers", "Jessop",
    "Kirkby", "Lowell", "Marsh", "Northey", "Oakes", "Penrose", "Quayle", "Rusk", "Stroud", "Thorne",
]
# Invented words for generated course titles: a qualifier, a subject and a format.
TITLE_QUALIFIERS = ["Applied", "Modern", "Comparative", "Quantitative", "Historical", "Introductory", "Advanced", "Digital"]
TITLE_SUBJECTS = ["Orbits", "Ferns", "Maps", "Circuits", "Rhetoric", "Markets", "Harmony", "Minerals", "Syntax", "Cities"]
TITLE_FORMATS = ["Seminar", "Workshop", "Studio", "Laboratory", "Survey", "Practicum"]

EMAIL_DOMAIN = "example.edu"


def _pick(words: list[str], seed: int, tag: str, row: str) -> F.Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (uniform_draw(seed, tag, row, len(words)) + 1).cast("int"))


def _indexed(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """(position, key) numbering the distinct non-null keys 1..N, and N."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = assign_surrogate_key(keys, key, "__idx")
    return numbered, numbered.count()


def _draw_parent(rows: DataFrame, parent: DataFrame, key: str, out: str, seed: int, tag: str, row: str) -> DataFrame:
    numbered, n = _indexed(parent, key)
    if n == 0:
        raise ValueError(f"cannot draw {out}: the parent table has no {key}")
    drawn = rows.withColumn("__idx", uniform_draw(seed, tag, row, n) + 1)
    return drawn.join(numbered.select("__idx", F.col(key).alias(out)), "__idx").drop("__idx")


def generate_course_catalog(spark: SparkSession, departments: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """n courses with a uniformly drawn department, a unique code made of that department's code and digits,
    an invented title and a fair-coin core flag."""
    width = max(3, len(str(n)))
    rows = spark.range(1, n + 1).withColumnRenamed("id", "course_id")
    rows = _draw_parent(rows, departments, "department_id", "department_id", seed, "course.department", "course_id")
    codes = departments.select("department_id", "department_code")
    title = F.concat_ws(
        " ",
        _pick(TITLE_QUALIFIERS, seed, "course.qualifier", "course_id"),
        _pick(TITLE_SUBJECTS, seed, "course.subject", "course_id"),
        _pick(TITLE_FORMATS, seed, "course.format", "course_id"),
    )
    return (
        rows.join(codes, "department_id")
        .select(
            "course_id",
            F.concat(F.col("department_code"), F.lpad(F.col("course_id").cast("string"), width, "0")).alias("course_code"),
            title.alias("course_name"),
            "department_id",
            (uniform_draw(seed, "course.core", "course_id", 2) == 1).alias("is_core"),
        )
    )


def generate_people(spark: SparkSession, departments: DataFrame, role: str = "student", n: int | None = None, seed: int = 42) -> DataFrame:
    """n students or instructors with invented names, a unique derived e-mail and a uniformly drawn department."""
    if role not in ("student", "instructor"):
        raise ValueError("role must be 'student' or 'instructor'")
    n = n if n is not None else (100 if role == "student" else 20)
    rows = spark.range(1, n + 1).withColumnRenamed("id", "person_id")
    rows = _draw_parent(rows, departments, "department_id", "department_id", seed, f"{role}.department", "person_id")
    first = _pick(FIRST_NAMES, seed, f"{role}.first", "person_id")
    last = _pick(LAST_NAMES, seed, f"{role}.last", "person_id")
    return rows.select(
        "person_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("person_id").cast("string"), F.lit("@" + EMAIL_DOMAIN)).alias("email"),
        "department_id",
    )


def _generate_links(
    spark: SparkSession, people: DataFrame, person_key: str, courses: DataFrame, n: int, seed: int, id_name: str, tag: str, weight: str | None = None
) -> DataFrame:
    rows = spark.range(1, n + 1).withColumnRenamed("id", id_name)
    rows = _draw_parent(rows, people, person_key, person_key, seed, f"{tag}.person", id_name)
    if weight:
        rows = draw_weighted(rows, id_name, courses, "course_id", weight, seed, f"{tag}.course")
    else:
        rows = _draw_parent(rows, courses, "course_id", "course_id", seed, f"{tag}.course", id_name)
    return rows.select(
        id_name,
        person_key,
        "course_id",
        _pick(SEMESTERS, seed, f"{tag}.semester", id_name).alias("semester"),
        (F.lit(2020) + uniform_draw(seed, f"{tag}.year", id_name, 4)).cast("int").alias("year"),
    )


def generate_enrollments(spark: SparkSession, students: DataFrame, courses: DataFrame, n: int = 200, seed: int = 42, weight: str | None = None) -> DataFrame:
    """n enrollments drawn with replacement over students and courses, three semesters and 2020-2023.

    ``weight`` names a column of ``courses``, each of them once, that makes some more popular than others.
    """
    return _generate_links(spark, students, "student_id", courses, n, seed, "enrollment_id", "enrollment", weight)


def generate_teaching_assignments(spark: SparkSession, instructors: DataFrame, courses: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """n teaching assignments drawn with replacement over instructors and courses, three semesters and 2020-2023."""
    return _generate_links(spark, instructors, "instructor_id", courses, n, seed, "assignment_id", "assignment")


def generate_registry(spark: SparkSession, departments: DataFrame, out_dir: str, size: int = 1000, skew: float = 1, seed: int = 42) -> DataFrame:
    """Write a complete registry over the given departments to ``out_dir``, replacing an earlier one; returns (course_id, enrollments).

    It holds 20 courses, 100 students, 20 instructors, 200 enrollments and 50
    teaching assignments, each times ``size``.  The course with id r is drawn with
    a chance in proportion to 1 / r^``skew``.  The folder can be read like any other registry.
    """
    write = lambda name, df: df.select(TABLES[name].names).write.mode("overwrite").parquet(table_path(out_dir, name))
    read = lambda name: read_table(spark, out_dir, name)
    person = lambda role, n: generate_people(spark, departments, role, n * size, seed).withColumnRenamed("person_id", f"{role}_id")
    write("departments", departments)
    write("courses", generate_course_catalog(spark, departments, 20 * size, seed))
    write("students", person("student", 100))
    write("instructors", person("instructor", 20))
    weighted = read("courses").select("course_id", F.pow(F.col("course_id").cast("double"), F.lit(-float(skew))).alias("weight"))
    write("enrollments", generate_enrollments(spark, read("students"), weighted, 200 * size, seed, "weight"))
    write("teaching_assignments", generate_teaching_assignments(spark, read("instructors"), read("courses"), 50 * size, seed))
    drawn = read("enrollments").groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments"))
    return read("courses").select("course_id").join(drawn, "course_id", "left").fillna(0, ["enrollments"])
