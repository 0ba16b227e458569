"""Declared schemas and constraints of the registry tables and the document collections.

The registry's source schema declares every column required, each table's
first column its primary key, a few columns unique, maximum text lengths and
references between tables.  The export does not enforce any of it, so these
declarations drive the integrity checks instead of being trusted.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "departments": _struct(("department_id", _L), ("department_name", _S), ("department_code", _S)),
    "courses": _struct(
        ("course_id", _L), ("course_code", _S), ("course_name", _S), ("department_id", _L), ("is_core", _B)
    ),
    "students": _struct(
        ("student_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("department_id", _L)
    ),
    "instructors": _struct(
        ("instructor_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("department_id", _L)
    ),
    "enrollments": _struct(
        ("enrollment_id", _L), ("student_id", _L), ("course_id", _L), ("semester", _S), ("year", _I)
    ),
    "teaching_assignments": _struct(
        ("assignment_id", _L), ("instructor_id", _L), ("course_id", _L), ("semester", _S), ("year", _I)
    ),
}

# Load order: every table comes after the tables it references.
LOAD_ORDER = ["departments", "courses", "students", "instructors", "enrollments", "teaching_assignments"]

# Primary key of each table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in TABLES.items()}

# Columns the source declares UNIQUE, besides the primary keys.
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("departments", "department_name"),
    ("departments", "department_code"),
    ("courses", "course_code"),
    ("students", "email"),
    ("instructors", "email"),
]

# Declared VARCHAR lengths of the text columns.
MAX_LENGTHS: list[tuple[str, str, int]] = [
    ("departments", "department_name", 100),
    ("departments", "department_code", 10),
    ("courses", "course_code", 20),
    ("courses", "course_name", 100),
    ("students", "first_name", 50),
    ("students", "last_name", 50),
    ("students", "email", 100),
    ("instructors", "first_name", 50),
    ("instructors", "last_name", 50),
    ("instructors", "email", 100),
    ("enrollments", "semester", 20),
    ("teaching_assignments", "semester", 20),
]

# Declared foreign keys: (child table, column, parent table); the parent column is the parent's key.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("courses", "department_id", "departments"),
    ("students", "department_id", "departments"),
    ("instructors", "department_id", "departments"),
    ("enrollments", "student_id", "students"),
    ("enrollments", "course_id", "courses"),
    ("teaching_assignments", "instructor_id", "instructors"),
    ("teaching_assignments", "course_id", "courses"),
]

# The three canonical semester labels, in calendar order within a year.
SEMESTERS = ["Spring", "Summer", "Fall"]

DEPARTMENT_REF = _struct(("_id", _L), ("name", _S), ("code", _S))
OFFERING = _struct(("semester", _S), ("year", _I), ("num_students", _L))
TERM_TAUGHT = OFFERING

COLLECTIONS: dict[str, T.StructType] = {
    "departments": _struct(
        ("_id", _L),
        ("name", _S),
        ("code", _S),
        ("total_students", _L),
        ("courses", T.ArrayType(_struct(("_id", _L), ("code", _S), ("name", _S), ("is_core", _B)))),
    ),
    "courses": _struct(
        ("_id", _L),
        ("code", _S),
        ("name", _S),
        ("department", DEPARTMENT_REF),
        ("is_core", _B),
        ("total_enrollments", _L),
        ("offerings", T.ArrayType(OFFERING)),
    ),
    "students": _struct(
        ("_id", _L),
        ("first_name", _S),
        ("last_name", _S),
        ("email", _S),
        ("department", DEPARTMENT_REF),
        (
            "enrollments",
            T.ArrayType(
                _struct(("course_id", _L), ("course_code", _S), ("course_name", _S), ("semester", _S), ("year", _I))
            ),
        ),
    ),
    "instructors": _struct(
        ("_id", _L),
        ("first_name", _S),
        ("last_name", _S),
        ("email", _S),
        ("department", DEPARTMENT_REF),
        (
            "courses_taught",
            T.ArrayType(
                _struct(
                    ("course_id", _L),
                    ("course_code", _S),
                    ("course_name", _S),
                    ("is_core", _B),
                    ("semesters", T.ArrayType(TERM_TAUGHT)),
                )
            ),
        ),
    ),
}
