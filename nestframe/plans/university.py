"""The registry's six tables and the derived relations every job shares.

Matching rules used throughout:

* a course, student or instructor *belongs* when its department_id matches a
  departments row (null ids match nothing);
* enrollments are *distinct* when re-delivered copies (identical rows, which
  always share their enrollment_id) are counted once;
* an enrollment is *counted* when it is distinct, its course_id matches a
  course and its student belongs.

All relations are lazy; a job that reuses one several times materializes it
in the shared checkpoint folder instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.session import size_tasks
from nestframe.sources.tables import read_tables, stored_bytes


@dataclass
class University:
    departments: DataFrame
    courses: DataFrame
    students: DataFrame
    instructors: DataFrame
    enrollments: DataFrame
    teaching_assignments: DataFrame
    _memo: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "University":
        """Read the six tables from ``source_dir`` with their declared schemas."""
        tables = read_tables(spark, source_dir)
        size_tasks(spark, max(stored_bytes(t) for t in tables.values()))
        return cls(**tables)

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "University":
        return cls(**{k: tables[k] for k in ("departments", "courses", "students", "instructors", "enrollments", "teaching_assignments")})

    @property
    def spark(self) -> SparkSession:
        return self.departments.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in ("departments", "courses", "students", "instructors", "enrollments", "teaching_assignments")}

    def with_enrollments(self, enrollments: DataFrame) -> "University":
        t = self.tables()
        t["enrollments"] = enrollments
        return University.of(t)

    # -- departments ---------------------------------------------------------

    def department_ref(self) -> DataFrame:
        """(department_id, department) with the embedded department struct of documents."""
        return self.departments.select(
            "department_id",
            F.struct(
                F.col("department_id").alias("_id"),
                F.col("department_name").alias("name"),
                F.col("department_code").alias("code"),
            ).alias("department"),
        )

    # Key sets below feed semi and anti joins only, which ignore repeats, so
    # they are not de-duplicated (that would cost a shuffle for nothing).

    def department_ids(self) -> DataFrame:
        return self.departments.select("department_id").where(F.col("department_id").isNotNull())

    # -- belonging parents ---------------------------------------------------

    def _belonging(self, df: DataFrame) -> DataFrame:
        return df.join(self.department_ids(), "department_id", "left_semi")

    def courses_belonging(self) -> DataFrame:
        return self._belonging(self.courses)

    def students_belonging(self) -> DataFrame:
        return self._belonging(self.students)

    def instructors_belonging(self) -> DataFrame:
        return self._belonging(self.instructors)

    def course_ids(self) -> DataFrame:
        return self.courses.select("course_id").where(F.col("course_id").isNotNull())

    def student_ids(self) -> DataFrame:
        return self.students.select("student_id").where(F.col("student_id").isNotNull())

    def belonging_student_ids(self) -> DataFrame:
        return self.students_belonging().select("student_id").where(F.col("student_id").isNotNull())

    # -- enrollments ---------------------------------------------------------

    def enrollments_distinct(self) -> DataFrame:
        """One row per enrollment: copies are identical in every column.

        Copies are collapsed map-side before the exchange, so even a row
        re-delivered many times reaches the shuffle at most once per task.
        """
        return self.enrollments.distinct()

    def enrollments_valid(self) -> DataFrame:
        """Distinct enrollments whose student_id matches a students row and course_id a courses row."""
        return (
            self.enrollments_distinct()
            .join(self.student_ids(), "student_id", "left_semi")
            .join(self.course_ids(), "course_id", "left_semi")
        )

    def enrollments_counted(self, restrict: DataFrame | None = None, columns: Sequence[str] = ("semester", "year")) -> DataFrame:
        """Distinct enrollments whose course_id matches a course and whose student belongs: their three ids and ``columns``.

        ``restrict`` is a semi-join filter on columns of enrollments, applied
        before copies are removed: copies are identical rows, so filtering
        first gives the same rows while shuffling only the survivors.  For the
        same reason columns that the caller does not name can be dropped first.
        """
        e = self.enrollments
        if restrict is not None:
            e = e.join(restrict, list(restrict.columns), "left_semi")
        return (
            e.select("enrollment_id", "student_id", "course_id", *columns).distinct()
            .join(self.belonging_student_ids(), "student_id", "left_semi")
            .join(self.course_ids(), "course_id", "left_semi")
        )

    def offering_sizes(self) -> DataFrame:
        """(course_id, semester, year, num_students): counted enrollments per course and exact term."""
        return self.enrollments_counted().groupBy("course_id", "semester", "year").agg(
            F.count(F.lit(1)).alias("num_students")
        )

    def assignment_class_sizes(self, offering_sizes: DataFrame | None = None) -> DataFrame:
        """Every teaching assignment whose course exists, with its class size.

        The size is the counted enrollments of the same course and exactly
        equal term; a null semester or year matches nothing and gives 0.
        Offering sizes are aggregated before the join, so a popular course
        never fans out: each assignment meets at most one offering row.
        """
        sizes = (self.offering_sizes() if offering_sizes is None else offering_sizes).where(F.col("semester").isNotNull() & F.col("year").isNotNull())
        return (
            self.teaching_assignments.join(self.course_ids(), "course_id", "left_semi")
            .join(sizes, ["course_id", "semester", "year"], "left")
            .withColumn("num_students", F.coalesce(F.col("num_students"), F.lit(0)).cast("long"))
        )
