"""Job entry points: each takes a SparkSession and the folder holding the registry tables.

These are the functions a scheduler or the command line runs.  Each reads the
tables it needs with declared schemas and returns the job's result as a lazy
DataFrame; jobs that publish data also write it (overwriting their previous
output) and return what they wrote, read back from storage.

    python -m nestframe.jobs <job> <source_dir> [key=value ...]
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from nestframe.plans import queries as q
from nestframe.plans import checks as c
from nestframe.plans import documents as d
from nestframe.plans import estimates as est
from nestframe.plans import forecast as fc
from nestframe.plans import generate as gen
from nestframe.plans import hot_keys as skew
from nestframe.plans import maintenance as m
from nestframe.plans import networks as net
from nestframe.plans import primitives as prim
from nestframe.plans import fields, namesakes, recommend, reconcile, repair, restore, retention, suite, timetable
from nestframe.plans import reports as r
from nestframe.plans.university import University
from nestframe.schemas import COLLECTIONS
from nestframe.session import output_dir
from nestframe.sources.documents import read_collection, write_collection


def _u(spark: SparkSession, source_dir: str) -> University:
    return University.read(spark, source_dir)


def _job(plan: Callable[..., DataFrame], **defaults) -> Callable[..., DataFrame]:
    """The job that runs ``plan`` over the tables of a folder; ``defaults`` names its further parameters in the plan's order."""

    @wraps(plan)
    def job(spark: SparkSession, source_dir: str, *args, **given) -> DataFrame:
        params = defaults | dict(zip(defaults, args)) | given
        if len(args) > len(defaults) or params.keys() != defaults.keys():
            raise TypeError(f"{plan.__name__} takes {', '.join(defaults) or 'no parameters'}")
        return plan(_u(spark, source_dir), *params.values())

    return job


# -- analytical queries ----------------------------------------------------------

students_in_course = _job(q.students_in_course, course_code="GEN100")
instructor_average_class_size = _job(q.instructor_average_class_size, instructor_id=1)
instructor_average_class_size_unfilled = _job(q.instructor_average_class_size_unfilled, instructor_id=1)
department_courses = _job(q.department_courses, department_code="CS")
department_student_totals = _job(q.department_student_totals)
instructors_covering_core = _job(q.instructors_covering_core, department_code="GEN")
instructors_covering_core_by_name = _job(q.instructors_covering_core_by_name, department_code="GEN")
top_courses = _job(q.top_courses, k=10)
course_roster = _job(q.course_roster, course_code="GEN100", semester="Fall", year=2024)
instructor_class_size_averages = _job(q.instructor_class_size_averages)


# -- reports ---------------------------------------------------------------------

rollup_course_enrollments = _job(r.rollup_course_enrollments)
rollup_course_offerings = _job(r.rollup_course_offerings)
rollup_instructor_class_sizes = _job(r.rollup_instructor_class_sizes)


def enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrollments table as stored."""
    return _u(spark, source_dir).enrollments


enrollment_with_course = _job(r.enrollment_with_course)
assignment_with_course = _job(r.assignment_with_course)
flatten_student_enrollments = _job(r.flatten_student_enrollments)
flatten_instructor_terms = _job(r.flatten_instructor_terms)
email_collisions = _job(r.email_collisions)
course_code_collisions = _job(r.course_code_collisions)
namesake_instructors = _job(r.namesake_instructors)
semester_label_report = _job(r.semester_label_report)
department_core_courses = _job(r.department_core_courses)
core_coverage_by_department = _job(r.core_coverage_by_department)
students_covering_core = _job(r.students_covering_core)
courses_never_taught = _job(r.courses_never_taught)
courses_without_enrollments = _job(r.courses_without_enrollments)
students_without_enrollments = _job(r.students_without_enrollments)
instructors_without_assignments = _job(r.instructors_without_assignments)
taught_terms_without_enrollments = _job(r.taught_terms_without_enrollments)
enrolled_terms_without_instructor = _job(r.enrolled_terms_without_instructor)
top_courses_per_department = _job(r.top_courses_per_department, k=3)
course_distinct_students = _job(r.course_distinct_students)
course_retakes = _job(r.course_retakes)
enrollment_term_trend = _job(r.enrollment_term_trend)
department_term_enrollments = _job(r.department_term_enrollments)
cross_department_enrollment_share = _job(r.cross_department_enrollment_share)
student_cohort_sizes = _job(r.student_cohort_sizes)
cohort_retention = _job(r.cohort_retention)
student_course_load = _job(r.student_course_load)
late_recorded_enrollments = _job(r.late_recorded_enrollments)
instructor_teaching_load = _job(r.instructor_teaching_load)
top_instructors_by_students = _job(r.top_instructors_by_students, k=10)
instructors_teaching_outside_department = _job(r.instructors_teaching_outside_department)
department_average_class_size = _job(r.department_average_class_size)
class_size_histogram = _job(r.class_size_histogram)


# -- constraint checks -------------------------------------------------------------

check_primary_keys = _job(c.check_primary_keys)
check_unique_columns = _job(c.check_unique_columns)
check_required_columns = _job(c.check_required_columns)
check_max_lengths = _job(c.check_max_lengths)
check_foreign_keys = _job(c.check_foreign_keys)
constraint_violation_summary = _job(c.constraint_violation_summary)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write kept and rejected rows of every table, then count what was written."""
    paths = c.write_quarantine(_u(spark, source_dir), output_dir(spark, "quarantine"))
    written = {t: spark.read.schema("reasons array<string>").parquet(p) for t, p in paths.items()}
    return c.quarantine_counts(written)


# -- document collections ------------------------------------------------------------


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{output_dir(spark, 'collections')}/{name}"
    write_collection(df, path, name)
    return read_collection(spark, path, name)


def build_department_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, d.department_documents(_u(spark, source_dir)), "departments")


def build_course_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, d.course_documents(_u(spark, source_dir)), "courses")


def build_student_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, d.student_documents(_u(spark, source_dir)), "students")


def build_instructor_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, d.instructor_documents(_u(spark, source_dir)), "instructors")


def migrate_university(spark: SparkSession, source_dir: str, fill_class_sizes: bool = True) -> DataFrame:
    """Write the four collections and return (collection, documents) counted from the written data."""
    paths = d.migrate(_u(spark, source_dir), output_dir(spark, "migration"), fill_class_sizes=fill_class_sizes)
    return d.collection_counts(spark, paths)


def reconcile_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the tables, then account for every source row in the collections as stored."""
    u, path = _u(spark, source_dir), output_dir(spark, "migration")
    d.migrate(u, path)
    return reconcile.reconcile_migration(u, path)


def export_document_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the tables, then export the stored collections as JSON Lines and return the lines written."""
    path = output_dir(spark, "migration")
    d.migrate(_u(spark, source_dir), path)
    return reconcile.export_documents(spark, path, output_dir(spark, "export"))


def profile_document_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the stored collections, then list the fields that are found in the exported lines."""
    export_document_collections(spark, source_dir)
    return fields.profile_exports(spark, {name: f"{output_dir(spark, 'export')}/{name}" for name in COLLECTIONS})


def restore_registry_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the tables, then build them anew from the stored collections alone."""
    path = output_dir(spark, "migration")
    d.migrate(_u(spark, source_dir), path)
    return restore.restore_registry(spark, path, output_dir(spark, "restored"))


# -- maintenance ---------------------------------------------------------------------


def dedupe_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-duplicated enrollment table and return it as written."""
    path = output_dir(spark, "enrollments_deduplicated")
    m.dedupe_enrollments(_u(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(m.dedupe_enrollments(_u(spark, source_dir)).schema).parquet(path)


dense_enrollment_keys = _job(m.dense_enrollment_keys)


def write_clustered_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write copies clustered by course and by student; return the course-clustered copy."""
    u = _u(spark, source_dir)
    paths = m.write_clustered_enrollments(u, output_dir(spark, "enrollments_clustered"))
    return spark.read.schema(u.enrollments.schema).parquet(paths["course_id"])


def course_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lookup clustered by course_code and return it as written."""
    path = output_dir(spark, "course_code_lookup")
    df = m.course_code_lookup(_u(spark, source_dir))
    from nestframe.sources.layout import write_clustered

    write_clustered(df, path, "course_code", bloom=["student_id"])
    return spark.read.schema(df.schema).parquet(path)


def students_in_courses_by_lookup(spark: SparkSession, source_dir: str, course_codes: str = "GEN100,EE244") -> DataFrame:
    """Write the lookup, then find the students of several courses (codes separated by commas) in it."""
    return m.students_in_courses_by_lookup(_u(spark, source_dir), course_code_lookup(spark, source_dir), course_codes.split(","))


def course_codes_by_lookup(spark: SparkSession, source_dir: str, student_ids: str = "1,2,3") -> DataFrame:
    """Write the lookup, then read the course codes of some students (ids separated by commas) from it."""
    return m.course_codes_by_lookup(course_code_lookup(spark, source_dir), [int(i) for i in str(student_ids).split(",")])


def write_enrollment_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write enrollments clustered by course and student at once and return them as written."""
    path = output_dir(spark, "enrollments_curve")
    u = _u(spark, source_dir)
    m.write_enrollment_curve(u, path)
    return spark.read.schema(u.enrollments.schema).parquet(path)


hot_keys = _job(skew.hot_keys)


def repair_registry_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repaired tables and report how many rows each repair changed."""
    u = _u(spark, source_dir)
    repair.write_repaired_tables(u, output_dir(spark, "repaired"))
    return repair.repair_counts(u)


# -- estimates -------------------------------------------------------------------------

approx_distinct_students_per_course = _job(est.approx_distinct_students_per_course)
approx_class_size_quantiles = _job(est.approx_class_size_quantiles)
approx_top_courses = _job(est.approx_top_courses, k=10)


# -- networks and forecasts --------------------------------------------------------------

co_teaching_groups = _job(net.co_teaching_groups)
course_pair_co_enrollment_top = _job(net.course_pair_co_enrollment_top, k=20)
forecast_offering_enrollments = _job(fc.forecast_offering_enrollments, semester="Fall", year=2026)
exam_timetable = _job(timetable.exam_timetable, semester="Fall", year=2026, slots=20)
double_registration_candidates = _job(namesakes.double_registration_candidates)
predict_returning_students = _job(retention.predict_returning_students, year=2026)
recommend_courses = _job(recommend.recommend_courses, year=2026, k=5)


# -- generated tables ----------------------------------------------------------------------


def generate_course_catalog(spark: SparkSession, source_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    from nestframe.sources.tables import read_table

    return gen.generate_course_catalog(spark, read_table(spark, source_dir, "departments"), n, seed)


def generate_people(spark: SparkSession, source_dir: str, role: str = "student", n: int | None = None, seed: int = 42) -> DataFrame:
    from nestframe.sources.tables import read_table

    return gen.generate_people(spark, read_table(spark, source_dir, "departments"), role, n, seed)


def generate_enrollments(spark: SparkSession, source_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    from nestframe.sources.tables import read_table

    return gen.generate_enrollments(spark, read_table(spark, source_dir, "students"), read_table(spark, source_dir, "courses"), n, seed)


def generate_teaching_assignments(spark: SparkSession, source_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    from nestframe.sources.tables import read_table

    return gen.generate_teaching_assignments(
        spark, read_table(spark, source_dir, "instructors"), read_table(spark, source_dir, "courses"), n, seed
    )


def generate_registry(spark: SparkSession, source_dir: str, size: int = 1000, skew: float = 1, seed: int = 42) -> DataFrame:
    """Write all six tables of a made-up registry over the given departments, and count the enrollments of its courses."""
    return gen.generate_registry(spark, _u(spark, source_dir).departments, output_dir(spark, "generated"), size, skew, seed)


def load_relational_tables(spark: SparkSession, source_dir: str, database: str = "registry") -> DataFrame:
    """Load the six tables into the session catalog, parents before children; (table_name, rows) loaded."""
    return suite.load_catalog_tables(_u(spark, source_dir).tables(), database, output_dir(spark, "catalog"))


# -- single building blocks ------------------------------------------------------------

scan_query = _job(prim.scan_query)
join_course_department = _job(prim.join_course_department)
join_student_department = _job(prim.join_student_department)
join_instructor_department = _job(prim.join_instructor_department)
join_enrollment_course = _job(prim.join_enrollment_course)
embed_struct = _job(prim.embed_struct)
nest = _job(prim.nest)
nest_two_level = _job(prim.nest_two_level)
count_by_element = _job(prim.count_by_element)
count_by_nested_key = _job(prim.count_by_nested_key)
count_by_composite_key = _job(prim.count_by_composite_key)
update_set = _job(prim.update_set)
first_row = _job(prim.first_row)
full_name = _job(prim.full_name)
filter_elements = _job(prim.filter_elements)
array_length = _job(prim.array_length)


def _parse(value: str):
    for cast in (int, float):
        try:
            return cast(value)
        except ValueError:
            pass
    return value


def main(argv: list[str]) -> int:
    from nestframe.session import build_session

    if len(argv) < 2:
        print(__doc__)
        return 2
    job = globals().get(argv[0])
    if job is None or argv[0].startswith("_"):
        print(f"unknown job {argv[0]}")
        return 2
    params = dict(a.split("=", 1) for a in argv[2:])
    spark = build_session(f"nestframe-{argv[0]}")
    job(spark, argv[1], **{k: _parse(v) for k, v in params.items()}).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
