import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.plans import checks as c
from nestframe.plans import generate as gen
from nestframe.plans.university import University
from nestframe.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_generated_registry_is_valid_and_reproducible(spark, sf001):
    depts = read_table(spark, sf001, "departments")
    courses = gen.generate_course_catalog(spark, depts, 300, 5).cache()
    students = gen.generate_people(spark, depts, "student", 500, 5).withColumnRenamed("person_id", "student_id").cache()
    instructors = gen.generate_people(spark, depts, "instructor", 40, 5).withColumnRenamed("person_id", "instructor_id").cache()
    enrollments = gen.generate_enrollments(spark, students, courses, 2000, 5)
    assignments = gen.generate_teaching_assignments(spark, instructors, courses, 400, 5)
    u = University.of({"departments": depts, "courses": courses, "students": students, "instructors": instructors,
                       "enrollments": enrollments, "teaching_assignments": assignments})
    assert courses.count() == 300 and enrollments.count() == 2000 and assignments.count() == 400
    # The real departments table carries dirt of its own; the generated tables must add none.
    summary = {(r.table_name, r.column_name, r.kind): r.violations for r in c.constraint_violation_summary(u).collect()}
    assert all(v == 0 for (t, _, _), v in summary.items() if t != "departments"), summary
    assert _rows(enrollments) == _rows(gen.generate_enrollments(spark, students.repartition(7), courses.repartition(3), 2000, 5))
    assert _rows(enrollments) != _rows(gen.generate_enrollments(spark, students, courses, 2000, 6))
    sems = {r.semester for r in enrollments.select("semester").distinct().collect()}
    years = {r.year for r in enrollments.select("year").distinct().collect()}
    assert sems == {"Fall", "Spring", "Summer"} and years == {2020, 2021, 2022, 2023}


@pytest.mark.parametrize("name,rows", [("generate_course_catalog", 20), ("generate_people", 100), ("generate_enrollments", 200), ("generate_teaching_assignments", 50)])
def test_generator_jobs_default_sizes(spark, sf001, name, rows):
    df = getattr(jobs, name)(spark, sf001)
    assert df.count() == rows
    assert df.select(df.columns[0]).distinct().count() == rows
    assert df.where(F.greatest(*[F.col(x).isNull() for x in df.columns])).count() == 0
