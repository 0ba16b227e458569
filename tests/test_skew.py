"""Exact results when one key holds a large share of the rows (made-up rows built by the test)."""

from pyspark.sql import functions as F

from nestframe.operators.numbering import number_within_groups
from nestframe.plans import documents as d
from nestframe.plans import reports as r
from nestframe.plans.university import University

SCHEMAS = {
    "departments": "department_id bigint, department_name string, department_code string",
    "courses": "course_id bigint, course_code string, course_name string, department_id bigint, is_core boolean",
    "students": "student_id bigint, first_name string, last_name string, email string, department_id bigint",
    "instructors": "instructor_id bigint, first_name string, last_name string, email string, department_id bigint",
    "teaching_assignments": "assignment_id bigint, instructor_id bigint, course_id bigint, semester string, year int",
}


def skewed_registry(spark):
    # Student 1 holds 6000 of the 6300 distinct enrollments; enrollment 7 is re-delivered 3000 times.
    hot = spark.range(1, 6001).select(
        F.col("id").alias("enrollment_id"), F.lit(1).cast("long").alias("student_id"),
        (F.col("id") % 3 + 1).alias("course_id"), F.lit("Fall"), (F.lit(2015) + F.col("id") % 10).cast("int").alias("year"),
    ).toDF("enrollment_id", "student_id", "course_id", "semester", "year")
    cold = spark.range(6001, 6301).select(
        F.col("id").alias("enrollment_id"), (F.col("id") % 20 + 2).alias("student_id"), F.lit(2).cast("long").alias("course_id"),
        F.lit("Spring"), F.lit(2020),
    ).toDF("enrollment_id", "student_id", "course_id", "semester", "year")
    copies = spark.range(3000).select(
        F.lit(7).cast("long").alias("enrollment_id"), F.lit(1).cast("long").alias("student_id"), F.lit(2).cast("long").alias("course_id"),
        F.lit("Fall").alias("semester"), F.lit(2022).cast("int").alias("year"),
    )
    enrollments = hot.unionByName(cold).unionByName(copies).repartition(11)
    t = {
        "departments": spark.createDataFrame([(1, "Astronomy", "AS")], SCHEMAS["departments"]),
        "courses": spark.createDataFrame([(1, "AS101", "Orbits", 1, True), (2, "AS102", "Optics", 1, True), (3, "AS103", "Comets", 1, False)], SCHEMAS["courses"]),
        "students": spark.createDataFrame([(i, f"S{i}", "X", f"s{i}@example.edu", 1) for i in range(1, 22)], SCHEMAS["students"]),
        "instructors": spark.createDataFrame([(1, "Di", "Wu", "i1@example.edu", 1)], SCHEMAS["instructors"]),
        "enrollments": enrollments,
        "teaching_assignments": spark.createDataFrame([(1, 1, 1, "Fall", 2016)], SCHEMAS["teaching_assignments"]),
    }
    return University.of(t)


def test_hot_group_is_numbered_exactly_across_partitions(spark):
    u = skewed_registry(spark)
    rows = u.enrollments_distinct()
    numbered = number_within_groups(rows, ["student_id"], ["enrollment_id"], "n", partitions=16)
    hot = numbered.where("student_id = 1").select("enrollment_id", "n").orderBy("enrollment_id").collect()
    assert [x.n for x in hot] == list(range(1, 6001))
    assert [x.enrollment_id for x in hot] == list(range(1, 6001))
    assert numbered.count() == 6300


def test_hot_copies_count_once(spark):
    u = skewed_registry(spark)
    totals = {x.course_id: x.total_enrollments for x in r.rollup_course_enrollments(u).collect()}
    assert totals == {1: 2000, 2: 2000 + 300, 3: 2000}
    docs = {x["_id"]: x for x in d.student_documents(u).collect()}
    assert len(docs[1]["enrollments"]) == 6000
    flat = r.flatten_student_enrollments(u).where("student_id = 1").agg(F.max("position"), F.count(F.lit(1))).first()
    assert tuple(flat) == (6000, 6000)
    sized = {x.assignment_id: x.num_students for x in r.rollup_instructor_class_sizes(u).collect()}
    assert sized == {1: 200}


def test_enrollments_reach_their_student_in_one_exchange(spark):
    rows = d.enrollments_by_student(u := skewed_registry(spark), u.enrollments.coalesce(1), copies=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(student_id") == 1 and "Exchange hashpartitioning(enrollment_id" not in plan
    assert rows.count() == 6300
