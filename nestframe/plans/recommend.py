"""Recommend courses to students from what students of the same department took before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.ranking import top_k
from nestframe.plans.university import University
from nestframe.session import materialize


def _ranked(counts: DataFrame, *group: str) -> DataFrame:
    """(group..., ranked): course ids by falling ``n``, ties by smaller id; as long as the catalog at most."""
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "course_id")))
    return counts.groupBy(*group).agg(F.transform(best_first, lambda c: c["course_id"]).alias("ranked"))


def recommend_courses(u: University, year: int = 2026, k: int = 5) -> DataFrame:
    """(student_id, rank, course_id): ``k`` courses for every student who enrolled before ``year``, none of them taken yet.

    A student gets the courses that most students of the home department took,
    then those that most students of the university took, then the rest of the
    catalog.  Only enrollments of four-digit years before ``year`` are learned
    from.  Each student counts once for a course, however often it was retaken.
    """
    known = u.enrollments.where(F.col("year").between(1000, year - 1)).join(u.course_ids(), "course_id", "left_semi")
    taken = known.groupBy("student_id").agg(F.collect_set("course_id").alias("taken"))
    students = u.students.select("student_id", "department_id").dropDuplicates(["student_id"])
    taken = materialize(taken.join(students, "student_id"), "courses-taken")

    by_department = taken.select("department_id", F.explode("taken").alias("course_id")).groupBy("department_id", "course_id").agg(F.count(F.lit(1)).alias("n"))
    overall = u.course_ids().distinct().join(by_department.groupBy("course_id").agg(F.sum("n").alias("n")), "course_id", "left").fillna(0, ["n"])
    # Of a ranking nobody needs more than the courses taken and k others; half of the general one may repeat the department's.
    wanted = F.size("taken") + k
    longest = taken.agg(F.max(wanted)).first()[0] or k
    popular = [r.course_id for r in top_k(overall, [F.col("n").desc(), F.col("course_id").asc()], 2 * longest).collect()]
    local = _ranked(by_department.where(F.col("department_id").isNotNull()), "department_id")
    own = F.slice(F.coalesce("ranked", F.array().cast("array<long>")), F.lit(1), wanted)
    order = F.concat(own, F.slice(F.lit(popular).cast("array<long>"), F.lit(1), 2 * wanted))
    chosen = F.slice(F.array_except(order, "taken"), 1, k)
    picks = taken.join(local, "department_id", "left").select("student_id", F.posexplode(chosen).alias("rank", "course_id"))
    return picks.select("student_id", (F.col("rank") + 1).alias("rank"), "course_id")
