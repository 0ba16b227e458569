"""Forecast each course's enrollment in a target term from its past offerings.

A course's next size in a season is predicted by a mean of all its earlier
sizes in that season, whose weights fall by a constant factor with age.  A
factor of zero repeats the latest size.  Every factor is tried on every earlier
term of the season at once, course by course.  The latest size is kept unless
another factor's gain over it is so large and steady that the next single term
should show it too.  Only those errors, one row per term, reach the driver.
"""

from __future__ import annotations

from math import sqrt
from statistics import mean, stdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import term_rank
from nestframe.plans.university import University
from nestframe.schemas import SEMESTERS

DECAYS = [0.0, 0.25, 0.5, 0.75, 1.0]


def offering_history(u: University) -> DataFrame:
    """(course_id, rank, size) for canonical terms of belonging courses, counting belonging students."""
    return (
        u.enrollments_counted()
        .join(u.courses_belonging().select("course_id"), "course_id", "left_semi")
        .withColumn("rank", term_rank())
        .where(F.col("rank").isNotNull())
        .groupBy("course_id", "rank")
        .agg(F.count(F.lit(1)).cast("double").alias("size"))
    )


def decayed_mean(sizes: Column, decay: float) -> Column:
    """Mean of an array of sizes, oldest first, in which each counts ``decay`` times as much as the next."""
    zero = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"))
    add = lambda a, size: F.struct((a["total"] * decay + size).alias("total"), (a["weight"] * decay + 1).alias("weight"))
    return F.aggregate(sizes, zero, add, lambda a: a["total"] / a["weight"])


def choose_decay(errors: list[list[float]]) -> float:
    """The decay to use, from the mean error of each of DECAYS in each earlier term."""
    best, gain = DECAYS[0], 0.0
    for k, decay in enumerate(DECAYS[1:], 1):
        gains = [term[0] - term[k] for term in errors]
        if len(gains) > 2 and mean(gains) > max(gain, 2 * stdev(gains) * sqrt(1 + 1 / len(gains))):
            best, gain = decay, mean(gains)
    return best


def forecast_offering_enrollments(u: University, semester: str = "Fall", year: int = 2026) -> DataFrame:
    """(course_id, predicted_students) for every course with an earlier offering in the target's season."""
    if semester not in SEMESTERS:
        raise ValueError(f"semester must be one of {SEMESTERS}")
    target = year * 3 + SEMESTERS.index(semester)
    season = offering_history(u).where((F.col("rank") < target) & (F.pmod("rank", F.lit(3)) == target % 3))
    courses = season.groupBy("course_id").agg(F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("offered"))
    courses = courses.select("course_id", "offered", F.col("offered.size").alias("sizes"))
    trials = courses.select("sizes", F.posexplode("offered").alias("n", "actual")).where("n > 0")
    misses = [F.avg(F.abs(decayed_mean(F.slice("sizes", F.lit(1), F.col("n")), d) - F.col("actual.size"))) for d in DECAYS]
    errors = trials.groupBy("actual.rank").agg(*misses).collect()
    decay = choose_decay([list(row[1:]) for row in errors])
    return courses.select("course_id", decayed_mean(F.col("sizes"), decay).alias("predicted_students"))
