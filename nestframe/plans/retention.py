"""How likely students are to come back, learned from those who were at the same point before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.functions.columns import normalized_key
from nestframe.plans.university import University
from nestframe.schemas import SEMESTERS

#: Observations that the general rate counts for beside those of a group, which matters for small groups.
PRIOR = 1.0


def active_years(u: University, before: int) -> DataFrame:
    """(student_id, year, age, last_season, returned) for each four-digit year ``before`` the given one in which a student enrolled.

    ``age`` counts the years since the student's first one, ``last_season`` is the
    place in the year of the last semester with an enrollment, and ``returned``
    tells whether the student enrolled in the next year too.
    """
    season = F.array_position(F.lit([s.lower() for s in SEMESTERS]), normalized_key("semester"))
    rows = u.enrollments.where(F.col("year").between(1000, before - 1)).join(u.student_ids(), "student_id", "left_semi").join(u.course_ids(), "course_id", "left_semi")
    years = rows.groupBy("student_id", "year").agg(F.coalesce(F.max(season), F.lit(0)).alias("last_season"))
    student = Window.partitionBy("student_id").orderBy("year")  # a row for each year
    returned = F.coalesce(F.lead("year").over(student) == F.col("year") + 1, F.lit(False))
    return years.select("student_id", "year", (F.col("year") - F.min("year").over(student)).alias("age"), "last_season", returned.alias("returned"))


def predict_returning_students(u: University, year: int = 2026) -> DataFrame:
    """(student_id, return_probability): the chance of every student active in the year before ``year`` to be active in it.

    Students are compared with those of all earlier years who had studied as
    long and had enrolled up to the same season.  Enrollments of ``year`` and
    later are not looked at.
    """
    history = active_years(u, year)
    known = history.where(F.col("year") < year - 1).groupBy("age", "last_season").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("came"))
    students, came = known.agg(F.sum("n"), F.sum("came")).first()
    general = came / students if students else 0.5
    chance = (F.coalesce("came", F.lit(0)) + PRIOR * general) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return history.where(F.col("year") == year - 1).join(known, ["age", "last_season"], "left").select("student_id", chance.alias("return_probability"))
