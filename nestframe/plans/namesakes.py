"""Find people who may be registered twice under slightly different names.

Two names that differ in one replaced character are equal once the character at
that place is left out of both.  Two that differ by an inserted one are equal
once it is left out of the longer.  So names meet in equi-joins on what is left
of them, and every pair that meets is a result: no strangers are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.plans.university import University


def registered_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name in lower case, without outer spaces; a null or empty part is left out with its space."""
    part = lambda c: F.nullif(F.trim(c), F.lit(""))
    return F.lower(F.concat_ws(" ", part(first), part(last)))


def one_character_apart(names: DataFrame, name: str) -> DataFrame:
    """(name_a, name_b) of all distinct ``names`` that one inserted, removed or replaced character turns into each other.

    Each pair appears once, the smaller name first.  A name of n characters is
    looked up n times, however many others are close to it.
    """
    each = names.select(F.col(name).alias("name")).where("name IS NOT NULL").distinct()
    places = F.sequence(F.lit(1), F.length("name"))
    left = F.transform(places, lambda i: F.struct(i.alias("at"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest")))
    shortened = each.where(F.length("name") > 0).select("name", F.inline(left))
    other = shortened.select(F.col("name").alias("other"), "at", "rest")
    replaced = shortened.join(other, ["at", "rest"]).where(F.col("name") < F.col("other")).select("name", "other")
    inserted = shortened.select(F.col("name").alias("other"), F.col("rest").alias("name")).distinct().join(each, "name").select("name", "other")
    return replaced.union(inserted).select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"))


def double_registration_candidates(u: University) -> DataFrame:
    """(name_a, name_b, student_ids_a, student_ids_b): names of students that differ in one character, and who has them.

    Case and outer spaces do not count, accents do.  Students with equal names
    make no pair.
    """
    named = u.students.select(registered_name().alias("name"), "student_id")
    pairs = one_character_apart(named, "name")
    found = pairs.select(F.explode(F.array("name_a", "name_b")).alias("name"))
    ids = named.join(found, "name", "left_semi").groupBy("name").agg(F.array_sort(F.collect_list("student_id")).alias("ids"))
    side = lambda s: ids.select(F.col("name").alias(f"name_{s}"), F.col("ids").alias(f"student_ids_{s}"))
    return pairs.join(side("a"), "name_a").join(side("b"), "name_b").select("name_a", "name_b", "student_ids_a", "student_ids_b")
