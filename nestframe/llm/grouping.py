"""Groups of rows that share a key, cut so that no task holds more than a bounded part of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one part of a group.
PART_ROWS = 2048


def bounded_groups(postings: DataFrame, key: str, member: str, part_rows: int = PART_ROWS) -> DataFrame:
    """(left, right) arrays of ``member`` values such that every two members of a ``key`` meet in a row.

    A group of up to ``part_rows`` members gives one row, with all members in
    ``left`` and an empty ``right``.  A larger one is dealt by hash into parts;
    each part gives such a row, and each two parts give a row with one on
    either side.  Keys with a single member give none.  ``postings`` is read
    twice and must hold each (key, member) once.
    """
    sizes = postings.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > part_rows)
    large = sizes.select(F.col(key).alias("__large"), F.ceil(F.col("__n") * 1.25 / part_rows).cast("int").alias("__parts"))
    dealt = postings.join(large, F.col(key) == F.col("__large"), "left").withColumn("__parts", F.coalesce("__parts", F.lit(1)))
    own = F.pmod(F.xxhash64(member, F.lit(7)), F.col("__parts")).cast("int")
    dealt = dealt.withColumn("__own", own)
    others = F.transform(F.sequence(F.lit(0), F.col("__parts") - 1), lambda p: F.struct(F.least(p, F.col("__own")).alias("a"), F.greatest(p, F.col("__own")).alias("b")))
    one = F.array(F.struct(F.col("__own").alias("a"), F.col("__own").alias("b")))
    met = dealt.select(key, member, "__own", F.explode(F.when(F.col("__parts") == 1, one).otherwise(others)).alias("__pair"))
    side = lambda at: F.collect_list(F.when(at, F.col(member)))
    groups = met.groupBy(key, "__pair").agg(
        side(F.col("__own") == F.col("__pair.a")).alias("left"), side(F.col("__own") != F.col("__pair.a")).alias("right")
    )
    return groups.where(F.size("left") + F.size("right") > 1).select("left", "right")
