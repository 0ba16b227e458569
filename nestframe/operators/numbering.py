"""Row numbers within groups (and over a whole table) without a per-group window.

A window partitioned by group sends every row of a group to one task, so a
group holding a third of all rows is sorted by one task.  Here rows are
range-partitioned on (group, order), which splits a large group across many
partitions, and materialized in the checkpoint folder so the sampled range
boundaries and row positions stay fixed.  Each row's number is its position
within its (partition, group) run plus the row count of the same group in
earlier partitions.  The per-(partition, group) counts have one row per
group per partition it spans, so the only window left runs over at most as
many rows per group as there are partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.session import cut_lineage, shuffle_partitions


def number_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... along ``order`` within each ``group`` (the whole table when ``group`` is empty).

    (group, order) must identify rows uniquely, so that the numbering is a
    total order; nulls in the order columns sort first.
    """
    group, order = list(group), list(order)
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    keys = [F.col(c) for c in group + order]
    ranged = cut_lineage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    mask = (1 << 33) - 1
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id()).select(
        "*", F.shiftright("__mid", 33).alias("__pid"), F.col("__mid").bitwiseAND(F.lit(mask)).alias("__pos")
    ).drop("__mid")
    runs = tagged.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    earlier = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("__pid").alias("__rpid"),
        *[F.col(c).alias(f"__g{i}") for i, c in enumerate(group)],
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"),
    )
    # Null group values must meet their own run, so the join treats nulls as equal.
    cond = [F.col("__pid") == F.col("__rpid")] + [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(group)]
    number = (F.col("__off") + F.col("__pos") - F.col("__first") + 1).cast("long")
    return tagged.join(runs, cond).select(*df.columns, number.alias(name))
