"""Running totals within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the order hash that name a block: a group is split over up to 4,096 window partitions.
BLOCK_BITS = 12


def running_totals(df: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``order[0]`` must be a 64-bit hash that spreads the rows of a group; the
    other order columns break its ties.  The leading bits of the hash cut each
    group into blocks.  Blocks are summed first, then every block is sorted on
    its own and starts at the total of the blocks before it, so the result is
    that of one sort by the whole hash, however many blocks there are.  Nulls
    in ``group`` form one group.  Rows that tie in every order column are
    numbered in any order.
    """
    block = F.shiftright(F.col(order[0]), 64 - BLOCK_BITS)
    blocks = df.groupBy(F.col(group).alias("__group"), block.alias("__from")).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy("__group").orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("__group", "__from", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    earlier = Window.partitionBy(group, "__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total: Column = F.col("__start") + F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return (
        df.withColumn("__block", block)
        .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__block") == F.col("__from")))
        .withColumn(name, total)
        .select(*df.columns, name)
    )
