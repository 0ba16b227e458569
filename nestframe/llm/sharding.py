"""Cut documents into shards of nearly equal size, keeping equal texts together.

Texts are ordered by hash and the hash space is cut into a fixed number of
cells, so equal texts share a cell whatever the corpus holds.  Cells are the
atomic groups: a binary search finds the smallest capacity at which filling
shards greedily, cell by cell, needs no more shards than asked for.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.llm.running import running_totals

#: Bits of the text hash that name a cell: 65,536 totals at most reach the driver, whatever the input's size.
CELL_BITS = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity at which ``sizes``, kept in order, fit into ``shards`` contiguous shards."""
    ends = list(accumulate(sizes))

    def fits(capacity: int) -> bool:
        filled, at = 0, 0
        for _ in range(shards):
            at = bisect_right(ends, filled + capacity, at)
            if at == len(ends):
                return True
            filled = ends[at - 1] if at else 0
        return False

    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... start, as indexes into ``sizes``; no shard exceeds the smallest capacity.

    Among the cuts which that capacity allows, each shard takes the one
    nearest to an even share of what is left.  So one very large group does not
    leave the last shards empty.
    """
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    needed = [len(sizes)]  # needed[k]: the first index from which the rest fits into k shards
    for _ in range(shards):
        needed.append(bisect_left(ends, ends[needed[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, even, at)
        if near > at and even - ends[near - 1] < ends[min(near, len(sizes))] - even:
            near -= 1
        at = min(max(near, needed[left], at), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def stored_size(text: str) -> Column:
    """UTF-8 bytes of a text plus an 8-byte length; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def assign_shards(docs: DataFrame, shards: int, size: Column, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (its place in the shard, gapless from 0).

    Equal texts share a shard, and null counts as empty, so a text that makes up more
    than an even share makes its shard larger.  Repeated rows take a slot
    each.  Columns named ``shard`` or ``slot`` are replaced.  An empty table
    stays empty.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    hashed = F.xxhash64(F.coalesce(text, F.lit("")))
    rows = docs.select(F.struct(*kept).alias("__row"), F.shiftright(hashed, 64 - CELL_BITS).alias("__cell"), size.alias("__size"), F.xxhash64(id_col, hashed).alias("__order"))
    cells = sorted(tuple(r) for r in rows.groupBy("__cell").agg(F.sum("__size")).collect())
    starts = [cells[at][0] if at < len(cells) else 1 << CELL_BITS for at in cut_points([n for _, n in cells], shards)]
    shard = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<long>"), lambda start: start <= F.col("__cell")))
    rows = rows.select("__row", "__order", shard.alias("shard"), F.lit(1).alias("__one"))
    return running_totals(rows, "shard", ["__order"], "__one", "slot").select("__row.*", "shard", "slot")
