"""Weighted draws by alias tables.

An alias table cuts the total weight into as many equal cells as there are
items.  Each cell belongs to one item up to a threshold and to another one beyond
it, so a draw picks a cell and a side, whatever the weights.  As all cells
are equally likely, draws of a very heavy item meet no hot key in the join.

Items are dealt into blocks.  Each block gets its own table, and a small table
over the blocks' weights chooses among them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import uniform_draw
from nestframe.operators.integrity import assign_surrogate_key
from nestframe.session import materialize

#: Items that share an alias table.
BLOCK_ITEMS = 4096
#: Draws that choose a side of a cell are cut to so many steps.
STEPS = 1 << 53


def alias_cells(weights: Sequence[float]) -> tuple[list[float], list[int]]:
    """The threshold of each item's cell, from 0 to 1, and the item beyond it."""
    mean = sum(weights) / len(weights)
    share = [w / mean for w in weights]
    beyond = list(range(len(share)))
    light, heavy = [i for i, s in enumerate(share) if s < 1], [i for i, s in enumerate(share) if s >= 1]
    while light and heavy:
        small, large = light.pop(), heavy[-1]
        beyond[small] = large
        share[large] -= 1 - share[small]
        if share[large] < 1:
            light.append(heavy.pop())
    for left in (*light, *heavy):  # full cells, but for rounding
        share[left] = 1.0
    return share, beyond


def _side(seed: int, tag: str, row: str) -> Column:
    return uniform_draw(seed, tag, row, STEPS) / F.lit(float(STEPS)) < F.col("threshold")


def draw_weighted(rows: DataFrame, row: str, items: DataFrame, item: str, weight: str, seed: int, tag: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``rows`` plus ``item``, drawn for each row with replacement and in proportion to ``weight``.

    ``row`` identifies the rows.  ``items`` holds distinct items with weights of 0 or more, at
    least one of them positive; the others are never drawn.  The draw depends on the
    arguments alone, not on how the cluster holds the rows.
    """
    numbered = assign_surrogate_key(items.where(F.col(weight) > 0).select(F.col(item).alias("item"), F.col(weight).cast("double").alias("weight")), "item", "number")
    blocked = numbered.select(F.floor((F.col("number") - 1) / block_items).cast("int").alias("block"), "number", "item", "weight")

    def cells(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("number", ignore_index=True)
        share, beyond = alias_cells(block["weight"].tolist())
        return pd.DataFrame(
            {"block": block["block"], "cell": block.index, "threshold": share, "own": block["item"], "beyond": block["item"].to_numpy()[beyond], "total": block["weight"].sum(), "size": len(block)}
        )

    kind = items.schema[item].dataType.simpleString()
    table = materialize(blocked.groupBy("block").applyInPandas(cells, f"block int, cell int, threshold double, own {kind}, beyond {kind}, total double, size int"), "alias-cells")
    blocks = table.where("cell = 0").select("block", "total", "size").orderBy("block").collect()  # one row for each block
    if not blocks:
        raise ValueError(f"cannot draw {item}: no item has a weight")
    share, beyond = alias_cells([b.total for b in blocks])
    choices = [(k, share[k], k, blocks[k].size, beyond[k], blocks[beyond[k]].size) for k in range(len(blocks))]
    chooser = rows.sparkSession.createDataFrame(choices, "choice int, threshold double, own int, own_size int, beyond int, beyond_size int")

    first = uniform_draw(seed, f"{tag}.block", row, len(blocks)).cast("int")
    placed = rows.withColumn("__choice", first).join(chooser, F.col("__choice") == F.col("choice"))
    inside = _side(seed, f"{tag}.block.side", row)
    placed = placed.select(*rows.columns, F.when(inside, F.col("own")).otherwise(F.col("beyond")).alias("__block"), F.when(inside, F.col("own_size")).otherwise(F.col("beyond_size")).alias("__size"))
    placed = placed.withColumn("__cell", uniform_draw(seed, f"{tag}.cell", row, F.col("__size")).cast("int"))
    drawn = placed.join(table.select("block", "cell", "threshold", "own", "beyond"), (F.col("__block") == F.col("block")) & (F.col("__cell") == F.col("cell")))
    return drawn.select(*rows.columns, F.when(_side(seed, f"{tag}.cell.side", row), F.col("own")).otherwise(F.col("beyond")).alias(item))
