"""Find the keys that hold a large share of a table, before a join or grouping on them gathers it in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.plans.university import University
from nestframe.schemas import FOREIGN_KEYS, TABLES


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> list[tuple[str, object, int]]:
    """(column, value, rows) for every non-null value that at least ``share`` of all rows hold, with exact counts.

    A first pass keeps a bounded number of counters for each column, however
    many values it has, as Misra and Gries do; no value with such a share can
    slip through them.  A second pass counts the candidates that are left.
    """
    # A counter is off by at most 3.5 / tracked of the rows, less than half the share, so twice as many candidates suffice.
    wanted, tracked = math.ceil(2 / share) + 1, math.ceil(16 / share)
    sketches = [F.expr(f"approx_top_k(`{c}`, {wanted}, {tracked})").alias(c) for c in columns]
    found = df.agg(F.count(F.lit(1)).alias("__rows"), *sketches).first()
    candidates = [(c, item["item"]) for c in columns for item in found[c] or [] if item["item"] is not None]
    if not candidates:
        return []
    counts = df.agg(*(F.count_if(F.col(c) == F.lit(v)).alias(str(n)) for n, (c, v) in enumerate(candidates))).first()
    return [(c, v, n) for (c, v), n in zip(candidates, counts) if n >= share * found["__rows"]]


def hot_keys(u: University, share: float = 0.05) -> DataFrame:
    """(table_name, column_name, value, row_count): references that at least ``share`` of a table's rows have in common."""
    rows = []
    for table in TABLES:
        columns = [c for t, c, _ in FOREIGN_KEYS if t == table]
        if columns:
            rows += [(table, *found) for found in frequent_values(u.table(table), columns, share)]
    return u.spark.createDataFrame(rows, "table_name string, column_name string, value long, row_count long")


HOT_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS row_count FROM {t}
        WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 0.05 * (SELECT count(*) FROM {t})"""
    for t, c, _ in FOREIGN_KEYS
)
