"""Integrity checks re-aimed from the source DDL, and dense surrogate keys.

Each check returns a DataFrame of violations (or counts), computed by grouped
aggregations and anti joins; none collects table data.  Checks that need one
pass over a table do all of its columns in that pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.numbering import number_within_groups


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column, zeros included, in one pass over ``df``."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0)).cast("long").alias(c) for c in columns])
    return agg.unpivot([], columns, "column_name", "null_count")


def check_max_length(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """(row_key, column_name, length) for text longer than its limit, in code points; one scan for all columns."""
    over = [
        F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("length")))
        for c, n in limits.items()
    ]
    return (
        df.select(F.col(key).alias("row_key"), F.explode(F.filter(F.array(*over), lambda x: x.isNotNull())).alias("v"))
        .select("row_key", "v.column_name", F.col("v.length").cast("int").alias("length"))
        .distinct()
    )


def check_foreign_key(child: DataFrame, key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(row_key, missing_value) for distinct child rows whose non-null reference matches no parent key."""
    parents = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
    return (
        child.where(F.col(column).isNotNull())
        .join(parents, F.col(column) == F.col("__pk"), "left_anti")
        .select(F.col(key).alias("row_key"), F.col(column).alias("missing_value"))
        .distinct()
    )


def assign_surrogate_key(df: DataFrame, order_by: str, name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """``df`` plus a key numbering its rows 1..N along ascending ``order_by``, which must be unique.

    Rows are range-partitioned and numbered by position plus the row count
    of earlier partitions (see ``number_within_groups``); no global window
    sends the table through one task.
    """
    return number_within_groups(df, [], [order_by], name, partitions)
