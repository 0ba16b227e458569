"""Keyed roll-ups and updates of document collections.

Counts are grouped aggregations (partial per task, then merged), so a hot key
never gathers its rows in one task.  Updates are left joins by key: rows of
the collection are never added or removed by an update.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestframe.operators.nesting import nest

MATCHED = "__matched"


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count", array: str | None = None) -> DataFrame:
    """One count per key, over rows or, with ``array``, over that array's elements."""
    if array is not None:
        df = df.select(*[c for c in df.columns if c != array], F.explode(array).alias("__el")).select(
            *[F.col(f"__el.{k}").alias(k) if isinstance(k, str) else k for k in keys]
        )
        keys = df.columns
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def update_set(df: DataFrame, updates: DataFrame, on: str | Sequence[str], fields: Mapping[str, str]) -> DataFrame:
    """Rows and schema of ``df`` with ``fields`` replaced where ``updates`` has the key.

    ``fields`` maps a column of ``df`` to the column of ``updates`` holding its
    new value.  ``updates`` must hold at most one row per key.  A match flag
    tells "set to null" apart from "no update"; unknown keys are ignored.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = updates.select(*keys, *[F.col(v).alias(f"__new_{k}") for k, v in fields.items()]).withColumn(MATCHED, F.lit(True))
    joined = df.join(right, keys, "left")
    out = []
    for c in df.columns:
        if c in fields:
            out.append(F.when(F.col(MATCHED), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_push(
    df: DataFrame,
    additions: DataFrame,
    on: str,
    array: str,
    fields: Mapping[str, str | Column],
    order_by: Sequence[str | Column],
    additions_key: str | None = None,
) -> DataFrame:
    """Rows and schema of ``df`` with new elements appended after the old ones, in ``order_by`` order.

    Additions are nested per key first, so the join fans out to at most one
    row per document.  Documents without additions keep their array.
    """
    element_type = df.schema[array].dataType
    grouped = nest(additions, additions_key or on, "__push", fields, order_by)
    if additions_key and additions_key != on:
        grouped = grouped.withColumnRenamed(additions_key, on)
    joined = df.join(grouped, on, "left")
    pushed = F.concat(F.col(array), F.coalesce(F.col("__push"), F.array().cast(element_type)))
    assert isinstance(element_type, T.ArrayType)
    return joined.select(*[pushed.cast(element_type).alias(c) if c == array else F.col(c) for c in df.columns])
