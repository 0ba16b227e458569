"""Nesting operators: look up parent columns, embed them as structs, group children into ordered arrays.

Arrays are built by one grouped aggregation per parent and sorted inside the
aggregate on an explicit order key, so their order never depends on the
shuffle.  Parents without children get an empty array, never null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FIELD = "__order"


def _cols(fields: Mapping[str, str | Column]) -> list[Column]:
    return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str], fields: Mapping[str, str | Column], how: str = "inner") -> DataFrame:
    """``df`` plus columns looked up in ``dim``; ``dim`` must be unique on ``on``.

    An inner lookup drops rows whose reference is null or unknown, as the
    relational extract does.  The join strategy is left to the planner: a
    small dimension is broadcast by its measured size, a large one is shuffled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = dim.select(*[F.col(k) for k in keys], *_cols(fields))
    return df.join(right, keys, how)


def embed_struct(df: DataFrame, name: str, fields: Mapping[str, str | Column]) -> DataFrame:
    """``df`` plus one struct column built from ``fields`` (output name -> input column)."""
    return df.withColumn(name, F.struct(*_cols(fields)))


def nest(
    df: DataFrame,
    by: str | Sequence[str],
    name: str,
    fields: Mapping[str, str | Column],
    order_by: Sequence[str | Column],
    distinct: bool = False,
    exchanged: bool = False,
) -> DataFrame:
    """One row per ``by`` with the children as an array of structs ordered by ``order_by``.

    The order columns travel as the leading struct fields so that
    ``sort_array`` orders the elements, and are dropped afterwards.  With
    ``distinct`` identical elements (order key included) are kept once, which
    removes re-delivered copies of a child without a separate shuffle.
    ``exchanged`` says that ``df`` is partitioned by ``by`` already.
    """
    keys = [by] if isinstance(by, str) else list(by)
    order = [(F.col(c) if isinstance(c, str) else c).alias(f"{ORDER_FIELD}{i}") for i, c in enumerate(order_by)]
    element = F.struct(*order, *_cols(fields))
    collected = F.collect_set(element) if distinct else F.collect_list(element)
    names = list(fields)
    strip = F.transform(F.sort_array(collected), lambda x: F.struct(*[x[f].alias(f) for f in names]))
    if distinct:
        # A set drops copies map-side, so a parent's re-delivered rows are
        # collapsed by every task before the exchange.
        return df.groupBy(*keys).agg(strip.alias(name))
    # A plain list combines nothing map-side, so rows are exchanged by parent
    # first and the whole aggregation runs after the shuffle.
    return (df if exchanged else df.repartition(*keys)).groupBy(*keys).agg(strip.alias(name))


def attach_children(
    parents: DataFrame, nested: DataFrame, on: str | Sequence[str], name: str, element_type: T.DataType, nested_key: str | Sequence[str] | None = None
) -> DataFrame:
    """Every parent once, with its nested array or ``[]`` when it has none."""
    keys = [on] if isinstance(on, str) else list(on)
    if nested_key is not None:
        nk = [nested_key] if isinstance(nested_key, str) else list(nested_key)
        nested = nested.select(*[F.col(a).alias(b) for a, b in zip(nk, keys)], name)
    empty = F.array().cast(T.ArrayType(element_type))
    return parents.join(nested, keys, "left").withColumn(name, F.coalesce(F.col(name), empty))


def unnest(df: DataFrame, array: str, keep: Sequence[str] = (), fields: Sequence[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per array element with the ``keep`` columns; empty arrays give no rows.

    With ``position`` the 1-based element position is kept.  Taking named
    ``fields`` of the element prunes the nested scan to those fields.
    """
    if position:
        exploded = df.select(*keep, F.posexplode(array).alias("__pos", "__el"))
        out = [*keep, (F.col("__pos") + 1).cast("int").alias(position)]
    else:
        exploded = df.select(*keep, F.explode(array).alias("__el"))
        out = list(keep)
    if fields is None:
        return exploded.select(*out, "__el.*")
    return exploded.select(*out, *[F.col(f"__el.{f}").alias(f) for f in fields])


def nest_two_level(
    df: DataFrame,
    by: str | Sequence[str],
    child: str | Sequence[str],
    name: str,
    inner: str,
    inner_fields: Mapping[str, str | Column],
    inner_order: Sequence[str],
    child_fields: Mapping[str, str | Column],
    child_details: DataFrame | None = None,
) -> DataFrame:
    """One row per ``by`` with one element per distinct ``child``, each holding its own ordered ``inner`` array.

    Rows are first nested per (parent, child), ordered by ``inner_order``;
    children are then ordered by the smallest value of the first
    ``inner_order`` column they hold.  ``child_details``, unique on
    ``child``, supplies child columns once per child instead of once per
    row.  Both levels are grouped aggregations, so no child array depends on
    the shuffle order.
    """
    keys = [by] if isinstance(by, str) else list(by)
    kids = [child] if isinstance(child, str) else list(child)
    first = inner_order[0]
    order = [(F.col(c)).alias(f"{ORDER_FIELD}{i}") for i, c in enumerate(inner_order)]
    names = list(inner_fields)
    element = F.struct(*order, *_cols(inner_fields))
    level1 = df.groupBy(*keys, *kids).agg(
        F.min(first).alias("__first"),
        F.transform(F.sort_array(F.collect_list(element)), lambda x: F.struct(*[x[f].alias(f) for f in names])).alias(inner),
    )
    if child_details is not None:
        level1 = level1.join(child_details, kids, "inner")
    return nest(level1, keys, name, {**child_fields, inner: inner}, order_by=["__first"])


def unnest_two_level(
    df: DataFrame,
    outer: str,
    inner: str,
    keep: Sequence[str] = (),
    outer_fields: Sequence[str] = (),
    inner_fields: Sequence[str] | None = None,
    positions: tuple[str, str] | None = None,
) -> DataFrame:
    """One row per element of an array nested inside an array's elements, with the ``keep`` columns.

    ``outer_fields`` are copied from the outer element onto each row;
    ``positions`` names 1-based position columns for the outer and inner
    element.  Empty arrays at either level give no rows.
    """
    if positions:
        lvl1 = df.select(*keep, F.posexplode(outer).alias("__p1", "__o"))
        lvl2 = lvl1.select(*keep, "__p1", "__o", F.posexplode(f"__o.{inner}").alias("__p2", "__i"))
        pos_cols = [(F.col("__p1") + 1).cast("int").alias(positions[0]), (F.col("__p2") + 1).cast("int").alias(positions[1])]
    else:
        lvl1 = df.select(*keep, F.explode(outer).alias("__o"))
        lvl2 = lvl1.select(*keep, "__o", F.explode(f"__o.{inner}").alias("__i"))
        pos_cols = []
    inner_cols = [F.col("__i.*")] if inner_fields is None else [F.col(f"__i.{f}").alias(f) for f in inner_fields]
    return lvl2.select(*keep, *pos_cols, *[F.col(f"__o.{f}").alias(f) for f in outer_fields], *inner_cols)
