"""Mix sources to target weights along a curriculum.

Every source has a weight schedule over the training run, which may rise and
fall.  The area under a schedule is the source's weight in the whole mix, and
the mix takes as many words as the corpus holds.  A source is read in hashed
order, again from its start when its target exceeds it, until its target is
met.  A document's place in that stream is a share of the source's demand;
inverting the cumulative demand turns it into the moment of training at which
the document is due.  Sorting by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestframe.llm.running import running_totals

#: (moment from 0 to 1, weight) knots, joined by straight lines.
Schedule = Sequence[tuple[float, float]]
ADDED = ("size", "source_size", "target", "copies", "taken", "positions")


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(schedule: Schedule) -> tuple[float, list[tuple[float, float, float, float, float]]]:
    """Area under a schedule, and (start, width, weight at start, weight at end, area before) of its segments."""
    area, out = 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 <= t0 or min(w0, w1) < 0:
            raise ValueError("a schedule needs rising moments and weights of 0 or more")
        out.append((float(t0), float(t1 - t0), float(w0), float(w1), area))
        area += (w0 + w1) / 2 * (t1 - t0)
    if area <= 0:
        raise ValueError("a schedule needs a positive weight somewhere")
    return area, out


def _source_targets(docs: DataFrame, source: str, schedules: Sequence[Schedule], repeats: int) -> DataFrame:
    """One row per source: its size, target words and schedule.

    Targets are shared by weight and stop at ``repeats`` times the source's
    size.  With sources in order of the share at which they stop, a source
    stops if the level reached by those after it is at least its own, so one
    pass finds the level at which the whole excess is shared out again.
    """
    parts = [_segments(s) for s in schedules]
    kind = "array<struct<start:double,width:double,w0:double,w1:double,before:double>>"
    turn = F.row_number().over(Window.orderBy(F.col("__source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*values), F.pmod("__turn", F.lit(len(parts))) + 1)
    sources = (
        docs.groupBy(F.col(source).alias("__source")).agg(F.sum("size").alias("source_size"))
        .withColumn("__turn", turn)
        .withColumn("__weight", pick([F.lit(area) for area, _ in parts]))
        .withColumn("__schedule", pick([F.array(*[F.struct(*map(F.lit, s)) for s in segments]).cast(kind) for _, segments in parts]))
        .withColumn("__cap", F.col("source_size") * repeats)
    )
    filling = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col("__source").asc_nulls_last())
    stopped = F.coalesce(F.sum("__cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - stopped) / F.sum("__weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return sources.withColumn("__level", level).select(
        "__source", "source_size", "__weight", "__schedule",
        F.least(F.col("__cap").cast("double"), F.col("__weight") * F.max("__level").over(whole)).alias("target"),
    )


def _moment(share: Column) -> Column:
    """The moment at which a schedule has spent ``share`` of its area."""
    area = share * F.col("__weight")
    segment = F.element_at(F.filter("__schedule", lambda s: s["before"] <= area), -1)
    spent = area - segment["before"]
    root = F.sqrt(F.greatest(F.lit(0.0), segment["w0"] * segment["w0"] + 2 * spent * (segment["w1"] - segment["w0"]) / segment["width"]))
    step = F.when(spent <= 0, 0.0).otherwise(2 * spent / (segment["w0"] + root))
    return segment["start"] + F.least(step, segment["width"])


def plan_mix(docs: DataFrame, size: Column, schedules: Sequence[Schedule], id_col: str = "doc_id", source: str = "source", repeats: int = 3) -> DataFrame:
    """``docs`` plus, for each row, what the mix takes of it.

    ``size`` is the words of a row.  ``schedules`` are dealt in turn to the
    sources in code point order, null last.  Added columns: ``size``,
    ``source_size``, ``target`` (words asked of the row's source), ``copies``
    (0 to ``repeats``), ``taken`` (``copies * size``) and ``positions`` (a
    moment from 0 to 1 for each copy).  They replace columns of the same name.

    Whole documents are taken: a copy counts if over half of it lies within
    the target, so a source misses its target by half a document at most.  Null
    sources form a source of their own, repeated rows are documents of their
    own, and a source without words is not asked for.  An empty table gives an
    empty plan.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.struct(*kept).alias("__row"), F.col(source).alias("__of"), size.alias("size"), F.xxhash64(id_col).alias("__order"))
    targets = _source_targets(rows, "__of", schedules, repeats)
    placed = running_totals(rows, "__of", ["__order", "size"], "size", "__before")
    placed = placed.join(targets, F.col("__of").eqNullSafe(F.col("__source")))
    asked = (F.col("target") - F.col("__before") - F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(repeats), F.ceil(asked)))).otherwise(0).cast("int")
    share = lambda n: F.least(F.lit(1.0), (n * F.col("source_size") + F.col("__before")) / F.col("target"))
    epochs = F.filter(F.array(*[F.lit(n) for n in range(repeats)]), lambda n: n < F.col("copies"))
    return placed.withColumn("copies", copies).select(
        "__row.*", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.transform(epochs, lambda n: _moment(share(n))).alias("positions"),
    )


def training_order(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each copy that the mix takes, range-sorted by its ``position``."""
    copies = plan.withColumn("position", F.explode("positions")).drop("positions")
    order = [F.col("position"), F.xxhash64(id_col)]
    return copies.repartitionByRange(*order).sortWithinPartitions(*order)
