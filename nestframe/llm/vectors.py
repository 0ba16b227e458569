"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

Vectors are scaled to unit length, where a cosine is a distance.  A table
projects them on random Gaussian directions, quantises each projection into
steps, and puts vectors with equal steps into one bucket.  Two vectors above the
threshold share a bucket in some table with the stated probability.  Vectors
that meet are first compared by a short sign sketch, and what is left by their
exact cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.llm.grouping import bounded_groups
from nestframe.operators.graph import link_components
from nestframe.session import materialize

#: Width of a quantisation step on the unit sphere.
STEP = 1.5
SKETCH_WORDS = 2
ADDED = ("n_links", "component_id", "kept")


def collision_probability(distance: float, step: float = STEP) -> float:
    """Chance that two points at ``distance`` fall into the same step of one random projection."""
    if distance <= 0:
        return 1.0
    r = step / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections for each table, and tables, so that buckets hold few strangers and pairs at the threshold are found with ``recall``."""
    near, far = collision_probability(math.sqrt(2 - 2 * min_cosine)), collision_probability(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(rows, 2)) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**projections)))


def _bucket(dims: int, projections: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        directions, offsets = rng.standard_normal((dims, projections * tables)), rng.uniform(0, STEP, projections * tables)
        signs, mix = rng.standard_normal((dims, 64 * SKETCH_WORDS)), rng.integers(1, 1 << 62, projections, dtype=np.int64) | 1
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                v = np.array(part["v"].to_pylist(), np.float64).reshape(part.num_rows, dims)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                steps = np.floor((v @ directions + offsets) / STEP).astype(np.int64).reshape(len(v), tables, projections)
                keys = (steps * mix).sum(axis=2) * 1024 + np.arange(tables) % 1024
                sketch = np.packbits(v @ signs > 0, axis=1).view(np.int64)
                rows = pa.array([list(k) for k in keys], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["c"], pa.array(sketch[:, 0]), pa.array(sketch[:, 1]), rows], ["c", "s0", "s1", "buckets"])

    return run


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.array([tuple(m.values()) for m in side.as_py()], np.int64).reshape(-1, 3) for side in (left, right))
                y = y if len(y) else x
                x_bits, y_bits = x.view(np.uint64), y.view(np.uint64)
                for at in range(0, len(x), 512):
                    part = x[at : at + 512]
                    bits = sum(np.bitwise_count(x_bits[at : at + 512, None, k] ^ y_bits[None, :, k]).astype(np.int16) for k in (1, 2))
                    a, b = np.nonzero(bits <= max_bits)
                    a, b = part[a, 0], y[b, 0]
                    a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                    met = np.unique(np.stack([a, b], 1), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(met[:, 0]), pa.array(met[:, 1])], ["a", "b"])

    return run


def _cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = (np.array(batch[c].to_pylist(), np.float64).reshape(batch.num_rows, -1) for c in ("v", "w"))
        found = np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)) if batch.num_rows else np.empty(0)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found)], ["a", "b", "cosine"])


def link_vectors(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.99, vector: str = "embedding", id_col: str = "vec_id", seed: int = 1) -> DataFrame:
    """``vectors`` plus ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``
    that were found, each pair at the threshold with a chance of ``recall`` or
    more.  ``component_id`` is the smallest id reachable over links, and ``kept``
    says whether it is the row's own.  Equal vectors are compared as one.  Rows
    whose vector is null, zero, of another length than most, or holds null or
    non-finite components link with nothing.  Columns with the names of added
    ones are replaced.
    """
    kept = [c for c in vectors.columns if c not in ADDED]
    v = F.col(vector)
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    key = F.when(usable, F.struct(F.xxhash64(v).alias("a"), F.xxhash64(F.lit(1), v).alias("b")))
    rows = vectors.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), v.alias("v"), F.size(v).alias("dims"), key.alias("key"))
    lengths = rows.where("key IS NOT NULL").groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    dims, count = lengths or (1, 0)
    rows = rows.withColumn("key", F.when(F.col("dims") == dims, F.col("key")))
    grouped = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
    classes = materialize(grouped.select("key", "first", "copies", "v", F.col("key.a").alias("c")), "vector-classes")

    projections, tables = table_plan(count, min_cosine, recall)
    buckets = classes.select("c", "v").mapInArrow(_bucket(dims, projections, tables, seed), "c long, s0 long, s1 long, buckets array<long>")
    postings = buckets.select(F.posexplode("buckets").alias("table", "bucket"), F.struct("c", "s0", "s1").alias("member"))
    postings = postings.select(F.struct("table", "bucket").alias("posting"), "member")
    expected = 64 * SKETCH_WORDS * math.acos(min_cosine) / math.pi
    sketch_bits = math.ceil(expected + 5 * math.sqrt(expected))  # five standard deviations above what a pair at the threshold shows
    met = bounded_groups(postings, "posting", "member").mapInArrow(_compare(sketch_bits), "a long, b long").distinct()
    ends = met.join(classes.select(F.col("c").alias("a"), "v"), "a").join(classes.select(F.col("c").alias("b"), F.col("v").alias("w")), "b")
    links = materialize(ends.select("a", "b", "v", "w").mapInArrow(_cosine, "a long, b long, cosine double").where(F.col("cosine") >= min_cosine), "vector-links")

    both = links.select(F.col("a").alias("c"), F.col("b").alias("other")).union(links.select("b", "a"))
    others = both.join(classes.select(F.col("c").alias("other"), "copies"), "other").groupBy("c").agg(F.sum("copies").alias("linked"))
    rooted = classes.select("key", "c", "first", "copies").join(link_components(links, "a", "b", "c", "root"), "c", "left").withColumn("root", F.coalesce("root", "c"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(smallest, "root").join(others, "c", "left")
    named = named.select(F.col("key").alias("found"), "component", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"))
    joined = rows.join(named, F.col("key") == F.col("found"), "left")
    component = F.coalesce("component", "id")
    return joined.select("row.*", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
