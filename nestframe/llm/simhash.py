"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is eight bytes at eight positions.  Two fingerprints that differ
in at most three bits share at least five of these positional bytes.  The
inverted index posts each fingerprint under sets of positional bytes chosen so
that any five shared bytes contain a whole set; a set of four bytes is
so much rarer than a single one that its postings stay short.  For two fingerprints that
meet in a posting the shared positional bytes are tallied, pairs below the
guaranteed count are dropped, and the differing bits of the rest are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.llm.grouping import bounded_groups
from nestframe.operators.graph import link_components
from nestframe.session import materialize

BYTES = 8
ADDED = ("fingerprint", "component_id", "group")
#: Bytes that key a posting: few enough to find all links, and so many that postings stay short.
WIDTH = 4


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    Words stand between ASCII white space, with A-Z lower-cased.  A text with
    fewer words than ``shingle`` is one shingle, one without words has
    fingerprint 0.  Repeated shingles count as often as they occur.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist())), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def covering_sets(matches: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions such that any ``matches`` positions contain one, chosen greedily."""
    needed = {frozenset(c) for c in combinations(range(BYTES), matches)}
    sets, chosen = list(combinations(range(BYTES), width)), []
    while needed:
        best = max(sets, key=lambda t: sum(c.issuperset(t) for c in needed))
        chosen.append(best)
        needed = {c for c in needed if not c.issuperset(best)}
    return chosen


def near_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of fingerprints that pass the count filter and differ in at most ``max_bits`` bits."""
    differ = left[:, None] ^ right[None, :]
    shared = np.zeros(differ.shape, np.uint8)
    for k in range(BYTES):
        shared += (differ >> np.uint64(8 * k)) & np.uint64(255) == 0
    a, b = np.nonzero(shared >= BYTES - max_bits)
    close = np.bitwise_count(differ[a, b]) <= max_bits
    return a[close], b[close]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that join the same nodes as all of (a, b) do, without a cycle."""
    parent, kept = list(range(n)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _link(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (v.values.to_numpy(zero_copy_only=False).view(np.uint64) for v in (left, right))
                every = np.concatenate([x, y])
                for at in range(0, len(x), 512):  # bounds the pairs held at once
                    against = y if len(y) else x[at:]
                    a, b = near_pairs(x[at : at + 512], against, max_bits)
                    a, b = a + at, b + (len(x) if len(y) else at)
                    links += [(int(every[i]), int(every[j])) for i, j in _forest(a[a != b], b[a != b], len(every))]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b) links that connect all distinct ``f`` (signed 64-bit) differing in at most ``max_bits`` bits, chains included."""
    matches = BYTES - max_bits
    width = min(matches, WIDTH)
    mask = lambda positions: sum(255 << 8 * k for k in positions)
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    keys = [F.struct(F.lit(n).alias("set"), F.col("f").bitwiseAND(signed(mask(p))).alias("bytes")) for n, p in enumerate(covering_sets(matches, width))]
    postings = prints.select("f", F.explode(F.array(*keys)).alias("posting"))
    return bounded_groups(postings, "posting", "f").mapInArrow(_link(max_bits), "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, text: str = "text", id_col: str = "doc_id", only_ids: bool = False
) -> DataFrame:
    """``docs`` plus ``fingerprint``, ``component_id`` (the smallest id reachable over links) and ``group``.

    Documents link if their fingerprints differ in at most ``max_bits`` of 64
    bits (5 at most).  Equal fingerprints are compared once, so copies cost
    nothing.  ``fingerprint`` is 16 hex digits, and ``group`` the fingerprint that
    stands for the component.  Null and empty texts share fingerprint 0.  Rows with a null id are
    grouped too, but never name a component.  Input columns
    with the names of added ones are replaced.  With ``only_ids`` the result carries no input
    column but the id, and no text is shuffled.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits is 0 to 5")
    kept = [c for c in docs.columns if c not in ADDED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["key"], pa.array(found)], ["id", "key", "f"])

    ids = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    prints = materialize(rows.mapInArrow(run, f"id {ids}, key long, f long"), "fingerprints")
    classes = materialize(prints.groupBy("f").agg(F.min("id").alias("first")), "fingerprint-classes")
    linked = link_components(link_fingerprints(classes.select("f"), max_bits), "a", "b", "f", "root")
    rooted = classes.join(linked, "f", "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    hexed = lambda f: F.lower(F.lpad(F.hex(f), 16, "0"))
    named = rooted.join(smallest, "root").select("f", hexed("f").alias("fingerprint"), "component_id", hexed("root").alias("group"))
    if only_ids:
        return prints.join(named, "f").select(F.col("id").alias(id_col), *ADDED)
    by_text = prints.select("id", "key", "f").distinct().join(named, "f").select(F.col("id").alias("__id"), F.col("key").alias("__key"), *ADDED)
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__key"))
    return docs.select(kept).join(by_text, same).select(*kept, *ADDED)
