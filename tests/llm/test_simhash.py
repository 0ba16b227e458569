import random
import re

import xxhash

from nestframe.llm.grouping import bounded_groups
from nestframe.llm.simhash import covering_sets, fingerprint, link_fingerprints, simhash_groups
from nestframe.operators.graph import link_components
from tests.llm.corpus import SCHEMA, documents


def _fingerprint(text):
    words = [w for w in re.split(rb"[\x20\x09-\x0d]+", (text or "").encode().lower()) if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, max_bits=3):
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {v: new if r == old else r for v, r in root.items()}
    return root


def test_fingerprints_match_a_plain_count():
    assert all(fingerprint(r[1]) == _fingerprint(r[1]) for r in documents())


def test_any_five_bytes_contain_a_posting():
    from itertools import combinations

    for width in (3, 4):
        sets = covering_sets(5, width)
        assert all(any(set(s) <= set(five) for s in sets) for five in combinations(range(8), 5))


def test_groups_match_all_pairs(spark):
    rows = documents() + [(None, "only words", None, None, "k"), *documents()[:2]]
    got = simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {r[1]: _fingerprint(r[1]) for r in rows}
    root = _components(set(prints.values()))
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[root[prints[text]]] = min(doc_id, smallest.get(root[prints[text]], doc_id))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == sorted(
        (str(d), f"{prints[t]:016x}", str(smallest.get(root[prints[t]]))) for d, t, *_ in rows
    )
    ids = simhash_groups(spark.createDataFrame(rows, SCHEMA), only_ids=True)
    assert ids.columns == ["doc_id", "fingerprint", "component_id", "group"]
    assert sorted(map(str, ids.collect())) == sorted(str(r) for r in spark.createDataFrame(got).select(ids.columns).collect())
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_of_close_fingerprints_are_linked(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:40]:
        for _ in range(12):  # a chain that wanders away from its start
            v ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
            values.add(v)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "f long")
    linked = link_components(link_fingerprints(prints), "a", "b", "f", "root").collect()
    groups = lambda pairs: {frozenset(k for k, r in pairs if r == root) for root in {r for _, r in pairs}}
    got = {g for g in groups([(r.f, r.root) for r in linked])}
    want = {frozenset(map(signed, g)) for g in groups(list(_components(values).items())) if len(g) > 1}
    assert got == want


def test_members_of_large_groups_all_meet(spark):
    postings = spark.createDataFrame([("large", i) for i in range(100)] + [("small", 1), ("small", 2), ("single", 3)], "k string, m long")
    rows = bounded_groups(postings, "k", "m", part_rows=10).collect()
    met = set()
    for r in rows:
        assert len(r.left) <= 25 and len(r.right) <= 25
        met |= {frozenset((a, b)) for a in r.left for b in (r.right or r.left) if a != b}
    assert met == {frozenset((a, b)) for a in range(100) for b in range(a)}
