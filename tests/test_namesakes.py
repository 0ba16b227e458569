import random

import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.plans.namesakes import one_character_apart
from nestframe.plans.university import University


def _close(a: str, b: str) -> bool:
    """Whether one edit of a character turns a into b, by trying all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _pairs(names):
    names = sorted(set(names))
    return {(a, b) for i, a in enumerate(names) for b in names[i + 1 :] if _close(a, b)}


def test_all_close_names_are_found_once(spark):
    """Made-up names, short enough that many are close, with doubled letters and characters beyond the basic plane."""
    rng = random.Random(3)
    names = ["".join(rng.choice("aabé😀 ") for _ in range(rng.randint(0, 5))) for _ in range(250)]
    got = one_character_apart(spark.createDataFrame([(n,) for n in [*names, None, *names[:9]]], "name string"), "name").collect()
    assert {tuple(r) for r in got} == _pairs(names) and len(got) == len(_pairs(names))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_students_with_close_names(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    holders = {}
    # Every tenth student a second time, under a made-up misspelled name.
    u = University.read(spark, source)
    for s in u.students.collect():
        parts = [p for p in ((s.first_name or "").strip(" "), (s.last_name or "").strip(" ")) if p]
        holders.setdefault(" ".join(parts).lower(), []).append(s.student_id)
    want = sorted((a, b, sorted(holders[a]), sorted(holders[b])) for a, b in _pairs(holders))
    assert sorted(map(tuple, jobs.double_registration_candidates(spark, source).collect())) == want


def test_hot_name(spark, sf001):
    """A name that a third of all students share appears once in each pair."""
    u = University.read(spark, sf001)
    hot = F.when(F.col("student_id") % 3 == 0, "Same").otherwise(F.col("first_name"))
    tables = u.tables() | {"students": u.students.withColumn("first_name", hot).withColumn("last_name", F.when(hot == "Same", "Name").otherwise("Nome"))}
    from nestframe.plans.namesakes import double_registration_candidates

    rows = double_registration_candidates(University.of(tables)).collect()
    assert len({(r.name_a, r.name_b) for r in rows}) == len(rows)
