import os
import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from nestframe import jobs
from nestframe.operators.graph import connected_components
from nestframe.plans.forecast import choose_decay, offering_history
from nestframe.plans import networks as net
from nestframe.plans.university import University
from tests.oracle import assert_same


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_course_pairs_match_self_join(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert_same(jobs.course_pair_co_enrollment_top(spark, source), source, net.COURSE_PAIR_CO_ENROLLMENT_TOP_SQL)


def test_block_pairs_brute_force():
    import pandas as pd

    rng = random.Random(7)
    rows = pd.DataFrame({"student_id": [rng.randrange(40) for _ in range(300)], "course_id": [rng.randrange(25) for _ in range(300)]}).drop_duplicates()
    got = {(r.course_a, r.course_b): r.shared for r in net._block_pairs(rows).itertuples()}
    by_student = rows.groupby("student_id")["course_id"].apply(set)
    want = {}
    for cs in by_student:
        for a in cs:
            for b in cs:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def _components(pairs_by_hub):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_hub.values():
        first = None
        for m in members:
            find(m)
            if first is None:
                first = m
            else:
                ra, rb = find(first), find(m)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return parent, find


def test_top_pairs_keep_ties_and_small_courses(spark):
    # 40 courses of one student each tie behind three courses that share two; the k-th pair is one of the ties.
    rows = [(s, c) for s in (1, 2) for c in (900, 901, 902)] + [(3, c) for c in range(40)]
    taken = spark.createDataFrame(rows, "student_id long, course_id long")
    for k in (1, 2, 3, 5, 800):
        want = Counter((a, b) for s in (1, 2, 3) for a, b in combinations(sorted(c for t, c in rows if t == s), 2))
        got = [tuple(r) for r in net.top_course_pairs(taken, k).collect()]
        assert got == sorted(((a, b, n) for (a, b), n in want.items()), key=lambda r: (-r[2], r[:2]))[:k]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_co_teaching_groups_match_union_find(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    got = {r.instructor_id: (r.group_id, r.group_size) for r in jobs.co_teaching_groups(spark, source).collect()}
    con = duckdb.connect()
    base = source.rstrip("/")
    rows = con.sql(
        f"""SELECT DISTINCT ta.instructor_id, ta.course_id, ta.semester, ta.year
            FROM '{base}/teaching_assignments.parquet' ta
            WHERE ta.instructor_id IN (SELECT instructor_id FROM '{base}/instructors.parquet')"""
    ).fetchall()
    courses = {r[0] for r in con.sql(f"SELECT course_id FROM '{base}/courses.parquet'").fetchall()}
    hubs = {}
    nodes = set()
    for i, c, s, y in rows:
        nodes.add(i)
        if c in courses and s is not None and y is not None:
            hubs.setdefault((c, s, y), []).append(i)
    parent, find = _components(hubs)
    roots = {n: find(n) for n in nodes}
    sizes = {}
    for n, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    want = {n: (r, sizes[r]) for n, r in roots.items()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_latest_size(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pred = {r.course_id: r.predicted_students for r in jobs.forecast_offering_enrollments(spark, source).collect()}
    sizes = {}
    for r in offering_history(University.read(spark, source)).collect():
        sizes.setdefault(r.course_id, {})[r.rank] = r.size
    target = 2026 * 3 + 2
    latest = {c: s[max(past)] for c, s in sizes.items() if (past := [k for k in s if k < target and k % 3 == target % 3])}
    assert set(pred) == set(latest) and all(v >= 0 for v in pred.values())
    error = lambda guess: sum(abs(guess[c] - sizes[c].get(target, 0)) for c in latest)
    assert error(pred) <= error(latest)


def test_a_clear_gain_is_taken_and_noise_is_not():
    assert choose_decay([[10, 9, 8, 7, 6], [11, 9, 8, 7, 6], [10, 9, 8, 7, 5]]) == 1.0
    assert choose_decay([[10, 4, 9, 9, 9], [4, 9, 5, 5, 5], [6, 6, 6, 6, 6]]) == 0.0


def test_components_of_a_long_shuffled_chain(spark):
    names = list(range(400))
    random.Random(5).shuffle(names)
    rows = [(n, hub) for i, n in enumerate(names) for hub in (i, i + 1)] + [(1000, 5000)]
    got = connected_components(spark.createDataFrame(rows, "n long, h long"), "n", "h").collect()
    assert {r.n: r.component for r in got} == {**dict.fromkeys(names, 0), 1000: 1000}


def test_pairs_of_students_with_few_courses_are_listed(monkeypatch):
    """Made-up rows over a large catalog: dense tiles would cost as much as the catalog squared, so they stay out of use."""
    import pandas as pd

    monkeypatch.setattr(net, "CHUNK", 0)
    monkeypatch.setattr(net, "PAIRS_AT_ONCE", 100)
    rows = pd.DataFrame({"student_id": [s for s in range(3000) for _ in range(3)], "course_id": [(s % 1000) * 3 + k for s in range(3000) for k in range(3)]})
    got = net._block_pairs(rows)
    assert len(got) == 3000 and set(got["shared"]) == {3} and set(got["course_b"] - got["course_a"]) == {1, 2}
