import numpy as np

from nestframe.llm.vectors import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def _rows():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((120, 24))
    near = base[:60] + rng.standard_normal((60, 24)) * rng.uniform(0.05, 0.4, (60, 1))
    chain = [base[0]]
    for _ in range(6):
        chain.append(chain[-1] + rng.standard_normal(24) * 0.2)
    vectors = [list(map(float, v.astype(np.float32))) for v in (*base, *near, *chain, base[3], base[3], base[4] * 2)]
    vectors += [None, None, [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [], [1.0, 2.0]]
    return [(i, v, None) for i, v in enumerate(vectors)]


def _expected(rows, dims=24):
    ok = {i: np.array(v, np.float64) for i, v, _ in rows if v and len(v) == dims and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _, _ in rows}
    for a, x in ok.items():
        for b, y in ok.items():
            if a != b and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.95:
                links[a].add(b)
    component = {}
    for i in sorted(links):
        stack = [i] if i not in component else []
        while stack:
            k = stack.pop()
            if k not in component:
                component[k] = i
                stack += links[k]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


def test_links_match_all_cosines(spark):
    rows = _rows()
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), recall=0.9999).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _expected(rows) and len(got) == len(rows)


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(8)
    a = rng.standard_normal((1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal((1500, 32))
    side -= (side * a).sum(1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.952 * a + np.sqrt(1 - 0.952**2) * side
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate(np.concatenate([a, b]).astype(np.float32))]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").count()
    assert got >= 0.97 * 3000


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
