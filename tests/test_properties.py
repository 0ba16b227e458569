"""Properties of the generic operators on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from nestframe.operators.integrity import assign_surrogate_key
from nestframe.operators.nesting import nest, unnest

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

children = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 40), st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3))),
    max_size=40,
)


@SETTINGS
@given(rows=children)
def test_unnest_of_nest_returns_the_children(spark, rows):
    df = spark.createDataFrame(rows, "parent int, ord int, label string, v int")
    nested = nest(df, "parent", "kids", {"ord": "ord", "label": "label", "v": "v"}, order_by=["ord", "label", "v"])
    back = unnest(nested, "kids", keep=["parent"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    # Elements come out in order-key order inside every parent.
    for r in nested.collect():
        keys = [(k.ord, k.label is not None, k.label or "", k.v is not None, k.v or 0) for k in r.kids]
        assert keys == sorted(keys)


@SETTINGS
@given(ids=st.lists(st.integers(-1000, 10**12), max_size=60, unique=True), parts=st.integers(1, 7))
def test_surrogate_keys_are_dense_and_ordered(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    got = sorted((r.k, r.row_number) for r in assign_surrogate_key(df, "k", "row_number", partitions=parts).collect())
    assert got == [(k, n + 1) for n, k in enumerate(sorted(ids))]


links = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5)), max_size=40)
divisors = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5)), max_size=10)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 10**6)), max_size=60, unique_by=lambda r: r[1]), parts=st.integers(1, 6))
def test_numbering_within_groups_matches_ranks(spark, rows, parts):
    from nestframe.operators.numbering import number_within_groups

    df = spark.createDataFrame(rows, "g int, o long")
    got = sorted((r.g if r.g is not None else -1, r.o, r.n) for r in number_within_groups(df, ["g"], ["o"], "n", parts).collect())
    want = []
    for g in {g for g, _ in rows}:
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            want.append((g if g is not None else -1, o, i + 1))
    assert got == sorted(want)


def test_unnest_two_level_against_flatten(spark, odd):
    from nestframe.operators.nesting import unnest_two_level
    from nestframe.plans import documents as d
    from nestframe.plans import reports as r
    from nestframe.plans.university import University

    u = University.read(spark, odd)
    docs = d.instructor_documents(u)
    flat = unnest_two_level(
        docs.withColumnRenamed("_id", "instructor_id"), "courses_taught", "semesters", keep=["instructor_id"],
        outer_fields=["course_id", "course_code"], positions=("course_position", "term_position"),
    ).select("instructor_id", "course_position", "term_position", "course_id", "course_code", "semester", "year", "num_students")
    want = r.flatten_instructor_terms(u)
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


docs = st.dictionaries(st.integers(0, 8), st.lists(st.integers(0, 50), max_size=4), max_size=8)
updates = st.dictionaries(st.integers(0, 12), st.one_of(st.none(), st.integers(-5, 5)), max_size=8)


@SETTINGS
@given(doc_rows=docs, upd=updates)
def test_update_set_keeps_rows_and_replaces_only_matches(spark, doc_rows, upd):
    from nestframe.operators.rollups import update_set

    df = spark.createDataFrame([(k, len(v), v) for k, v in doc_rows.items()], "_id int, total int, arr array<int>")
    u = spark.createDataFrame(list(upd.items()), "_id int, new_total int")
    out = update_set(df, u, "_id", {"total": "new_total"})
    assert out.schema == df.schema
    got = {r["_id"]: (r.total, list(r.arr)) for r in out.collect()}
    want = {k: (upd[k] if k in upd else len(v), v) for k, v in doc_rows.items()}
    assert got == want


@SETTINGS
@given(doc_rows=docs, adds=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 1000), st.integers(0, 50)), max_size=15, unique_by=lambda t: t[1]))
def test_update_push_appends_in_order_after_existing(spark, doc_rows, adds):
    from pyspark.sql import types as T

    from nestframe.operators.rollups import update_push

    elem = T.StructType([T.StructField("v", T.IntegerType())])
    schema = T.StructType([T.StructField("_id", T.IntegerType()), T.StructField("arr", T.ArrayType(elem))])
    df = spark.createDataFrame([(k, [(x,) for x in v]) for k, v in doc_rows.items()], schema)
    a = spark.createDataFrame(adds, "doc int, ord int, v int")
    out = update_push(df, a, "_id", "arr", {"v": "v"}, order_by=["ord"], additions_key="doc")
    assert out.schema == df.schema
    got = {r["_id"]: [e.v for e in r.arr] for r in out.collect()}
    want = {k: v + [x for _, _, x in sorted(t for t in adds if t[0] == k)] for k, v in doc_rows.items()}
    assert got == want


@SETTINGS
@given(parents=st.lists(st.integers(0, 9), unique=True, max_size=8), kids=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 99)), max_size=20))
def test_attach_children_keeps_every_parent_once(spark, parents, kids):
    from pyspark.sql import types as T

    from nestframe.operators.nesting import attach_children, nest

    p = spark.createDataFrame([(x,) for x in parents], "pid int")
    k = spark.createDataFrame(kids, "pid int, v int")
    nested = nest(k, "pid", "kids", {"v": "v"}, order_by=["v"])
    out = attach_children(p, nested, "pid", "kids", T.StructType([T.StructField("v", T.IntegerType())]))
    got = {r.pid: [e.v for e in r.kids] for r in out.collect()}
    assert got == {x: sorted(v for pid, v in kids if pid == x) for x in parents}
