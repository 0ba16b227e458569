from pyspark.sql import functions as F

from nestframe.functions.columns import full_name, normalized_key, term_rank


def test_normalized_key_matches_python_strip_and_lower(spark):
    # Made-up addresses with assorted white space at both ends and non-ASCII letters.
    values = ["  A@X.org ", " Ünï@Example.ORG ", "\tБорис@почта.рф\n", "\x1cmid dle@x.org\x85", "plain@x.org", ""]
    got = [r.k for r in spark.createDataFrame([(v,) for v in values], "v string").select(normalized_key("v").alias("k")).collect()]
    assert got == [v.strip().lower() for v in values]


def test_full_name_leaves_out_missing_parts(spark):
    df = spark.createDataFrame([("Ada", "Ng"), ("Bo", None), (None, "Li")], "first_name string, last_name string")
    assert [r.n for r in df.select(full_name().alias("n")).collect()] == ["Ada Ng", "Bo", "Li"]


def test_term_rank_orders_canonical_terms_only(spark):
    df = spark.createDataFrame([("Spring", 2020), ("Summer", 2020), ("Fall", 2020), ("Spring", 2021), ("fall", 2020), ("Fall", None)], "semester string, year int")
    ranks = [r.t for r in df.select(term_rank().alias("t")).collect()]
    assert ranks[:4] == sorted(ranks[:4]) and len(set(ranks[:4])) == 4
    assert ranks[4] is None and ranks[5] is None
    assert df.select(term_rank().alias("t")).where(F.col("t").isNull()).count() == 2
