import pytest

from nestframe import jobs
from nestframe.plans.hot_keys import HOT_KEYS_SQL, frequent_values
from tests.oracle import assert_same


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_hot_keys_match_exact_counts(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert_same(jobs.hot_keys(spark, source), source, HOT_KEYS_SQL)


def test_frequent_values_among_very_many(spark):
    """Made-up rows: a million different values, a few frequent ones spread among them, and nulls."""
    rows = spark.range(1_500_000).selectExpr("CASE WHEN id % 9 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 WHEN id % 11 = 2 THEN NULL ELSE id END AS v", "cast(id AS string) AS s")
    want = dict(rows.where("v < 0").groupBy("v").count().collect())
    assert {(c, v): n for c, v, n in frequent_values(rows, ["v", "s"], 0.015)} == {("v", v): n for v, n in want.items()}
    assert frequent_values(rows.limit(0), ["v"], 0.1) == []
