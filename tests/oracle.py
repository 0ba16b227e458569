"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["departments", "courses", "students", "instructors", "enrollments", "teaching_assignments"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize(df.collect())
    want = normalize(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
