"""Constraint checks of the registry against its declared source schema, and quarantine.

The source declares keys, unique columns, required columns, text lengths and
references, but the export enforces none of them.  These jobs find every
violation with grouped aggregations and anti joins, one pass per table where
possible, and split each table into rows to keep and rows to reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.integrity import check_foreign_key, check_max_length, null_counts
from nestframe.plans.university import University
from nestframe.schemas import FOREIGN_KEYS, LOAD_ORDER, MAX_LENGTHS, PRIMARY_KEYS, TABLES, UNIQUE_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _limits(table: str) -> dict[str, int]:
    return {c: n for t, c, n in MAX_LENGTHS if t == table}


def check_primary_keys(u: University) -> DataFrame:
    """Repeated and null keys of all six tables, found by one grouped count over every table's keys."""
    keys = _union(
        [u.table(t).select(F.lit(t).alias("table_name"), F.col(PRIMARY_KEYS[t]).alias("key_value")) for t in LOAD_ORDER]
    )
    return (
        _repeated(keys, ["table_name", "key_value"])
        .where(F.col("key_value").isNull() | (F.col("n") > 1))
        .select("table_name", "key_value", F.col("n").alias("row_count"))
    )


def check_unique_columns(u: University) -> DataFrame:
    """Repeated non-null values of every declared-unique column, found by one grouped count."""
    values = _union(
        [
            u.table(t).where(F.col(c).isNotNull()).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for t, c in UNIQUE_COLUMNS
        ]
    )
    return (
        _repeated(values, ["table_name", "column_name", "value"])
        .where(F.col("n") > 1)
        .select("table_name", "column_name", "value", F.col("n").alias("row_count"))
    )


def check_required_columns(u: University) -> DataFrame:
    """Null count of every column of the six tables, zeros included, one aggregation pass per table."""
    return _union(
        [null_counts(u.table(t)).select(F.lit(t).alias("table_name"), "column_name", "null_count") for t in LOAD_ORDER]
    )


def check_max_lengths(u: University) -> DataFrame:
    """Distinct rows and columns whose text exceeds its declared length, counted in code points."""
    frames = []
    for t in LOAD_ORDER:
        limits = _limits(t)
        if limits:
            frames.append(
                check_max_length(u.table(t), PRIMARY_KEYS[t], limits).select(
                    F.lit(t).alias("table_name"), "row_key", "column_name", "length"
                )
            )
    return _union(frames)


def check_foreign_keys(u: University) -> DataFrame:
    """Distinct child rows whose non-null reference matches no parent key."""
    return _union(
        [
            check_foreign_key(u.table(child), PRIMARY_KEYS[child], col, u.table(parent), PRIMARY_KEYS[parent]).select(
                F.lit(child).alias("table_name"), "row_key", F.lit(col).alias("column_name"), "missing_value"
            )
            for child, col, parent in FOREIGN_KEYS
        ]
    )


def _key_checks() -> list[tuple[str, str, str]]:
    """(table_name, column_name, kind) of every key and unique check, in a fixed order."""
    return [(t, PRIMARY_KEYS[t], "primary_key") for t in LOAD_ORDER] + [(t, c, "unique") for t, c in UNIQUE_COLUMNS]


def key_occurrences(u: University) -> DataFrame:
    """(check, key_value, text_value) for every key and declared-unique value; ``check`` numbers ``_key_checks()``.

    Folding all key and unique columns into one relation lets a single
    grouped count find every repeated value of every check.  Numeric keys
    and text values travel in their own columns, so nothing is cast, and the
    check travels as a small number rather than as names.  Unique checks skip
    nulls; null keys are kept, since a null key is a violation.
    """
    frames = []
    for i, (t, c, kind) in enumerate(_key_checks()):
        df = u.table(t)
        if kind == "primary_key":
            frames.append(df.select(F.lit(i).alias("check"), F.col(c).alias("key_value"), F.lit(None).cast("string").alias("text_value")))
        else:
            frames.append(
                df.where(F.col(c).isNotNull()).select(F.lit(i).alias("check"), F.lit(None).cast("long").alias("key_value"), F.col(c).alias("text_value"))
            )
    return _union(frames)


def _repeated(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per value.  Counts combine map-side, so a value held by a large share of rows is reduced by every task first."""
    return occurrences.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def key_violation_counts(u: University) -> DataFrame:
    """(table_name, column_name, kind, violations): rows whose key is null or shared, or whose unique value is shared."""
    checks = u.spark.createDataFrame(
        [(i, t, c, k) for i, (t, c, k) in enumerate(_key_checks())], "check int, table_name string, column_name string, kind string"
    )
    grouped = _repeated(key_occurrences(u), ["check", "key_value", "text_value"])
    bad = grouped.where((F.col("n") > 1) | (F.col("key_value").isNull() & F.col("text_value").isNull()))
    per_check = bad.groupBy("check").agg(F.sum("n").cast("long").alias("violations"))
    return checks.join(per_check, "check", "left").select(
        "table_name", "column_name", "kind", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


def constraint_violation_summary(u: University) -> DataFrame:
    """One count of violating rows per declared constraint, zeros included.

    All key and unique checks share one grouped count; the not-null, length
    and reference counts of a table come from one aggregation pass over it.
    """
    frames = [key_violation_counts(u)]
    for t in LOAD_ORDER:
        df = u.table(t)
        limits = _limits(t)
        refs = [(c, p) for ch, c, p in FOREIGN_KEYS if ch == t]
        # Not-null, length and reference counts of a table come from one scan:
        # each referenced parent's key set is joined in, then one aggregation counts all rules.
        for c, p in refs:
            keys = u.table(p).select(F.col(PRIMARY_KEYS[p]).alias(f"__p_{c}")).where(F.col(f"__p_{c}").isNotNull()).distinct()
            df = df.join(keys, F.col(c) == F.col(f"__p_{c}"), "left")
        counts = {f"not_null:{c}": F.col(c).isNull() for c in TABLES[t].fieldNames()}
        counts.update({f"max_length:{c}": F.char_length(c) > n for c, n in limits.items()})
        counts.update({f"foreign_key:{c}": F.col(c).isNotNull() & F.col(f"__p_{c}").isNull() for c, _ in refs})
        one = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(k) for k, cond in counts.items()])
        one = one.unpivot([], list(counts), "k", "violations")
        frames.append(
            one.select(
                F.lit(t).alias("table_name"),
                F.split_part("k", F.lit(":"), F.lit(2)).alias("column_name"),
                F.split_part("k", F.lit(":"), F.lit(1)).alias("kind"),
                F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
            )
        )
    return _union(frames)


def flag_invalid_rows(u: University, table: str) -> DataFrame:
    """Distinct rows of ``table`` with ``reasons``: every declared rule the row breaks ([] when none).

    Keys and unique values are counted over the distinct rows and joined back;
    references are checked against the parent tables as given.
    """
    df = u.table(table).distinct()
    key = PRIMARY_KEYS[table]
    cols = TABLES[table].fieldNames()
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_column:{c}")) for c in cols]
    reasons += [F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in _limits(table).items()]
    shared = [(key, "duplicate_key")] + [(c, f"not_unique:{c}") for t, c in UNIQUE_COLUMNS if t == table]
    for c, reason in shared:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"__n_{c}"))
        df = df.join(counts, c, "left")
        reasons.append(F.when(F.col(f"__n_{c}") > 1, F.lit(reason)))
    for child, c, parent in FOREIGN_KEYS:
        if child != table:
            continue
        pk = PRIMARY_KEYS[parent]
        parents = u.table(parent).select(F.col(pk).alias(f"__p_{c}")).where(F.col(f"__p_{c}").isNotNull()).distinct()
        df = df.join(parents, F.col(c) == F.col(f"__p_{c}"), "left")
        reasons.append(F.when(F.col(c).isNotNull() & F.col(f"__p_{c}").isNull(), F.lit(f"unknown_reference:{c}")))
    return df.select(*cols, F.array_compact(F.array(*reasons)).alias("reasons"))


def quarantine_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """(table_name, kept_rows, rejected_rows) from flagged tables."""
    return _union(
        [
            df.agg(
                F.sum(F.when(F.size("reasons") == 0, 1).otherwise(0)).cast("long").alias("kept_rows"),
                F.sum(F.when(F.size("reasons") > 0, 1).otherwise(0)).cast("long").alias("rejected_rows"),
            ).select(F.lit(t).alias("table_name"), F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"), F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"))
            for t, df in flagged.items()
        ]
    )


def write_quarantine(u: University, out_dir: str, parallel_writes: int = 3) -> dict[str, str]:
    """Write each table's kept rows to ``<out>/<table>/status=kept`` and rejected rows with reasons to ``status=rejected``.

    Each table is flagged once and written once, split by a status partition
    column; a rerun overwrites both parts.  The six tables are independent,
    so their writes are submitted together (up to ``parallel_writes`` Spark
    jobs at a time).  Returns the folder of each table.
    """
    from concurrent.futures import ThreadPoolExecutor

    paths = {t: f"{out_dir.rstrip('/')}/{t}" for t in LOAD_ORDER}

    def write(t: str) -> None:
        flagged = flag_invalid_rows(u, t).withColumn("status", F.when(F.size("reasons") == 0, "kept").otherwise("rejected"))
        flagged.write.mode("overwrite").partitionBy("status").parquet(paths[t])

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for f in [pool.submit(write, t) for t in LOAD_ORDER]:
            f.result()
    return paths


# -- reference SQL (DuckDB, over the six tables registered as views) -----------------

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS key_value, count(*)::BIGINT AS row_count FROM {t} "
    f"GROUP BY {PRIMARY_KEYS[t]} HAVING {PRIMARY_KEYS[t]} IS NULL OR count(*) > 1"
    for t in LOAD_ORDER
)

CHECK_UNIQUE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS
)

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {t}"
    for t in LOAD_ORDER
    for c in TABLES[t].fieldNames()
)

CHECK_MAX_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_key, '{c}' AS column_name, length({c})::INT AS length "
    f"FROM {t} WHERE length({c}) > {n}"
    for t, c, n in MAX_LENGTHS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{child}' AS table_name, {PRIMARY_KEYS[child]} AS row_key, '{c}' AS column_name, {c} AS missing_value "
    f"FROM {child} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM {parent} WHERE {PRIMARY_KEYS[parent]} IS NOT NULL)"
    for child, c, parent in FOREIGN_KEYS
)

CONSTRAINT_VIOLATION_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{PRIMARY_KEYS[t]}' AS column_name, 'primary_key' AS kind, "
        f"coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT count(*) AS n FROM {t} GROUP BY {PRIMARY_KEYS[t]} "
        f"HAVING {PRIMARY_KEYS[t]} IS NULL OR count(*) > 1)"
        for t in LOAD_ORDER
    ]
    + [
        f"SELECT '{t}', '{c}', 'unique', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        for t, c in UNIQUE_COLUMNS
    ]
    + [f"SELECT '{t}', '{c}', 'not_null', (count(*) FILTER (WHERE {c} IS NULL))::BIGINT FROM {t}" for t in LOAD_ORDER for c in TABLES[t].fieldNames()]
    + [f"SELECT '{t}', '{c}', 'max_length', (count(*) FILTER (WHERE length({c}) > {n}))::BIGINT FROM {t}" for t, c, n in MAX_LENGTHS]
    + [
        f"SELECT '{child}', '{c}', 'foreign_key', count(*)::BIGINT FROM {child} WHERE {c} IS NOT NULL AND "
        f"{c} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM {parent} WHERE {PRIMARY_KEYS[parent]} IS NOT NULL)"
        for child, c, parent in FOREIGN_KEYS
    ]
)


def _quarantine_sql(t: str) -> str:
    cols = TABLES[t].fieldNames()
    key = PRIMARY_KEYS[t]
    conds = [" OR ".join(f"{c} IS NULL" for c in cols)]
    conds += [f"length({c}) > {n}" for c, n in _limits(t).items()]
    conds.append(f"(SELECT count(*) FROM d AS o WHERE o.{key} = d.{key}) > 1")
    conds += [f"(SELECT count(*) FROM d AS o WHERE o.{c} = d.{c}) > 1" for tt, c in UNIQUE_COLUMNS if tt == t]
    conds += [
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {PRIMARY_KEYS[p]} FROM {p} WHERE {PRIMARY_KEYS[p]} IS NOT NULL))"
        for ch, c, p in FOREIGN_KEYS
        if ch == t
    ]
    bad = " OR ".join(f"coalesce({x}, false)" for x in conds)
    return (
        f"(WITH d AS (SELECT DISTINCT * FROM {t}) SELECT '{t}' AS table_name, "
        f"(count(*) FILTER (WHERE NOT ({bad})))::BIGINT AS kept_rows, (count(*) FILTER (WHERE {bad}))::BIGINT AS rejected_rows FROM d)"
    )


QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(_quarantine_sql(t) for t in LOAD_ORDER)
