"""Repair spelling variants in the registry tables that validation would reject or count apart.

Every repair is a rule on one column, so repairing repaired tables changes
nothing.  No row is dropped, even where repaired codes or e-mails coincide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestframe.plans.university import University
from nestframe.schemas import SEMESTERS, TABLES

CODES = ("department_code", "course_code")


def repaired(column: str) -> Column:
    """The repaired value of a text or year column; null stays null.

    Text loses outer spaces.  E-mails are lower-cased, codes upper-cased, and a
    semester gets its usual spelling.  Years of two digits belong to this century.
    """
    if column == "year":
        return F.when(F.col(column).between(0, 99), F.col(column) + 2000).otherwise(F.col(column))
    text = F.trim(column)
    if column == "email":
        return F.lower(text)
    if column in CODES:
        return F.upper(text)
    if column == "semester":
        return F.when(F.initcap(text).isin(SEMESTERS), F.initcap(text)).otherwise(text)
    return text


def repairable_columns(table: str) -> list[str]:
    return [f.name for f in TABLES[table] if f.name == "year" or isinstance(f.dataType, T.StringType)]


def repaired_table(rows: DataFrame, table: str) -> DataFrame:
    """The distinct rows of a table with every repair applied."""
    return rows.distinct().withColumns({c: repaired(c) for c in repairable_columns(table)})


def repair_counts(u: University) -> DataFrame:
    """(table_name, column_name, repaired_rows): distinct rows whose value a repair changes, zeros included.

    Only rows that change are de-duplicated, so a clean table shuffles nothing but its counts.
    """

    def counts(table: str) -> DataFrame:
        columns = repairable_columns(table)
        changes = {c: ~F.col(c).eqNullSafe(repaired(c)) for c in columns}
        changed = u.table(table).where(reduce(Column.__or__, changes.values())).distinct()
        found = changed.agg(*[F.count_if(changes[c]).alias(c) for c in columns])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("repaired_rows")) for c in columns])
        return found.select(F.lit(table).alias("table_name"), F.inline(rows))

    return reduce(DataFrame.unionByName, map(counts, TABLES))


def write_repaired_tables(u: University, out_dir: str) -> dict[str, str]:
    """Write the six repaired tables below ``out_dir``, replacing earlier ones; returns the folder of each."""
    paths = {table: f"{out_dir.rstrip('/')}/{table}" for table in TABLES}
    for table, path in paths.items():
        repaired_table(u.table(table), table).write.mode("overwrite").parquet(path)
    return paths


def _changed(table: str, column: str, new: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS repaired_rows FROM (SELECT DISTINCT * FROM {table}) WHERE {column} IS DISTINCT FROM {new}"


REPAIR_REGISTRY_TABLES_SQL = " UNION ALL ".join(
    [_changed(t, c, f"trim({c}, ' ')") for t, c in [("departments", "department_name"), ("courses", "course_name")]]
    + [_changed(t, c, f"upper(trim({c}, ' '))") for t, c in [("departments", "department_code"), ("courses", "course_code")]]
    + [_changed(t, c, f"trim({c}, ' ')") for t in ("students", "instructors") for c in ("first_name", "last_name")]
    + [_changed(t, "email", "lower(trim(email, ' '))") for t in ("students", "instructors")]
    + [
        _changed(t, c, new)
        for t in ("enrollments", "teaching_assignments")
        for c, new in [
            ("semester", "CASE lower(trim(semester, ' ')) WHEN 'spring' THEN 'Spring' WHEN 'summer' THEN 'Summer' WHEN 'fall' THEN 'Fall' ELSE trim(semester, ' ') END"),
            ("year", "CASE WHEN year BETWEEN 0 AND 99 THEN year + 2000 ELSE year END"),
        ]
    ]
)
