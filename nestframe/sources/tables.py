"""Relational table readers and writers.

Tables are read with their declared schemas, never inferred.  A folder of
Parquet files (one ``<table>.parquet`` per table) is the default source; a
JDBC store is read with a partitioned range scan so that no single task pulls
a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.schemas import LOAD_ORDER, MAX_LENGTHS, PRIMARY_KEYS, TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one registry table with its declared schema.

    Only the declared columns are read, in declared order, so a projection
    later in the plan still prunes the scan.
    """
    schema = TABLES[name]
    path = table_path(source_dir, name) if fmt == "parquet" else f"{source_dir.rstrip('/')}/{name}"
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def read_tables(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The named registry tables (all six by default) read from ``source_dir`` with declared schemas."""
    return {n: read_table(spark, source_dir, n) for n in (names or LOAD_ORDER)}


def stored_bytes(table: DataFrame) -> int:
    """The size of a table as read from its files, which Spark has listed."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    num_partitions: int,
    lower_bound: int,
    upper_bound: int,
    options: dict[str, str] | None = None,
    dbtable: str | None = None,
) -> DataFrame:
    """Read a registry table from a JDBC store as ``num_partitions`` key-range scans.

    ``dbtable`` may be a table name or a parenthesized query with an alias, so
    that a join can run in the source database; the primary key column still
    splits the scan.  Columns that such a query adds follow the declared ones.
    """
    schema = TABLES[name]
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", dbtable or name)
        .option("partitionColumn", PRIMARY_KEYS[name])
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    added = [c for c in df.columns if c.lower() not in schema.fieldNames()]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *added)


def jdbc_column_types(name: str) -> str:
    """``createTableColumnTypes`` for a table: text columns as VARCHAR of their declared length."""
    limits = {c: n for t, c, n in MAX_LENGTHS if t == name}
    return ", ".join(f"{c} VARCHAR({n})" for c, n in limits.items())


def write_jdbc_tables(
    tables: dict[str, DataFrame],
    url: str,
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> list[str]:
    """Bulk-load registry tables into a relational store, parents before children.

    Each table is written by all of its partitions in parallel through batched
    inserts; the next table starts only when its parents are complete, as
    foreign keys in the target require.  Returns the tables written, in order.
    """
    written = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        df = tables[name].select(*TABLES[name].fieldNames())
        writer = (
            df.write.format("jdbc")
            .mode(mode)
            .option("url", url)
            .option("dbtable", name)
            .option("batchsize", str(batch_size))
        )
        types = jdbc_column_types(name)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        written.append(name)
    return written
