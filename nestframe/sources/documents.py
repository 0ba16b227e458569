"""Document collection writers and readers.

A collection is a DataFrame of nested rows keyed by ``_id``.  It is written
whole by every partition in parallel (Parquet by default, JSON Lines as an
interchange format) and read back with its declared nested schema, so empty
arrays keep their element type and no field is widened by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.schemas import COLLECTIONS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to the declared schema of collection ``name``."""
    schema = COLLECTIONS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_collection(
    df: DataFrame,
    path: str,
    name: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write a collection to ``path``.

    An empty collection is still written, so an overwrite never leaves stale
    documents behind.  The writer must not target the folder the plan reads.
    """
    writer = conform(df, name).write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def read_collection(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", options: dict[str, str] | None = None, infer: bool = False
) -> DataFrame:
    """Read a collection with its declared nested schema; nothing is inferred.

    ``infer=True`` lets the source infer the schema instead, for collections
    written by other tools; inferred schemas can widen types, sort struct
    fields and type always-empty arrays as strings, so declared reads are the
    default.
    """
    reader = spark.read.format(fmt) if infer else spark.read.schema(COLLECTIONS[name]).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    docs = reader.load(path)
    return docs if infer else docs.select(COLLECTIONS[name].names)


def read_collections(spark: SparkSession, base: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four collections stored under ``base``, each read with its declared schema."""
    return {n: read_collection(spark, f"{base.rstrip('/')}/{n}", n, fmt) for n in COLLECTIONS}
