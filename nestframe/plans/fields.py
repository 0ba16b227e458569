"""Describe documents whose fields nobody has declared.

Documents are JSON texts, or variants, which keep whatever the text holds.  Each
task counts the fields of its documents where they are; only its counts are
shuffled, never the documents or their values.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The type of a value in JSON by the Python type that it is parsed to.
JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
#: A task hands its counts on when it has seen this many different fields, so that documents with ever new names fill no memory.
FIELDS_AT_ONCE = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(document): each line of a JSON Lines folder as text; empty lines are left out."""
    return spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("document"))


def read_variants(spark: SparkSession, path: str) -> DataFrame:
    """(document): each line of a JSON Lines folder as a variant, read without a schema; empty lines are left out."""
    return read_lines(spark, path).select(F.parse_json("document").alias("document"))


def _fields(document: str) -> Counter:
    """How many values of each (path, type) a JSON text holds."""
    found, waiting = Counter(), [(None, [json.loads(document)])]
    while waiting:
        path, values = waiting.pop()
        named, elements = defaultdict(list), []
        for value in values:
            if type(value) is dict:
                for name, v in value.items():
                    named[name].append(v)
            elif type(value) is list:
                elements += value
        below = [(name if path is None else f"{path}.{name}", v) for name, v in named.items()]
        for at, v in [*below, (f"{path or ''}[]", elements)]:
            kinds = Counter(map(type, v))
            for kind, n in kinds.items():
                found[at, JSON_TYPES[kind]] += n
            if dict in kinds or list in kinds:
                waiting.append((at, v))
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents, values = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        rows = [{"path": path, "type": kind, "documents": n, "value_count": values[path, kind]} for (path, kind), n in documents.items()]
        return pa.RecordBatch.from_pylist(rows, pa.schema({"path": pa.string(), "type": pa.string(), "documents": pa.int64(), "value_count": pa.int64()}))

    for batch in batches:
        for document in batch.column(0).drop_null().to_pylist():
            found = _fields(document)
            documents.update(found.keys())
            values.update(found)
            if len(documents) > FIELDS_AT_ONCE:
                yield counted()
                documents.clear()
                values.clear()
    yield counted()


def profile_fields(documents: DataFrame, document: str = "document") -> DataFrame:
    """(path, type, documents, value_count): every field of the documents, at any depth, with the types of its values.

    ``path`` joins field names by a dot, and ``[]`` after a path stands for the elements of
    an array there.  ``type`` is that of the JSON text.  ``value_count`` counts
    values and ``documents`` the documents that hold at least one.  The documents
    themselves give no row.  Field names compare exactly.
    """
    given = F.col(document)
    texts = documents.select(given if dict(documents.dtypes)[document] == "string" else F.to_json(given))
    counts = texts.mapInArrow(_count_fields, "path string, type string, documents long, value_count long")
    return counts.groupBy("path", "type").agg(F.sum("documents").alias("documents"), F.sum("value_count").alias("value_count"))


def profile_exports(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """(collection, path, type, documents, value_count) of exported collections, given their folders."""
    found = [profile_fields(read_lines(spark, path)).select(F.lit(name).alias("collection"), "path", "type", "documents", "value_count") for name, path in folders.items()]
    return reduce(DataFrame.unionByName, found)
