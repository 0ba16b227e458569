"""Prepare a document corpus for training: the stages in order, each over all that the one before it kept.

Every stage takes texts of any length, nulls in any column, repeated rows and an
empty table.  Columns that it does not need are carried along unchanged, whatever
their names.  Where rows tie, any of the equal ones may be taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.llm.decontamination import find_benchmark_passages, remove_contaminated
from nestframe.llm.language import UNDETERMINED, identify_language, train_language_model
from nestframe.llm.mixing import plan_mix, training_order, word_count
from nestframe.llm.queries import CURRICULUM, SHARDS
from nestframe.llm.sharding import assign_shards, stored_size
from nestframe.llm.simhash import simhash_groups
from nestframe.session import delete_scratch, scratch_dir, scratch_scope


#: The columns that stages read; all others are carried along.
FIELDS = ("doc_id", "text", "lang", "source")


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with the carried columns under names that no operator adds or replaces."""
    return docs.toDF(*(c if c in FIELDS else f"carried_{c}" for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in the languages that are not stated.

    These are null and empty texts and those without a letter.  Repeated rows all stay.
    """
    rows = _set_apart(docs)
    found = identify_language(rows, train_language_model(docs.select("doc_id", "text", "lang"))).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.

    Null and empty texts are copies of each other.  A document without an id stays only if its whole group has none.
    """
    rows = _set_apart(docs)
    found = simhash_groups(rows)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"])
    return first.select(rows.columns).toDF(*docs.columns)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark; null and empty texts share nothing."""
    found = find_benchmark_passages(_set_apart(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return remove_contaminated(found).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order, repeated or left out as the sources' weights ask.

    A null source is one of its own, and texts without words weigh nothing.
    """
    rows = _set_apart(docs)
    return training_order(plan_mix(rows, word_count("text"), CURRICULUM)).select(rows.columns).toDF(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard and a slot in it, which replace columns named ``shard`` and ``slot``; equal texts stay together."""
    return assign_shards(docs, SHARDS, stored_size("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_documents),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it, and deleted after."""
    docs, held = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, f"corpus-{name}")
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        delete_scratch(spark, held)
        docs, held = spark.read.parquet(path), [path]
    return STAGES[-1][1](spark, docs, sf_dir)
