"""Each operator applied to the whole table it is meant for, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.llm.alignment import align_tokenizers
from nestframe.llm.clustering import cluster_vectors
from nestframe.llm.decontamination import find_benchmark_passages
from nestframe.llm.language import identify_language, train_language_model
from nestframe.llm.mixing import Schedule, plan_mix, word_count
from nestframe.llm.packing import pack_tokens
from nestframe.llm.repeats import find_repeats
from nestframe.llm.sharding import assign_shards, stored_size
from nestframe.llm.simhash import simhash_groups
from nestframe.llm.token_counts import count_tokens
from nestframe.llm.tokens import vocabulary_path
from nestframe.llm.url_rules import judge_urls
from nestframe.llm.vectors import link_vectors
from nestframe.llm.warc import read_archives, write_archives
from nestframe.session import materialize, scratch_dir

#: Weights 5, 2 and 1 over a whole run: the heaviest sources fade, the lightest grow.
CURRICULUM: list[Schedule] = [[(0, 6), (1, 4)], [(0, 2), (1, 2)], [(0, 0.5), (1, 1.5)]]
SHARDS = 24
#: Host, start of the path and verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, and when; in order of first use."""
    docs = materialize(_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("words")), "document-words")
    plan = plan_mix(docs, F.col("words"), CURRICULUM).select("doc_id", "size", "source_size", "target", "taken", "positions")
    due = [F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id")]
    return plan.repartitionByRange(*due).sortWithinPartitions(*due)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    return count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary_path()).drop("text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    archives = scratch_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", stored_size("text").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return assign_shards(sized, SHARDS, F.col("size"), text="key").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train_language_model(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    return find_repeats(_table(spark, folder, "documents").select("doc_id", "text"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return link_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash_groups(_table(spark, folder, "documents"), only_ids=True).drop("group")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    return pack_tokens(_table(spark, folder, "documents"), vocabulary_path())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by rules on their hosts and paths."""
    listed = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES))
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 40, and how tight the clusters are."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document align under a byte-level and a SentencePiece tokenizer."""
    return align_tokenizers(_table(spark, folder, "documents"), vocabulary_path(), vocabulary_path("piece_bpe_32k.model"))
