from collections import Counter

import pytest

import corpus_pipeline as pipeline
from nestframe.llm.simhash import fingerprint
from nestframe.session import scratch_dir
from tests.llm.corpus import SCHEMA, documents
from tests.llm.test_decontamination import _expected, words

#: Columns that the stages carry, named like columns that the operators add.
CLASHING = ("score", "group", "fingerprint", "items", "spans", "n_words", "size", "taken", "positions", "position", "row", "text_crc32")


def _rows():
    """The small corpus with repeated rows and rows without an id, each with its own carried values."""
    rows = documents()
    rows += [rows[3], rows[3], (None, rows[7][1], None, None, "k"), (None, "entirely different words stand here", "a", "web", None)]
    return [r + tuple(f"{c} of {r[0]}" for c in CLASHING) for r in rows]


@pytest.fixture(scope="module")
def corpus(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA + "".join(f", {c} string" for c in CLASHING))
    items = [(1, documents()[10][1]), (2, documents()[20][1]), (3, None), (4, "")]  # two documents leaked whole
    folder = scratch_dir(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder, items


def _without_lang(rows):
    return Counter(tuple(v for k, v in r.asDict().items() if k != "lang") for r in rows)


def test_language_drops_only_texts_without_letters(spark, corpus):
    docs, folder, _ = corpus
    got = pipeline.keep_known_languages(spark, docs, folder)
    rows = got.collect()
    assert got.columns == docs.columns
    assert _without_lang(rows) == _without_lang(r for r in docs.collect() if any(map(str.isalpha, r.text or "")))
    assert all(r.lang for r in rows)


def test_one_document_of_each_group_stays(spark, corpus):
    docs, folder, _ = corpus
    rows, got = docs.collect(), pipeline.drop_near_duplicates(spark, docs, folder).collect()
    groups: list[set[int]] = []
    for f in {fingerprint(r.text) for r in rows}:
        near = [g for g in groups if any((f ^ other).bit_count() <= 3 for other in g)]
        groups = [g for g in groups if g not in near] + [{f}.union(*near)]
    ids = lambda g: [r.doc_id for r in rows if fingerprint(r.text) in g and r.doc_id is not None]
    assert Counter(r.doc_id for r in got) == Counter(min(ids(g), default=None) for g in groups)
    assert set(got) <= set(rows)


def test_documents_with_benchmark_passages_go(spark, corpus):
    docs, folder, items = corpus
    rows = docs.collect()
    clean = Counter(r for r in rows if not _expected(r.text, items)[1])
    assert 0 < sum(clean.values()) < len(rows)
    assert Counter(pipeline.remove_benchmark_documents(spark, docs, folder).collect()) == clean


def test_mixing_takes_whole_documents_in_bounded_repeats(spark, corpus):
    docs, folder, _ = corpus
    rows, got = Counter(docs.collect()), Counter(pipeline.mix_sources(spark, docs, folder).collect())
    assert got and all(rows[r] and n <= 3 * rows[r] for r, n in got.items())


def test_all_stages_together(spark, corpus):
    docs, folder, items = corpus
    got = pipeline.run(spark, folder)
    rows, known = got.collect(), {r.text for r in docs.collect()}
    assert got.columns == [*docs.columns, "shard", "slot"]
    assert rows and all(r.text in known and words(r.text) and not _expected(r.text, items)[1] for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) and all(0 <= r.shard < 24 for r in rows)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_every_stage_takes_an_empty_table(spark, corpus, name):
    docs, folder, _ = corpus
    assert dict(pipeline.STAGES)[name](spark, docs.limit(0), folder).count() == 0
