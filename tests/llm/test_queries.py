"""Every query over the small table set with nulls and repeated rows, against a plain computation of the same columns."""

import hashlib
import os
import re
import zlib

import pytest
import tiktoken

from nestframe.llm import queries as q
from nestframe.llm.tokens import PATTERN, read_ranks, vocabulary_path
from tests.llm import test_alignment, test_clustering, test_decontamination, test_mixing, test_repeats, test_simhash, test_url_rules, test_vectors

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang", "source").collect()


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def _same(df, want, *columns):
    assert _rows(df, *columns) == sorted(want, key=repr)


def test_source_mix(spark, odd, docs):
    got = q.source_mix(spark, odd).collect()
    size = {r.doc_id: len(SPACED.findall(r.text or "")) for r in docs}
    of = {r.doc_id: r.source for r in docs}
    totals = {s: sum(n for d, n in size.items() if of[d] == s) for s in set(of.values())}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    want = test_mixing._targets(totals, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    assert {(r.doc_id, r.size, r.source_size) for r in got} == {(d, n, totals[of[d]]) for d, n in size.items()} and len(got) == len(docs)
    assert all(r.target == pytest.approx(want[of[r.doc_id]]) and r.taken <= 3 * r.size for r in got)
    for source in order:
        mine = [r for r in got if of[r.doc_id] == source]
        assert abs(sum(r.taken for r in mine) - want[source]) <= max(r.size for r in mine) / 2 + 1


def test_page_archives(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    first = {}
    for page, data in sorted(pages, reverse=True):
        first[data] = page
    refers = lambda page, data: str(first[data]) if len(data) >= 100 and first[data] != page else None
    want = [(p, len(d), hashlib.sha256(d).hexdigest(), "revisit" if refers(p, d) else "response", refers(p, d)) for p, d in pages]
    found = [(*r[:4], None if r.refers_to is None else str(r.refers_to)) for r in q.page_archives(spark, odd).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_benchmark_overlap(spark, odd, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    want = []
    for r in docs:
        n, hit, found = test_decontamination._expected(r.text, items)
        want.append((r.doc_id, n, hit, len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), hit > 0))
    _same(q.benchmark_overlap(spark, odd), want)


def test_document_shards(spark, odd, docs):
    got = q.document_shards(spark, odd).collect()
    text = {r.doc_id: (r.text or "").encode() for r in docs}
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(d, len(t) + 8, zlib.crc32(t)) for d, t in text.items()} and len(got) == len(docs)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
    assert set(shards) == set(range(24)) and all(r.law == "bytes" and r.grown_shard is None for r in got)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert len({(text[r.doc_id], r.shard) for r in got}) == len(set(text.values()))


def test_document_languages(spark, odd, docs):
    got = {r.doc_id: r for r in q.document_languages(spark, odd).collect()}
    assert len(got) == len(docs)
    right = []
    for r in docs:
        held, letters = zlib.crc32(str(r.doc_id).encode()) % 4 == 2, any(c.isalpha() for c in r.text or "")
        assert got[r.doc_id].held_out == held and 0 <= got[r.doc_id].score <= 1
        assert (got[r.doc_id].lang_pred == "und") == (not letters)
        if held and letters and r.lang is not None:
            right.append(got[r.doc_id].lang_pred == r.lang)
    assert sum(right) >= 0.97 * len(right) > 0


def test_repeated_passages(spark, odd, docs):
    _same(q.repeated_passages(spark, odd), test_repeats._expected(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def _vectors(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]


def test_vector_duplicates(spark, odd, tmp_path):
    """The table's vectors, and copies of every third one with made-up noise, so that some are close."""
    rows = _vectors(spark, odd)
    near = [(10_000 + i, [None if x is None else x + (0.02 if k % 7 == i % 7 else 0.0) for k, x in enumerate(v)], None) for i, v, _ in rows[::3] if v]
    spark.createDataFrame([(i, v) for i, v, _ in rows + near], "vec_id long, embedding array<float>").write.parquet(f"file://{tmp_path}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, None) for r in spark.read.parquet(f"file://{tmp_path}/embeddings.parquet").collect()]
    want = test_vectors._expected(rows, 64)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in q.vector_duplicates(spark, f"file://{tmp_path}").collect()}
    assert sum(n for n, *_ in want.values()) > 100 and set(got) == set(want)
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)


def test_simhash_duplicates(spark, odd, docs):
    prints = {r.doc_id: test_simhash._fingerprint(r.text) for r in docs}
    root, smallest = test_simhash._components(set(prints.values())), {}
    for doc_id in sorted(prints, reverse=True):
        smallest[root[prints[doc_id]]] = doc_id
    _same(q.simhash_duplicates(spark, odd), [(d, f"{p:016x}", smallest[root[p]]) for d, p in prints.items()], "doc_id", "fingerprint", "component_id")


@needs_vocabulary
def test_packed_tokens(spark, odd, docs):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path()), special_tokens={})
    parts = {}
    for r in q.packed_tokens(spark, odd).collect():
        assert len(r.token_ids) == 2048 and r.cu_seqlens[-1] == r.n_tokens
        for doc_id, offset, start, end in zip(r.doc_ids, r.offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            parts.setdefault(doc_id, {})[offset] = r.token_ids[start:end]
            assert r.position_ids[start:end] == list(range(end - start))
    texts = {d: encoding.decode([t for _, ids in sorted(p.items()) for t in ids]) for d, p in parts.items()}
    assert texts == {r.doc_id: r.text for r in docs if r.text}


def test_judged_urls(spark, odd):
    rules = q.URL_RULES
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()
    _same(q.judged_urls(spark, odd), [(r.page_id, *test_url_rules._judge(r.url, rules, "allow")) for r in pages])


def test_vector_clusters(spark, odd):
    _same(q.vector_clusters(spark, odd), test_clustering._expected(_vectors(spark, odd), 40, 5, 64))


@needs_vocabulary
def test_aligned_tokenizers(spark, odd, docs):
    _same(q.aligned_tokenizers(spark, odd), test_alignment._expected(docs))
