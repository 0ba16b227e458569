import math
import os
import random

import numpy as np
import pytest
import tiktoken

from nestframe.llm.packing import best_fit_decreasing, pack_tokens
from nestframe.llm.token_counts import UnigramTrie, count_tokens, zipf_scores
from nestframe.llm.tokens import PATTERN, read_ranks, splitter, vocabulary_path
from tests.llm.corpus import SCHEMA, documents

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")


def _best(data, scores):
    """Tokens of the likeliest segmentation, by trying all."""
    if not data:
        return 0.0, 0
    found = [(s + scores[data[:n]], k + 1) for n in range(1, len(data) + 1) if data[:n] in scores for s, k in [_best(data[n:], scores)]]
    return max(found)


def test_trie_finds_the_likeliest_segmentation():
    rng = random.Random(1)
    pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))) for _ in range(25)}
    scores = {p.encode(): rng.uniform(-9, -1) for p in sorted(pieces | set("abc"))}
    for limit in (10_000, 5):
        trie = UnigramTrie(scores, limit)
        for _ in range(300):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
            assert trie[word] == _best(word.encode(), scores)[1]


def test_long_pretokens_stay_out_of_the_trie():
    rng = random.Random(4)
    scores = {p.encode(): rng.uniform(-9, -1) for p in ("a", "b", "ab", "bba", "aab", "abab")}
    for length in (1001, 5000):
        word = "".join(rng.choice("ab") for _ in range(length))
        trie = UnigramTrie(scores)
        best, count = [0.0], [0]
        for end in range(1, length + 1):
            top = max((best[end - len(p)] + s, count[end - len(p)] + 1) for p, s in scores.items() if word[:end].encode().endswith(p))
            best.append(top[0])
            count.append(top[1])
        assert trie[word] == count[-1] and len(trie.best) == 1


def test_scores_are_log_probabilities():
    assert sum(map(math.exp, zipf_scores({b"a": 0, b"b": 1, b"c": 2}).values())) == pytest.approx(1)


@needs_vocabulary
def test_counts_cover_whole_texts(spark):
    rows = documents()
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary_path()).collect()}
    split, trie = splitter(), UnigramTrie(zipf_scores(read_ranks(vocabulary_path())))
    for doc_id, text, *_ in rows:
        pieces = split(text or "")
        assert "".join(pieces) == (text or "")
        assert (got[doc_id].n_pretokens, got[doc_id].n_tokens) == (len(pieces), sum(trie[p] for p in pieces))
    assert count_tokens(spark.createDataFrame([], SCHEMA), vocabulary_path()).count() == 0


def test_packing_takes_the_fullest_row_that_fits():
    rng = random.Random(6)
    for _ in range(100):
        length = rng.choice([1, 7, 8, 30])
        sizes = [rng.randint(1, length) for _ in range(rng.randint(0, 40))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else length) - size)
        rows = best_fit_decreasing(sizes, length)
        assert sorted(k for row in rows for k in row) == list(range(len(sizes)))
        assert sorted(length - sum(sizes[k] for k in row) for row in rows) == sorted(rooms)


@needs_vocabulary
def test_packed_rows_give_the_texts_back(spark):
    rows = documents()
    packed = pack_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary_path(), length=128, padding=-1).collect()
    segments = {}
    for r in packed:
        assert len(r.token_ids) == len(r.position_ids) == 128 and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
        assert set(r.token_ids[r.n_tokens :]) <= {-1}
        for doc_id, offset, a, b in zip(r.doc_ids, r.offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert r.position_ids[a:b] == list(range(b - a))
            segments.setdefault(doc_id, {})[offset] = r.token_ids[a:b]
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path()), special_tokens={})
    for doc_id, text, *_ in rows:
        ids = [k for _, part in sorted(segments.pop(doc_id, {}).items()) for k in part]
        assert ids == encoding.encode_ordinary(text or "")
    assert not segments
    assert np.mean([r.n_tokens for r in packed]) > 0.97 * 128
    assert pack_tokens(spark.createDataFrame([], SCHEMA), vocabulary_path()).count() == 0
