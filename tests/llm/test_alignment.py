import hashlib
import os
import random
from collections import Counter, deque
from itertools import accumulate, takewhile

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nestframe.llm import alignment
from nestframe.llm.alignment import align_tokenizers, stretches
from nestframe.llm.tokens import vocabulary_path
from tests.llm.corpus import SCHEMA, documents, sentence

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
ODD = ["▁", "a▁b c", " ", "  ", "a ", " a  b ", "a\n b \t c\r\n\r\n  d", "日本語 テキスト😀 é́", "<|endoftext|> <s> </s> <unk> x", "it's 12,345.6  ok  　x", "x\0y \x1c z", "word" * 3000]


def _files():
    return vocabulary_path(), vocabulary_path("piece_bpe_32k.model")


def _expected(rows):
    """Whole texts encoded at once; links found by comparing all token ranges of a group."""
    a, b = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=_files()[1])
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for doc_id, text, *_ in rows:
        data, links, groups = f" {text or ''}".encode(), [], []
        pieces = b.encode(text or "", out_type=str)
        parts = [bytes([int(p[1:-1], 16)]) if b.is_byte(b.piece_to_id(p)) else p.replace("▁", " ").encode() for p in pieces]
        if text and b"".join(parts) == data:
            a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, [b.piece_to_id(p) for p in pieces]
            spans = lambda ids, sizes: [(i, end - n, end) for i, n, end in zip(ids, sizes, accumulate(sizes))]
            x, y = spans(a_ids, [len(a.id_to_token(i)) for i in a_ids]), spans(b_ids, list(map(len, parts)))
            first, second = deque(x), deque(y)
            for end in sorted({e for *_, e in x} & {e for *_, e in y}):
                inside = [[side.popleft() for _ in range(sum(1 for _ in takewhile(lambda t: t[2] <= end, side)))] for side in (first, second)]
                groups.append("|".join(",".join(str(t[0]) for t in side) for side in inside))
                links += [(p[0], q[0]) for p in inside[0] for q in inside[1] if max(p[1], q[1]) < min(p[2], q[2])]
            digest = (len(x), len(y), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest())
        else:
            digest = (0, 0, 0, 0, "")
        counts.update(links)
        found.append((doc_id, digest, links))
    best = {}
    for (_, q), n in counts.items():
        best[q] = max(best.get(q, 0), n)
    return sorted((i, *d[:4], sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), d[4]) for i, d, links in found)


def test_stretches_are_independent():
    rng = random.Random(2)
    a, b = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=_files()[1])
    for _ in range(300):
        text = " " + "".join(rng.choice("ab. é\n\t語'1   ") for _ in range(rng.randint(1, 80)))
        parts = list(stretches(text, 3))
        assert "".join(parts) == text
        assert [i for p in parts for i in a.encode(p).ids] == a.encode(text).ids
        assert [i for p in parts for i in b.encode(p[1:])] == b.encode(text[1:])


@pytest.mark.parametrize("fan", [2, 64])
def test_alignment_matches_whole_texts(spark, monkeypatch, fan):
    monkeypatch.setattr(alignment.count_pairs, "__defaults__", (fan,))
    rng = random.Random(5)
    rows = [r for r in documents() if len(r[1] or "") < 10_000]
    rows += [(1000 + i, t, None, None, "k") for i, t in enumerate(ODD)]
    rows += [(2000 + i, "".join(rng.choice("ab 1.é▁\n\t語'") for _ in range(60)).replace("▁", "" if i % 9 else "▁"), None, None, "k") for i in range(60)]
    rows += [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_links", F.lit("clash")).repartition(5)
    got = align_tokenizers(docs, *_files(), block_pairs=300)
    assert got.columns == ["doc_id", *alignment.COUNTS, "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_long_text_and_empty_table(spark):
    text = sentence(random.Random(1), 200_000)
    row = align_tokenizers(spark.createDataFrame([(1, text, None, None, "k")], SCHEMA), *_files()).first()
    assert row.n_a > 200_000 and row.n_groups >= 200_000 and row.n_links >= max(row.n_a, row.n_b)
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *_files()).count() == 0
