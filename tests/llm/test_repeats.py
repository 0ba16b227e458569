import hashlib
import random

from nestframe.llm import repeats
from nestframe.llm.repeats import COVER, PERIOD, find_repeats
from tests.llm.corpus import SCHEMA, documents, sentence


def _expected(rows):
    """Look up every 100-byte string of every text in document order."""
    seen, out = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len([part for part in bytes(gone).split(b"\0") if part])
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _rows():
    rng = random.Random(11)
    base = documents()
    passages = [sentence(rng, 40), "ab" * 70, "x" * 250, "é" * 130]
    exact = sentence(rng, 60).encode()[:101].decode()
    texts = [f"{sentence(rng, rng.randint(0, 30))} {rng.choice(passages)} {sentence(rng, rng.randint(0, 30))}" for _ in range(60)]
    texts += [exact[:100], "q" + exact[:100] + "q", exact[1:101], "r" + exact[:99] + "r", exact]
    edited = base[-1][1][:20_000]
    for _ in range(40):
        at = rng.randrange(len(edited))
        edited = edited[:at] + rng.choice("XYZ") + edited[at + rng.randint(0, 2) :]
    texts += [edited, edited[5000:9000] + edited[4000:8000]]
    rows = base + [(500 + i, t, None, None, "k") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeats_match_a_plain_search(spark, monkeypatch):
    rows = _rows()
    want = _expected(rows)
    for block_bytes in (repeats.BLOCK_BYTES, 3000):  # small blocks make passages meet across them
        monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(repeats, "BUCKET_BYTES", 100_000)
        got = find_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).drop("spans").collect()
        assert sorted(map(tuple, got)) == want


def test_spans_and_kept_bytes(spark):
    rows = _rows()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    for r in find_repeats(spark.createDataFrame(rows, SCHEMA), keep_text=True).collect():
        left = texts[r.doc_id]
        for span in reversed(r.spans):
            left = left[: span.start] + left[span.end :]
        assert left == bytes(r.kept)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    long = "z1" + sentence(random.Random(3), 80)
    got = find_repeats(spark.createDataFrame([(7, long), (7, long), (None, long), (8, None)], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed == r.n_bytes) for r in got) == [("7", True), ("7", True), ("8", True), ("None", False)]
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
