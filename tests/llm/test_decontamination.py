import random
import re
import time

from nestframe.llm.decontamination import find_benchmark_passages, remove_contaminated
from tests.llm.corpus import SCHEMA, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
words = lambda t: WORD.findall((t or "").translate(LOWER))


def _expected(text, items, window=10):
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        n = min(window, len(theirs))
        grams = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(mine) - n + 1) if n else ():
            if tuple(mine[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(item)
    return len(mine), len(hit), sorted(found)


def _case():
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (25, 10, 11, 3, 1, 40)]
    items = [*enumerate(passages), (6, None), (7, ""), (8, passages[0] + " " + passages[1]), (9, "Éa ÜB' ΑΣ")]
    rows = documents()
    texts = [f"x {passages[0].upper()}, y {passages[0]}", passages[1].replace(" ", "--"), " ".join(passages[0].split()[3:14]), f"({passages[3]})", passages[4] * 2, passages[4], " ".join(passages[5].split()[:9]), "éa Üb-ΑΣ", "Éa Üb-ΑΣ"]
    texts += [" ".join(passages[5].split()[i : i + 10]) for i in range(31)]
    return rows + [(1000 + i, t, None, None, "k") for i, t in enumerate(texts)], items


def test_hits_match_a_plain_search(spark):
    rows, items = _case()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {r[0]: _expected(r[1], items) for r in rows}
    for per_pass in (50_000, 20):
        found = find_benchmark_passages(spark.createDataFrame(rows, SCHEMA), benchmark, windows_per_pass=per_pass).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want and len(found) == len(rows)
        assert all(r.contaminated == (r.n_hit > 0) and sum(s.end - s.start for s in r.spans) == r.n_hit for r in found)


def test_removal_of_documents_and_of_spans(spark):
    rows, items = _case()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    clean = remove_contaminated(found)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows if not _expected(r[1], items)[1]}
    cut = {r.doc_id: r.text for r in remove_contaminated(found, "spans").collect()}
    for doc_id, text, *_ in rows:
        n, hit, _ = _expected(text, items)
        assert len(words(cut[doc_id])) == n - hit
        assert hit or cut[doc_id] == text


def test_repeated_rows_and_empty_tables(spark):
    rows, items = _case()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    again = spark.createDataFrame(rows[-3:] * 3, SCHEMA)
    assert find_benchmark_passages(again, benchmark).where("contaminated").count() == 9
    assert find_benchmark_passages(again.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(again, benchmark.limit(0)).where("NOT contaminated").count() == 9


def test_time_grows_with_the_text(spark):
    """A made-up text in which every word is an item of its own, so that there are as many hits as words."""
    benchmark = spark.createDataFrame([(1, "la")], "item_id long, text string")

    def seconds(count):
        start = time.monotonic()
        row = find_benchmark_passages(spark.createDataFrame([(1, "la " * count)], "doc_id long, text string"), benchmark, keep=["doc_id"]).first()
        assert (row.n_hit, len(row.spans)) == (count, 1)
        return time.monotonic() - start

    seconds(10)
    assert seconds(160_000) < 3 * seconds(40_000) + 10
