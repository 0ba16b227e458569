"""Find passages of benchmark items in training documents, and remove them or their documents.

Benchmark texts are cut into windows of consecutive normalised words.  Every
window contains one of a document's seeds, short runs of words at regular
steps, so a document is first tested at its seeds against a broadcast hash set
of all runs of that length in the windows.  Only documents with a hit have all
their windows compared, word for word.  The set is built for a bounded number
of windows at a time; a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from nestframe.session import materialize

#: Letters and digits of ASCII, and everything beyond ASCII, make up words.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows in one broadcast set: some 5 MB of text.
WINDOWS_PER_PASS = 50_000
#: Tasks that documents with equal texts are dealt to.
SALTS = 16
ADDED = ("n_words", "n_hit", "items", "spans", "contaminated")


def _words(text: str) -> str:
    """SQL for the words of a text; null has none."""
    return f"coalesce(regexp_extract_all({text}, r'{WORD}', 0), cast(array() AS array<string>))"


def _folded(text: str) -> str:
    return f"translate({text}, '{UPPER}', '{LOWER}')"


def _text_key(text: str) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _given(name: str, value: str, then: str) -> Column:
    """SQL ``then``, in which ``name`` stands for ``value``.

    A lambda's argument is computed once for each row, whereas a column used
    inside a lambda may be computed again for every element.
    """
    return F.expr(f"element_at(transform(array({value}), {name} -> {then}), 1)")


def _runs(words: str, n: int | str, step: int, then: str) -> str:
    """SQL: ``then`` of each run of ``n`` words, as ``i`` and ``run``, at every ``step``-th word."""
    each = f"transform(sequence(1, size({words}) - {n} + 1, {step}), i -> {then.replace('run', f'''array_join(slice({words}, i, {n}), ' ')''')})"
    return f"CASE WHEN size({words}) >= {n} THEN {each} ELSE array() END"


def benchmark_windows(benchmark: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(gram, n, items): each distinct window, its words and the items that hold it.

    An item with fewer words than ``window`` is one window; one without words has none.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.expr(_words(_folded(f"`{text}`"))).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(window)))
    grams = items.select("item", "n", F.explode(F.expr(_runs("words", "n", 1, "run"))).alias("gram"))
    return grams.groupBy("gram", "n").agg(F.collect_set("item").alias("items"))


def _scan(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """(key, start, n, gram) of each place where a document has one of ``grams``."""
    seeds, exact = [], []
    windows: dict[int, list[str]] = {}
    for gram, n in grams.select("gram", "n").collect():
        windows.setdefault(n, []).append(gram)
    for n, found in sorted(windows.items()):
        short = (n + 1) // 2  # a run this long at steps this long lies in every window of n words
        runs = grams.where(F.col("n") == n).select(F.split("gram", " ").alias("words")).select(F.explode(F.expr(_runs("words", short, 1, "xxhash64(lower(run))"))).alias("h")).distinct()
        hashes = ",".join(f"{h}L" if h > -(1 << 63) else "(-9223372036854775807L - 1L)" for (h,) in runs.collect())
        seeds.append(f"exists({_runs('words', short, short, 'xxhash64(lower(run))')}, h -> h IN ({hashes}))")
        texts = ",".join(f"'{g}'" for g in found)
        exact.append(f"filter({_runs('folded', n, 1, f'named_struct({chr(39)}start{chr(39)}, i, {chr(39)}n{chr(39)}, {n}, {chr(39)}gram{chr(39)}, run)')}, w -> w.gram IN ({texts}))")
    candidates = docs.where(_given("words", _words("text"), " OR ".join(seeds)))
    return candidates.select("key", F.inline(_given("folded", _words(_folded("text")), f"concat({', '.join(exact)})")))


def _runs_of_hits(hits: DataFrame) -> DataFrame:
    """(key, spans): for each text the runs of words that its hits cover, as (start, end) with the end outside."""
    ordered = Window.partitionBy("key").orderBy("start", "end")
    ends = hits.select("key", "start", (F.col("start") + F.col("n")).alias("end"))
    ends = ends.withColumn("before", F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.when(F.col("start") <= F.col("before"), 0).otherwise(1)
    runs = ends.withColumn("run", F.sum(opens).over(ordered.rowsBetween(Window.unboundedPreceding, 0))).groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", windows_per_pass: int = WINDOWS_PER_PASS, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` plus what each row shares with ``benchmark`` (item_id, text).

    Added columns: ``n_words``, ``n_hit`` (words inside a shared window),
    ``items`` (sorted ids of the items with a shared window), ``spans`` (runs of
    hit words, counted from 1, the end outside) and ``contaminated``.  They
    replace columns of the same name.  ``keep`` names the columns of ``docs`` that
    are wanted, if not all; without the text much less is shuffled.  The time
    grows with the length of a text, also where every word is hit.  Null and empty texts have no words and
    share nothing; neither do items without words.  Repeated rows each get their
    result.  An empty benchmark leaves every document clean.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    texts = docs.select(F.col(text).alias("text"), _text_key(text).alias("key"))
    grams = benchmark_windows(benchmark, window)
    passes = -(-grams.count() // windows_per_pass)
    hits = texts.select("key", F.lit(0).alias("start"), F.lit(0).alias("n"), F.lit("").alias("gram")).where(F.lit(False))
    for k in range(passes):
        hits = hits.union(_scan(texts, grams.where(F.pmod(F.xxhash64("gram"), F.lit(passes)) == k)))
    hits = materialize(hits.distinct(), "benchmark-hits")
    items = hits.select("key", "gram").distinct().join(grams.select("gram", "items"), "gram").groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Copies share a key, so each finding is dealt to several tasks, and the documents among them.
    each = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    found = _runs_of_hits(hits).join(items, "key").select("key", "items", "spans", each).select(F.struct("key", "salt").alias("found"), "items", "spans")
    dealt = [c for c in kept if c != text and isinstance(docs.schema[c].dataType, AtomicType)]

    rows = docs.select(
        F.struct(*kept).alias("row"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.struct(_text_key(text).alias("key"), F.pmod(F.xxhash64(F.lit(0), *dealt), F.lit(SALTS)).cast("int").alias("salt")).alias("place"),
    )
    n_hit = F.coalesce(F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).cast("long")
    nothing = lambda c: F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c)
    joined = rows.join(found, F.col("place") == F.col("found"), "left").select("row", "n_words", n_hit.alias("n_hit"), nothing("items"), nothing("spans"))
    return joined.select("row.*", "n_words", "n_hit", "items", "spans", (F.col("n_hit") > 0).alias("contaminated"))


def remove_contaminated(found: DataFrame, remove: str = "documents", text: str = "text") -> DataFrame:
    """The documents of ``find_benchmark_passages`` without those that share a passage, or without the passages.

    ``remove="spans"`` keeps every document and cuts the hit words out of its
    text; what stands between words stays.
    """
    columns = [c for c in found.columns if c not in ADDED]
    if remove == "documents":
        return found.where(~F.col("contaminated")).select(columns)
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")
    keep = """concat(array_join(transform(words, (w, i) -> concat(gaps[i],
        CASE WHEN exists(spans, s -> i + 1 >= s.start AND i + 1 < s.end) THEN '' ELSE w END)), ''), element_at(gaps, -1))"""
    clean = _given("words", _words(f"`{text}`"), f"element_at(transform(array(split(`{text}`, r'{WORD}')), gaps -> {keep}), 1)")
    return found.withColumn(text, F.when(F.col("contaminated"), clean).otherwise(F.col(text))).select(columns)
