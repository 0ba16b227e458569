"""Align the tokens of two tokenizers and count, over the whole corpus, which token ids meet.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; two
tokens are linked where their bytes overlap.  How often a pair of ids is linked
is counted outside of memory:

1. Blocks of documents write their pairs as compressed runs, one for each radix
   of the second tokenizer's id, sorted by that id first.
2. A bounded number of runs of one radix are merged through a heap, which adds
   up equal pairs, and the merged runs are merged again until one is left.  As the pairs of an id stand
   together there, its highest count shows in the same pass.
3. The counts go back down the same tree.  Each run takes those of its own pairs,
   and each block adds them up for its documents.

A pair occurs once in a run however many documents hold it, so neither frequent
words nor the size of the corpus make a task larger.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nestframe.llm.tokens import PATTERN, read_ranks
from nestframe.session import materialize

RADIX = 32
#: Runs that are merged at once.
FAN = 64
#: Pairs by document in one block.
BLOCK_PAIRS = 2_000_000
#: Characters that are tokenized at once.
STRETCH = 1_000_000
SPACE = "▁"
#: No token of either tokenizer crosses a space after a character that is not white space.
BOUNDARY = regex.compile(r"(?<=\S)(?= [\s\S])")
RUN = "run long, radix int, keys binary, counts binary"
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, np.int64).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def stretches(text: str, length: int = STRETCH) -> Iterator[str]:
    """A text in parts of about ``length`` characters that tokenizers read independently of each other."""
    at = 0
    while cut := BOUNDARY.search(text, at + length):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class Aligner:
    """Token ids, groups and links of texts under both tokenizers."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        count = self.b.get_piece_size()
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(count)))]
        self.a_sizes, self.b_sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(p) for p in self.b_bytes], np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        # A piece with a space anywhere but in front could cross two stretches; then texts stay whole.
        self.whole = any(b" " in p.lstrip(b" ") for p in self.b_bytes)
        # Each id as text before another one of its group, and at the end of its side.
        self.names = [f"{i}{end}".encode() for size, ends in ((len(self.a_sizes), ",|"), (count, ",;")) for i in range(size) for end in ends]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of either tokenizer for a space and the text; None if B does not give the text back."""
        a, b = [], []
        for part in [f" {text}"] if self.whole else stretches(f" {text}"):
            ids = self.b.encode(part[1:])  # B adds the space
            if b"".join(map(self.b_bytes.__getitem__, ids)) != part.encode():
                return None
            a.append(np.array(self.a.encode_ordinary(part), np.int64))
            b.append(np.array(ids, np.int64))
        return np.concatenate(a), np.concatenate(b)

    def document(self, text: str | None) -> tuple[tuple[int, int, int], np.ndarray, str]:
        """Numbers of tokens and groups, a key for each link, and the digest of the groups."""
        found = self.tokens(text) if text else None
        if found is None:
            return (0, 0, 0), np.zeros(0, np.int64), ""
        a, b = found
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        ends = np.zeros((2, a_ends[-1] + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        common = ends[0] & ends[1]
        a_last, b_last = common[a_ends], common[b_ends]
        # Between two neighbouring ends of any kind lies the overlap of exactly one token of A and one of B.
        every = np.flatnonzero(ends[0] | ends[1])
        links = pair_keys(a[np.searchsorted(a_ends, every)], b[np.searchsorted(b_ends, every)])

        # Written group by group, a token comes after all of its own kind before it and those of the other kind in earlier groups, or for B in its own group too.
        a_through, b_through = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.concatenate(([0], b_through))[a_last.cumsum() - a_last]] = 2 * a + a_last
        names[np.arange(len(b)) + a_through[b_last.cumsum() - b_last]] = 2 * (len(self.a_sizes) + b) + b_last
        groups = b"".join(map(self.names.__getitem__, names.tolist()))
        return (len(a), len(b), len(a_through)), links, hashlib.sha256(groups[:-1]).hexdigest()


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers that sort pairs by radix, then second id, then first id."""
    return b % RADIX << 56 | b << 28 | a


def merge_runs(runs: Iterable[Iterable[tuple[int, int]]]) -> tuple[array, array]:
    """Sorted (key, count) runs merged into one in which each key occurs once, with its sum."""
    keys, counts, last = array("q"), array("q"), None
    for key, count in heapq.merge(*runs):
        if key == last:
            counts[-1] += count
        else:
            keys.append(key)
            counts.append(count)
            last = key
    return keys, counts


def _merge(key: tuple, runs: pa.Table) -> pa.Table:
    streams = (zip(_unpack(k.as_py()).tolist(), _unpack(n.as_py()).tolist()) for k, n in zip(runs["keys"], runs["counts"]))
    keys, counts = merge_runs(streams)
    return pa.table({"run": pa.array([key[1].as_py()], pa.int64()), "radix": runs["radix"][:1], "keys": [_pack(keys)], "counts": [_pack(counts)]})


def _with_highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of all pairs with, beside each count, whether it is the highest of its second id: twice the count, plus one if so."""
    for batch in batches:
        answers = []
        for keys, counts in zip(batch["keys"], batch["counts"]):
            keys, counts = _unpack(keys.as_py()), _unpack(counts.as_py())
            starts = np.flatnonzero(np.diff(keys >> 28, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys)))
            answers.append(_pack(counts << 1 | (counts == highest)))
        yield batch.set_column(batch.schema.get_field_index("counts"), "counts", pa.array(answers, pa.binary()))


def _hand_down(runs: pa.Table, merged: pa.Table) -> pa.Table:
    """The ``runs`` with the counts that the run merged from them has for their keys."""
    every, counts = _unpack(merged["keys"][0].as_py()), _unpack(merged["counts"][0].as_py())
    answers = [_pack(counts[np.searchsorted(every, _unpack(keys.as_py()))]) for keys in runs["keys"]]
    return runs.select(["run", "radix", "keys"]).append_column("counts", pa.array(answers, pa.binary()))


def count_pairs(runs: DataFrame, count: int, fan: int = FAN) -> DataFrame:
    """``runs`` with the counts of their keys over all runs, as ``_with_highest`` writes them.

    ``runs`` holds one row for each of ``count`` runs and each radix, and is read more than once.
    """
    levels, groups = [runs], []
    while count > 1:
        count = -(-count // fan)
        groups.append(F.pmod(F.xxhash64("run"), F.lit(count)))
        levels.append(materialize(levels[-1].groupBy("radix", groups[-1].alias("into")).applyInArrow(_merge, RUN), "merged-pairs"))
    answers = levels.pop().mapInArrow(_with_highest, RUN)
    for below, into in zip(reversed(levels), reversed(groups)):
        answers = below.groupBy("radix", into).cogroup(answers.groupBy("radix", "run")).applyInArrow(_hand_down, RUN)
    return answers


def _read(files: Broadcast, block_pairs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, number, size = Aligner(*files.value), TaskContext.get().partitionId(), 0, 0
        rows: list[tuple] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def block(ids: pa.DataType) -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            links = np.concatenate([n for _, n in held])
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, at, links)
            cuts = np.searchsorted(keys, np.arange(RADIX + 1) << 56)
            runs = [{"radix": r, "keys": _pack(keys[i:j]), "counts": _pack(counts[i:j])} for r, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            types = [ids, *[pa.int64()] * 4, pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([(part << 24) + number]), *(pa.array([c], pa.list_(t)) for c, t in zip(zip(*rows), types)), pa.array([_pack(at)]), pa.array([_pack(links)]),
                    pa.array([runs], pa.list_(pa.struct([("radix", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))),
                ],
                ["run", "ids", *COUNTS[:4], "digests", "sizes", "at", "links", "runs"],
            )

        for batch in batches:
            ids = batch.schema.field("id").type
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                sizes, pairs, digest = aligner.document(text.as_py())
                keys, links = np.unique(pairs, return_counts=True)
                rows.append((doc_id, *sizes, len(pairs), digest, len(keys)))
                held.append((keys, links))
                size += len(keys) + 1
                if size >= block_pairs:
                    yield block(ids)
                    rows, held, size, number = [], [], 0, number + 1
        if rows:
            yield block(ids)

    return run


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            answers = sorted(batch["answers"][row].as_py() or [], key=lambda a: a["radix"])
            counts = np.concatenate([np.zeros(0, np.int64), *(_unpack(a["counts"]) for a in answers)])
            at, links = (_unpack(batch[c][row].as_py()) for c in ("at", "links"))
            ends = np.cumsum([0, *batch["sizes"][row].as_py()])
            sums = [np.concatenate(([0], np.cumsum(links * of)))[ends] for of in (counts[at] & 1, counts[at] >> 1)]
            given = [batch[c][row].values for c in ("ids", *COUNTS[:4], "digests")]
            yield pa.RecordBatch.from_arrays([*given[:5], *(pa.array(np.diff(s)) for s in sums), given[5]], ["id", *COUNTS, "groups_sha256"])


def align_tokenizers(docs: DataFrame, ranks: str, pieces: str, text: str = "text", id_col: str = "doc_id", block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row for each row of ``docs``: its id and how its tokens under two tokenizers align.

    ``ranks`` is the vocabulary file of a byte-level tokenizer (A), which reads a
    space and the text, ``pieces`` the model file of a SentencePiece tokenizer
    (B) that adds that space itself.  ``n_a`` and ``n_b`` count tokens, ``n_groups``
    the groups between common ends, and ``n_links`` the pairs of tokens that
    overlap.  ``count_sum`` adds up, over the links, how many links of the corpus
    join the same two ids.  ``n_best`` counts the links for which this is the
    highest number of their B id, ties included.  ``groups_sha256`` is the digest of
    the groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that B does not give back byte for byte, have
    no tokens, zeros and an empty digest.  Repeated rows count as often as they
    occur.  A very long text takes memory in proportion to its length.  Other columns are not read, and an empty table gives an empty result.
    """
    session, ids = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    files = session.sparkContext.broadcast((read_ranks(ranks), Path(pieces).read_bytes()))  # as large as the vocabulary files
    lists = ", ".join(f"{c} array<long>" for c in COUNTS[:4])
    schema = f"run long, ids array<{ids}>, {lists}, digests array<string>, sizes array<long>, at binary, links binary, runs array<struct<radix:int,keys:binary,counts:binary>>"
    blocks = materialize(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(_read(files, block_pairs), schema), "aligned-blocks")
    runs = blocks.select("run", F.inline("runs"))
    answers = count_pairs(runs, blocks.count()).groupBy("run").agg(F.collect_list(F.struct("radix", "counts")).alias("answers"))
    joined = blocks.drop("runs").join(answers, "run", "left")
    out = ", ".join(f"{c} long" for c in COUNTS)
    return joined.mapInArrow(_results, f"id {ids}, {out}, groups_sha256 string").withColumnRenamed("id", id_col)

