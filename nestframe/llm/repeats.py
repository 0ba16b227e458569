"""Find every passage of a given length that occurs earlier, by a distributed difference-cover search.

A suffix array would order all positions of all texts.  To find repeats of
``LENGTH`` bytes, positions need only be told apart by that many bytes, so the
difference-cover construction stops there:

1. Positions at the offsets of a difference cover are sampled.  For any two
   equal passages some sample lies at the same place in both.  Samples are named
   by the tuple of bytes that follows and the names are sorted; a passage around
   which no sample's name occurs twice has no equal.
2. The samples with such names are named again, by the whole stretch of all
   passages that start up to a period before them.  Where such a stretch occurs earlier, so does each
   passage in it, which settles the inside of long repeats.
3. The remaining positions are merged in by their first ``LENGTH`` bytes.

In each step equal names stand next to each other after sorting, and the first of
them in document order is the original.

Texts are stored once, in document order, as blocks in the shared folder.  A
block asks which of its names occur elsewhere; only sorted names and one bit of
answer for each travel between tasks.  Names of the first step are short, as a
chance match there only costs time.  Later ones have 64 bits.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.llm.storage import shared_store
from nestframe.session import materialize, scratch_dir

LENGTH = 100
#: Every difference modulo PERIOD occurs between two offsets of COVER.
PERIOD, COVER = 57, [0, 1, 3, 13, 32, 36, 43, 52]
#: Bytes after a sample that lie in each passage starting less than a period before it.
TUPLE = LENGTH - PERIOD + 1
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
BLOCKS_PER_TASK = 3
ROUNDS = 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _names(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes from each position on; ``words[p]`` are the 8 bytes at p."""
    found = np.full(len(at), length, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        found ^= words[at + offset]
        found *= FACTOR
        found ^= found >> np.uint64(32)
    return found * FACTOR


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie within ``length`` of a start."""
    change = np.zeros(size + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:size]) > 0


def search(texts: pa.LargeBinaryArray) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of a block lie in a repeat.

    Yields sorted distinct names and is sent, for each, whether another block
    (in the first round) or an earlier block (in later ones) has it too.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + LENGTH + PERIOD + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    words = np.ndarray((len(data) - 7,), np.uint64, buffer=data, strides=(1,))
    lengths = np.diff(offsets)
    begin = np.repeat(offsets[:-1] - offsets[0], lengths)
    place = np.arange(size) - begin
    left = np.repeat(lengths, lengths) - place
    sampled = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]

    at = np.flatnonzero(sampled & (left >= TUPLE))
    names, inverse, counts = np.unique(_names(words, at, TUPLE), return_inverse=True, return_counts=True)
    elsewhere = yield names
    at = at[(elsewhere | (counts > 1))[inverse]]
    reach = PERIOD - 1
    around = _covered(at, PERIOD, size + reach)[reach:]  # starts up to ``reach`` before a sample
    possible = around & (left >= LENGTH)

    def earlier(at: np.ndarray, length: int) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
        names, first, inverse = np.unique(_names(words, at, length), return_index=True, return_inverse=True)
        known = yield names
        return at[known[inverse] | (first[inverse] != np.arange(len(at)))]

    at = at[(place[at] >= reach) & (left[at] >= LENGTH)] - reach
    repeated = _covered((yield from earlier(at, reach + LENGTH)), PERIOD, size)
    rest = yield from earlier(np.flatnonzero(possible & ~repeated), LENGTH)
    repeated[rest] = True
    return _covered(np.flatnonzero(repeated), LENGTH, size)


def _packed(names: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of sorted names, byte by byte, which leaves long runs of equal bytes."""
    return names.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    names = np.zeros((len(data) // width, 8), np.uint8)
    names[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return names.view(">u8").ravel().astype(np.uint64)


def _cuts(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket, an equal part of the range of names, starts and ends."""
    return np.searchsorted(names, np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)).tolist()


def _store_blocks(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = shared_store(folder)
        part, done, held, size = TaskContext.get().partitionId(), [], [], 0
        codec = pa.Codec("zstd")

        def write() -> None:
            name = (part << 24) + len(done)
            table = pa.table({"id": pa.array([k for k, _ in held], id_type), "text": pa.array([t for _, t in held], pa.large_binary())})
            temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(temporary, compression=None) as out, ipc.new_file(out, table.schema, options=ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            store.move(temporary, f"{path}/{name}")
            done.append((name, size))

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for doc_id, n, text in zip(batch["id"].to_pylist(), batch["n"].to_pylist(), batch["z"]):
                held.append((doc_id, codec.decompress(text.as_buffer(), n, asbytes=True) if n else b""))
                size += n
                if size >= BLOCK_BYTES:
                    write()
                    held, size = [], 0
        if held:
            write()
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in done], pa.int64()), pa.array([n for _, n in done], pa.int64())], ["block", "bytes"])

    return run


def _read_block(folder: str, block: int) -> pa.Table:
    store, path = shared_store(folder)
    with store.open_input_file(f"{path}/{block}") as source:
        return ipc.open_file(source).read_all().combine_chunks()


def _replay(texts: pa.LargeBinaryArray, answers: list[dict]) -> tuple[np.ndarray | None, np.ndarray | None]:
    """The next question of a block's search after the ``answers`` so far, or else its result."""
    searching = search(texts)
    question = next(searching)
    try:
        for n in range(1 + max((a["round"] for a in answers), default=-1)):
            bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in sorted(answers, key=lambda a: a["bucket"]) if a["round"] == n]
            question = searching.send(np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool))
    except StopIteration as end:
        return None, end.value
    return question, None


def _ask(folder: str, buckets: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, answers in zip(batch["block"].to_pylist(), batch["answers"]):
                names, _ = _replay(_read_block(folder, block)["text"].chunk(0), answers.as_py())
                cuts = [0, *_cuts(names, buckets), len(names)]
                rows = [(k, block, _packed(names[a:b], width)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "block", "names"])

    return run


def _answer(number: int, width: int):
    """For one bucket of names: which of each block's names another block has, or from the second round on an earlier one."""

    def run(table: pa.Table) -> pa.Table:
        blocks = table["block"].to_numpy()
        order = np.argsort(blocks)
        lists = [_unpacked(table["names"][int(k)].as_py(), width) for k in order]
        sizes = [len(x) for x in lists]
        every = np.concatenate(lists)
        names, first, inverse, counts = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
        known = first[inverse] != np.arange(len(every)) if number else counts[inverse] > 1
        bits = [np.packbits(x).tobytes() for x in np.split(known, np.cumsum(sizes)[:-1])]
        return pa.table({"block": blocks[order], "round": np.full(len(order), number), "bucket": table["bucket"].to_numpy()[order], "n": np.array(sizes), "bits": pa.array(bits, pa.binary())})

    return run


def _results(folder: str, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, answers in zip(batch["block"].to_pylist(), batch["answers"]):
                table = _read_block(folder, block)
                texts = table["text"].chunk(0)
                _, repeated = _replay(texts, answers.as_py())
                rows, at = [], 0
                for text in texts:
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    gone = repeated[at : at + len(data)]
                    at += len(data)
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).tolist()
                    kept = data[~gone].tobytes()
                    spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                    rows.append((len(data), int(gone.sum()), len(spans), hashlib.sha256(kept).hexdigest(), spans) + (kept,) * keep_text)
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
                columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
                names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"]
                yield pa.RecordBatch.from_arrays([table["id"].chunk(0), *columns], ["id", *names[: len(columns)]])

    return run


def find_repeats(docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep_text: bool = False) -> DataFrame:
    """One row for each row of ``docs``, with the bytes that lie in a passage of ``LENGTH`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further to the front of
    the same one.  Passages lie within one document and may overlap.  Columns:
    the id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` (of the UTF-8
    bytes that are left), ``spans`` (removed runs as byte offsets, the end
    outside) and, with ``keep_text``, ``kept``, the bytes themselves.

    Null texts are empty.  Rows with equal ids are ordered by text, null ids come
    first.  Other columns are not read.  An empty table gives an empty result.
    """
    folder = scratch_dir(docs.sparkSession, "text-blocks")
    store, path = shared_store(folder)
    store.create_dir(path, recursive=True)
    ids = docs.schema[id_col].dataType.simpleString()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(t) for t in texts], pa.int64()), pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], ["id", "n", "z"])

    small = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(compress, f"id {ids}, n long, z binary")
    ordered = small.repartitionByRange("id").sortWithinPartitions("id", "n", "z")
    blocks = materialize(ordered.mapInArrow(_store_blocks(folder), "block long, bytes long"), "text-blocks-list")
    count, total = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks, buckets = max(1, math.ceil(count / BLOCKS_PER_TASK)), max(1, math.ceil(total / BUCKET_BYTES))
    short = min(8, math.ceil((math.log2(total + 2) + 10) / 8))

    answer = "block long, round long, bucket long, n long, bits binary"
    known = docs.sparkSession.createDataFrame([], answer)
    joined = lambda: (
        blocks.select("block", F.lit(None).cast("struct<round:long,bucket:long,n:long,bits:binary>").alias("a"))
        .union(known.select("block", F.struct("round", "bucket", "n", "bits").alias("a")))
        .repartition(tasks, "block").groupBy("block").agg(F.collect_list("a").alias("answers"))
    )
    for number in range(ROUNDS):
        width = 8 if number else short
        asked = joined().mapInArrow(_ask(folder, buckets, width), "bucket long, block long, names binary")
        known = known.union(materialize(asked.groupBy("bucket").applyInArrow(_answer(number, width), answer), f"repeat-answers-{number}"))
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>" + ", kept binary" * keep_text
    return joined().mapInArrow(_results(folder, keep_text), f"id {ids}, {columns}").withColumnRenamed("id", id_col)
