"""Tokenise documents and pack them into rows of equal length with little padding.

Documents longer than a row are split without loss.  The pieces of a task are
packed best fit first, longest piece first: each goes into the row with the
least room that still holds it, found by a search down a segment tree over the
room that rows have left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.llm.tokens import PATTERN, read_ranks, splitter

#: Tokens that a task packs at once.
PACK_TOKENS = 8_000_000
MAX_KNOWN = 500_000
SCHEMA = "doc_ids array<long>, offsets array<long>, n_tokens int, token_ids array<int>, cu_seqlens array<int>, position_ids array<int>"


class RoomTree:
    """Rows by the room they have left, with the row of least sufficient room found in logarithmic time."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, row) of the row with the least room of at least ``size``, removed; None if there is none."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child has nothing to its right below the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes into ``sizes`` for each row of ``length``; every size is 1 to ``length``."""
    tree, rows = RoomTree(length), []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room, row = tree.take(sizes[k]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        if room > sizes[k]:
            tree.add(room - sizes[k], row)
    return rows


class _Ids(dict):
    """Token ids of pre-tokens as bytes; a missing one is encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= MAX_KNOWN:
            self.clear()
        self[pretoken] = ids = np.array(self.encoding.encode_ordinary(pretoken), np.int32).tobytes()
        return ids


def pack_tokens(docs: DataFrame, vocabulary: str, length: int = 2048, padding: int = 0, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows of ``length`` token ids that hold every token of every document once.

    ``doc_ids`` and ``offsets`` name the document of each segment and where in
    its tokens the segment starts.  ``cu_seqlens`` are the segments' ends after a
    leading 0, ``position_ids`` restart at each segment, and ``n_tokens`` is the
    row's length without padding, whose ids are ``padding`` and positions 0.

    Null and empty texts have no tokens and appear nowhere.  Repeated rows are
    packed as often as they occur, null ids stay null, and other columns are
    not read.  Which documents share a row depends on how the input is split.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))  # as large as the vocabulary's file

    def pack(pieces: list[tuple[int | None, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
        for at in range(0, len(rows), 512):
            part = rows[at : at + 512]
            ids, positions, ends = np.full((len(part), length), padding, np.int32), np.zeros((len(part), length), np.int32), []
            for r, row in enumerate(part):
                ends.append([0])
                for k in row:
                    start, n = ends[-1][-1], len(pieces[k][2])
                    ids[r, start : start + n], positions[r, start : start + n] = pieces[k][2], np.arange(n)
                    ends[-1].append(start + n)
            whole = pa.array(np.arange(len(part) + 1, dtype=np.int32) * length)
            columns = [
                pa.array([[pieces[k][0] for k in row] for row in part], pa.list_(pa.int64())), pa.array([[pieces[k][1] for k in row] for row in part], pa.list_(pa.int64())),
                pa.array([e[-1] for e in ends], pa.int32()), pa.ListArray.from_arrays(whole, pa.array(ids.ravel())),
                pa.array(ends, pa.list_(pa.int32())), pa.ListArray.from_arrays(whole, pa.array(positions.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "offsets", "n_tokens", "token_ids", "cu_seqlens", "position_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split, pieces, held = _Ids(shared.value), splitter(), [], 0
        for batch in batches:
            for doc_id, value in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(b"".join(map(known.__getitem__, split(value.as_py() or ""))), np.int32)
                for start in range(0, len(ids), length):
                    pieces.append((doc_id, start, ids[start : start + length]))
                held += len(ids)
                if held >= PACK_TOKENS:
                    yield from pack(pieces)
                    pieces, held = [], 0
        yield from pack(pieces)

    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(run, SCHEMA)
