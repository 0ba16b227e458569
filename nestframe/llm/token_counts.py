"""Token counts under a unigram tokenizer, with one trie for all pre-tokens of a task.

A unigram tokenizer cuts a pre-token into the vocabulary pieces with the
highest total log-probability.  The best score of a prefix does not depend on
what follows it, so pre-tokens are inserted into a trie and each node computes
its score once, from the nodes above it, for all pre-tokens that share the
prefix.  The node where a pre-token ends holds its token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.llm.tokens import read_ranks, splitter

#: A task starts a new trie at this size; a node takes some 200 bytes.
MAX_NODES = 1_500_000
#: Pre-tokens of more characters, such as long runs of letters, share no prefix worth keeping and stay out of the trie.
MAX_LENGTH = 1000
ADDED = ("n_pretokens", "n_tokens")


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities for a vocabulary that gives only ranks: the n-th token has 1/n of the first one's chance."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class UnigramTrie(dict):
    """Token counts by pre-token; a missing one is inserted into the trie."""

    def __init__(self, scores: dict[bytes, float], max_nodes: int = MAX_NODES):
        self.scores, self.longest, self.max_nodes = scores, max(map(len, scores)), max_nodes
        self._clear()

    def _clear(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.best, self.count = [0.0], [0]

    def count_alone(self, data: bytes) -> int:
        """Tokens of a long pre-token, scored from front to back with only the prefixes in reach kept."""
        best, count, dropped = [0.0], [0], 0
        for end in range(1, len(data) + 1):
            top, tokens = -math.inf, 0
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(data[start:end])
                if score is not None and best[start - dropped] + score > top:
                    top, tokens = best[start - dropped] + score, count[start - dropped] + 1
            best.append(top)
            count.append(tokens)
            if len(best) > 100 * self.longest:
                gone = len(best) - self.longest
                del best[:gone], count[:gone]
                dropped += gone
        return count[-1]

    def __missing__(self, pretoken: str) -> int:
        if len(pretoken) > MAX_LENGTH:
            return self.count_alone(pretoken.encode("utf-8", "surrogatepass"))
        if len(self.best) > self.max_nodes:
            self._clear()
        data, children, best, count, scores = pretoken.encode("utf-8", "surrogatepass"), self.children, self.best, self.count, self.scores
        path = [0]
        for end, byte in enumerate(data, 1):
            step = path[-1] << 8 | byte
            node = children.get(step)
            if node is None:
                top, tokens = -math.inf, 0
                for start in range(max(0, end - self.longest), end):
                    score = scores.get(data[start:end])
                    if score is not None and best[path[start]] + score > top:
                        top, tokens = best[path[start]] + score, count[path[start]] + 1
                node = children[step] = len(best)
                best.append(top)
                count.append(tokens)
            path.append(node)
        self[pretoken] = count[path[-1]]
        return count[path[-1]]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``n_pretokens`` and ``n_tokens`` of the whole text.

    ``vocabulary`` is a file of base64 tokens and ranks that holds all single
    bytes, read once and sent to the executors.  Null and empty texts have no
    tokens, repeated rows each get their counts, and an empty table stays empty.  A very long text
    takes no more memory than its pre-tokens.  Columns with the names of added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    scores = zipf_scores(read_ranks(vocabulary))
    if missing := [b for b in range(256) if bytes([b]) not in scores]:
        raise ValueError(f"the vocabulary lacks the single bytes {missing}")
    shared = docs.sparkSession.sparkContext.broadcast(scores)  # as large as the vocabulary's file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, split = UnigramTrie(shared.value), splitter()
        for batch in batches:
            counts = np.zeros((batch.num_rows, 2), np.int64)
            for k, value in enumerate(batch["__text"]):
                pretokens = split(value.as_py() or "")
                counts[k] = len(pretokens), sum(map(trie.__getitem__, pretokens))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(counts[:, 0]), pa.array(counts[:, 1])], [*kept, *ADDED])

    schema = docs.select(*kept, *(F.lit(0).cast("long").alias(c) for c in ADDED)).schema
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(run, schema)
