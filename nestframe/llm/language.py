"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character n-grams.  The
weights are learned with follow-the-regularised-leader and elastic-net
penalties, which leaves most of them at zero, and a temperature fitted on rows
kept out of training turns scores into probabilities.  Document frequencies
cover every training text; the weights are fitted on a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Language of texts without a letter.
UNDETERMINED = "und"
ADDED = ("lang_pred", "score")


def _buckets(text: str) -> np.ndarray:
    """Bucket of every n-gram of a text's words; empty if it has no letter."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int64)
    chars = np.frombuffer((" " + NOT_LETTERS.sub(" ", text.lower()) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    factor, grams, found = np.uint32(0x9E3779B1), np.zeros(len(chars), np.uint32), []
    for n in range(3):
        grams = (grams[: len(chars) - n] + chars[n:] + np.uint32(n + 1)) * factor
        grams ^= grams >> np.uint32(15)
        found.append((grams * factor) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sparse TF-IDF vector of unit length, with logarithmic term frequencies."""
    counts = np.bincount(_buckets(text), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / (np.sqrt(values @ values) or 1.0)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row for each bucket, a column for each language
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with 0 for null and texts without a letter."""
        at, values = _vector(text or "", self.idf)
        if not len(at) or not self.languages:
            return UNDETERMINED, 0.0
        p = _softmax((values @ self.weights[at] + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial regression after ``epochs`` passes; the bias is not penalised."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at[:, None] == BUCKETS, 0.0, l1)
        part = z[at]
        return np.where(np.abs(part) <= penalty, 0.0, (np.sign(part) * penalty - part) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(17)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, values, label = rows[k]
            at, values = np.append(at, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which held-out rows are likeliest, by golden-section search on its logarithm."""
    loss = lambda t: -np.log(_softmax(scores / np.exp(t))[np.arange(len(labels)), labels] + 1e-12).mean()
    low, high, ratio = np.log(0.02), np.log(20.0), (5**0.5 - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen = np.zeros(BUCKETS, bool)
            seen[_buckets(text.as_py())] = True
            counts += seen
            texts += 1
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(counts[at], texts))], ["bucket", "n"])


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Learn from rows with a text and a language.

    Weights are fitted on about ``per_language`` hashed rows of each language,
    a fifth of which fits the temperature instead.  Rows with a null or empty
    text or a null language teach nothing.  Without any row the model knows no
    language and finds every text undetermined.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(*labelled.columns).alias("h"))
    counts = dict(rows.groupBy("lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    frequencies = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toPandas().to_numpy()
    df = np.zeros(BUCKETS + 1, np.int64)
    df[frequencies[:, 0]] = frequencies[:, 1]
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1

    place = F.pmod("h", F.lit(1_000_003)) / 1_000_003
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / counts[k])]), F.col("lang"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_vector(t.as_py(), idf) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["h"], batch["lang"], pa.array([a for a, _ in made], pa.list_(pa.int64())), pa.array([v for _, v in made], pa.list_(pa.float64()))], ["h", "lang", "at", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (h, languages.index(k), at.values.to_numpy(), value.values.to_numpy())
            for b in batches for h, k, at, value in zip(b["h"].to_pylist(), b["lang"].to_pylist(), b["at"], b["value"]) if len(at.values)
        ]
        rows.sort(key=lambda r: r[:2])
        held, taught = (rows[::5], [r for i, r in enumerate(rows) if i % 5]) if len(rows) >= 50 else (rows, rows)
        weights, bias = fit_ftrl([(at, value, k) for _, k, at, value in taught], len(languages))
        scores = np.array([value @ weights[at] + bias for _, _, at, value in held]).reshape(len(held), -1)
        heat = fit_temperature(scores, np.array([k for _, k, _, _ in held])) if held else 1.0
        at, of = np.nonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([at, np.full(len(bias), -1), [-2]])), pa.array(np.concatenate([of, np.arange(len(bias)), [0]])), pa.array(np.concatenate([weights[at, of], bias, [heat]]))],
            ["bucket", "language", "weight"],
        )

    sample = rows.where(place < share).mapInArrow(vectors, "h long, lang string, at array<long>, value array<double>").repartition(1)
    found = sample.mapInArrow(fit, "bucket long, language long, weight double").toPandas()
    at, of, value = (found[c].to_numpy() for c in found)
    weights, bias = np.zeros((BUCKETS, len(languages))), np.zeros(len(languages))
    weights[at[at >= 0], of[at >= 0]] = value[at >= 0]
    bias[of[at == -1]] = value[at == -1]
    return LanguageModel(languages, idf, weights, bias, float(value[at == -2][0]))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (its probability), from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0.  Columns
    named ``lang_pred`` or ``score`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by BUCKETS weights for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["__text"]]
            columns = [pa.array([k for k, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, *ADDED])

    # One opaque step: a filter on the result cannot make Spark predict twice, as it may with a column function.
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(predict, schema)
