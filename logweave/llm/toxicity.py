"""Toxicity scoring with a factorization machine over hashed terms.

A document is the set of its terms: its words and, standing for their stems, the first letters
of longer words. Each term has a weight and a short vector; the score adds
up the weights and, for each pair of terms, the product of their vectors. So the model can
learn that an insult counts for more next to the mention of a group, which weights alone miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.buffers import append_column, batched, pieces, text_buffer

# Letters by lower-case byte value; 0 parts terms. All bytes of non-ASCII characters count as letters.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
STEMS = (4, 5, 6)  # bytes of a word that count as a term of their own
TERM_BITS = 30
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of a text column, repeats included, and the row of each."""
    data, offsets = text_buffer(column)
    letters = LETTERS[data]
    is_letter = letters > 0
    begins = is_letter.copy()
    begins[1:] &= ~is_letter[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = is_letter[inner]  # a term never runs on into the next text
    at = np.flatnonzero(is_letter)
    starts = np.flatnonzero(begins[at])
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    row = np.searchsorted(offsets, at[starts], side="right") - 1
    with np.errstate(over="ignore"):
        part = letters[at].astype(np.uint64) * POWERS[place & 255]
        values, rows = [np.add.reduceat(part, starts)], [row]
        length = np.diff(starts, append=len(at))
        for n in STEMS:
            long = length >= n
            first = starts[long]
            values.append(sum((part[first + i] for i in range(n)), np.full(len(first), n, np.uint64)))
            rows.append(row[long])
        value = np.concatenate(values)
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
    return (value >> np.uint64(64 - TERM_BITS)).astype(np.int64), np.concatenate(rows)


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, ordered by row and term, and their rows."""
    term, row = terms(column)
    pairs = np.unique(row << TERM_BITS | term)
    return pairs & ((1 << TERM_BITS) - 1), pairs >> TERM_BITS


@dataclass
class FactorizationMachine:
    """A fitted model: sorted ``terms`` with their ``weights`` and ``vectors``, and the ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def raw(self, index: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Log-odds of each row from the indexes of its distinct terms."""
        out = self.bias + np.bincount(row, self.weights[index], rows)
        for v in self.vectors.T:
            x = v[index]
            out += 0.5 * (np.bincount(row, x, rows) ** 2 - np.bincount(row, x * x, rows))
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of each text, from 0 to 1; unknown terms count nothing."""
        if not len(self.terms):
            return np.full(len(column), sigmoid(np.array(self.bias)))
        term, row = terms(column)
        index = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[index] == term
        pairs = np.unique(row[known] * len(self.terms) + index[known])
        return sigmoid(self.raw(pairs % len(self.terms), pairs // len(self.terms), len(column)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling(index: np.ndarray, row: np.ndarray, label: np.ndarray, most: int) -> np.ndarray:
    """The terms whose rows carry labels that chance would hardly deal them, strongest first.

    Measured by the likelihood ratio against the overall rate, with a threshold that rises
    with the number of terms tried, so that a term of a few rows needs them all to agree.
    """
    n = np.bincount(index).astype(float)
    hits = np.bincount(index, label[row])
    rate = label.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(hits > 0, hits * np.log(hits / (n * rate)), 0)
                     + np.where(hits < n, (n - hits) * np.log((n - hits) / (n * (1 - rate))), 0))
    found = np.flatnonzero(ratio > 2 * np.log(len(n)))
    return found[np.argsort(-ratio[found], kind="stable")][:most]


def fit(term: np.ndarray, row: np.ndarray, label: np.ndarray, factors: int = 4, steps: int = 300,
        most_terms: int = 2000, strictness: float = 0.03, seed: int = 5) -> FactorizationMachine:
    """Fit a factorization machine to the distinct terms of labelled rows (label 0 or 1).

    Only the ``most_terms`` most telling terms take part. Their weights and vectors are pulled
    towards 0 by ``strictness`` times what chance would move them, so terms that merely keep
    company with telling ones drop out. Without rows of both labels, the model is a constant.
    """
    n = len(label)
    rate = (label.sum() + 0.5) / (n + 1)
    bias = float(np.log(rate / (1 - rate)))
    none = FactorizationMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, factors)), bias)
    if not len(term) or label.min() == label.max():
        return none
    names, index = np.unique(term, return_inverse=True)
    chosen = np.sort(telling(index, row, label, most_terms))
    if not len(chosen):
        return none
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    index, row, m = place[index], row[place[index] >= 0], len(chosen)
    index = index[index >= 0]
    rows, hits = np.bincount(index, minlength=m), np.bincount(index, label[row], m)
    slack = strictness * np.sqrt(rows * rate * (1 - rate))
    # Start from what each term says by itself; the steps then take away what others say already.
    alone = np.log((hits + rate) / (rows - hits + 1 - rate)) - bias
    model = FactorizationMachine(names[chosen], alone, np.random.default_rng(seed).normal(0, 0.05, (m, factors)), bias)
    seen_w, seen_v, seen_b = np.full(m, 1e-8), np.full((m, factors), 1e-8), 1e-8
    for _ in range(steps):
        error = sigmoid(model.raw(index, row, n)) - label
        slope = np.bincount(index, error[row], m)
        seen_w += slope ** 2
        pace = 0.5 / np.sqrt(seen_w)
        moved = model.weights - pace * slope
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - pace * slack, 0)
        for f in range(factors):
            v = model.vectors[:, f]
            together = np.bincount(row, v[index], n)
            slope = np.bincount(index, error[row] * (together[row] - v[index]), m) + 0.1 * slack * v
            seen_v[:, f] += slope ** 2
            pace = 0.2 / np.sqrt(seen_v[:, f])
            moved = v - pace * slope
            model.vectors[:, f] = np.sign(moved) * np.maximum(np.abs(moved) - pace * 0.02 * slack, 0)
        slope = error.sum()
        seen_b += slope ** 2
        model.bias -= 0.5 * slope / np.sqrt(seen_b)
    kept = (model.weights != 0) | (model.vectors != 0).any(axis=1)
    return FactorizationMachine(model.terms[kept], model.weights[kept], model.vectors[kept], float(model.bias))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> FactorizationMachine:
    """Fit a model to at most ``most_rows`` labelled documents, chosen by hash of their id.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1; rows with nulls are left out, and 1 wins
    over 0 where an id repeats). The sample's terms fit on one machine whatever the corpus; with
    no usable labels, the model gives every text the same low score.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
              .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                term, row = distinct_terms(part.column("text"))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                packed = [term[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(packed, pa.binary())],
                                                 names=["doc_id", "label", "terms"])

    # The sample is small by its limit, so it can go to every task.
    rows = (batched(docs).select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
            .mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("label", T.IntegerType()),
                                           T.StructField("terms", T.BinaryType())]))
            .toArrow().sort_by("doc_id"))
    found = [np.frombuffer(x, np.int32) for x in rows["terms"].to_pylist()]
    if not found:
        return FactorizationMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 1)), -3.0)
    return fit(np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found]),
               rows["label"].to_numpy().astype(float))


def score_texts(rows: DataFrame, model: FactorizationMachine, text: str = "text", out: str = "score") -> DataFrame:
    """``rows`` with the probability, from 0 to 1, that each whole text is toxic.

    A null or empty text gets the score of a text without known terms. A column called ``out``
    in the input is replaced; all others are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                yield append_column(part, out, pa.array(model.score(part.column(text)), pa.float64()))

    kept = [f for f in rows.schema.fields if f.name != out]
    return batched(rows).mapInArrow(run, T.StructType([*kept, T.StructField(out, T.DoubleType())]))
