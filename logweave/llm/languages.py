"""Language identification with error-correcting output codes over letter triples.

Every language has a codeword of bits. For each bit, a classifier tells the languages that have it
set from the others by the frequencies of letter triples. A text gets the language whose codeword
its bits match best; one wrong bit still leaves the right codeword nearest. Bits weigh more for a
language where their classifier tells it apart more clearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.buffers import append_column, batched, pieces, text_buffer

BUCKETS = 1 << 15  # letter triples are counted by hash
NONE = BUCKETS  # stands for triples that do not count
BYTES = np.array([b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint32)  # all but letters are alike
UNKNOWN = "und"
HELD = 64  # languages a task counts before it hands its counts on


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter triples of a text column, case aside, and where each text begins among them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    # A space on either side makes the first and last letters part of triples too.
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    data, offsets = text_buffer(pc.binary_join_element_wise(space, pc.utf8_lower(column), space, nothing))
    letters = np.append(BYTES[data], np.zeros(2, np.uint32))
    joined = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    bucket = np.where(joined > 0, joined * np.uint32(0x9E3779B1) >> np.uint32(17), NONE)
    bucket[offsets[1:] - 1] = bucket[offsets[1:] - 2] = NONE  # these would run into the next text
    return bucket, offsets[:-1]


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of 1 and -1 for each language. Up to seven languages have all distinct splits as bits,
    more have the best of some random codes: that whose closest codewords differ most."""
    if languages <= 7:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(50):
        words = rng.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        alike = words @ words.T - 2 * words.shape[1] * np.eye(languages, dtype=int)
        if -alike.max() > apart or best is None:
            best, apart = words, -alike.max()
    return best[:, abs(best.sum(axis=0)) < languages]


@dataclass
class LanguageModel:
    """``languages`` with their ``words`` (language, bit), how much each bit ``counts`` for each
    language, and the bits' ``weights`` (triple, bit)."""

    languages: list[str]
    words: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and whether another codeword is about as near, for each text."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        bucket, begins = triples(column)
        known = np.add.reduceat((bucket != NONE).astype(np.int64), begins) if len(column) else begins
        bits = np.stack([np.add.reduceat(w[bucket], begins) for w in self.weights.T], axis=1) if self.words.shape[1] else np.zeros((len(column), 0))
        # The evidence of triples that overlap is not independent, so it grows with the root of their number.
        bits = bits / np.sqrt(np.maximum(known, 1))[:, None]
        loss = np.einsum("rkb,kb->rk", np.logaddexp(0, -bits[:, None] * self.words), self.counts)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        score = chance.max(axis=1)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        names = np.where(letters, np.array(self.languages, object)[chance.argmax(axis=1)], UNKNOWN)
        return names.tolist(), np.where(letters, score, 0.0), ~letters | (score < 0.6)


def fit(languages: list[str], totals: np.ndarray) -> LanguageModel:
    """A model from the number of times each language (row) has each triple (column)."""
    words = codewords(len(languages))
    share = (totals + 0.5) / (totals.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    weights = np.zeros((BUCKETS + 1, words.shape[1]))
    for bit, word in enumerate(words.T):
        # Every language counts the same, however many texts it has.
        weights[:BUCKETS, bit] = np.log(share[word > 0].mean(axis=0) / share[word < 0].mean(axis=0))
    sure = np.maximum((share @ weights[:BUCKETS]) * words, 1e-9)
    return LanguageModel(languages, words, sure / np.maximum(sure.sum(axis=1, keepdims=True), 1e-9) * words.shape[1], weights)


def train(docs: DataFrame, most_languages: int = 256) -> LanguageModel:
    """Learn from all ``docs`` (text, lang) that have a language: the ``most_languages`` with the most rows.

    Tasks add up the triples of each language, so what the driver gets depends on the number of
    languages alone. Without any rows, the model knows no language and calls all texts 'und'.
    """
    known = docs.where(F.col("lang").isNotNull())
    found = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).select("lang").collect()
    languages = sorted(r.lang for r in found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for name, total in totals.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                                 names=["lang", "triple", "total"])
            totals.clear()

        for batch in batches:
            for part in pieces(batch, "text"):
                bucket, begins = triples(part.column("text"))
                named = part.column("lang").dictionary_encode()
                row = np.repeat(named.indices.to_numpy(), np.diff(begins, append=len(bucket)))
                for i, name in enumerate(named.dictionary.to_pylist()):
                    total = np.bincount(bucket[row == i], minlength=BUCKETS + 1)[:BUCKETS]
                    totals[name] = totals.get(name, 0) + total
                if len(totals) > HELD:
                    yield from counted()
        yield from counted()

    sums = (batched(known.where(F.col("lang").isin(languages))).select("text", "lang")
            .mapInArrow(run, "lang string, triple long, total long")
            .groupBy("lang", "triple").agg(F.sum("total").alias("total")).toArrow())
    totals = np.zeros((len(languages), BUCKETS))
    if len(sums):
        totals[np.searchsorted(languages, np.array(sums["lang"].to_pylist())), sums["triple"].to_numpy()] = sums["total"].to_numpy()
    return fit(languages, totals)


def identify(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred``, its ``score`` and whether it is ``ambiguous``, from each whole text.

    A null text or one without letters is 'und' with score 0. Columns of these names in the input are
    replaced, all others kept; an empty table gives no rows.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                names, score, unsure = model.predict(part.column(text))
                for name, values in (("lang_pred", pa.array(names, pa.string())), ("score", pa.array(score, pa.float64())), ("ambiguous", pa.array(unsure))):
                    part = append_column(part, name, values)
                yield part

    kept = [f for f in rows.schema.fields if f.name not in {a.name for a in added}]
    return batched(rows).mapInArrow(run, T.StructType([*kept, *added]))
