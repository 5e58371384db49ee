"""Token counts of texts, without producing tokens.

A word's symbols form a linked list, and a heap holds its adjacent pairs by merge rank. Each
merge takes one symbol away, so a word has as many tokens as symbols less merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logweave.llm.buffers import append_column, batched, pieces
from logweave.llm.tokenizer import Vocabulary, WordCache, vocabulary


def count_merges(vocab: Vocabulary, word: bytes) -> int:
    """How many merges byte-pair encoding makes in a word."""
    merges = vocab.merges
    symbol = [vocab.symbols[b] for b in word]
    n = len(symbol)
    heap = []
    for i in range(n - 1):
        found = merges.get((symbol[i], symbol[i + 1]))
        if found:
            heap.append((found[0], i, found[1]))
    heapify(heap)
    after, before, done = list(range(1, n + 1)), list(range(-1, n - 1)), 0
    while heap:
        rank, i, merged = heappop(heap)
        right = after[i]
        # A pair that has changed since it was pushed no longer has this rank.
        if symbol[i] < 0 or right >= n or merges.get((symbol[i], symbol[right]), (-1,))[0] != rank:
            continue
        symbol[i], symbol[right] = merged, -1
        after[i] = following = after[right]
        done += 1
        if following < n:
            before[following] = i
            found = merges.get((merged, symbol[following]))
            if found:
                heappush(heap, (found[0], i, found[1]))
        left = before[i]
        if left >= 0:
            found = merges.get((symbol[left], merged))
            if found:
                heappush(heap, (found[0], left, found[1]))
    return done


@lru_cache(maxsize=2)
def _known(vocab_text: str) -> WordCache:
    return WordCache()


def count_batch(vocab_text: str, texts: list[str | None]) -> list[int]:
    vocab, known = vocabulary(vocab_text), _known(vocab_text)
    split = [vocab.words(t or "") for t in texts]
    new = known.missing(split)
    for word in new:
        data = word.encode()
        known[word] = 1 if word in vocab.special else len(data) - count_merges(vocab, data)
    found = [sum(map(known.__getitem__, words)) for words in split]
    known.forget_long(new)
    return found


def count_tokens(rows: DataFrame, vocab_text: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``rows`` with the number of tokens in each whole text.

    ``vocab_text`` is the content of a tokenizer file (see ``read_vocabulary``). A special string
    inside a text counts as one token; none are added. A null or empty text has 0 tokens. A
    column called ``out`` in the input is replaced; all others are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                yield append_column(part, out, pa.array(count_batch(vocab_text, part.column(text).to_pylist()), pa.int64()))

    kept = [f for f in rows.schema.fields if f.name != out]
    return batched(rows).mapInArrow(run, T.StructType([*kept, T.StructField(out, T.LongType())]))
