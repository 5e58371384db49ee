"""Byte-pair encoding of texts by walking a trie of their distinct words, and decoding.

A sequence of tokens is the encoding of its bytes exactly if every adjacent pair is the
encoding of that pair's bytes. So an encoding is known from the last token of each prefix:
the last token of a prefix is the one token that ends there and may follow the encoding of
what stands before it. Words that share a prefix share these last tokens, and a depth-first
walk over the trie of all words finds them once for each node.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logweave.llm.buffers import append_column, batched, pieces
from logweave.llm.tokenizer import Vocabulary, WordCache, vocabulary

MOST_PAIRS = 300_000


class WordTrie:
    """A trie of byte strings, kept as their sorted list: that is its depth-first order, and two
    neighbours part at the node where their common prefix ends."""

    def __init__(self, words: Iterable[bytes]):
        self.words = sorted(words)

    def walk(self) -> Iterator[tuple[int, bytes]]:
        """Each word with the depth down to which the path is that of the word before it."""
        before = b""
        for word in self.words:
            depth, most = 0, min(len(before), len(word))
            if before[:most] == word[:most]:
                depth = most
            else:
                while before[depth] == word[depth]:
                    depth += 1
            yield depth, word
            before = word


class TrieEncoder:
    """Encodes sets of words with one vocabulary."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.follows: dict[tuple[int, int], bool] = {}
        ends: dict[bytes, set[int]] = {}
        for token in vocab.id_of:
            ends.setdefault(token[-2:], set()).add(len(token))
        # Lengths of the tokens that end in given two bytes, longest first.
        self.lengths = {end: sorted(n, reverse=True) for end, n in ends.items()}

    def merge(self, word: bytes) -> list[int]:
        """Encode a short byte string by merging its lowest-ranked pair again and again."""
        ids = [self.vocab.symbols[b] for b in word]
        while len(ids) > 1:
            found = [(self.vocab.merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.vocab.merges]
            if not found:
                break
            (_, merged), i = min(found)
            ids[i:i + 2] = [merged]
        return ids

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        pair = (left, right)
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= MOST_PAIRS:
                self.follows.clear()
            text = self.vocab.bytes_of[left] + self.vocab.bytes_of[right]
            known = self.follows[pair] = self.merge(text) == [left, right]
        return known

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        id_of, lengths, follows = self.vocab.id_of, self.lengths, self.follows
        out: dict[str, bytes] = {}
        last: list[int] = [-1]  # last token of the prefix at each depth of the path
        size: list[int] = [0]
        for depth, word in WordTrie(w.encode() for w in words).walk():
            del last[depth + 1:], size[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                n = size[-1] + 1  # most often the last token just grows by a byte
                token = id_of.get(word[end - n:end])
                if token is not None and (n == end or follows.get((last[end - n], token))):
                    last.append(token)
                    size.append(n)
                    continue
                one = lengths[word[end - 1:end]] if end == 1 else lengths.get(word[end - 2:end], ())
                for n in (*one, 1) if end > 1 else one:
                    if n > end:
                        continue
                    token = id_of.get(word[end - n:end])
                    if token is None:
                        continue
                    if n == end or follows.get((last[end - n], token)) or self.may_follow(last[end - n], token):
                        last.append(token)
                        size.append(n)
                        break
            ids, end = array("I"), len(word)
            while end:
                ids.append(last[end])
                end -= size[end]
            ids.reverse()
            out[word.decode()] = ids.tobytes()
        return out


@lru_cache(maxsize=2)
def _encoder(vocab_text: str) -> tuple[TrieEncoder, WordCache]:
    return TrieEncoder(vocabulary(vocab_text)), WordCache()


def encode_batch(vocab_text: str, texts: list[str | None]) -> list[bytes]:
    encoder, known = _encoder(vocab_text)
    vocab = encoder.vocab
    split = [vocab.words(t or "") for t in texts]
    new = known.missing(split)
    known.update({s: i.to_bytes(4, "little") for s, i in vocab.special.items()})
    known.update(encoder.encode(new.difference(vocab.special)))
    found = [b"".join(map(known.__getitem__, words)) for words in split]
    known.forget_long(new)
    return found


def decode_batch(vocab_text: str, packed: list[bytes | None]) -> list[str | None]:
    of = vocabulary(vocab_text).bytes_of.__getitem__
    return [None if ids is None else b"".join(map(of, memoryview(ids).cast("I"))).decode("utf-8", "replace")
            for ids in packed]


def _with_column(rows: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*[f for f in rows.schema.fields if f.name != name], T.StructField(name, kind)])


def encode_texts(rows: DataFrame, vocab_text: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``rows`` with the token ids of each whole text, packed as little-endian 32-bit integers.

    ``vocab_text`` is the content of a tokenizer file (see ``read_vocabulary``). Special strings
    inside texts become their special tokens; none are added. A null or empty text has no ids.
    A column called ``ids`` in the input is replaced; all others are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                found = encode_batch(vocab_text, part.column(text).to_pylist())
                yield append_column(part, ids, pa.array(found, pa.binary()))

    return batched(rows).mapInArrow(run, _with_column(rows, ids, T.BinaryType()))


def decode_texts(rows: DataFrame, vocab_text: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that packed token ids stand for; null ids give a null text.

    Bytes that are not valid UTF-8, as after a cut inside a character, become U+FFFD.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, ids):
                yield append_column(part, text, pa.array(decode_batch(vocab_text, part.column(ids).to_pylist()), pa.string()))

    return batched(rows).mapInArrow(run, _with_column(rows, text, T.StringType()))
