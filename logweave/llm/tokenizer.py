"""Byte-level BPE vocabularies from tokenizer files, and the splitting of texts into words.

Reads the JSON format of the ``tokenizers`` library for byte-level BPE without a normalizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import regex

# The published split pattern of byte-level BPE: contractions, then letters, digits or
# symbols with the space before them, then white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes by id, merges by pair of ids, and special strings by id."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or spec.get("normalizer") or model.get("ignore_merges")):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        added = spec.get("added_tokens") or []
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self.special = {t["content"]: t["id"] for t in added}
        alphabet = byte_alphabet()
        self.bytes_of = {i: bytes(alphabet[c] for c in token) for token, i in model["vocab"].items()
                         if token not in self.special}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.id_of = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self.symbols = [self.id_of[bytes([b])] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        ids = model["vocab"]
        # (left id, right id) -> (rank, merged id)
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._special = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
                         if self.special else None)

    def words(self, text: str) -> list[str]:
        """The text in pieces that merges never cross; a special string is a piece of its own."""
        if self._special is None or not any(s in text for s in self.special):
            return SPLIT.findall(text)
        found: list[str] = []
        for i, part in enumerate(self._special.split(text)):
            found += [part] if i % 2 else SPLIT.findall(part)
        return found


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """The parsed vocabulary, kept for the tasks that a worker runs after one another."""
    return Vocabulary(text)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, a few MB at most, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    vocabulary(text)  # fail here, not in the tasks, if the kind is not supported
    return text


class WordCache(dict):
    """What has been worked out for each word; emptied when full, so that memory stays bounded."""

    def __init__(self, most: int = 600_000, most_chars: int = 24):
        super().__init__()
        self.most, self.most_chars = most, most_chars

    def missing(self, texts: Iterable[list[str]]) -> set[str]:
        """The distinct words of ``texts`` that are not known, making room for them first."""
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > self.most:
            self.clear()
            new = set().union(*texts)
        return new

    def forget_long(self, words: Iterable[str]) -> None:
        """Drop long words, which hardly recur, once they have served."""
        for w in words:
            if len(w) > self.most_chars:
                self.pop(w, None)
