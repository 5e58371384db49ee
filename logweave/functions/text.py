"""Text cleaning and counting for the sentence-stream jobs.

Cleaning follows the word-count agent: lower-case, delete (not replace) a fixed set of
punctuation characters, split on white space and drop English stop words. Digits,
symbols and emoji are kept and nothing is stemmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The punctuation characters deleted from a text before it is split into words.
PUNCTUATION = ".,!?;:\"'()-"

# The 37 stop words dropped after cleaning.
STOP_WORDS = (
    "a an and are as at be been being but by did do does for from had has have in into is it "
    "its of on or that the them they this through to was were with"
).split()

# A token is a maximal run of characters that are neither Unicode white space nor the
# information separators U+001C..U+001F, which Python's str.split() also splits on.
TOKEN_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def token_count(text) -> Column:
    """Number of white-space separated tokens, stop words included; 0 for blank text."""
    return F.regexp_count(_c(text), F.lit(TOKEN_PATTERN)).cast("int")


def char_count(text) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_c(text)).cast("int")


def words(text) -> Column:
    """Array of cleaned words, in text order, stop words removed."""
    cleaned = F.translate(F.lower(_c(text)), PUNCTUATION, "")
    tokens = F.regexp_extract_all(cleaned, F.lit(f"({TOKEN_PATTERN})"), 1)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def full_upper(text) -> Column:
    """Full Unicode upper-casing (ß becomes SS)."""
    return F.upper(_c(text))
