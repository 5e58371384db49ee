"""Text cleaning and enrichment on edge cases, against plain Python string methods."""

import pytest

from logweave.functions.text import PUNCTUATION, STOP_WORDS
from logweave.operators import words

# Made-up sentences covering the awkward cases: empty, blank, padded, no-break and other
# Unicode spaces, information separators, only stop words, hyphens, sharp s, emoji, accents.
EDGE_TEXTS = [
    "", "   ", "  padded  text  ", "no break em space", "a\x1cb\x1dc\x1ed\x1fe",
    "the and of to", "real-time stream-processing", "Straße STRASSE ß", "emoji 😀 ok 👍🏽",
    "Ça va? Élan, naïve café!", "tabs\tand\nnew\r\nlines", "don't \"quote\" (paren)", "1,000.5 x2 #tag @user",
    "İstanbul ΣΊΣΥΦΟΣ", " line para\u0085nel\x0bvt\x0cff",
]


def _py_words(text):
    t = text.lower()
    for ch in PUNCTUATION:
        t = t.replace(ch, "")
    return [w for w in t.split() if w not in STOP_WORDS]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(0, i, t) for i, t in enumerate(EDGE_TEXTS)]
    return spark.createDataFrame(rows, "partition int, offset long, text string")


def test_clean_words_edge_cases(texts):
    got = {}
    for r in words.clean_words(texts).collect():
        got.setdefault(r.offset, []).append((r.position, r.word))
    for i, text in enumerate(EDGE_TEXTS):
        want = list(enumerate(_py_words(text), start=1))
        assert sorted(got.get(i, [])) == want, repr(text)


def test_enrich_edge_cases(texts):
    got = {r.offset: r for r in words.enrich_text(texts).collect()}
    for i, text in enumerate(EDGE_TEXTS):
        r = got[i]
        assert r.original == text
        assert r.upper == text.upper(), repr(text)
        assert r.word_count == len(text.split()), repr(text)
        assert r.char_count == len(text)


def test_null_and_bad_bytes_are_not_texts(spark):
    # Made-up records: a null value, bytes that are not UTF-8, and a valid sentence.
    rows = [("text.sentences", 0, 0, None), ("text.sentences", 0, 1, bytearray(b"\xff\xfe bad")),
            ("text.sentences", 0, 2, bytearray("ok text".encode())), ("text.sentences", 0, 2, bytearray(b"ok text"))]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = words.texts(log, "text.sentences").collect()
    assert [(r.offset, r.text) for r in got] == [(2, "ok text")]
