"""Randomised checks: the JVM-side expressions agree with plain Python on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.functions.hashing import positive_hash
from logweave.functions.text import PUNCTUATION, STOP_WORDS
from logweave.operators import words
from test_units import murmur2

# Text from letters, digits, punctuation that cleaning deletes, stop words, Unicode spaces and emoji.
_pieces = st.sampled_from(list(PUNCTUATION) + STOP_WORDS[:8] + [" ", " ", " ", "\t", "\n", "\x1c",
                                                                 "ß", "É", "😀", "real-time", "Kafka", "x1"])
_texts = st.lists(st.one_of(_pieces, st.text(max_size=6)), max_size=12).map("".join)

_settings = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings
@given(st.lists(st.binary(max_size=23), min_size=1, max_size=60))
def test_murmur2_matches_python(spark, keys):
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "key binary")
    got = [(bytes(r.key), r.h) for r in df.select("key", positive_hash("key").alias("h")).collect()]
    assert got == [(k, murmur2(k)) for k in keys]


def _py_words(text):
    t = text.lower()
    for ch in PUNCTUATION:
        t = t.replace(ch, "")
    return [w for w in t.split() if w not in STOP_WORDS]


@_settings
@given(st.lists(_texts, min_size=1, max_size=40))
def test_cleaning_and_counts_match_python(spark, texts):
    rows = [(0, i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition int, offset long, text string")
    got = {}
    for r in words.clean_words(df).collect():
        got.setdefault(r.offset, []).append((r.position, r.word))
    for i, t in enumerate(texts):
        assert sorted(got.get(i, [])) == list(enumerate(_py_words(t), start=1)), repr(t)
    enriched = {r.offset: r for r in words.enrich_text(df).collect()}
    for i, t in enumerate(texts):
        assert (enriched[i].word_count, enriched[i].char_count, enriched[i].upper) == (len(t.split()), len(t), t.upper())
