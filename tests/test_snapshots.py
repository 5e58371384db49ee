"""Top-k snapshots after every text, checked against a sequential replay in plain Python."""

import pytest
from pyspark.sql import functions as F

from logweave.functions.text import PUNCTUATION, STOP_WORDS
from logweave.operators import words as ops
from logweave.sources.tables import read_table


def _py_words(text):
    t = text.lower()
    for ch in PUNCTUATION:
        t = t.replace(ch, "")
    return [w for w in t.split() if w not in STOP_WORDS]


def _brute(rows, k):
    counts, first, out = {}, {}, {}
    for p, o, text in sorted(rows, key=lambda r: (r[0], r[1])):
        for i, w in enumerate(_py_words(text)):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (p, o, i + 1))
        best = sorted(counts.items(), key=lambda kv: (-kv[1], first[kv[0]]))[:k]
        out[(p, o)] = [(w, c) for w, c in best]
    return out


@pytest.mark.parametrize("block,super_block", [(64, 3), (1 << 12, 256)])
def test_snapshots_match_sequential_replay(spark, sf_dir, block, super_block):
    txt = ops.texts(read_table(spark, sf_dir, "log_records"), "text.sentences")
    got = ops.top_words_snapshots(txt, 10, block=block, super_block=super_block).collect()
    want = _brute([(r.partition, r.offset, r.text) for r in txt.collect()], 10)
    assert len(got) == len(want)
    for r in got:
        assert [(t.word, t["count"]) for t in r.top_words] == want[(r.partition, r.offset)], (r.partition, r.offset)


def test_snapshot_for_text_without_words(spark):
    # Made-up sentences for the test, one of them only stop words and one empty.
    rows = [(0, 0, "kafka streams kafka"), (0, 1, "the and of"), (0, 2, ""), (1, 0, "streams tables")]
    txt = spark.createDataFrame(rows, "partition int, offset long, text string")
    got = {(r.partition, r.offset): [(t.word, t["count"]) for t in r.top_words]
           for r in ops.top_words_snapshots(txt, 2, block=1, super_block=2).collect()}
    assert got[(0, 0)] == [("kafka", 2), ("streams", 1)]
    assert got[(0, 1)] == [("kafka", 2), ("streams", 1)]
    assert got[(0, 2)] == [("kafka", 2), ("streams", 1)]
    assert got[(1, 0)] == [("kafka", 2), ("streams", 2)]
