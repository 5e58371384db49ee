"""Text-stream analytics: enrichment, cleaned words, counts, top words and their history.

Texts are ordered by (partition, offset). Ties in the top-k rankings go to the word whose
first occurrence (partition, offset, position in text) is earliest.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import text as tx
from logweave.functions.json import utf8_text
from logweave.functions.ordering import number_rows, running_sum
from logweave.session import state_root
from logweave.sources.log import distinct_records

# Offsets per bucket when prefix-summing counts along a partition.
RUN_BUCKET = 1 << 16
# Offsets per block of texts replayed together for top-k snapshots.
SNAPSHOT_BLOCK = 1 << 9
# Blocks per super-block when folding block summaries.
SUPER_BLOCK = 256

TOP_WORDS_TYPE = "array<struct<word:string,count:bigint>>"

# The pandas task code below is shipped to executors by value, so they need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def texts(log: DataFrame, topic: str) -> DataFrame:
    """Distinct records of ``topic`` whose value is valid UTF-8: partition, offset, text."""
    recs = distinct_records(log.where(F.col("topic") == topic), ["value"])
    return (recs.select("partition", "offset", utf8_text("value").alias("text"))
            .where(F.col("text").isNotNull()))


def enrich_text(txt: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Each text with its upper-case form, token count, code-point count and processing time."""
    at = processed_at if processed_at is not None else F.current_timestamp()
    return txt.select("partition", "offset", F.col("text").alias("original"),
                      tx.full_upper("text").alias("upper"),
                      tx.token_count("text").alias("word_count"),
                      tx.char_count("text").alias("char_count"),
                      at.alias("processed_at"))


def clean_words(txt: DataFrame) -> DataFrame:
    """One row per kept word: partition, offset, 1-based position among kept words, word."""
    return (txt.select("partition", "offset", F.posexplode(tx.words("text")).alias("pos", "word"))
            .select("partition", "offset", (F.col("pos") + 1).cast("int").alias("position"), "word"))


def word_count(wd: DataFrame) -> DataFrame:
    """Occurrences of each word; repeats within a text all count."""
    return wd.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _first_seen() -> Column:
    return F.struct("partition", "offset", "position")


def word_stats(wd: DataFrame) -> DataFrame:
    """Per word: total count and first occurrence (partition, offset, position)."""
    return wd.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.min(_first_seen()).alias("first_seen"))


def top_words(wd: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words ranked from 1; ties go to the word seen first."""
    top = word_stats(wd).orderBy(F.col("count").desc(), F.col("first_seen")).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("first_seen"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def _per_text(wd: DataFrame) -> DataFrame:
    return wd.groupBy("partition", "offset", "word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(wd: DataFrame) -> DataFrame:
    """Each word's running count after each text containing it (the count-state changelog)."""
    bucket = F.struct(F.col("partition"), F.floor(F.col("offset") / RUN_BUCKET))
    return (running_sum(_per_text(wd), ["word"], ["partition", "offset"], bucket, "n", "count")
            .select("partition", "offset", "word", "count"))


# ---------------------------------------------------------------- top-k snapshots

def _merge_top(state: dict, rows, k: int) -> dict:
    """Top-k of ``state`` updated with (word, count, first_seen) rows, a word keeping its larger count."""
    merged = dict(state)
    for word, count, fs in rows:
        old = merged.get(word)
        if old is None or count > old[0]:
            merged[word] = (count, fs)
    best = sorted(merged.items(), key=lambda kv: (-kv[1][0], kv[1][1]))[:k]
    return dict(best)


def _fs_key(p, o, q):
    return (int(p), int(o), int(q))


def _fold_blocks(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Inclusive prefix top-k over blocks in order; emits the state after each block."""
    out = []
    state: dict = {}
    pdf = pdf.sort_values(["bp", "bo"], kind="stable")
    for (bp, bo), g in pdf.groupby(["bp", "bo"], sort=False):
        rows = [(w, int(c), _fs_key(p, o, q)) for w, c, p, o, q in
                zip(g["word"], g["count"], g["fp"], g["fo"], g["fq"]) if w is not None]
        state = _merge_top(state, rows, k)
        for w, (c, fs) in state.items():
            out.append((g["sb"].iloc[0], bp, bo, w, c, *fs))
    return pd.DataFrame(out, columns=["sb", "bp", "bo", "word", "count", "fp", "fo", "fq"])


def _replay_block(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Replay one block of texts from its starting top-k, emitting a snapshot after each text."""
    start = pdf[pdf["kind"] == 0]
    state = _merge_top({}, [(w, int(c), _fs_key(p, o, q)) for w, c, p, o, q in
                            zip(start["word"], start["count"], start["fp"], start["fo"], start["fq"])], k)
    body = pdf[pdf["kind"] == 1].sort_values(["partition", "offset"], kind="stable")
    out = []
    for (p, o), g in body.groupby(["partition", "offset"], sort=False):
        rows = [(w, int(c), _fs_key(a, b, q)) for w, c, a, b, q in
                zip(g["word"], g["count"], g["fp"], g["fo"], g["fq"]) if w is not None]
        state = _merge_top(state, rows, k)
        snap = [{"word": w, "count": c} for w, (c, _fs) in state.items()]
        out.append((int(p), int(o), g["text"].iloc[0], json.dumps(snap, ensure_ascii=False)))
    return pd.DataFrame(out, columns=["partition", "offset", "sentence", "top_json"])


def top_words_snapshots(txt: DataFrame, k: int = 10, block: int = SNAPSHOT_BLOCK,
                        super_block: int = SUPER_BLOCK, snapshot_at: Column | None = None,
                        initial_counts: DataFrame | None = None,
                        initial_top: DataFrame | None = None) -> DataFrame:
    """After every text, the running top-k words with their counts.

    Counts only rise, so the top-k after a text lies within the top-k before it plus the
    text's own words. Texts are cut into blocks of offsets; each block's starting top-k is
    a prefix fold over per-block top-k summaries (k rows per block, folded in super-blocks
    and then across super-blocks). Blocks are then replayed in parallel with
    ``applyInPandas``, each from its own starting state.

    To continue from earlier texts (a stream), pass ``initial_counts`` (word, count,
    first_seen) for the words counted so far and ``initial_top``, the top k after them.
    """
    # The texts feed the counts, the block list and the replay; a reliable checkpoint
    # reads and de-duplicates them once.
    state_root(txt.sparkSession)
    txt = txt.select("partition", "offset", "text").checkpoint(eager=True)
    wd = clean_words(txt)
    stats = word_stats(wd).select("word", "first_seen")
    if initial_counts is not None:
        stats = (stats.unionByName(initial_counts.select("word", "first_seen"))
                 .groupBy("word").agg(F.min("first_seen").alias("first_seen")))
    stats = stats.select("word", F.col("first_seen.partition").alias("fp"),
                         F.col("first_seen.offset").alias("fo"), F.col("first_seen.position").alias("fq"))
    run = running_word_count(wd)
    if initial_counts is not None:
        before = initial_counts.select("word", F.col("count").alias("_before"))
        run = (run.join(before, "word", "left")
               .withColumn("count", F.col("count") + F.coalesce(F.col("_before"), F.lit(0))).drop("_before"))
    run = run.join(stats, "word")
    blk = [F.col("partition").alias("bp"), F.floor(F.col("offset") / block).alias("bo")]
    # The running counts feed three branches; a reliable checkpoint (in the session's
    # shared checkpoint folder) computes them once and cuts the lineage.
    run = run.select("*", *blk).checkpoint(eager=True)

    # Block order: consecutive numbers for the distinct blocks (bucketed by log partition,
    # so no single task numbers them all), and super-block ids.
    blocks = number_rows(txt.select(*blk).distinct(), [], ["bp", "bo"], F.col("bp"), "bi")
    blocks = blocks.withColumn("sb", F.floor(F.col("bi") / super_block))

    # Local top-k per block: counts at the end of the block.
    at_end = run.groupBy("bp", "bo", "word", "fp", "fo", "fq").agg(F.max("count").alias("count"))
    lw = Window.partitionBy("bp", "bo").orderBy(F.col("count").desc(), "fp", "fo", "fq")
    local = at_end.withColumn("_r", F.row_number().over(lw)).where(F.col("_r") <= k).drop("_r")
    # Every block takes part in the fold, including blocks whose texts have no words.
    local = blocks.join(local, ["bp", "bo"], "left")

    fold_schema = "sb long, bp int, bo long, word string, count long, fp int, fo long, fq int"
    within = local.groupBy("sb").applyInPandas(lambda g: _fold_blocks(g, k), fold_schema)
    # Super-block totals: the inclusive state at each super-block's last block.
    last = blocks.groupBy("sb").agg(F.max("bi").alias("bi"))
    totals = within.join(blocks, ["sb", "bp", "bo"]).join(last, ["sb", "bi"], "left_semi")
    across = totals.select(F.lit(0).cast("long").alias("sb"), F.lit(0).alias("bp"), (F.col("sb") + 1).alias("bo"),
                           "word", "count", "fp", "fo", "fq")
    if initial_top is not None:
        # The top k before these texts enters the fold as a super-block ahead of the first.
        across = across.unionByName(initial_top.select(
            F.lit(0).cast("long").alias("sb"), F.lit(0).alias("bp"), F.lit(0).cast("long").alias("bo"), "word",
            F.col("count").cast("long").alias("count"), F.col("first_seen.partition").alias("fp"),
            F.col("first_seen.offset").alias("fo"), F.col("first_seen.position").alias("fq")))
    # across.bo = j + 1 holds the inclusive fold of super-blocks 0..j, i.e. the prefix before super-block j + 1.
    before_super = (across.groupBy("sb").applyInPandas(lambda g: _fold_blocks(g, k), fold_schema)
                    .select(F.col("bo").alias("sb"), "word", "count", "fp", "fo", "fq"))
    # Prefix before block b: super-blocks before b's, plus the blocks of its super-block before b.
    prev_in_super = (within.join(blocks, ["sb", "bp", "bo"])
                     .select("sb", (F.col("bi") + 1).alias("bi"), "word", "count", "fp", "fo", "fq"))
    part_in = (prev_in_super.join(blocks.select("sb", "bi", "bp", "bo"), ["sb", "bi"])
               .select("bp", "bo", "word", "count", "fp", "fo", "fq"))
    part_before = (before_super.join(blocks.select("sb", "bp", "bo"), "sb")
                   .select("bp", "bo", "word", "count", "fp", "fo", "fq"))
    start_rows = part_in.unionByName(part_before)
    # Lower bound of each block's starting k-th count: a word whose running count stays
    # below it cannot enter the top k during the block, so its rows are not replayed.
    kth = (part_in.withColumn("_src", F.lit(0)).unionByName(part_before.withColumn("_src", F.lit(1)))
           .withColumn("_r", F.row_number().over(Window.partitionBy("bp", "bo", "_src")
                                                 .orderBy(F.col("count").desc())))
           .where(F.col("_r") == k).groupBy("bp", "bo").agg(F.max("count").alias("_floor")))
    starts = start_rows.select("bp", "bo", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("partition"),
                               F.lit(None).cast("long").alias("offset"), F.lit(None).cast("string").alias("text"),
                               "word", "count", "fp", "fo", "fq")
    body_words = (run.join(kth, ["bp", "bo"], "left")
                  .where(F.col("count") >= F.coalesce(F.col("_floor"), F.lit(0)))
                  .select("bp", "bo", "partition", "offset", "word", "count", "fp", "fo", "fq"))
    body = (txt.select(*blk, "partition", "offset", "text")
            .join(body_words, ["bp", "bo", "partition", "offset"], "left")
            .select("bp", "bo", F.lit(1).alias("kind"), "partition", "offset", "text",
                    "word", "count", "fp", "fo", "fq"))
    replay_schema = "partition int, offset long, sentence string, top_json string"
    snaps = (starts.unionByName(body).groupBy("bp", "bo")
             .applyInPandas(lambda g: _replay_block(g, k), replay_schema))
    at = snapshot_at if snapshot_at is not None else F.current_timestamp()
    return snaps.select("partition", "offset", "sentence",
                        F.from_json("top_json", TOP_WORDS_TYPE).alias("top_words"), at.alias("snapshot_at"))
