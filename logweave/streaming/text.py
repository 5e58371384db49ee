"""The sentence-stream jobs: enrichment to an output topic, running word counts and top words.

Counts live in the state store of a streaming aggregation (checkpointed, so a restart
resumes without double counting). Updated counts of each micro-batch go to a per-batch
sink; the top-k snapshot of a batch is the top-k of the previous snapshot plus the words
the batch updated, which is exact because counts only rise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.json import utf8_text
from logweave.operators import words
from logweave.operators.records import JSON_OPTIONS
from logweave.streaming.state import BatchTable, CountTable

# Micro-batches between compactions of running word totals.
COMPACT_EVERY = 50


def stream_texts(stream: DataFrame, topic: str, dedupe: bool = True) -> DataFrame:
    """Texts of ``topic`` from a log stream; exact copies of a record are dropped.

    De-duplication keeps the ids of seen records in checkpointed state. With a source
    that never redelivers (a broker read under a checkpoint), pass ``dedupe=False``.
    """
    t = (stream.where(F.col("topic") == topic)
         .select("partition", "offset", utf8_text("value").alias("text"))
         .where(F.col("text").isNotNull()))
    return t.dropDuplicates(["partition", "offset"]) if dedupe else t


def _run(query_writer, trigger: dict, wait: bool = True):
    """Start a query; with a draining trigger and ``wait``, block until it has finished."""
    q = query_writer.trigger(**trigger).start()
    if wait and (trigger.get("availableNow") or trigger.get("once")):
        q.awaitTermination()
    return q


def start_enrich(stream: DataFrame, topic: str, out_topic: str, sink: BatchTable, checkpoint: str,
                 trigger: dict | None = None, wait: bool = True):
    """Enrich each text to ``out_topic`` as unkeyed JSON records (no state across records)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        txt = batch.select("partition", "offset", "text").distinct()
        rich = words.enrich_text(txt)
        value = F.to_json(F.struct("original", "upper", "word_count", "char_count", "processed_at"), JSON_OPTIONS)
        sink.write(rich.select(F.lit(out_topic).alias("topic"), F.col("partition").alias("source_partition"),
                               F.col("offset").alias("source_offset"), F.lit(None).cast("binary").alias("key"),
                               F.encode(value, "UTF-8").alias("value"), "original", "upper", "word_count",
                               "char_count", "processed_at"), batch_id)

    texts = stream_texts(stream, topic, dedupe=False)
    w = texts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, trigger or {"availableNow": True}, wait)


def enriched_result(sink: BatchTable) -> DataFrame:
    """One enriched row per source record (a record replayed in a later batch counts once)."""
    rows = sink.read()
    first = rows.groupBy("source_partition", "source_offset").agg(
        F.min_by(F.struct("original", "upper", "word_count", "char_count", "processed_at"),
                 F.struct("processed_at", "batch")).alias("_r"))
    return first.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                        "_r.*")


def word_state(stream: DataFrame, topic: str, dedupe: bool = True) -> DataFrame:
    """Streaming aggregation: per word its count and first occurrence (partition, offset, position)."""
    wd = words.clean_words(stream_texts(stream, topic, dedupe))
    return wd.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                  F.min(F.struct("partition", "offset", "position")).alias("first_seen"))


def _top(df: DataFrame, k: int) -> DataFrame:
    w = Window.orderBy(F.col("count").desc(), F.col("first_seen"))
    return (df.orderBy(F.col("count").desc(), "first_seen").limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int")))


def start_word_counts(stream: DataFrame, topic: str, counts: BatchTable, snapshots: BatchTable | None,
                      checkpoint: str, k: int = 10, trigger: dict | None = None, dedupe: bool = True):
    """Running word counts in checkpointed state; updated counts and a top-k snapshot per micro-batch."""
    def write(updates: DataFrame, batch_id: int) -> None:
        counts.write(updates.select("word", "count", "first_seen"), batch_id)
        if snapshots is None:
            return
        prev_top = _last_batch_rows(snapshots, batch_id)
        cand = updates.select("word", "count", "first_seen")
        if prev_top is not None:
            cand = cand.unionByName(prev_top.select("word", "count", "first_seen"))
        cand = cand.groupBy("word").agg(F.max("count").alias("count"), F.min("first_seen").alias("first_seen"))
        snapshots.write(_top(cand, k).select("rank", "word", "count", "first_seen"), batch_id)

    w = (word_state(stream, topic, dedupe).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return _run(w, trigger or {"availableNow": True})


def final_counts(counts: BatchTable) -> DataFrame:
    """The current count of every word (counts only rise, so the largest reported value)."""
    return counts.read().groupBy("word").agg(F.max("count").alias("count"))


def final_snapshot(snapshots: BatchTable) -> DataFrame:
    """The latest top-k snapshot: rank, word, count."""
    s = snapshots.read()
    last = s.agg(F.max("batch").alias("batch"))
    return s.join(last, "batch").select("rank", "word", "count")


def _last_batch_rows(table: BatchTable, before_batch: int) -> DataFrame | None:
    """The previous batch's rows: batch ids of executed micro-batches are consecutive, so
    this is normally the folder of ``before_batch - 1``; otherwise the latest earlier one."""
    prev = table.read_batch(before_batch - 1) if before_batch > 0 else None
    if prev is not None:
        return prev
    rows = table.read()
    if rows is None:
        return None
    earlier = rows.where(F.col("batch") < before_batch)
    last = earlier.agg(F.max("batch").alias("batch"))
    return earlier.join(last, "batch").drop("batch")


def word_totals(spark, path: str) -> CountTable:
    """Running word totals (count and first occurrence), compacted as the stream ages."""
    return CountTable(spark, path, "word", {"count": F.max, "first_seen": F.min})


def start_sentence_snapshots(stream: DataFrame, topic: str, counts: CountTable, tops: BatchTable,
                             snapshots: BatchTable, checkpoint: str, k: int = 10,
                             trigger: dict | None = None, dedupe: bool = True, wait: bool = True):
    """A top-k snapshot after every text, continuing across micro-batches.

    Each batch's texts are replayed by ``words.top_words_snapshots`` from the counts so far
    of the words they contain and the top k after the previous batch. The batch then
    records its words' new counts and its closing top k, each in the batch's own folder, so
    a replayed batch rewrites the same state.
    """
    staged = BatchTable(snapshots.spark, snapshots.path + "-input")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is used by several actions; staging it once (in its own folder, so a
        # replay rewrites it) keeps the source and its de-duplication state from re-running.
        staged.write(batch.select("partition", "offset", "text").distinct(), batch_id)
        txt = staged.read_batch(batch_id)
        wd = words.clean_words(txt)
        prev = counts.state(before=batch_id)
        before = None
        if prev is not None:
            before = prev.join(wd.select("word").distinct(), "word", "left_semi")
        prev_top = _last_batch_rows(tops, batch_id)
        snaps = words.top_words_snapshots(txt, k, initial_counts=before,
                                          initial_top=prev_top.select("word", "count", "first_seen")
                                          if prev_top is not None else None)
        snapshots.write(snaps, batch_id)
        new = words.word_stats(wd)
        if before is not None:
            new = (new.join(before.select("word", F.col("count").alias("_c0"), F.col("first_seen").alias("_f0")),
                            "word", "left")
                   .select("word", (F.col("count") + F.coalesce("_c0", F.lit(0))).alias("count"),
                           F.least("first_seen", "_f0").alias("first_seen")))
        counts.write(new.select("word", "count", "first_seen"), batch_id)
        cand = counts.read_batch(batch_id).select("word", "count", "first_seen")
        if prev_top is not None:
            cand = (cand.unionByName(prev_top.select("word", "count", "first_seen")).groupBy("word")
                    .agg(F.max("count").alias("count"), F.min("first_seen").alias("first_seen")))
        tops.write(_top(cand, k).select("rank", "word", "count", "first_seen"), batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            counts.compact(batch_id)

    w = (stream_texts(stream, topic, dedupe).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return _run(w, trigger or {"availableNow": True}, wait)
