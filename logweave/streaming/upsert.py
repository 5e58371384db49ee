"""At-least-once consumption into keyed sinks, and streaming deduplication of events.

Each micro-batch is applied to the sink in parts of a bounded number of records, and only then are
a part's next offsets committed; Spark commits the batch in its checkpoint after ``foreachBatch``
returns. A crash between a sink write and its commit replays the batch, which rewrites the same
sink folders, so the sink ends the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.operators.monitor import sink_key
from logweave.session import job_dir
from logweave.streaming.state import BatchTable, CommitLog, LatestSink, remove_own
from logweave.streaming.text import _last_batch_rows, _run

RECORD_COLS = ["topic", "partition", "offset", "key", "value", "timestamp"]

# Parts between compactions of a sink's per-key summaries.
COMPACT_EVERY = 50

# Records applied and committed at a time; a few hundred MB of typical events.
MAX_RECORDS = 1_000_000


def commit_rows(batch: DataFrame, group_id: str) -> DataFrame:
    """The next offset per partition after a batch: its largest offset + 1."""
    return (batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed",
                    F.lit(None).cast("string").alias("metadata"), F.current_timestamp().alias("committed_at")))


def sensor_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicable, rejected): decoded sensor readings keyed by sink key, and undecodable records."""
    v = records.select(*RECORD_COLS, js.once(js.value_object("value")).alias("_v"))
    good = v.where(F.col("_v").isNotNull()).select(
        sink_key().alias("sink_key"), "partition", "offset", "timestamp",
        js.get_double("_v", "$.reading").alias("reading"), js.get_string("_v", "$.unit").alias("unit"),
        js.get_long("_v", "$.sequence").alias("sequence"))
    bad = v.where(F.col("_v").isNull()).select(*RECORD_COLS[:5], F.lit("not_json_object").alias("error"),
                                               F.current_timestamp().alias("failed_at"))
    return good, bad


def order_event_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicable, rejected): order events with a string event_id keyed by sink key, and the rest."""
    v = records.select(*RECORD_COLS, js.once(js.value_object("value")).alias("_v"))
    ok = js.is_string("_v", "$.event_id")
    good = v.where(ok).select(
        sink_key().alias("sink_key"), "partition", "offset", "timestamp",
        js.get_string("_v", "$.event_id").alias("event_id"), js.get_string("_v", "$.event_type").alias("event_type"),
        F.to_json(js.object_or_empty("_v", "$.data")).alias("data_json"))
    bad = v.where(~ok).select(*RECORD_COLS[:5], F.lit("no_event_id").alias("error"),
                              F.current_timestamp().alias("failed_at"))
    return good, bad


def offset_ranges(records: DataFrame, limit: int) -> list[list[Row]]:
    """Cut distinct records of a topic into parts of at most ``limit``, each a list of offset ranges
    (partition, first, last, records), in (partition, offset) order.

    Records are counted by blocks of a quarter of the limit, and whole blocks are put together. So
    only the counts come to the driver, at most about four for each part and one more for each partition.
    """
    width = max(1, limit // 4)
    blocks = (records.groupBy("partition", F.floor(F.col("offset") / width).alias("block"))
              .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("records"))
              .orderBy("partition", "block").drop("block").collect())
    parts, held = [[]], 0
    for block in blocks:
        if held + block.records > limit:
            parts.append([])
            held = 0
        parts[-1].append(block)
        held += block.records
    return parts


class PartPlan:
    """How each micro-batch is cut into parts of at most ``limit`` records, numbered on through all batches.

    The plan of a batch is stored before its first part is applied, so a batch that is run again
    after a stop has the same parts under the same numbers, even if the limit has changed since.
    """

    def __init__(self, table: BatchTable, limit: int):
        self.table = table
        self.limit = limit

    def parts(self, records: DataFrame, batch_id: int) -> Iterator[tuple[int, DataFrame]]:
        """Each part's number and records."""
        plan = self.table.read_batch(batch_id)
        if plan is None:
            before = _last_batch_rows(self.table, batch_id)
            start = 0 if before is None else before.agg(F.max("part")).first()[0] + 1
            rows = [(start + i, r.partition, r.first, r.last) for i, part in enumerate(offset_ranges(records, self.limit))
                    for r in part or [Row(partition=None, first=None, last=None)]]
            self.table.write(self.table.spark.createDataFrame(rows, "part int, partition int, first long, last long").coalesce(1), batch_id)
            plan = self.table.read_batch(batch_id)
        ranges: dict[int, Column] = {}
        for r in plan.orderBy("part", "partition", "first").collect():
            inside = (F.col("partition") == r.partition) & F.col("offset").between(r.first, r.last) if r.first is not None else F.lit(False)
            ranges[r.part] = ranges[r.part] | inside if r.part in ranges else inside
        for part, inside in ranges.items():
            yield part, records.where(inside)


def start_upsert(stream: DataFrame, topic: str, decode: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                 sink: LatestSink, dead_letters: BatchTable, commits: CommitLog, stats: BatchTable,
                 group_id: str, checkpoint: str, trigger: dict | None = None, max_records: int = MAX_RECORDS):
    """Consume ``topic`` into a keyed sink, at most ``max_records`` at a time: write them, then commit.

    However much arrives at once, it is applied in parts, each with its own commit of the next
    offsets. After a stop, the parts of the last micro-batch are written again to the same places,
    so the sink ends the same.
    """
    spark = stats.spark
    plan = PartPlan(BatchTable(spark, stats.path + "-parts"), max_records)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Staged once: planning, sink, dead letters, counts and commits read it without re-running the source.
        staged = job_dir(spark, "upsert-input")
        batch.select(*RECORD_COLS).distinct().write.parquet(staged)
        for number, recs in plan.parts(spark.read.parquet(staged), batch_id):
            good, bad = decode(recs)
            sink.write_records(good, number)
            dead_letters.write(bad, number)
            stats.write(recs.agg(F.count(F.lit(1)).alias("records")), number)
            commits.append(commit_rows(recs, group_id))
            if number > 0 and number % COMPACT_EVERY == 0:
                sink.compact(number)
        remove_own(spark, staged)

    src = stream.where(F.col("topic") == topic).select(*RECORD_COLS)
    w = src.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, trigger or {"availableNow": True})


def processed_report(sink: LatestSink, stats: BatchTable) -> DataFrame:
    """Records processed (counting replays of the same batch once) against distinct sink keys."""
    processed = stats.read().agg(F.sum("records").cast("bigint").alias("processed"))
    keys = sink.current().agg(F.count(F.lit(1)))
    return processed.withColumn("sink_keys", keys.scalar())


def start_dedupe_events(stream: DataFrame, topic: str, out_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Drop repeated events: one record per event id, however late its copies arrive.

    Seen ids are kept in checkpointed state (no watermark, so no id is ever forgotten);
    the file sink commits each batch exactly once.
    """
    v = stream.where(F.col("topic") == topic).select("partition", "offset", js.once(js.value_object("value")).alias("_v"))
    ids = v.select(js.get_string("_v", "$.event_id").alias("event_id"), "partition", "offset")
    out = ids.where(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
    w = (out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return _run(w, trigger or {"availableNow": True})
