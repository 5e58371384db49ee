"""Consumer lag refreshed as the log grows.

End offsets come from a streaming aggregation over the log (max offset + 1 per partition,
in checkpointed state). Each micro-batch joins the current ends with the groups' commits
and writes a lag refresh, beside message and document counts of the routed topics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import offsets
from logweave.streaming.state import BatchTable
from logweave.streaming.text import _last_batch_rows, _run


def lag_from_ends(ends: DataFrame, commits: DataFrame) -> DataFrame:
    """Consumer lag given end offsets per (topic, partition) and the commit history."""
    from logweave.functions.ordering import current_commits
    pairs = commits.select("group_id", "topic").distinct()
    cur = current_commits(commits)
    rows = pairs.join(ends, "topic").join(cur, ["group_id", "topic", "partition"], "left")
    lag, status = offsets._lag_columns(F.col("committed"), F.col("end_offset"))
    return rows.select("group_id", "topic", "partition", "committed", "end_offset",
                       lag.cast("bigint").alias("lag"), status.alias("status"))


def _ticks(spark: SparkSession) -> DataFrame:
    """A stream of rows without a topic, one a second, so that a refresh comes even when the log is quiet."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))


def start_lag_watch(stream: DataFrame, open_tables: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
                    ends: BatchTable, refreshes: BatchTable, counts: BatchTable, checkpoint: str,
                    trigger: dict | None = None):
    """Refresh lag (and routed topic / index counts) every 3 seconds, or by another ``trigger``.

    ``open_tables`` gives the commits, topic settings and document index. It is called for every
    refresh, so new commits and documents show even if the log has not grown. With an ``availableNow``
    trigger the watch reads what the log holds, refreshes and stops.
    """
    trigger = trigger or {"processingTime": "3 seconds"}
    records = stream.select("topic", "partition", "offset")
    if not trigger.get("availableNow"):
        records = records.unionByName(_ticks(ends.spark))

    def write(updates: DataFrame, batch_id: int) -> None:
        # Each batch keeps the full set of end offsets, merged with the previous batch's, so
        # a refresh reads one small folder however long the watch has run.
        prev = _last_batch_rows(ends, batch_id)
        merged = updates.where(F.col("topic").isNotNull()).select("topic", "partition", "end_offset")
        if prev is not None:
            merged = merged.unionByName(prev.select("topic", "partition", "end_offset"))
        ends.write(merged.groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset")), batch_id)
        current = ends.read_batch(batch_id)
        commits, settings, index = open_tables()
        refreshes.write(lag_from_ends(current, commits), batch_id)
        routes = settings.where(F.col("index_name").isNotNull()).select("topic", "index_name")
        msgs = current.groupBy("topic").agg(F.sum("end_offset").cast("bigint").alias("messages"))
        docs = index.groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"))
        counts.write(routes.join(msgs, "topic", "left").join(docs, "index_name", "left")
                     .select("topic", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                             "index_name", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")),
                     batch_id)

    agg = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    w = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, trigger)


def latest_refresh(table: BatchTable) -> DataFrame:
    """The rows of the most recent refresh."""
    t = table.read()
    last = t.agg(F.max("batch").alias("batch"))
    return t.join(last, "batch").drop("batch")
