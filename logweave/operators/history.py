"""Deduplication and per-key history in log order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.ordering import pick_per_key, single_partition_flag

OFFSET_BUCKET = 1 << 16
MINUTE_MICROS = 60_000_000


def dedupe_events(log: DataFrame, topic: str) -> DataFrame:
    """The first record of each event id (log order); running it on its own output changes nothing."""
    # Choosing a minimum is unaffected by copies of a record, so no de-duplication is needed.
    recs = log.where(F.col("topic") == topic).select("partition", "offset", "timestamp",
                                                      js.value_object("value").alias("_v"))
    v = recs.select("*", js.get_string("_v", "$.event_id").alias("event_id"))
    v = v.where(F.col("event_id").isNotNull())
    first = pick_per_key(v, ["event_id"], ["partition", "offset"], latest=False)
    return first.select("event_id", "partition", "offset")


def dedupe_retries(sends: DataFrame) -> DataFrame:
    """Written sends without their retries: the earliest attempt per (producer, topic, partition, sequence).

    A restarted producer has a new id, so its sends are never repeats of the old one's.
    """
    ok = sends.where(F.col("error").isNull())
    keys = ["producer_id", "topic", "partition", "sequence"]
    first = ok.groupBy(*keys).agg(
        F.min_by(F.struct("attempt_id", "message_id"), F.struct("sent_at", "attempt_id")).alias("_f"))
    return first.select("_f.attempt_id", *keys, "_f.message_id")


def key_history(log: DataFrame, topic: str) -> DataFrame:
    """Each keyed record numbered in its key's order, with the previous record's event type.

    A key's order is the offset when all its records share a partition, else (timestamp,
    partition, offset). Rows are numbered inside buckets of that order (offset blocks, or
    minutes of timestamp) so that no window holds all of a hot key's records.
    """
    recs = log.where((F.col("topic") == topic) & (F.octet_length("key") > 0)).select(
        "partition", "offset", "timestamp", "key", js.value_object("value").alias("_v"))
    recs = recs.select("partition", "offset", "timestamp", "key",
                       js.get_string("_v", "$.event_type").alias("event_type")).distinct()
    flags = single_partition_flag(recs, ["key"])
    d = recs.join(flags, "key")
    multi = ~F.col("_single")
    d = d.withColumn("_b", F.struct(F.when(multi, F.floor(F.unix_micros("timestamp") / MINUTE_MICROS)).alias("h"),
                                    F.when(~multi, F.floor(F.col("offset") / OFFSET_BUCKET)).alias("o")))
    order = [F.when(multi, F.col("timestamp")), F.col("partition"), F.col("offset")]
    inner = Window.partitionBy("key", "_b").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(inner)).withColumn("_lag", F.lag("event_type").over(inner))
    per_bucket = d.groupBy("key", "_b").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by("event_type", F.struct(F.when(multi, F.col("timestamp")).alias("t"), "partition", "offset"))
        .alias("_last"))
    bw = Window.partitionBy("key").orderBy("_b")
    per_bucket = per_bucket.select(
        "key", "_b", F.coalesce(F.sum("_cnt").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_base"), F.lag("_last").over(bw).alias("_prev_last"))
    out = d.join(per_bucket, ["key", "_b"])
    return out.select(js.utf8_text("key").alias("key"), "partition", "offset",
                      (F.col("_base") + F.col("_rn")).cast("bigint").alias("seq"), "event_type",
                      F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_lag")).alias("prev_event_type"))
