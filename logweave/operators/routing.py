"""Routing and publishing: key-hash partitioning, fan-out, topic routes and offset assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.hashing import partition_for, positive_hash
from logweave.functions.ordering import number_rows
from logweave.operators.records import row_json
from logweave.sources.log import distinct_records, partition_bounds_of, topic_records

# Ids (or offsets) per bucket when numbering records within a partition.
NUMBER_BUCKET = 1 << 16


def partition_by_key(log: DataFrame) -> DataFrame:
    """Each distinct non-null key with its positive Murmur2 hash and its partition of 3 and of 6.

    Null keys have no hash partition: the client spreads them round-robin.
    """
    keys = log.where(F.col("key").isNotNull()).select("key").distinct()
    h = keys.select("key", positive_hash("key").alias("hash"))
    return h.select("key", "hash", F.pmod("hash", F.lit(3)).cast("int").alias("p3"),
                    F.pmod("hash", F.lit(6)).cast("int").alias("p6"))


def key_affinity(log: DataFrame, current: int = 3, grown: int = 6) -> DataFrame:
    """Per topic and key: partitions holding it, and whether growing the topic would move it."""
    per = (log.where(F.col("key").isNotNull()).select("topic", "key", "partition").distinct()
           .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("partitions_seen")))
    h = positive_hash("key")
    return per.select("topic", "key", "partitions_seen", (F.col("partitions_seen") > 1).alias("spread"),
                      (F.pmod(h, F.lit(current)) != F.pmod(h, F.lit(grown))).alias("moves"))


def fan_out(log: DataFrame, topic: str, targets: Sequence[str]) -> DataFrame:
    """Each record of ``topic`` copied, key and value unchanged, to every target topic."""
    recs = distinct_records(log.where(F.col("topic") == topic), ["key", "value"])
    return recs.select(F.explode(F.array(*[F.lit(t) for t in targets])).alias("target_topic"),
                       F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                       "key", "value")


def route_records(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Each topic with records: its source table and index from the settings, and its record count."""
    counts = (distinct_records(log).groupBy("topic").agg(F.count(F.lit(1)).alias("records")))
    routes = F.broadcast(settings.select("topic", "source_table", "index_name"))
    return counts.join(routes, "topic", "left").select("topic", "source_table", "index_name", "records")


def log_publish(rows: DataFrame, topic: str, num_partitions: int, key_col: str = "id") -> DataFrame:
    """Rows published as keyed JSON records to a new topic, with their write receipts.

    The partition is the key's Murmur2 hash modulo ``num_partitions``; offsets count from
    0 in each partition in ascending key order.
    """
    recs = rows.select(F.col(key_col).alias("row_id"), F.col(key_col).cast("string").alias("key"),
                       row_json(df=rows).alias("value_json"))
    recs = recs.withColumn("_kb", F.encode("key", "UTF-8"))
    recs = recs.withColumn("partition", partition_for("_kb", num_partitions, F.col("row_id")))
    numbered = number_rows(recs, ["partition"], ["row_id"], F.floor(F.col("row_id") / NUMBER_BUCKET), "offset")
    return numbered.select("row_id", F.lit(topic).alias("topic"), "partition", "offset", "key", "value_json")


def publish_rows(receipts: DataFrame, timestamp=None) -> DataFrame:
    """Write receipts as log records (the table form of a topic)."""
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return receipts.select("topic", "partition", "offset", F.encode("key", "UTF-8").alias("key"),
                           F.encode("value_json", "UTF-8").alias("value"), ts.alias("timestamp"),
                           F.lit(0).alias("timestamp_type"))


def assign_offsets(sends: DataFrame, log: DataFrame) -> DataFrame:
    """Write receipts for accepted sends, numbered after each partition's end offset.

    Accepted sends (no error, a partition) are numbered per partition by ack time, then
    attempt id, with unacknowledged sends last.
    """
    ok = sends.where(F.col("error").isNull() & F.col("partition").isNotNull())
    ends = partition_bounds_of(log.join(F.broadcast(ok.select("topic").distinct()), "topic", "left_semi"))
    ok = ok.join(ends.select("topic", "partition", "end_offset"), ["topic", "partition"], "left")
    late = F.col("acked_at").isNull()
    bucket = F.struct(late.cast("int"),
                      F.coalesce(F.floor(F.unix_micros("acked_at") / 60_000_000),
                                 F.floor(F.col("attempt_id") / NUMBER_BUCKET)))
    order = [late, F.col("acked_at"), F.col("attempt_id")]
    numbered = number_rows(ok, ["topic", "partition"], order, bucket, "offset",
                           start=F.coalesce(F.col("end_offset"), F.lit(0)))
    return numbered.select("attempt_id", "topic", "partition", "offset")


def repartition_topic(log: DataFrame, topic: str, new_topic: str, factor: int = 2) -> DataFrame:
    """``topic`` republished as ``new_topic`` with ``factor`` times as many partitions.

    A record goes where the hash of its key says, and without a key where its offset does; all else stays
    as it was. The records of an old partition keep their order, so each key that had one partition keeps
    its order too. Of several old partitions that meet in a new one, the lower comes first.
    ``source_partition`` and ``source_offset`` tell where a record was.
    """
    count = factor * log.where(F.col("topic") == topic).select("partition").distinct().count()
    rest = [c for c in log.columns if c not in ("topic", "partition", "offset")]
    recs = topic_records(log, topic, rest).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *rest,
        partition_for("key", max(count, 1), F.col("offset")).alias("partition"))
    block = F.struct("source_partition", F.floor(F.col("source_offset") / NUMBER_BUCKET))
    recs = number_rows(recs, ["partition"], ["source_partition", "source_offset"], block, "offset")
    return recs.select(F.lit(new_topic).alias("topic"), "partition", "offset", *rest, "source_partition", "source_offset")
