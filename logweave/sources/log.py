"""Reading record logs: by topic, by pattern, by partition, from an offset, or resuming a group.

A log DataFrame has Spark's Kafka-source shape. Offline it is a Parquet table in that
shape; ``read_log`` also accepts a live broker through Spark's ``kafka`` source. The same
record may be present more than once (a record read twice); such rows are exact copies
and ``distinct_records`` keeps one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("topic", "partition", "offset")
PAYLOAD = ("key", "value", "timestamp")


def read_log(spark: SparkSession, path: str | None = None, *, kafka_options: dict | None = None) -> DataFrame:
    """A log as a batch DataFrame: a Parquet table at ``path`` or a broker through ``kafka_options``.

    The broker form renames ``timestampType`` to ``timestamp_type`` to match the table form.
    """
    if kafka_options:
        df = spark.read.format("kafka").options(**kafka_options).load()
        return df.withColumnRenamed("timestampType", "timestamp_type")
    return spark.read.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_log_stream(spark: SparkSession, path: str | None = None, *, schema=None,
                    kafka_options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log as a streaming DataFrame: files arriving in a folder (or one file), or a live broker.

    ``path`` may name a folder of Parquet files in log shape, whatever the folder is called, or a
    single file (streamed from its folder through a file-name filter). Batches are bounded by
    ``max_files_per_trigger`` for files, or by ``maxOffsetsPerTrigger`` in ``kafka_options``.
    """
    if kafka_options:
        df = spark.readStream.format("kafka").options(**kafka_options).load()
        return df.withColumnRenamed("timestampType", "timestamp_type")
    reader = spark.readStream
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def distinct_records(log: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """One row per record (topic, partition, offset), with ``cols`` besides the id.

    Repeated rows of one record are exact copies, so a distinct over the projection is
    exact and stays a hash aggregation with map-side combining.
    """
    keep = list(dict.fromkeys([*RECORD_ID, *cols]))
    return log.select(*keep).distinct()


def topic_records(log: DataFrame, topic: str, cols: Sequence[str] = PAYLOAD) -> DataFrame:
    """Distinct records of one topic; the topic filter is pushed into the scan."""
    return distinct_records(log.where(F.col("topic") == topic), cols)


def log_scan(log: DataFrame, topic: str) -> DataFrame:
    """Every record of ``topic`` with its position, raw key and value, and time."""
    return (topic_records(log, topic, ["key", "value", "timestamp", "timestamp_type"])
            .select("partition", "offset", "key", "value", "timestamp", "timestamp_type"))


def log_subscribe(log: DataFrame, topics: Iterable[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Records of several topics as one union, chosen by a list or an anchored regex."""
    cond = F.lit(False)
    if topics:
        cond = cond | F.col("topic").isin(list(topics))
    if pattern:
        cond = cond | F.col("topic").rlike(pattern)
    return (distinct_records(log.where(cond), ["key", "value", "timestamp"])
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def _partition_filter(log: DataFrame, partitions) -> DataFrame:
    """Keep the chosen partitions: a list of numbers, a predicate Column, or a DataFrame of numbers."""
    if isinstance(partitions, DataFrame):
        return log.join(F.broadcast(partitions.select("partition")), "partition", "left_semi")
    if isinstance(partitions, Column):
        return log.where(partitions)
    return log.where(F.col("partition").isin(list(partitions)))


def log_assign(log: DataFrame, topic: str, partitions) -> DataFrame:
    """Records of chosen partitions of a topic, read outside any consumer group."""
    sel = _partition_filter(log.where(F.col("topic") == topic), partitions)
    return distinct_records(sel, PAYLOAD).select("partition", "offset", "key", "value", "timestamp")


def partition_bounds_of(log: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Per (topic, partition): begin_offset (smallest present) and end_offset (largest + 1).

    Duplicates do not change a minimum or maximum, so no dedupe is needed. Bounds ``saved`` earlier
    keep the end offset of partitions whose records have all gone; those begin where they end.
    """
    found = (log.groupBy("topic", "partition")
             .agg(F.min("offset").alias("begin_offset"), (F.max("offset") + 1).alias("end_offset")))
    if saved is None:
        return found
    ends = saved.select("topic", "partition", F.lit(None).cast("bigint").alias("begin_offset"), "end_offset")
    return (found.unionByName(ends).groupBy("topic", "partition")
            .agg(F.min("begin_offset").alias("begin_offset"), F.max("end_offset").alias("end_offset"))
            .withColumn("begin_offset", F.coalesce("begin_offset", "end_offset")))


def log_seek(log: DataFrame, topic: str, from_offset: int, end_offsets: DataFrame | None = None) -> DataFrame:
    """Each partition read from ``from_offset`` up to the end offset fixed when the read starts.

    A start below the earliest retained offset reads from the earliest; a start at or past
    the end reads nothing. ``end_offsets`` (topic, partition, end_offset) pins the end for a
    log that is still growing; a table's own end is implied.
    """
    recs = log.where((F.col("topic") == topic) & (F.col("offset") >= F.lit(from_offset)))
    if end_offsets is not None:
        ends = F.broadcast(end_offsets.where(F.col("topic") == topic).select("partition", "end_offset"))
        recs = recs.join(ends, "partition").where(F.col("offset") < F.col("end_offset")).drop("end_offset")
    return distinct_records(recs, PAYLOAD).select("partition", "offset", "key", "value")


def log_replay(log: DataFrame, topic: str) -> DataFrame:
    """Everything still retained in a topic, regardless of any group's commits.

    Commits are neither read nor written: a replay runs under a fresh checkpoint.
    """
    return topic_records(log, topic, ["key", "value"]).select("partition", "offset", "key", "value")


def log_take(log: DataFrame, topic: str, n: int) -> DataFrame:
    """At most ``n`` records of a topic in total, in (partition, offset) order."""
    return (topic_records(log, topic, ["key", "value"])
            .orderBy("partition", "offset").limit(n)
            .select("partition", "offset", "key", "value"))


def partition_range_read(log: DataFrame, topic: str, partitions, from_offset: int,
                         max_messages: int) -> DataFrame:
    """Standalone reader: chosen partitions from an offset, at most ``max_messages`` in total."""
    sel = _partition_filter(log.where((F.col("topic") == topic) & (F.col("offset") >= F.lit(from_offset))),
                            partitions)
    return (distinct_records(sel, PAYLOAD).orderBy("partition", "offset").limit(max_messages)
            .select("partition", "offset", "key", "value", "timestamp"))


def smallest_partitions(log: DataFrame, topic: str, n: int) -> DataFrame:
    """The ``n`` smallest partition numbers of a topic, as a one-column DataFrame."""
    return (log.where(F.col("topic") == topic).select("partition").distinct()
            .orderBy("partition").limit(n))


def write_log(records: DataFrame, path: str | None = None, *, kafka_options: dict | None = None) -> None:
    """Append records (topic, key, value, and optionally partition and headers) to a table at ``path``,
    or publish them to a broker.

    ``kafka_options`` must name ``kafka.bootstrap.servers``; unless they say otherwise, a write counts
    once all replicas in sync have it, and the producer drops its own repeats. A Spark task that is
    retried may still publish records again.
    """
    if kafka_options:
        wanted = [c for c in ("topic", "partition", "key", "value", "headers") if c in records.columns]
        options = {"kafka.acks": "all", "kafka.enable.idempotence": "true", "includeHeaders": "true", **kafka_options}
        records.select(*wanted).write.format("kafka").options(**options).save()
    else:
        records.write.mode("append").parquet(path)


def broker_options(spark: SparkSession) -> dict:
    """The session's settings under ``spark.logweave.kafka.``, such as bootstrap.servers; empty without a broker."""
    prefix = "spark.logweave."
    return {k[len(prefix):]: v for k, v in spark.sparkContext.getConf().getAll() if k.startswith(prefix + "kafka.")}
