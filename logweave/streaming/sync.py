"""Incremental table-to-log sync and log-to-index sync, run once or on an interval.

*Table to log*: for each routed table, rows with an id above the table's persisted mark
are published as row envelopes to its topic; the new mark is persisted together with the
publish. A restart therefore never republishes rows below the mark, and an empty poll
leaves the mark alone.

*Log to index*: the envelope topics are consumed from the group's commits; undecodable
records are quarantined, each document is replaced whole by its last envelope, and the
next offsets are committed only after the index write.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.hashing import partition_for
from logweave.functions.ordering import number_rows
from logweave.operators import sync as ops
from logweave.streaming.state import BatchTable, CommitLog, LatestSink, _exists, remove_own

OFFSET_BUCKET = 1 << 16


class TopicStore:
    """Topics kept as a log-shaped Parquet table, written one folder per run.

    Appends pick the partition from the key's Murmur2 hash and continue each partition's
    offsets from its current end. A run counts once its manifest is there: one small file
    with the end offsets and the table marks after the run. What a run leaves behind that
    stopped before its manifest is ignored, so its offsets and rows are used again.
    """

    STATE = "topic string, partition int, end_offset bigint, table_name string, mark bigint"

    def __init__(self, spark: SparkSession, path: str, partitions: int = 3, compression: str = "snappy"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitions = partitions
        # Record batches are compressed like the log's producer compression (none, gzip,
        # snappy, lz4 or zstd), here as the Parquet codec of the topic files.
        self.compression = {"none": "uncompressed", "lz4": "lz4_raw"}.get(compression, compression)

    def _manifests(self) -> DataFrame | None:
        folder = f"{self.path}-manifests"
        return self.spark.read.schema(f"{self.STATE}, run string").parquet(folder) if _exists(self.spark, folder) else None

    def read(self) -> DataFrame | None:
        """The records of all completed runs, or None before the first."""
        manifests = self._manifests()
        if manifests is None:
            return None
        records = self.spark.read.option("basePath", self.path).parquet(self.path)
        return records.join(manifests.select("run").distinct(), "run", "left_semi").drop("run")

    def state(self) -> DataFrame:
        """End offsets and marks after the latest completed run; no rows before the first."""
        manifests = self._manifests()
        if manifests is None:
            return self.spark.createDataFrame([], self.STATE)
        last = manifests.agg(F.max("run")).first()[0]
        return self.spark.read.schema(self.STATE).parquet(f"{self.path}-manifests/run={last}")

    def marks(self) -> DataFrame:
        """(table_name, mark): the largest id published from each source table."""
        return self.state().where(F.col("table_name").isNotNull()).select("table_name", "mark")

    def append(self, records: DataFrame, run_id: str) -> DataFrame:
        """Write (topic, key string, value_json string, row_id) records in row-id order; returns what was written.

        They become part of the topics with ``complete``.
        """
        ends = self.state().where(F.col("topic").isNotNull()).select("topic", "partition", F.col("end_offset").alias("_end"))
        recs = records.withColumn("_kb", F.encode("key", "UTF-8"))
        recs = recs.withColumn("partition", partition_for("_kb", self.partitions, F.col("row_id")))
        recs = recs.withColumn("_seq", F.col("row_id")).join(ends, ["topic", "partition"], "left")
        numbered = number_rows(recs, ["topic", "partition"], ["_seq"], F.floor(F.col("_seq") / OFFSET_BUCKET),
                               "offset", start=F.coalesce(F.col("_end"), F.lit(0)))
        folder = f"{self.path}/run={run_id}"
        (numbered.select("topic", "partition", "offset", F.col("_kb").alias("key"),
                         F.encode("value_json", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"),
                         F.lit(1).alias("timestamp_type"))
         .write.option("compression", self.compression).parquet(folder))
        return self.spark.read.parquet(folder)

    def complete(self, run_id: str, written: DataFrame, marks: DataFrame) -> None:
        """Make a run count, together with the new marks of its tables."""
        none = F.lit(None)
        ends = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")).select(
            "topic", "partition", "end_offset", none.cast("string").alias("table_name"), none.cast("bigint").alias("mark"))
        tables = marks.select(none.cast("string").alias("topic"), none.cast("int").alias("partition"),
                              none.cast("bigint").alias("end_offset"), "table_name", "mark")
        (self.state().unionByName(ends).unionByName(tables).groupBy("topic", "partition", "table_name")
         .agg(F.max("end_offset").alias("end_offset"), F.max("mark").alias("mark"))
         .select("topic", "partition", "end_offset", "table_name", "mark")
         .coalesce(1).write.parquet(f"{self.path}-manifests/run={run_id}"))


class IncrementalSync:
    """Publish new rows of routed source tables as row envelopes, advancing per-table marks."""

    def __init__(self, spark: SparkSession, state_dir: str, partitions: int = 3, compression: str = "snappy"):
        self.spark = spark
        self.topics = TopicStore(spark, f"{state_dir}/topics", partitions, compression)

    def run_once(self, tables: Mapping[str, DataFrame], settings: DataFrame) -> DataFrame:
        """One poll: returns the published records (topic, key, table_name, operation, row_id, data_json).

        A poll that finds no new rows writes nothing.
        """
        run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        routes = {r["source_table"]: r["topic"] for r in
                  settings.where(F.col("source_table").isNotNull()).select("source_table", "topic").collect()}
        marks = {r["table_name"]: r["mark"] for r in self.topics.marks().collect()}
        published = None
        for table_name, rows in tables.items():
            if table_name not in routes:
                continue
            new = rows.where(F.col("id") > marks.get(table_name, 0))
            env = ops.envelope_records(new, table_name, routes[table_name])
            published = env if published is None else published.unionByName(env)
        if published is None or published.isEmpty():
            return self.spark.createDataFrame([], "topic string, key string, table_name string, operation string, "
                                                  "row_id bigint, data_json string")
        written = self.topics.append(published.select("topic", "key", "value_json", "table_name", "row_id"), run_id)
        result = written.select("topic", F.col("key").cast("string").alias("key"),
                                js.get_string(js.value_object("value"), "$.table").alias("table_name"),
                                js.get_string(js.value_object("value"), "$.operation").alias("operation"),
                                js.get_long(js.value_object("value"), "$.data.id").alias("row_id"),
                                js.get_json(js.value_object("value"), "$.data").alias("data_json"))
        self.topics.complete(run_id, written, result.groupBy("table_name").agg(F.max("row_id").alias("mark")))
        return result

    def run(self, open_tables: Callable[[], Mapping[str, DataFrame]], settings: DataFrame, interval_s: float = 5.0,
            max_runs: int | None = None) -> None:
        """Poll every ``interval_s`` seconds (forever, or ``max_runs`` times).

        ``open_tables`` is called for each poll, since a table that is open does not see later files.
        """
        n = 0
        while max_runs is None or n < max_runs:
            started = time.monotonic()
            self.run_once(open_tables(), settings)
            n += 1
            time.sleep(max(0.0, interval_s - (time.monotonic() - started)))


class LogToIndexSync:
    """Consume envelope topics into the document index, committing after each index write."""

    def __init__(self, spark: SparkSession, state_dir: str, group_id: str = "index-writer"):
        self.spark = spark
        self.group_id = group_id
        self.docs = LatestSink(spark, f"{state_dir}/index", ["index_name", "doc_id"], ["_json"])
        self.quarantine = BatchTable(spark, f"{state_dir}/quarantine")
        self.commits = CommitLog(spark, f"{state_dir}/commits")
        self.staging = f"{state_dir}/pending"

    def pending(self, log: DataFrame) -> DataFrame:
        """Records at or after the group's commits (everything when it has none)."""
        cur = self.commits.current(self.group_id)
        if cur is None:
            return log
        return (log.join(cur, ["topic", "partition"], "left")
                .where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).drop("committed"))

    def next_batch(self) -> int:
        """The number after that of the last committed batch. A batch that stopped before its
        commit gets its number again, and so replaces what it had written."""
        history = self.commits.history()
        if history is None:
            return 0
        last = history.where(F.col("group_id") == self.group_id).agg(F.max(F.col("metadata").cast("int"))).first()[0]
        return 0 if last is None else last + 1

    def run_once(self, log: DataFrame, settings: DataFrame) -> None:
        """Index what is pending, then commit. Without pending records, nothing is left behind."""
        routed = F.broadcast(settings.where(F.col("source_table").isNotNull()).select("topic").distinct())
        batch_id = self.next_batch()
        # Read once: with a live log, a second pass could commit records that the first did not index.
        staged = f"{self.staging}/{uuid.uuid4().hex}"
        self.pending(log).join(routed, "topic", "left_semi").write.parquet(staged)
        todo = self.spark.read.parquet(staged)
        if not todo.isEmpty():
            self._apply(todo, settings, batch_id)
        remove_own(self.spark, staged)

    def _apply(self, todo: DataFrame, settings: DataFrame, batch_id: int) -> None:
        self.quarantine.write(ops.envelope_quarantine(todo, settings), batch_id)
        env = ops.routed_envelopes(todo, settings)
        good = env.where(F.col("error").isNull()).withColumn("_json", js.utf8_text("value"))
        self.docs.write_records(good, batch_id)
        ends = (todo.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed")))
        self.commits.append(ends.select(F.lit(self.group_id).alias("group_id"), "topic", "partition", "committed",
                                        F.lit(str(batch_id)).alias("metadata"),
                                        F.current_timestamp().alias("committed_at")))

    def index(self, base_index: DataFrame) -> DataFrame:
        """The index now: documents written by this job over the base index.

        ``result`` is 'created' (absent from the base), 'updated' or 'unchanged'.
        """
        written = self.docs.current()
        base = base_index.select("index_name", "doc_id", "document").dropDuplicates(["index_name", "doc_id"])
        if written is None:
            return base.select("index_name", "doc_id", F.col("document").alias("document_json"),
                               F.lit("unchanged").alias("result"), F.lit(None).cast("bigint").alias("source_offset"))
        j = base.join(written.select("index_name", "doc_id", "_json", "offset"), ["index_name", "doc_id"],
                      "full_outer")
        result = (F.when(F.col("document").isNull(), F.lit("created"))
                  .when(F.col("_json").isNotNull(), F.lit("updated")).otherwise(F.lit("unchanged")))
        return j.select("index_name", "doc_id", F.coalesce("_json", "document").alias("document_json"),
                        result.alias("result"), F.col("offset").alias("source_offset"))
