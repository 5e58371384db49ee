"""Idempotent tables for job state: per-batch sink folders and commit history.

Without a table format offering MERGE, a path cannot safely be rewritten while it is read.
Each batch therefore overwrites only its own folder ``batch=<id>``: retrying a batch
replaces exactly what its first attempt wrote. Readers combine the folders (latest value
per key). Where a table format with MERGE is available, the same batches can be merged
into it instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.ordering import LOG_ORDER


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run and no longer needs."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class BatchTable:
    """A table written one folder per batch id (overwrite), read as the union of its batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id)}")

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self, schema=None) -> DataFrame | None:
        """All batches with a ``batch`` column, or None when nothing has been written."""
        if not self.exists():
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.path).parquet(self.path)

    def read_batch(self, batch_id: int) -> DataFrame | None:
        """One batch's rows, or None when that batch was not written."""
        folder = f"{self.path}/batch={int(batch_id)}"
        return self.spark.read.parquet(folder) if _exists(self.spark, folder) else None


class CountTable(BatchTable):
    """Per-key running totals written per batch (each batch holds the new totals of the keys
    it touched), with compaction into snapshot folders.

    ``compact(batch_id)`` writes the combined state up to that batch beside the batches
    (nothing is removed); ``state(before)`` reads the latest snapshot and only the batches
    after it, so the cost of a read does not grow with the age of the stream.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, combine: dict):
        super().__init__(spark, path)
        self.key = key
        self.combine = combine

    def _snapshots(self) -> BatchTable:
        return BatchTable(self.spark, self.path + "-snapshots")

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(*[fn(c).alias(c) for c, fn in self.combine.items()])

    def state(self, before: int | None = None) -> DataFrame | None:
        """Totals over the batches before ``before`` (all batches when None)."""
        batches = self.read()
        if batches is None:
            return None
        if before is not None:
            batches = batches.where(F.col("batch") < before)
        snaps = self._snapshots()
        if snaps.exists():
            ids = sorted(int(r[0]) for r in snaps.read().select("batch").distinct().collect()
                         if before is None or int(r[0]) < before)
            if ids:
                base = snaps.read_batch(ids[-1])
                batches = batches.where(F.col("batch") > ids[-1]).drop("batch").unionByName(base)
                return self._reduce(batches)
        return self._reduce(batches.drop("batch"))

    def compact(self, batch_id: int) -> None:
        """Write the totals up to and including ``batch_id`` as a snapshot."""
        self._snapshots().write(self.state(before=batch_id + 1), batch_id)


class LatestSink(BatchTable):
    """A keyed sink keeping the last record per key in log order, written per batch.

    Each batch stores, per key, the partition range it saw and its last record under both
    log orders (by offset, and by timestamp, partition, offset). Reading combines batches
    the same way, so the result equals one pass over all records, whatever the batch
    boundaries and however often a batch is replayed.
    """

    def __init__(self, spark: SparkSession, path: str, key, payload: Sequence[str]):
        super().__init__(spark, path)
        self.keys = [key] if isinstance(key, str) else list(key)
        self.payload = list(payload)

    def summarize(self, records: DataFrame) -> DataFrame:
        body = F.struct(*[F.col(c) for c in [*self.payload, "partition", "offset"]])
        return records.groupBy(*self.keys).agg(
            F.min("partition").alias("pmin"), F.max("partition").alias("pmax"),
            F.max_by(body, F.col("offset")).alias("by_offset"),
            F.max_by(body, F.struct(*[F.col(c) for c in LOG_ORDER])).alias("by_order"),
            F.max(F.struct(*[F.col(c) for c in LOG_ORDER])).alias("order_key"))

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        self.write(self.summarize(records), batch_id)

    def _combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self.keys).agg(
            F.min("pmin").alias("pmin"), F.max("pmax").alias("pmax"),
            F.max_by("by_offset", F.col("by_offset.offset")).alias("by_offset"),
            F.max_by("by_order", F.col("order_key")).alias("by_order"),
            F.max("order_key").alias("order_key"))

    def _snapshots(self) -> BatchTable:
        return BatchTable(self.spark, self.path + "-snapshots")

    def summary(self, before: int | None = None) -> DataFrame | None:
        """The combined per-key summary of the batches before ``before`` (all when None).

        Reads the latest compacted snapshot and only the batches written after it.
        """
        batches = self.read()
        if batches is None:
            return None
        if before is not None:
            batches = batches.where(F.col("batch") < before)
        snaps = self._snapshots()
        if snaps.exists():
            ids = sorted(int(r[0]) for r in snaps.read().select("batch").distinct().collect()
                         if before is None or int(r[0]) < before)
            if ids:
                later = batches.where(F.col("batch") > ids[-1]).drop("batch")
                return self._combine(later.unionByName(snaps.read_batch(ids[-1])))
        return self._combine(batches.drop("batch"))

    def compact(self, batch_id: int) -> None:
        """Write the combined summary up to and including ``batch_id`` as a snapshot (nothing is removed)."""
        self._snapshots().write(self.summary(before=batch_id + 1), batch_id)

    def current(self) -> DataFrame | None:
        g = self.summary()
        if g is None:
            return None
        chosen = F.when(F.col("pmin") == F.col("pmax"), F.col("by_offset")).otherwise(F.col("by_order"))
        return g.select(*self.keys, chosen.alias("_c")).select(*self.keys, "_c.*")


class CommitLog:
    """Committed positions of consumer groups, appended after each sink write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def history(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if _exists(self.spark, self.path) else None

    def current(self, group_id: str) -> DataFrame | None:
        """(topic, partition, committed) of ``group_id``: its latest commit per partition."""
        h = self.history()
        if h is None:
            return None
        from logweave.functions.ordering import current_commits
        return current_commits(h.where(F.col("group_id") == group_id)).drop("group_id")
