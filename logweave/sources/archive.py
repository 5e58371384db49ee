"""An archive of the log, filed by topic and day, with a manifest to check it against."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.sources.log import RECORD_ID, distinct_records
from logweave.streaming.state import _exists

FILED_BY = ("topic", "partition", "day")


def by_day(log: DataFrame) -> DataFrame:
    """Each record once, with the date of its timestamp in the session's time zone."""
    return distinct_records(log, log.columns).withColumn("day", F.to_date("timestamp"))


def manifest(records: DataFrame) -> DataFrame:
    """Per topic, partition and day: the records' number, first and last offset, bytes and sum of their values' CRC-32."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return records.groupBy(*FILED_BY).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(size.cast("bigint")).alias("bytes"), F.sum(F.coalesce(F.crc32("value"), F.lit(0))).alias("checksum"))


class LogArchive:
    """Records as Parquet under ``topic=.../day=.../run=...``, so that one topic and day is read alone.

    A run adds only records that are not archived yet. So it can be repeated, also after one that stopped.
    ``schema`` is that of the log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        # Names of folders are read as text and dates, whatever they look like.
        self.schema = T.StructType([*schema.fields, T.StructField("day", T.DateType()), T.StructField("run", T.StringType())])

    def read(self) -> DataFrame:
        """All archived records with their day and run."""
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, log: DataFrame) -> None:
        """Archive what ``log`` holds beyond the archive, then check what was written against the log.

        ``log`` is read twice and must not change meanwhile: give a live topic fixed end offsets.
        """
        run = uuid.uuid4().hex
        oldest = log.agg(F.to_date(F.min("timestamp"))).first()[0]
        # Retention keeps the log short, so only the archive's latest days can hold its records.
        done = self.read().where(F.col("day") >= F.lit(oldest)).select(*RECORD_ID, "day")
        new = by_day(log).join(done, [*RECORD_ID, "day"], "left_anti").select(*log.columns, "day")
        # Ranges split a busy day over many tasks, while each task writes to few folders.
        (new.withColumn("run", F.lit(run)).repartitionByRange("topic", "day", "partition", "offset")
         .write.mode("append").partitionBy("topic", "day", "run").parquet(self.path))
        wanted, written = manifest(new), manifest(self.read().where(F.col("run") == run))
        wrong = wanted.exceptAll(written).unionAll(written.exceptAll(wanted)).first()
        if wrong is not None:
            raise ValueError(f"run {run} of the archive {self.path} differs from the log, first in {wrong}")
