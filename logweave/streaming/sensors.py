"""Hourly statistics per sensor, kept current from the stream of readings.

A reading counts in the hour of its own timestamp however late it comes, so hours are never closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.streaming.state import CountTable
from logweave.streaming.text import _run

HOUR = ["sensor_id", "unit", "hour"]

# Micro-batches between compactions of the table of hours.
COMPACT_EVERY = 50


def readings(log: DataFrame, topic: str) -> DataFrame:
    """The usable readings of ``topic``: objects with a text ``sensor_id`` and a number as ``reading``."""
    v = log.where(F.col("topic") == topic).select("partition", "offset", "timestamp", js.once(js.value_object("value")).alias("_v"))
    v = v.select("partition", "offset", "timestamp", js.get_string("_v", "$.sensor_id").alias("sensor_id"),
                 js.get_string("_v", "$.unit").alias("unit"), js.get_double("_v", "$.reading").alias("reading"))
    return v.where(F.col("sensor_id").isNotNull() & F.col("reading").isNotNull())


def hours_table(spark: SparkSession, path: str) -> CountTable:
    """The table that ``start_sensor_hours`` keeps. Counts only rise, so of several totals the largest is current."""
    return CountTable(spark, path, HOUR, {"total": F.max, "low": F.min, "high": F.max, "last": F.max})


def start_sensor_hours(stream: DataFrame, topic: str, hours: CountTable, checkpoint: str, trigger: dict | None = None):
    """Keep ``hours`` current. Repeated records are dropped, by ids held in checkpointed state."""
    state = (readings(stream, topic).dropDuplicates(["partition", "offset"])
             .groupBy("sensor_id", "unit", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(F.struct(F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("sum")).alias("total"),
                  F.min("reading").alias("low"), F.max("reading").alias("high"),
                  F.max(F.struct("timestamp", "partition", "offset", "reading")).alias("last")))

    def write(updates: DataFrame, batch_id: int) -> None:
        hours.write(updates, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            hours.compact(batch_id)

    return _run(state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint),
                trigger or {"availableNow": True})


def sensor_hours(hours: CountTable) -> DataFrame:
    """One row per sensor, unit and hour: its number of readings, their average and bounds, and the last one."""
    return hours.state().select(*HOUR, "total.readings", (F.col("total.sum") / F.col("total.readings")).alias("avg_reading"),
                                F.col("low").alias("min_reading"), F.col("high").alias("max_reading"),
                                F.col("last.reading").alias("last_reading"))
