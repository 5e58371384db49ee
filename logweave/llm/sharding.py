"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: there is no ring or
lookup table to keep. Adding a shard at the end moves only the rows that go into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import job_dir

BLOCK_BITS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key.

    Each key's random sequence gives the shard counts at which it jumps to the newest shard;
    its shard is the last jump below ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    left = np.arange(len(state))
    while len(left):
        state[left] = state[left] * np.uint64(2862933555777941757) + np.uint64(1)
        fraction = float(1 << 31) / ((state[left] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump = ((shard[left] + 1) * fraction).astype(np.int64)
        left, jump = left[jump < shards], jump[jump < shards]
        shard[left] = jump
    return shard.astype(np.int32)


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key column of any hashable type. Null keys share one shard."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with their ``shard`` and ``grown_shard``, the shard once one more is appended.

    Equal keys always share a shard, repeated rows included; a null key counts as one key.
    Columns of these two names in the input are replaced. An empty input gives no rows.
    """
    return rows.withColumns({"shard": shard_of(key, shards), "grown_shard": shard_of(key, shards + 1)})


def number_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    Rows are written out once and numbered within blocks of what each task wrote; blocks are
    then shifted by the rows before them. So no task holds a whole shard, whatever its keys.
    """
    spark = rows.sparkSession
    path = job_dir(spark, "shard-slots")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_block", F.shiftright("_row", BLOCK_BITS))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_block").orderBy("_row")
    return (placed.withColumn("_at", F.row_number().over(within)).join(starts, ["shard", "_block"])
            .withColumn("slot", (F.col("_start") + F.col("_at") - 1).cast("long"))
            .drop("_row", "_block", "_at", "_start"))
