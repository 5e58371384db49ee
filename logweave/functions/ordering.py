"""Order-dependent selection and numbering that stay balanced under skewed keys.

*Latest per key* is an aggregation (``max_by``) rather than a window, so a key holding a
large share of all records is reduced map-side before the shuffle.

*Numbering* and *running sums* split each group into buckets of its order key, total the
buckets, prefix-sum the (small) bucket totals, and number rows inside a bucket. No window
ever holds a whole hot group; its size is bounded by the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_ORDER = ("timestamp", "partition", "offset")


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                 latest: bool = True, order: Sequence[str] = LOG_ORDER,
                 partition_col: str = "partition", offset_col: str = "offset") -> DataFrame:
    """One row per key: the last (or first) record in log order.

    Log order is the offset when all of a key's records share one partition, otherwise
    ``order`` (by default timestamp, partition, offset). Returns ``keys`` + ``payload``.
    """
    pick = F.max_by if latest else F.min_by
    body = F.struct(*[F.col(c) for c in payload])
    g = df.groupBy(*keys).agg(
        F.min(partition_col).alias("_pmin"),
        F.max(partition_col).alias("_pmax"),
        pick(body, F.col(offset_col)).alias("_by_offset"),
        pick(body, F.struct(*[F.col(c) for c in order])).alias("_by_order"),
    )
    chosen = F.when(F.col("_pmin") == F.col("_pmax"), F.col("_by_offset")).otherwise(F.col("_by_order"))
    return g.select(*keys, chosen.alias("_chosen")).select(*keys, "_chosen.*")


def single_partition_flag(df: DataFrame, keys: Sequence[str], partition_col: str = "partition") -> DataFrame:
    """Per key, whether all its records share one partition."""
    return (df.groupBy(*keys)
            .agg((F.min(partition_col) == F.max(partition_col)).alias("_single")))


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence, bucket: Column,
                out: str = "n", start: Column | int = 0) -> DataFrame:
    """Number rows 0, 1, 2... within ``group`` in ``order``, plus ``start``.

    ``bucket`` must be a coarse, non-decreasing function of ``order`` (for example the
    offset divided by a block size); rows are numbered inside buckets and shifted by the
    total of earlier buckets.
    """
    d = df.withColumn("_b", bucket)
    totals = d.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_b", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_base"))
    inner = Window.partitionBy(*group, "_b").orderBy(*_cols(order))
    numbered = d.withColumn("_rn", F.row_number().over(inner))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(totals, [*group, "_b"])
            .withColumn(out, (F.col("_base") + F.col("_rn") - 1 + start_col).cast("bigint"))
            .drop("_b", "_rn", "_base"))


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence, bucket: Column,
                value: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` within ``group`` in ``order`` (bucketed like number_rows)."""
    d = df.withColumn("_b", bucket)
    totals = d.groupBy(*group, "_b").agg(F.sum(value).alias("_tot"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_b", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_base"))
    inner = (Window.partitionBy(*group, "_b").orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = d.withColumn("_run", F.sum(value).over(inner))
    return (summed.join(totals, [*group, "_b"])
            .withColumn(out, (F.col("_base") + F.col("_run")).cast("bigint"))
            .drop("_b", "_run", "_base"))


def current_commits(commits: DataFrame) -> DataFrame:
    """The current commit per (group_id, topic, partition): latest committed_at, ties to the larger value."""
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by(F.col("committed"), F.struct(F.col("committed_at"), F.col("committed")))
                 .alias("committed")))
