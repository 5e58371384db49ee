"""Exact discrete percentiles without gathering a group's values in one place.

``percentile_disc`` keeps a map of every distinct value of a group in one aggregation
buffer. Here a first pass takes approximate quantiles (rank error at most n / accuracy)
just below and above each target, so the exact value lies in a narrow bracket. A second
pass counts the values below the bracket and adds up the counts inside it. Equal values are
counted before they are shuffled, so a value that most of a group shares is one row by then.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
_MARGIN = 3.0 / ACCURACY


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and, for each output name in ``qs``, the smallest value v such that
    at least that fraction of the group's values are <= v (always an observed value)."""
    names = list(qs)
    lows = [max(qs[k] - _MARGIN, 0.0) for k in names]
    highs = [min(qs[k] + _MARGIN, 1.0) for k in names]
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, lows, ACCURACY).alias("_lo"),
        F.percentile_approx(value, highs, ACCURACY).alias("_hi"))
    # One row per (group, target): the rank wanted and the bracket around it.
    targets = stats.select(
        *group, "_n",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(k) for k in names]).alias("name"),
            F.array(*[F.lit(Decimal(str(qs[k]))).cast("decimal(12,10)") for k in names]).alias("q"),
            F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("t"))
    targets = targets.select(*group, "_n", "t.name", "t.lo", "t.hi",
                             F.ceil(F.col("t.q") * F.col("_n")).cast("bigint").alias("_rank"))
    vals = (df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_times")))
    joined = vals.join(targets, list(group))
    below = (joined.where(F.col("_v") < F.col("lo")).groupBy(*group, "name")
             .agg(F.sum("_times").alias("_below")))
    inside = joined.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*group, "name").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_last", F.sum("_times").over(w))
    wanted = F.col("_rank") - F.coalesce(F.col("_below"), F.lit(0))
    picked = (ranked.join(below, [*group, "name"], "left")
              .where((F.col("_last") >= wanted) & (F.col("_last") - F.col("_times") < wanted))
              .select(*group, "name", "_v"))
    wide = picked.groupBy(*group).pivot("name", names).agg(F.first("_v"))
    return stats.select(*group, F.col("_n").alias("n")).join(wide, list(group), "left")


def approx_percentiles(df: DataFrame, group: Sequence[str], value: str, qs: dict[str, float],
                       accuracy: int = ACCURACY) -> DataFrame:
    """Per group: exact ``n`` and approximate percentiles (observed values, rank error <= n / accuracy)."""
    names = list(qs)
    g = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [qs[k] for k in names], accuracy).alias("_p"))
    return g.select(*group, "n", *[F.col("_p")[i].alias(k) for i, k in enumerate(names)])
