"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import job_dir


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): the smallest id that its links lead to.

    In turn, each id's larger neighbours and its smaller ones are tied to the smallest id around
    it, until only stars are left. That takes a number of rounds that grows with the logarithm of
    the longest chain. Each round is written out, so lost executors cost one round at most.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, number = None, 0
    while True:
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        state, number = now, number + 1
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        around = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(around, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(around).distinct()
