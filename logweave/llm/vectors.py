"""Searching vectors shard by shard: which vectors take part, how queries meet shards, and merging.

Vectors are dealt to shards of bounded size by their value. Of equal vectors only as many as
a result can hold are kept, those with the smallest ids, so no shard fills up with copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import job_dir

QUERIES_PER_BLOCK = 16_384
HITS = "query_id long, vec_id long, score "


def usable(vectors: DataFrame, allow_zero: bool) -> DataFrame:
    """(vec_id, vector) of the rows whose vector holds only finite numbers, and one other than 0 unless allowed."""
    x = F.col("embedding")
    finite = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    if not allow_zero:
        finite &= F.exists(x, lambda v: v != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", x.alias("vector"))


def deal(rows: DataFrame, k: int, rows_per_shard: int) -> tuple[DataFrame, int]:
    """``rows`` with a ``shard``, and the number of shards. Of equal vectors the k + 1 smallest ids stay.

    Vectors of different length never meet: their length is part of the shard.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    path = job_dir(rows.sparkSession, "vectors")
    (rows.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n").write.parquet(path))
    kept = rows.sparkSession.read.parquet(path)
    shards = max(1, -(-kept.count() // rows_per_shard))
    return kept.withColumn("shard", F.struct(F.size("vector").alias("length"),
                                             F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("part"))), shards


def _each(n: int) -> Column:
    """A copy of the row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def meet(shards: DataFrame, queries: DataFrame, parts: int, search: Callable[[pa.Table, pa.Table], pa.Table],
         score: str) -> DataFrame:
    """Apply ``search`` to every shard with every block of queries; gives (query_id, vec_id, score) rows.

    ``queries`` has ``query_id`` and ``vector``. A shard is sent once for each block of queries,
    so both sides of a task are bounded.
    """
    spark = shards.sparkSession
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .withColumn("part", _each(parts))
             .select(F.struct(F.size("vector").alias("length"), "part").alias("shard"),
                     "block", "query_id", "vector"))
    held = shards.withColumn("block", _each(blocks))
    schema = HITS + score
    empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score == "long" else pa.float64())])

    def run(index: pa.Table, questions: pa.Table) -> pa.Table:
        if not index.num_rows or not questions.num_rows:
            return empty.empty_table()
        return search(index, questions).cast(empty)

    return held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(run, schema)


def best(hits: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)
