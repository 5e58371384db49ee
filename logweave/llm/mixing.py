"""Mixing sources to target weights, with a limit on how often a source may repeat.

Weights ask for shares that small sources cannot fill. Such a source is clamped at its
largest number of epochs, and what it leaves is shared among the others by weight until
every target is feasible. Documents are then repeated whole times, and a seeded sample of
them once more, so that each source's words come to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import job_dir

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 13
BROADCAST_SOURCES = 100_000  # a few MB


def word_count(text: str | Column) -> Column:
    """Words of a text, parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_epochs: float, weights: Sequence[float]) -> DataFrame:
    """The target of each source: one row per ``source`` of ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. Targets sum to ``share``
    times all sizes, or to what the sources hold in ``max_epochs`` if that is less.
    """
    # Sources are few, so ordering them all in one window is cheap.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    # A source is full once the water level, words per unit of weight, reaches its "full_at".
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    placed = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
              .withColumn("most", F.col("source_size") * max_epochs)
              .withColumn("full_at", F.col("most") / F.col("weight")))
    spilled = F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # With the k fullest sources clamped, the level rises as long as clamping was due, then falls.
    level = (F.sum("source_size").over(everything) * share - spilled) / open_weight
    return (placed.withColumn("_level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "weight", "target"))


def plan_mixture(rows: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                 weights: Sequence[float] = (3, 1, 2), seed: int = 11) -> DataFrame:
    """How often each row goes into the mix: ``copies``, beside ``source_size`` and ``target``.

    ``rows`` holds a ``source``, a ``size`` of 0 or more, a ``key`` that orders the draw and a
    unique ``row`` number; read it from storage, as it is used several times. Null is a source
    of its own, and keys may be null or repeat. In seeded order of their keys, rows are taken once more while they fit into what whole epochs leave of the target; the
    row nearest in size then fills the gap. So a source misses its target by less than one row,
    and no row exceeds ``max_epochs`` rounded up. Rows without words and empty inputs are fine.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # joins on it keep null sources
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Tables with one row per source go to all tasks where sources are as few as usual, so that rows are not dealt by source.
    small = F.broadcast if totals.count() <= BROADCAST_SOURCES else (lambda table: table)
    targets = (source_targets(totals, share, max_epochs, weights).withColumn("_source", key)
               .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("int"))
               .withColumn("_part", F.col("target") - F.col("_whole") * F.col("source_size"))
               .drop("source", "weight"))
    # Seeded order, cut into buckets by its leading bits: no window holds a whole source.
    dealt = (rows.withColumn("_source", key).withColumn("_at", F.xxhash64(F.lit(seed), "key"))
             .withColumn("_bucket", F.shiftright("_at", 64 - BUCKET_BITS)))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_source", "_bucket").agg(F.sum("size").alias("_n"))
              .select("_source", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_at", "key", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = (dealt.withColumn("_sum", F.sum("size").over(within))
             .join(starts, ["_source", "_bucket"]).join(small(targets), "_source")
             .withColumn("_more", (F.col("_part") > 0) & (F.col("_start") + F.col("_sum") <= F.col("_part"))))
    gaps = (drawn.groupBy("_source").agg(
        (F.first("_part") - F.coalesce(F.sum(F.when(F.col("_more"), F.col("size"))), F.lit(0))).alias("_gap")))
    miss = F.abs(F.col("size") - F.col("_gap"))
    fill = (drawn.where(~F.col("_more") & (F.col("_part") > 0)).select("_source", "key", "row", "size", "_at")
            .join(small(gaps), "_source").where(miss < F.col("_gap"))
            .groupBy("_source").agg(F.min_by("row", F.struct(miss, "_at", "key", "row")).alias("_fill")))
    once_more = F.col("_more") | F.coalesce(F.col("row") == F.col("_fill"), F.lit(False))
    return (drawn.join(small(fill), "_source", "left")
            .withColumn("copies", F.col("_whole") + once_more.cast("int"))
            .drop("_source", "_bucket", "_at", "_sum", "_start", "_whole", "_part", "_more", "_fill"))


def stage_sizes(docs: DataFrame, key: str, *carried: str) -> DataFrame:
    """Each document's ``key``, ``source``, ``size`` in words and ``row`` number, written out once.

    ``carried`` columns are kept in a struct of that name, so that their names cannot clash.
    """
    path = job_dir(docs.sparkSession, "mixture")
    (docs.select(F.col(key).alias("key"), "source", word_count("text").alias("size"),
                 F.monotonically_increasing_id().alias("row"),
                 *([F.struct(*carried).alias("carried")] if carried else []))
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def mix_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: ``docs`` with each document as often as the mixture takes it.

    Takes the options of ``plan_mixture``. Sizes are words; null texts and sources are allowed.
    The copies of a document are equal rows.
    """
    staged = stage_sizes(docs, key, *docs.columns)
    plan = plan_mixture(staged.drop("carried"), **options).where("copies > 0").select("row", "copies")
    return (staged.select("row", "carried").join(plan, "row")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("carried.*"))
