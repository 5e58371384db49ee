"""Steps of a corpus pipeline. Each takes (spark, documents, folder of tables) and returns documents.

Documents keep their columns, whatever those are beside ``doc_id``, ``text`` and ``source``;
only ``encode``, the last step, returns token ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import bpe, jaccard, jobs, mixing, repeats, toxicity
from logweave.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(spark, base, docs)
    scored = toxicity.score_texts(docs, model, out="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows that repeat an id and its text count as one document. Texts without words are in no
    group, so those without an id all stay.
    """
    # Rows are told apart by numbers of their own, as ids may be null or repeated. Written out, the numbers hold.
    path = job_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = jaccard.components(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    ids = rows.select("_row", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("_sum"))
    alone = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (groups.join(ids, "_row")
            .groupBy(F.when(~alone, F.col("component_id")), F.when(alone, F.col("doc_id")), F.when(alone, F.col("_sum")))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents without passages that an earlier one has; those left without any text go."""
    added = ("kept", "n_removed", "removed")
    aside = {c: f"_own_{c}" for c in added if c in docs.columns}
    cut = repeats.remove(docs.withColumnsRenamed(aside), as_text=True).withColumn("text", F.col("kept"))
    left = cut.where((F.length("text") > 0) | (F.col("n_removed") == 0)).drop(*added)
    return left.withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents as often as a mix of all sources takes them."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of each document, with its id and source."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), jobs.vocabulary()).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
