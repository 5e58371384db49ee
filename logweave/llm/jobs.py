"""Ready-made jobs: each applies an operator to a folder of corpus tables.

Every job is a function ``(spark, folder) -> DataFrame``. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (bpe, codes, jaccard, languages, manifest, mixing, neighbours, repeats, sharding, token_counts,
                          topk, toxicity, warc)
from logweave.llm.tokenizer import read_vocabulary
from logweave.session import job_dir
from logweave.sources.tables import read_table

DOCUMENTS, EMBEDDINGS, LABELS, PAGES = "documents", "embeddings", "labels", "pages"
TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7


def vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    tokens = vocabulary()
    encoded = bpe.encode_texts(read_table(spark, base, DOCUMENTS).select("doc_id", "text"), tokens).drop("text")
    return bpe.decode_texts(encoded, tokens).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard of each document, its slot there, and its shard once one more is appended."""
    rows = read_table(spark, base, DOCUMENTS).select(
        "doc_id", (F.octet_length(_text()) + 1).cast("long").alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.number_slots(sharding.assign_shards(rows, "doc_id", SHARDS)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    rows = read_table(spark, base, DOCUMENTS).select("doc_id", "text")
    return token_counts.count_tokens(rows, vocabulary()).select(
        "doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    rows = mixing.stage_sizes(read_table(spark, base, DOCUMENTS), "doc_id")
    return mixing.plan_mixture(rows).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, by cosine."""
    rows = read_table(spark, base, EMBEDDINGS)
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 50 == 0), k=5)


def highest_products(spark: SparkSession, base: str) -> DataFrame:
    """The 10 embeddings with the highest integer inner product with every hundredth one."""
    rows = read_table(spark, base, EMBEDDINGS)
    return topk.top_scores(rows, rows.where(F.col("vec_id") % 100 == 0), k=10)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, base: str, docs: DataFrame) -> toxicity.FactorizationMachine:
    """A model learned from the labelled documents that are not held out."""
    labels = read_table(spark, base, LABELS).where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(docs, labels)


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of each document, by a model that has not seen the labels of those held out."""
    docs = read_table(spark, base, DOCUMENTS).select("doc_id", "text")
    return toxicity.score_texts(docs, toxicity_model(spark, base, docs)).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, look each up in the archive's index and read its record back."""
    pages, folder = read_table(spark, base, PAGES).select("page_id", "url", "html"), job_dir(spark, "archive")
    directory = warc.build_archive(pages, folder)
    return warc.read_records(warc.look_up(pages, directory, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return jaccard.components(read_table(spark, base, DOCUMENTS))


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    docs = read_table(spark, base, DOCUMENTS).select("doc_id", "text")
    return repeats.remove(docs).select(
        "doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"), "n_removed",
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding as 16 codebook entries, with its squared error and that of all with its label."""
    rows, books = codes.compress(read_table(spark, base, EMBEDDINGS).select("vec_id", "embedding", "label"), "vec_id")
    errors = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"))


def prove_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place in a Merkle manifest of all, and whether its text still matches the root.

    To show that changes are noticed, the text of every fifth document, by checksum of its id, is
    lower-cased before it is verified.
    """
    docs = read_table(spark, base, DOCUMENTS)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    alter = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    leaves = docs.select("doc_id", "source", manifest.leaf([*fields, F.col("text")]).alias("hash"),
                         F.when(alter, manifest.leaf([*fields, changed])).alias("altered"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return (manifest.build(leaves, "source", ["doc_id"])
            .select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", manifest.digest(siblings).alias("proof_sha256"),
                    manifest.fold(F.coalesce("altered", "hash"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, by a model that has not seen those held out."""
    docs = read_table(spark, base, DOCUMENTS).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return languages.identify(docs.drop("lang"), languages.train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
