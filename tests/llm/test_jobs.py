"""The corpus jobs' own columns and the pipeline's stages, against plain versions."""

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import jobs, stages


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}


def test_sizes_and_checksums(spark, odd_dir, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    found = jobs.shard_documents(spark, odd_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32, r.law) for r in found} == {i: (len(d) + 1, zlib.crc32(d), "key") for i, d in data.items()}
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(jobs.vocabulary())
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.count_document_tokens(spark, odd_dir).collect()}
    assert counted == {i: (len(data[i]), n, n > 1024) for i, n in want.items()}


def test_what_is_left_without_repeats(spark, odd_dir, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        own, gone = [data[j:j + 50] for j in range(len(data) - 49)], bytearray(len(data))
        for j, piece in enumerate(own):
            if piece in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.remove_repeats(spark, odd_dir).collect()} == want


def test_stages_keep_documents_and_their_columns(spark, odd_dir):
    """Made-up extra columns have names that the stages use themselves."""
    docs = (spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id % 4 = 0 OR doc_id < 50")
            .withColumns({"score": F.lit("mine"), "sum": F.lit("mine"), "kept": F.lit("mine"), "row": F.lit("mine")}))
    total = docs.count()
    for stage in (stages.drop_toxic, stages.cut_repeats, stages.mix):
        out = stage(spark, docs, odd_dir)
        rows = out.select("doc_id", "score", "sum", "kept", "row").collect()
        assert out.columns == docs.columns and {tuple(r)[1:] for r in rows} == {("mine",) * 4}
        assert len(rows) > 0.5 * total
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    encoded = stages.encode(spark, docs, odd_dir)
    assert encoded.count() == total and encoded.where(F.octet_length("token_ids") != 4 * F.col("n_tokens")).count() == 0


def test_pipeline_ends_in_tokens(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "source", "token_ids", "n_tokens"] and tokens.count() > 0
