"""Language identification on made-up texts and on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import jobs, languages


@pytest.mark.parametrize("n", [2, 3, 4, 7, 8, 40])
def test_codewords_stay_apart(n):
    words = languages.codewords(n)
    apart = [(words[a] != words[b]).sum() for a in range(n) for b in range(a)]
    assert min(apart) >= max(1, words.shape[1] // 4) and set(np.unique(words)) == {-1, 1}
    assert (abs(words.sum(axis=0)) < n).all()


def test_one_wrong_bit_is_corrected():
    """A made-up model whose bits read single triples."""
    words = languages.codewords(4)
    weights = np.zeros((languages.BUCKETS + 1, words.shape[1]))
    import pyarrow as pa
    text = pa.array(["aaaa"])
    inside = languages.triples(text)[0]
    weights[inside[inside != languages.NONE]] = 5 * words[2] * np.where(np.arange(words.shape[1]) == 0, -1, 1)
    model = languages.LanguageModel(list("abcd"), words, np.ones(words.shape), weights)
    assert model.predict(text)[0] == ["c"]


def test_odd_texts_and_tables(spark):
    rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("", "fr"), ("no language", None)]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "id long, text string, lang string, score string").repartition(2)
    model = languages.train(docs)
    asked = spark.createDataFrame([("THE CAT", "x"), ("le chien " * 20_000, "x"), ("12 % !", "x"), (None, "x"), ("", "x"), ("日", "x")], "text string, score string")
    found = {str(r.text)[:8]: r for r in languages.identify(asked, model).collect()}
    assert found["THE CAT"].lang_pred == "en" and found["le chien"].lang_pred == "fr"
    assert all(found[t].lang_pred == "und" and found[t].score == 0 and found[t].ambiguous for t in ("12 % !", "None", ""))
    assert found["日"].lang_pred in ("en", "fr") and found["日"].ambiguous
    assert languages.identify(asked.limit(0), model).count() == 0
    none = languages.train(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(asked, none).collect()} == {"und"}
    only = languages.train(docs.where("lang = 'en'"))
    assert {r.lang_pred for r in languages.identify(asked, only).collect()} == {"en", "und"}


def test_held_out_documents(spark, sf_dir):
    found = jobs.identify_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").where("held_out AND text IS NOT NULL")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert total > 100 and right >= 0.98 * total
