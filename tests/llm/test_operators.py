"""Corpus operators on small made-up rows, odd ones included, against plain versions of the same rules."""

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import bpe, jaccard, mixing, neighbours, repeats, sharding, stages, token_counts, topk, toxicity, warc
from logweave.llm.suffixes import Text
from logweave.llm.tokenizer import read_vocabulary

COLUMNS = "doc_id long, text string, source string, shard string, kept string, token_ids string"


def made_up_texts():
    """Texts that share passages and words; some are empty, null, very long or equal."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(30)]
    for i in range(20):  # near copies
        parts = texts[i % 3].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    passage = " ".join(words[:20])
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(5)]
    return [*texts, texts[0], texts[0].upper(), None, "", "  \n", "one two", "One two", "x" * 70_000, "<|endoftext|> a", "日本語 🙂 text"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_and_counts_match_the_tokenizer_library(docs, empty, texts, vocabulary):
    from tokenizers import Tokenizer
    want = [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoded = bpe.encode_texts(docs, vocabulary)
    for r in bpe.decode_texts(encoded, vocabulary).collect():
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == want[r.doc_id]
        assert r.decoded == (texts[r.doc_id] or "") and r.shard == "a"
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()} == {i: len(w) for i, w in enumerate(want)}
    assert bpe.encode_texts(empty, vocabulary).count() == 0


def test_shards_and_slots(spark, empty):
    rows = spark.createDataFrame([(None if i == 5 else i // 2,) for i in range(400)], "key long")
    found = sharding.number_slots(sharding.assign_shards(rows, "key", 8)).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert all(r.grown_shard in (r.shard, 8) for r in found) and any(r.grown_shard == 8 for r in found)
    assert all(len({r.shard for r in found if r.key == k}) == 1 for k in {r.key for r in found})
    assert sharding.number_slots(sharding.assign_shards(empty, "doc_id", 8)).count() == 0


def test_mixture_meets_its_targets(spark, docs, empty, texts):
    plan = mixing.plan_mixture(mixing.stage_sizes(docs, "doc_id")).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r.key: r.size for r in plan} == sizes
    of = {s: sum(r.size for r in plan if r.source == s) for s in ("s0", "s1", "s2", None)}
    weight, left, target = dict(zip(of, (3, 1, 2, 3))), set(of), {}
    while True:  # clamp full sources and share out the rest, again and again
        level = (1.5 * sum(of.values()) - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > 2 * of[s]}
        if not full:
            break
        target |= {s: 2 * of[s] for s in full}
        left -= full
    target |= {s: level * weight[s] for s in left}
    for s in of:
        rows = [r for r in plan if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and 0 <= r.copies <= 2 for r in rows)
        assert abs(sum(r.size * r.copies for r in rows) - target[s]) <= max(r.size for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_documents(empty).count() == 0


def test_repeated_passages_are_removed(docs, empty, texts):
    seen = set()
    found = {r.doc_id: r for r in repeats.remove(docs).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        own, gone = [data[j:j + 50] for j in range(len(data) - 49)], bytearray(len(data))
        for j, piece in enumerate(own):
            if piece in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(own)
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone) if not g), i
        assert found[i].n_removed == sum(gone) == sum(s.end - s.start for s in found[i].removed)
        assert found[i].text == t and found[i].shard == "a"
    assert sum(r.n_removed for r in found.values()) > 1000
    readable = {r.doc_id: r.kept for r in repeats.remove(docs, as_text=True).collect()}
    assert readable == {i: bytes(r.kept).decode("utf-8", "ignore") for i, r in found.items()}
    assert repeats.remove(empty).count() == 0
    clashing = repeats.remove(docs.withColumn("sum", F.lit("mine")).withColumn("size", F.lit(1)))
    assert {(r.sum, r.size) for r in clashing.collect()} == {("mine", 1)}


@pytest.mark.parametrize("alphabet", ["ab", "abcd", "a"])
def test_suffix_arrays_match_plain_sorting(alphabet):
    rng = random.Random(2)
    for _ in range(40):
        strings = [[ord(rng.choice(alphabet)) for _ in range(rng.randint(1, 30))] for _ in range(rng.randint(1, 9))]
        symbols = [x for s in strings for x in [*s, 0]]
        text = Text(np.array(symbols), 50)
        order = text.sort()
        suffixes = [symbols[i:symbols.index(0, i)] for i in order]
        assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(symbols)))
        shared = text.common_prefixes(order)
        assert [shared[i] for i in order[1:]] == [len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])]


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, root, linked = [shingles(t) for t in texts], list(range(len(texts))), set()
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                linked.add((b, a))
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in jaccard.components(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert len(set(root)) < len(texts) - 10
    assert jaccard.components(empty).count() == 0
    links, firsts = jaccard.all_links(docs)
    first = [sets.index(s) if s else i for i, s in enumerate(sets)]
    assert sorted(map(tuple, links.collect())) == sorted((a, b) for a, b in linked if (first[a], first[b]) == (a, b))
    assert {r.doc_id: r.n_links for r in jaccard.count_links(links, firsts).collect()} == {i: sum(i in pair for pair in linked) for i in range(len(texts))}
    assert jaccard.count_links(*jaccard.all_links(empty)).count() == 0


@pytest.mark.parametrize("largest, others", [(40, 1), (7, 12), (30, 30), (1, 20)])
def test_large_meetings_compare_groups_only_with_others(spark, monkeypatch, largest, others):
    """Blocks of 4 members; each pair of different groups must meet, at a cost in proportion to the members."""
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    ids = list(range(largest + others))
    meetings = spark.createDataFrame([(ids,)], "docs array<long>")
    roots = spark.createDataFrame([(i, 0) for i in range(1, largest)], "id long, root long")
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*words[:-1], str(i)]), "s") for i in ids], "doc_id long, text string, source string")
    profiles = jaccard._profiles(docs).select("doc_id", "n_shingles", "sketch")
    folder = f"{jaccard.job_dir(spark, 'meetings-test')}"
    found = {tuple(r) for r in jaccard._apart(meetings, roots, profiles, 80, folder).collect()}
    assert found == {(a, b) for b in ids for a in range(b) if b >= largest}
    if others == 1:
        assert spark.read.parquet(f"{folder}/apart").count() <= 2 * largest


def test_one_row_of_each_group_stays(spark):
    """Made-up rows; some repeat an id and its text, some have no id."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(4, text), (4, text), (2, text + " more"), (None, text), (7, "other words"), (7, "other words"), (None, "no id"), (None, "No id"),
            (8, " "), (8, " "), (9, None), (9, None), (9, " "), (None, None), (None, None)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string").repartition(3)
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, (r.text or "none").lower()) for r in kept.collect()), key=str)
    assert found == sorted([(2, text + " more"), (7, "other words"), (None, "no id"), (8, " "), (9, "none"), (9, " "), (None, "none"), (None, "none")], key=str)


def test_vector_searches_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 12)).astype(np.float32)
    x[50:80] = x[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 12), (902, [0.0] * 12), (903, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.where("vec_id % 50 = 0")
    whole = np.floor(x.astype(float) * 1024).astype(int)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    exact, near = topk.top_scores(table, asked, k=10, rows_per_shard=150).collect(), neighbours.nearest(table, asked, k=5, rows_per_shard=150).collect()
    hits = 0
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        want = [(int(score[i]), i) for i in np.lexsort((np.arange(400), -score)) if i != q]
        want = sorted([*want, (0, 902)], key=lambda w: (-w[0], w[1]))[:10]
        assert [(r.score, r.vec_id) for r in sorted(exact, key=lambda r: r.rank) if r.query_id == q] == want
        score = unit @ unit[q]
        found = [r for r in near if r.query_id == q]
        assert len(found) == 5 and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & set([i for i in np.lexsort((np.arange(400), -score.round(12))) if i != q][:5]))
    assert hits >= 0.9 * 5 * 8


def test_highest_products_of_zero_queries_and_small_tables(spark):
    rng = np.random.default_rng(5)
    for n in (5, 300):
        x = rng.normal(size=(n, 6)).astype(np.float32)
        x[3] = 0
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
        found = topk.top_scores(table, table.where("vec_id < 5"), k=10, rows_per_shard=150).collect()
        whole = np.floor(x.astype(float) * 1024).astype(int)
        for q in range(5):
            score = whole @ whole[q]
            want = [(int(score[i]), i) for i in np.lexsort((np.arange(n), -score)) if i != q][:10]
            assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/x", "same"), (2, "http://b.a.org/", "same"), (3, None, None), (4, "http://a.org/x", "é" * 5000),
             (5, "no url", ""), (6, "http://a.org:bad/", "other"), (7, "http://a.org/x", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    directory = warc.build_archive(table, folder)
    found = {r.page_id: r for r in warc.read_records(warc.look_up(table, directory, folder), folder).collect()}
    first = {}
    for page, _, html in pages:
        data = (html or "").encode()
        owner = first.setdefault(data, page)
        r = found[page]
        assert (r.record_type, r.refers_to) == (("response", None) if owner == page else ("revisit", owner))
        assert r.payload_bytes == len(data) and r.payload_digest == warc.digest(data)
        assert bytes(r.payload) == (data if owner == page else b"")
    missing = spark.createDataFrame([("http://zzz.org/", 9)], "url string, page_id long")
    assert warc.look_up(missing, directory, folder).count() == 0


def test_payloads_are_reported_as_read(spark, tmp_path):
    """A made-up record whose payload and stated length were changed on purpose after writing."""
    data = gzip.decompress(warc.record("http://a.org/", 1, b"right text", None, "2026-03-02T00:00:00Z"))
    data = gzip.compress(data.replace(b"right text", b"wrong text").replace(b"X-Payload-Length: 10", b"X-Payload-Length: 99"))
    (tmp_path / "pages.warc.gz").write_bytes(data)
    place = spark.createDataFrame([("a", "pages.warc.gz", 0, len(data))], warc.LOCATION)
    found = warc.read_records(place, str(tmp_path)).first()
    assert (found.payload_bytes, found.payload_digest) == (10, warc.digest(b"wrong text"))


def test_toxicity_learns_pairs_of_terms():
    """Made-up rows that are toxic only if two terms come together."""
    rng = np.random.default_rng(0)
    has = rng.random((2000, 2)) < 0.3
    rows = [sorted({*rng.integers(100, 400, 20).tolist(), *(np.flatnonzero(h) + 1).tolist()}) for h in has]
    model = toxicity.fit(np.concatenate(rows), np.repeat(np.arange(2000), [len(r) for r in rows]), has.all(axis=1).astype(float))
    place = {int(t): i for i, t in enumerate(model.terms)}
    score = [toxicity.sigmoid(model.raw(np.array([place[t] for t in terms], int), np.zeros(len(terms), int), 1))[0] for terms in ([], [1], [2], [1, 2])]
    assert max(score[:3]) < 0.3 and score[3] > 0.7


def test_toxicity_on_held_out_labels(spark, sf_dir, docs):
    from logweave.llm import jobs
    scored = jobs.score_toxicity(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out")
    right = scored.groupBy("predicted", "toxic").count().collect()
    count = {(r.predicted, r.toxic): r["count"] for r in right}
    assert count[(1, 1)] >= 0.7 * (count[(1, 1)] + count.get((0, 1), 0)) and count.get((1, 0), 0) <= 0.02 * count[(0, 0)]
    none = toxicity.train(docs.limit(0), spark.createDataFrame([], "doc_id long, label int"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score_texts(docs, none).collect())
