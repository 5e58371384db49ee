"""Merkle manifests against a plain recursive version, on made-up rows with nulls and repeats."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logweave.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 16])
def test_roots_and_proofs(spark, fanout):
    groups = [None, "", "b", "a", "é", "B", *[f"s{i}" for i in range(20)]]
    sizes = [1, 2, 16, 17, 300, 33, *[3] * 20]
    rows = [(i, g, f"Text {i % 5}", "x") for g, n in zip(groups, sizes) for i in range(n)]
    rows += [(7, "b", "Text 2", "x")] * 3 + [(None, "b", None, "x")]  # repeated rows and a missing id
    table = spark.createDataFrame(rows, "id long, group string, text string, root string").repartition(5)
    leaves = table.select("id", "group", "root", manifest.leaf([F.col("id"), F.col("text")]).alias("hash"))
    found = manifest.build(leaves, "group", ["id"], fanout).withColumn("folded", manifest.fold(F.col("hash"), F.col("steps"))).collect()

    def leaf(i, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    trees = {g: [h for *_, h in sorted((i is not None, i or 0, leaf(i, t)) for i, s, t, _ in rows if s == g)] for g in groups}
    tops = {g: plain_root(trees[g], fanout) for g in groups}
    root = plain_root([tops[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))], fanout)
    assert len(found) == len(rows)
    assert {(r.root, r.folded) for r in found} == {(root, root)}
    assert {r.group: r.subroot for r in found} == tops
    assert sorted(r.hash for r in found) == sorted(h for t in trees.values() for h in t)


def test_changed_rows_miss_the_root_and_empty_tables_have_none(spark):
    leaves = spark.range(40).select("id", F.lit("g").alias("group"), manifest.leaf([F.col("id")]).alias("hash"))
    built = manifest.build(leaves, "group", ["id"])
    altered = manifest.fold(manifest.leaf([F.col("id") + 1]), F.col("steps"))
    assert built.where(altered == F.col("root")).count() == 0
    assert manifest.build(leaves.limit(0), "group", ["id"]).count() == 0
