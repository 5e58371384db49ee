"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Every group's rows form a tree, and the groups' roots form one more tree above them. At each level
the nodes of a run are joined with each other, as siblings differ only in their slot within the
run (for pairs, slot XOR 1). The node in slot 0 then emits the parent. Only digests are shuffled,
each once per level, and no task holds more than whole runs of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import job_dir

FANOUT = 16


def digest(text: Column) -> Column:
    """SHA-256 in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value, or '-' if null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return digest(F.concat(*parts))


def place(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """``nodes`` with their position ``at`` (from 0) in their ``tree`` by ``order``, and its ``size``.

    Rows are dealt to tasks by range, so a tree may spread over any number of them. Only row counts
    by task and tree are added up to find where each task's rows begin.
    """
    spark = nodes.sparkSession
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("line")).write.parquet(path))
    dealt = spark.read.parquet(path)
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("rows"), F.min("line").alias("first"))
              .select("tree", "task", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                      F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    return (dealt.join(starts, ["tree", "task"])
            .withColumn("at", F.col("before") + F.col("line") - F.col("first")).drop("task", "line", "first", "before"))


def siblings(nodes: DataFrame, fanout: int, only_first: bool = False) -> DataFrame:
    """``nodes`` with the digests of the ``run``'s slots ``left`` and ``right`` of their own, concatenated."""
    here = nodes.selectExpr("*", f"floor(at / {fanout}) AS run", f"at % {fanout} AS slot")
    others = here.selectExpr("tree AS _tree", "run AS _run", "slot AS _slot", "hash AS _hash")
    own = here.where("slot = 0") if only_first else here
    met = own.join(others, F.expr("tree = _tree AND run = _run AND slot <> _slot"), "left")
    return (met.groupBy("tree", "run", "slot")
            .agg(*[F.first(c).alias(c) for c in nodes.columns if c != "tree"],
                 F.expr("sort_array(collect_list(struct(_slot, _hash)) FILTER (WHERE _slot IS NOT NULL)) AS around"))
            .selectExpr("*", "array_join(transform(filter(around, s -> s._slot < slot), s -> s._hash), '') AS left",
                        "array_join(transform(filter(around, s -> s._slot > slot), s -> s._hash), '') AS right").drop("around"))


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One node for each run. A tree's only node stands for the tree and moves up as it is."""
    return siblings(nodes, fanout, only_first=True).select(
        "tree", F.col("run").alias("at"), F.ceil(F.col("size") / fanout).alias("size"),
        F.when(F.col("size") == 1, F.col("hash")).otherwise(digest(F.concat("hash", "right"))).alias("hash"))


def fold(start: Column, steps: Column) -> Column:
    """The root that follows from a digest and the siblings on its way up."""
    return F.aggregate(steps, start, lambda h, s: digest(F.concat(s["left"], h, s["right"])))


def build(leaves: DataFrame, group: str, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """``leaves`` (with a ``hash`` each) with their ``subroot``, the ``root`` and the ``steps`` of their proof.

    A group's leaves ascend by ``order``; rows equal in it by ``hash``. While a tree has several
    nodes, every ``fanout`` consecutive ones become the digest of their digests; the last run may hold
    fewer. The groups' roots, ordered by group with null first, are joined in the same way. ``steps``
    lists, from leaf to root, the digests to the ``left`` and ``right``; ``fold`` leads back to the root.
    Repeated rows are leaves of their own; without rows there is no root. Columns called ``subroot``,
    ``root`` or ``steps`` in the input are replaced, all others kept.
    """
    spark, folder = leaves.sparkSession, job_dir(leaves.sparkSession, "manifest")
    added = ("subroot", "root", "steps")
    by = [f"by{i}" for i in range(len(order))]
    none = F.array().cast("array<struct<left:string,right:string>>")
    # The mark before a group's name keeps null, the empty mark, first and apart from all names.
    (leaves.select(F.struct(*[c for c in leaves.columns if c not in added]).alias("row"), "hash",
                   F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                   *[F.col(c).alias(b) for b, c in zip(by, order)], F.monotonically_increasing_id().alias("number"))
     .write.parquet(f"{folder}/named"))
    named = place(spark.read.parquet(f"{folder}/named"), [*by, "hash", "number"], f"{folder}/dealt").drop(*by, "number")

    def climb(nodes: DataFrame, name: str) -> list[DataFrame]:
        """All levels from ``nodes`` to the one where every tree has one node, each written out."""
        nodes.write.parquet(f"{folder}/{name}0")
        levels = [spark.read.parquet(f"{folder}/{name}0")]
        left = levels[0].agg(F.max("size")).first()[0] or 1
        while left > 1:
            parents(levels[-1], fanout).write.parquet(f"{folder}/{name}{len(levels)}")
            levels.append(spark.read.parquet(f"{folder}/{name}{len(levels)}"))
            left = -(-left // fanout)
        return levels

    def descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
        """The nodes of the lowest level with all steps up to the root, from those ``above`` the highest."""
        for nodes in levels[::-1]:
            own = [c for c in nodes.columns if c not in ("size", "hash")]
            known = [c for c in above.columns if c not in ("tree", "at", "steps")]
            step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(none)
            above = (siblings(nodes, fanout).join(above.withColumnsRenamed({"at": "run", "steps": "later"}), ["tree", "run"])
                     .select(*own, *known, F.concat(step, "later").alias("steps")))
        return above

    trees = climb(named, "rows")
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("hash").alias("subroot"), "hash")
    groups = climb(place(tops, ["group"], f"{folder}/groups"), "groups")
    top = groups[-1].select("tree", "at", F.col("hash").alias("root"), none.alias("steps"))
    above = descend(groups, top).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "subroot", "root", "steps")
    return descend(trees, above).select("row.*", "subroot", "root", "steps")
