"""The full history of a table, rebuilt from its change log: every version of a row and when it was valid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.ordering import single_partition_flag

OFFSET_BUCKET = 1 << 16
MINUTE_MICROS = 60_000_000

# Reads a field of a JSON object as one type, null where it is absent or of another.
STATE = {"customer_id": js.get_long, "product": js.get_string, "amount": js.get_double, "status": js.get_string}


def _changes(log: DataFrame, topic: str, fields: Mapping) -> DataFrame:
    """Distinct changes of keyed rows: position, time, key and ``state`` (null for a delete)."""
    recs = log.where((F.col("topic") == topic) & js.key_text("key").isNotNull()).select(
        "partition", "offset", "timestamp", js.key_text("key").alias("key"), F.col("value").isNull().alias("_gone"),
        js.value_object("value").alias("_v"))
    operation = F.when(F.col("_gone"), "delete").otherwise(js.get_string("_v", "$.operation"))
    state = F.struct(*[get("_v", f"$.data.{name}").alias(name) for name, get in fields.items()])
    return (recs.withColumn("_op", operation).where(F.col("_op").isin("insert", "update", "delete"))
            .select("partition", "offset", "timestamp", "key", F.when(F.col("_op") != "delete", state).alias("state"))
            .distinct())


def row_versions(log: DataFrame, topic: str, fields: Mapping = STATE) -> DataFrame:
    """Every version of each keyed row: key, version, the ``fields``, valid_from and valid_to (null while open).

    An insert or update opens a version unless it repeats the open one; the next version or a delete
    closes it. Numbers go on after a delete. Changes are ordered by offset where a key keeps to one
    partition, else by (timestamp, partition, offset); a time of validity never lies before that of an
    earlier change.

    A key's changes are compared inside buckets of that order (offset blocks, or minutes), and each bucket
    takes over what the one before it left. So no window holds all changes of a busy row.
    """
    changes = _changes(log, topic, fields)
    d = changes.join(single_partition_flag(changes, ["key"]), "key")
    many = ~F.col("_single")
    d = d.withColumn("_b", F.struct(F.when(many, F.floor(F.unix_micros("timestamp") / MINUTE_MICROS)).alias("minute"),
                                    F.when(~many, F.floor(F.col("offset") / OFFSET_BUCKET)).alias("block")))
    d = d.withColumn("_o", F.struct(F.when(many, F.col("timestamp")).alias("at"), "partition", "offset"))
    # A struct around the state tells "deleted" from "nothing before".
    d = d.withColumn("_is", F.struct("state"))
    inside, across = Window.partitionBy("key", "_b").orderBy("_o"), Window.partitionBy("key").orderBy("_b")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)

    left = d.groupBy("key", "_b").agg(F.max_by("_is", "_o").alias("_left"), F.max("timestamp").alias("_until"))
    left = left.select("key", "_b", F.lag("_left").over(across).alias("_left"), F.max("_until").over(earlier).alias("_until"))
    d = d.withColumn("_was", F.lag("_is").over(inside)).withColumn(
        "_at", F.max("timestamp").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    d = d.join(left, ["key", "_b"])
    before: Column = F.coalesce("_was", "_left")["state"]
    edges = (d.where(~before.eqNullSafe(F.col("state")))
             .select("key", "_b", "_o", "state", F.greatest("_at", "_until").alias("_at"),
                     F.col("state").isNotNull().cast("bigint").alias("_opens")))

    totals = edges.groupBy("key", "_b").agg(F.sum("_opens").alias("_n"), F.min_by("_at", "_o").alias("_first"))
    totals = totals.select("key", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
                           F.lead("_first").over(across).alias("_next"))
    numbered = (edges.withColumn("_n", F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("_end", F.lead("_at").over(inside)).join(totals, ["key", "_b"]))
    return numbered.where(F.col("_opens") == 1).select(
        "key", (F.col("_base") + F.col("_n")).alias("version"), "state.*", F.col("_at").alias("valid_from"),
        F.coalesce("_end", "_next").alias("valid_to"))
