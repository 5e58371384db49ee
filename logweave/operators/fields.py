"""Which fields the JSON records of a topic really hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.session import job_dir
from logweave.sources.log import distinct_records

_TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _kind(value: str) -> Column:
    """object, array, string, number, boolean or null."""
    found = F.schema_of_variant(value)
    out = F.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array")
    for name, kind in _TYPE_NAMES.items():
        out = out.when(found == name, kind)
    return out.otherwise("number")


def field_inventory(log: DataFrame) -> DataFrame:
    """Every field path of each topic's JSON records, with the types it occurs in and how often.

    Records of one shape (the same fields with the same types at every depth) are counted together
    first, so only one record of each shape is taken apart. Its objects are opened level by level,
    until none holds another. A path is the field names joined by dots; arrays are not entered.
    """
    spark, folder = log.sparkSession, job_dir(log.sparkSession, "fields")
    v = distinct_records(log, ["value"]).select("topic", js.value_object("value").alias("value")).where(F.col("value").isNotNull())
    shapes = (v.groupBy("topic", F.schema_of_variant("value").alias("shape"))
              .agg(F.count(F.lit(1)).alias("records"), F.any_value("value").alias("value")))
    shapes.select("topic", "records", F.monotonically_increasing_id().alias("shape"), F.lit(None).cast("string").alias("path"),
                  F.lit("object").alias("json_type"), "value").write.parquet(f"{folder}/0")
    levels = [spark.read.parquet(f"{folder}/0")]
    while not levels[-1].where("json_type = 'object'").isEmpty():
        inner = levels[-1].where("json_type = 'object'").lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select(
            F.col("key").alias("name"), F.col("value").alias("held")))
        (inner.select("topic", "records", "shape", F.concat_ws(".", "path", "name").alias("path"), _kind("held").alias("json_type"),
                      F.col("held").alias("value")).write.parquet(f"{folder}/{len(levels)}"))
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
    totals = levels[0].groupBy("topic").agg(F.sum("records").alias("_all"))
    found = levels[1] if len(levels) > 1 else levels[0]
    for level in levels[2:]:
        found = found.unionByName(level)
    # Names may hold dots, so one record can have a path twice.
    once = found.where("path IS NOT NULL").select("topic", "shape", "records", "path", "json_type").distinct()
    return (once.groupBy("topic", "path", "json_type").agg(F.sum("records").alias("records")).join(totals, "topic")
            .select("topic", "path", "json_type", "records", (F.col("records") / F.col("_all")).alias("share")))
