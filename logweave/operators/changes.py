"""Changes of a source table since it was last published, including updates and deletes that polling by id misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import json as js
from logweave.functions.hashing import partition_for
from logweave.functions.ordering import number_rows, pick_per_key
from logweave.operators.records import JSON_OPTIONS
from logweave.sources.log import partition_bounds_of

ID_BUCKET = 1 << 16


def published_rows(log: DataFrame, topic: str) -> DataFrame:
    """Rows as ``topic`` last states them: row_id and ``data`` (JSON text). Deleted rows are absent."""
    recs = log.where(F.col("topic") == topic).select("partition", "offset", "timestamp", js.value_object("value").alias("_v"))
    recs = recs.select("partition", "offset", "timestamp", js.get_long("_v", "$.data.id").alias("row_id"),
                       js.get_string("_v", "$.operation").alias("_op"), js.get_json("_v", "$.data").alias("data"))
    last = pick_per_key(recs.where(F.col("row_id").isNotNull()), ["row_id"], ["_op", "data"])
    return last.where(~F.col("_op").eqNullSafe("delete")).select("row_id", "data")


def _differs(column: Column, kind: T.DataType, v: str, path: str) -> Column:
    """Whether a column differs from a JSON field; an absent field equals null, numbers and times compare by value."""
    if isinstance(kind, T.NumericType):
        column, value = column.cast("decimal(38,10)"), F.when(js.is_number(v, path), F.try_variant_get(v, path, "decimal(38,10)"))
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        column, value = column.cast("timestamp"), js.get_time(v, path)
    else:
        value = js.get_string(v, path)
    return F.when(js.is_present(v, path), ~F.coalesce(column == value, F.lit(False))).otherwise(column.isNotNull())


def source_changes(rows: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """What ``topic`` lacks to match ``rows``: row_id, operation, the names of changed columns, and the ``row``.

    ``insert``: a row that is not published; ``update``: one that differs; ``delete``: a published id without a row.
    """
    source = rows.select(F.col("id").alias("row_id"), F.struct(*rows.columns).alias("row"))
    both = source.join(published_rows(log, topic), "row_id", "full_outer").withColumn("_v", js.parse_object("data"))
    fields = sorted(rows.schema.fields, key=lambda f: f.name)
    names = F.array_compact(F.array(*[F.when(_differs(F.col("row")[f.name], f.dataType, "_v", f"$.{f.name}"), F.lit(f.name))
                                      for f in fields]))
    found = both.select("row_id", "row", F.when(F.col("row").isNull(), "delete").when(F.col("data").isNull(), "insert")
                        .otherwise("update").alias("operation"), names.alias("_names"))
    changed = F.when(F.col("operation") == "update", F.col("_names")).otherwise(F.array().cast("array<string>"))
    return (found.where((F.col("operation") != "update") | (F.size("_names") > 0))
            .select("row_id", "operation", changed.alias("changed"), "row"))


def change_records(changes: DataFrame, log: DataFrame, topic: str, table_name: str, source: str = "mysql") -> DataFrame:
    """``changes`` as row envelopes keyed by id, numbered after the end of the topic's partitions in ``log``."""
    ends = partition_bounds_of(log.where(F.col("topic") == topic)).select("partition", "end_offset")
    partitions = ends.agg(F.max("partition")).first()[0]
    at = F.current_timestamp()

    def envelope(data: Column) -> Column:
        return F.to_json(F.struct(F.lit(source).alias("source"), F.lit(table_name).alias("table"), "operation",
                                  at.alias("emitted_at"), data.alias("data")), JSON_OPTIONS)

    only_id = F.struct(F.col("row_id").alias("id"))
    text = F.when(F.col("operation") == "delete", envelope(only_id)).otherwise(envelope(F.col("row")))
    recs = changes.select("row_id", F.encode(F.col("row_id").cast("string"), "UTF-8").alias("key"), F.encode(text, "UTF-8").alias("value"))
    recs = recs.withColumn("partition", partition_for("key", 1 if partitions is None else partitions + 1))
    recs = number_rows(recs.join(ends, "partition", "left"), ["partition"], ["row_id"], F.floor(F.col("row_id") / ID_BUCKET),
                       "offset", start=F.coalesce("end_offset", F.lit(0)))
    return recs.select(F.lit(topic).alias("topic"), "partition", "offset", "key", "value", at.alias("timestamp"))
