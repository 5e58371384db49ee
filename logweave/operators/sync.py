"""Relational sources and their sync into logs and the document index.

Upserts keep the *last* record per key in log order: the offset when all of a key's
records share a partition, else (timestamp, partition, offset). They are aggregations,
so replaying any records again leaves the result unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import json as js
from logweave.functions.ordering import number_rows, pick_per_key
from logweave.operators.monitor import sink_key
from logweave.operators.records import JSON_OPTIONS

ID_BUCKET = 1 << 16


# ---------------------------------------------------------------- source tables

def table_describe(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns of each source table with 1-based position, SQL type name and nullability.

    Only the schemas are read; key and default metadata are not part of a file schema.
    """
    required = {name: required_columns(spark, df) for name, df in tables.items()}
    rows = [(name, f.name, i + 1, f.dataType.simpleString(), f.nullable and f.name not in required[name])
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, column_name string, ordinal int, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def required_columns(spark: SparkSession, df: DataFrame) -> set[str]:
    """The columns that a Parquet table's own schema declares as required.

    Spark reads every file column as nullable, so the flags come from a file's footer.
    """
    files = df.inputFiles()
    if not files:
        return set()
    hadoop, parquet = spark._jvm.org.apache.hadoop, spark._jvm.org.apache.parquet
    source = parquet.hadoop.util.HadoopInputFile.fromPath(
        hadoop.fs.Path(spark._jvm.java.net.URI(files[0])), spark._jsc.hadoopConfiguration())
    reader = parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per source table."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def source_exploration_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's columns with type and nullability, beside the table's row count."""
    return table_describe(spark, tables).join(table_counts(tables), "table_name")


def table_sample(rows: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The first ``n`` rows by key."""
    return rows.orderBy(key).limit(n)


def mark_of(rows: DataFrame, condition: Column | None = None) -> DataFrame:
    """A one-row DataFrame ``mark``: the largest id among rows meeting ``condition``, 0 if none."""
    sel = rows if condition is None else rows.where(condition)
    return sel.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("mark"))


def incremental_extract(rows: DataFrame, mark: DataFrame | int) -> DataFrame:
    """Rows added after a high-water mark (strictly greater ids), with their rank and the new mark.

    Inserts only: an updated row at or below the mark is not extracted.
    """
    bound = F.lit(mark) if isinstance(mark, int) else mark.select("mark").scalar()
    new = rows.where(F.col("id") > bound)
    numbered = number_rows(new, [], ["id"], F.floor(F.col("id") / ID_BUCKET), "position", start=1)
    return numbered.select(*rows.columns, "position", new.agg(F.max("id")).scalar().alias("new_mark"))


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's name; orders of unknown customers are left out."""
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    return orders.join(c, "customer_id").select(F.col("id").alias("order_id"), "customer", "product",
                                                "amount", "status", "created_at")


def orphan_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer does not exist."""
    c = customers.select(F.col("id").alias("customer_id"))
    return orders.join(c, "customer_id", "left_anti").select(F.col("id").alias("order_id"), "customer_id")


def document_lookup(ids: DataFrame, index: DataFrame, index_name: str) -> DataFrame:
    """For a table of ``doc_id`` values: whether each is in the index, and its document."""
    docs = (index.where(F.col("index_name") == index_name)
            .select("doc_id", "document", "doc_version").dropDuplicates(["doc_id"]))
    return (ids.select("doc_id").join(docs, "doc_id", "left")
            .select("doc_id", F.col("document").isNotNull().alias("found"), "document", "doc_version"))


def table_append(customers: DataFrame, now: Column | None = None) -> DataFrame:
    """New customers, one per distinct country, with fresh ids and the source's defaults.

    Ids continue after the largest existing id in binary order of country; the e-mail is
    the name lower-cased with spaces as dots at example.com; both times are the insert time.
    """
    at = (now if now is not None else F.current_timestamp()).cast("timestamp_ntz")
    top = customers.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    countries = customers.select("country").distinct()
    ranked = countries.withColumn("_r", F.row_number().over(Window.orderBy(F.col("country").cast("binary"))))
    name = F.concat(F.lit("Monitor "), F.col("country"))
    return (ranked
            .select((top + F.col("_r")).cast("bigint").alias("id"), name.alias("name"),
                    F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@example.com")).alias("email"),
                    "country", at.alias("created_at"), at.alias("updated_at")))


# ---------------------------------------------------------------- documents and upserts

def routed_envelopes(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Records of topics routed from a source table to an index, decoded against the envelope.

    Copies of a record are kept; callers needing one row per record de-duplicate.

    Adds ``index_name``, ``_v`` (the value as a JSON object), ``doc_id`` and ``error``
    (null for a usable envelope with an object ``data``).
    """
    routes = settings.where(F.col("source_table").isNotNull() & F.col("index_name").isNotNull()) \
        .select("topic", "index_name")
    recs = (log.join(F.broadcast(routes.select("topic")), "topic", "left_semi")
            .select("topic", "partition", "offset", "key", "value", "timestamp"))
    recs = recs.join(F.broadcast(routes), "topic")
    text = js.utf8_text("value")
    v = recs.select("*", text.alias("_text"), js.parse_object(text).alias("_v"))
    doc_id = F.coalesce(js.key_text("key"), F.try_variant_get("_v", "$.data.id", "string"))
    error = (F.when(F.col("_text").isNull(), F.lit("not_utf8"))
             .when(F.col("_v").isNull(), F.lit("not_json"))
             .when(~js.is_object("_v", "$.data"), F.lit("no_data"))
             .when(doc_id.isNull(), F.lit("no_id")))
    return v.select("*", doc_id.alias("doc_id"), error.alias("error"))


def document_upsert(log: DataFrame, settings: DataFrame, index: DataFrame) -> DataFrame:
    """Label every envelope write 'created' (the first write of a document new to the index) or 'updated'."""
    env = (routed_envelopes(log, settings).where(F.col("error").isNull())
           .select("topic", "partition", "offset", "timestamp", "index_name", "doc_id").distinct())
    first = pick_per_key(env, ["index_name", "doc_id"], ["topic", "partition", "offset"], latest=False)
    existing = index.select("index_name", "doc_id").distinct().withColumn("_exists", F.lit(True))
    creates = (first.join(existing, ["index_name", "doc_id"], "left_anti")
               .select("topic", "partition", "offset", F.lit(True).alias("_created")))
    return (env.join(creates, ["topic", "partition", "offset"], "left")
            .select("topic", "partition", "offset", "index_name", "doc_id",
                    F.when(F.col("_created"), F.lit("created")).otherwise(F.lit("updated")).alias("result")))


def index_after_upsert(log: DataFrame, settings: DataFrame, index: DataFrame) -> DataFrame:
    """The whole index after consuming the envelope topics: the last envelope per document wins.

    ``result`` is 'created', 'updated' or 'unchanged'; ``source_offset`` is the winning
    record's offset (null when unchanged).
    """
    env = routed_envelopes(log, settings).where(F.col("error").isNull()).withColumn("_json", js.utf8_text("value"))
    last = pick_per_key(env, ["index_name", "doc_id"], ["offset", "_json"], latest=True)
    cur = index.select("index_name", "doc_id", "document").dropDuplicates(["index_name", "doc_id"])
    j = cur.join(last, ["index_name", "doc_id"], "full_outer")
    result = (F.when(F.col("document").isNull(), F.lit("created"))
              .when(F.col("_json").isNotNull(), F.lit("updated")).otherwise(F.lit("unchanged")))
    return j.select("index_name", "doc_id", F.coalesce("_json", "document").alias("document_json"),
                    result.alias("result"), F.col("offset").alias("source_offset"))


def envelope_quarantine(log: DataFrame, settings: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Envelope records that cannot be indexed, with their position and error."""
    at = failed_at if failed_at is not None else F.current_timestamp()
    return (routed_envelopes(log, settings).where(F.col("error").isNotNull())
            .select("topic", "partition", "offset", "key", "value", "error").distinct()
            .withColumn("failed_at", at))


def keyed_upsert(records: DataFrame) -> DataFrame:
    """Latest event per sink key; records without a key use 'topic-partition-offset'.

    ``records`` are distinct log records (topic, partition, offset, key, value, timestamp).
    Values that are not JSON objects with a string event_id are not applied; a missing or
    non-object ``data`` counts as an empty object.
    """
    v = records.select("*", js.value_object("value").alias("_v"))
    v = v.where(js.is_string("_v", "$.event_id"))
    v = v.select("*", sink_key().alias("sink_key"),
                 js.get_string("_v", "$.event_id").alias("event_id"),
                 js.get_string("_v", "$.event_type").alias("event_type"),
                 F.to_json(js.object_or_empty("_v", "$.data")).alias("data_json"))
    last = pick_per_key(v, ["sink_key"], ["event_id", "event_type", "data_json", "partition", "offset"])
    return last.select("sink_key", "event_id", "event_type", "data_json", "partition", "offset")


def cdc_apply(log: DataFrame, topic: str) -> DataFrame:
    """Rebuild the keyed table that insert, update and delete envelopes describe.

    A null value is a delete tombstone; values that are not envelopes with a known
    operation are ignored. Keys whose last change is a delete are absent.
    """
    # The last change per key is unaffected by copies of a record, so no de-duplication is needed.
    recs = log.where((F.col("topic") == topic) & (F.octet_length("key") > 0)).select(
        "partition", "offset", "timestamp", "key", "value")
    v = recs.select("*", js.value_object("value").alias("_v"))
    op = js.get_string("_v", "$.operation")
    v = v.withColumn("_op", F.when(F.col("value").isNull(), F.lit("delete")).otherwise(op))
    v = v.where(F.col("_op").isin("insert", "update", "delete"))
    v = v.select("*", js.get_long("_v", "$.data.customer_id").alias("customer_id"),
                 js.get_string("_v", "$.data.product").alias("product"),
                 js.get_double("_v", "$.data.amount").alias("amount"),
                 js.get_string("_v", "$.data.status").alias("status"))
    last = pick_per_key(v, ["key"], ["_op", "customer_id", "product", "amount", "status"])
    live = last.where(F.col("_op") != "delete")
    # A plain cast would also read keys with spaces around the number.
    key = js.utf8_text("key")
    ids = live.select(F.when(key.rlike(r"^-?[0-9]+$") & ~key.endswith("\n"), key.try_cast("bigint")).alias("id"),
                      "customer_id", "product", "amount", "status")
    return ids.where(F.col("id").isNotNull())


# ---------------------------------------------------------------- reconciliation

def _doc_matches(col: str, dtype: T.DataType, v: str = "_v") -> Column:
    """Whether the document's data field equals the row's column (true when the field is absent)."""
    path = f"$.data.{col}"
    present = F.coalesce(js.json_type(v, path).isNotNull(), F.lit(False))
    is_null = js.json_type(v, path) == F.lit("VOID")
    c = F.col(col)
    if isinstance(dtype, (T.DecimalType, T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType)):
        val = F.when(js.is_number(v, path), F.try_variant_get(v, path, "decimal(38,10)"))
        same_value = c.cast("decimal(38,10)") == val
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        val = js.get_string(v, path)
        same_value = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") == val
    else:
        same_value = c == js.get_string(v, path)
    eq = F.when(c.isNull(), is_null).otherwise(F.coalesce(same_value, F.lit(False)))
    return F.when(~present, F.lit(True)).otherwise(eq)


def source_index_reconciliation(pairs: Mapping[str, DataFrame], index: DataFrame) -> DataFrame:
    """Source rows against index documents: 'missing', 'extra' or 'stale' (agreeing rows are not output).

    ``pairs`` maps an index name to its source table. Documents whose JSON does not parse
    are stale; a column absent from the document's data is not compared.
    """
    out = None
    for index_name, rows in pairs.items():
        docs = (index.where(F.col("index_name") == index_name).select("doc_id", "document")
                .dropDuplicates(["doc_id"]))
        src = rows.select(F.col("id").cast("string").alias("doc_id"), F.col("id").alias("_rid"),
                          *[F.col(c) for c in rows.columns])
        j = src.join(docs, "doc_id", "full_outer").withColumn("_v", js.parse_object(F.col("document")))
        agree = F.lit(True)
        for f in rows.schema.fields:
            agree = agree & _doc_matches(f.name, f.dataType)
        status = (F.when(F.col("document").isNull(), F.lit("missing"))
                  .when(F.col("_rid").isNull(), F.lit("extra"))
                  .when(F.col("_v").isNull(), F.lit("stale"))
                  .when(~agree, F.lit("stale")))
        rep = j.select(F.lit(index_name).alias("index_name"), "doc_id",
                       F.coalesce(F.col("_rid"), F.expr("try_cast(doc_id as bigint)")).alias("row_id"),
                       status.alias("status")).where(F.col("status").isNotNull())
        out = rep if out is None else out.unionByName(rep)
    return out


def table_to_log_reconciliation(rows: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Source rows never published or published more than once, and published ids not in the source."""
    recs = log.where(F.col("topic") == topic).select("partition", "offset", js.value_object("value").alias("_v"))
    ids = (recs.select("partition", "offset", js.get_long("_v", "$.data.id").alias("row_id"))
           .where("row_id is not null").distinct())
    pubs = ids.groupBy("row_id").agg(F.count(F.lit(1)).alias("publications"))
    src = rows.select(F.col("id").alias("row_id")).withColumn("in_source", F.lit(True))
    j = src.join(pubs, "row_id", "full_outer")
    return (j.select("row_id", F.coalesce("publications", F.lit(0)).cast("bigint").alias("publications"),
                     F.coalesce("in_source", F.lit(False)).alias("in_source"))
            .where((F.col("publications") != 1) | ~F.col("in_source")))


def envelope_records(rows: DataFrame, table_name: str, topic: str, emitted_at: Column | None = None,
                     source: str = "mysql") -> DataFrame:
    """Source rows as published row envelopes: topic, key, table_name, operation, row_id, data_json, value_json."""
    at = emitted_at if emitted_at is not None else F.current_timestamp()
    data = F.struct(*[(F.col(f.name).cast("double") if isinstance(f.dataType, T.DecimalType) else F.col(f.name))
                      .alias(f.name) for f in rows.schema.fields])
    env = F.struct(F.lit(source).alias("source"), F.lit(table_name).alias("table"),
                   F.lit("snapshot_or_insert").alias("operation"), at.alias("emitted_at"), data.alias("data"))
    return rows.select(F.lit(topic).alias("topic"), F.col("id").cast("string").alias("key"),
                       F.lit(table_name).alias("table_name"), F.lit("snapshot_or_insert").alias("operation"),
                       F.col("id").alias("row_id"), F.to_json(data, JSON_OPTIONS).alias("data_json"),
                       F.to_json(env, JSON_OPTIONS).alias("value_json"))
