"""Record payloads: encoding rows as keyed JSON, decoding, envelopes and payload checks.

Values are decoded once into a variant (``functions.json``); every field read is typed,
so a field of the wrong JSON type reads as null rather than being coerced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.ordering import pick_per_key
from logweave.sources.log import distinct_records

# JSON text options: keep nulls, write timestamps as ISO-8601 with microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_json(cols: Sequence[str] | None = None, df: DataFrame | None = None) -> Column:
    """A row as JSON text: decimals as numbers, timestamps as ISO text, nulls kept."""
    names = list(cols) if cols is not None else df.columns
    fields = []
    for name in names:
        c = F.col(name)
        if df is not None and str(df.schema[name].dataType).startswith("DecimalType"):
            c = c.cast("double")
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def encode_records(rows: DataFrame, key_col: str = "id") -> DataFrame:
    """Table rows as record bytes: key = the id as text, value = the whole row as JSON."""
    return rows.select(F.col(key_col),
                       F.encode(F.col(key_col).cast("string"), "UTF-8").alias("key"),
                       F.encode(row_json(df=rows), "UTF-8").alias("value"))


def decode_records(log: DataFrame, topic: str, fields: dict[str, str]) -> DataFrame:
    """Record bytes back into typed columns.

    ``fields`` maps a value field to its type ('string', 'double', 'bigint', 'int'). An
    empty, null or non-UTF-8 key decodes to null; ``decoded`` says whether the value is a
    UTF-8 JSON object, and every field is null when it is not.
    """
    getters = {"string": js.get_string, "double": js.get_double, "bigint": js.get_long, "int": js.get_int}
    recs = log.where(F.col("topic") == topic)
    v = js.value_object("value")
    out = recs.select("partition", "offset", js.key_text("key").alias("key_text"), v.alias("_v"))
    out = out.select("partition", "offset", "key_text", F.col("_v").isNotNull().alias("decoded"),
                     *[getters[t]("_v", f"$.{name}").alias(name) for name, t in fields.items()])
    # Copies of a record decode identically, so de-duplicating the narrow result is exact.
    return out.distinct()


def row_envelope(rows: DataFrame, table_name: str, source: str = "mysql",
                 emitted_at: Column | None = None, operation: str = "snapshot_or_insert") -> DataFrame:
    """Each row wrapped as ``{source, table, operation, emitted_at, data}``, keyed by its id."""
    at = emitted_at if emitted_at is not None else F.current_timestamp()
    return rows.select(F.col("id").cast("string").alias("key"), F.lit(source).alias("source"),
                       F.lit(table_name).alias("table_name"), F.lit(operation).alias("operation"),
                       at.alias("emitted_at"), F.struct(*[F.col(c) for c in rows.columns]).alias("data"))


def event_envelope(orders: DataFrame) -> DataFrame:
    """A versioned business event per order, keyed by its customer.

    The id is 'evt-' and the order id zero-padded to 15 digits; a null status reads as
    'pending'; the creation time (wall time of the source) is read as UTC.
    """
    status = F.coalesce(F.col("status"), F.lit("pending"))
    return orders.select(
        F.format_string("evt-%015d", F.col("id")).alias("event_id"),
        F.col("customer_id").cast("string").alias("key"),
        F.concat(F.lit("order_"), status).alias("event_type"),
        F.lit(1).alias("event_version"),
        F.col("created_at").cast("timestamp").alias("occurred_at"),
        F.struct(F.concat(F.lit("ORD-"), F.col("id").cast("string")).alias("order_id"),
                 F.col("customer_id").cast("string").alias("customer_id"),
                 status.alias("status"),
                 F.col("amount").cast("double").alias("amount")).alias("data"))


def unwrap_envelope(log: DataFrame, topic: str) -> DataFrame:
    """Envelope and payload fields of order events as flat columns; missing fields are null."""
    recs = log.where(F.col("topic") == topic)
    v = recs.select("partition", "offset", js.value_object("value").alias("_v"))
    s, d = js.get_string, js.get_double
    return v.select("partition", "offset",
                    s("_v", "$.event_id").alias("event_id"), s("_v", "$.event_type").alias("event_type"),
                    js.get_int("_v", "$.event_version").alias("event_version"),
                    s("_v", "$.occurred_at").alias("occurred_at"),
                    s("_v", "$.data.order_id").alias("order_id"), s("_v", "$.data.customer_id").alias("customer_id"),
                    s("_v", "$.data.status").alias("status"), d("_v", "$.data.amount").alias("amount"),
                    d("_v", "$.data.total").alias("total"), s("_v", "$.data.currency").alias("currency")).distinct()


def keyed_lines(log: DataFrame, topic: str, sep: str = ":") -> DataFrame:
    """Records printed as ``key:value`` lines ('null' for a missing key), and the lines loaded back."""
    recs = log.where(F.col("topic") == topic)
    text = js.utf8_text("value")
    lines = (recs.where(text.isNotNull())
             .select("partition", "offset",
                     F.concat(F.coalesce(js.utf8_text("key"), F.lit("null")), F.lit(sep), text).alias("line"))
             .distinct())
    return parse_keyed_lines(lines, sep)


def parse_keyed_lines(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Split each ``line`` at the first separator into key and value; no separator means no key."""
    pos = F.instr(F.col("line"), sep)
    return lines.select("*",
                        F.when(pos > 0, F.substring_index(F.col("line"), sep, 1)).alias("parsed_key"),
                        F.when(pos > 0, F.expr(f"substring(line, instr(line, '{sep}') + {len(sep)})"))
                        .otherwise(F.col("line")).alias("parsed_value"))


def size_limit(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Each record's payload size (key + value bytes) and whether its topic's limit accepts it."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    # Sizes are computed before de-duplication so that only narrow rows are shuffled.
    recs = log.select("topic", "partition", "offset", size.cast("bigint").alias("size")).distinct()
    limits = F.broadcast(settings.select("topic", "max_message_bytes"))
    return (recs.join(limits, "topic", "left")
            .select("topic", "partition", "offset", "size",
                    (F.col("max_message_bytes").isNull() | (F.col("size") <= F.col("max_message_bytes")))
                    .alias("accepted")))


def _event_checks(v: str = "_v") -> Column:
    """First failing rule for an order event: not_json, missing_field, bad_type, or good."""
    missing = (~js.is_present(v, "$.event_id") | ~js.is_present(v, "$.event_type")
               | ~js.is_object(v, "$.data"))
    bad = (~js.is_string(v, "$.event_id") | ~js.is_string(v, "$.event_type")
           | (js.is_present(v, "$.event_version") & ~js.is_integer(v, "$.event_version"))
           | (js.is_present(v, "$.data.amount") & ~js.is_number(v, "$.data.amount"))
           | (js.is_present(v, "$.data.total") & ~js.is_number(v, "$.data.total")))
    return (F.when(F.col(v).isNull(), F.lit("not_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad, F.lit("bad_type"))
            .otherwise(F.lit("good")))


def dead_letter_split(log: DataFrame, topic: str, consumer: str, failed_at: Column | None = None) -> DataFrame:
    """Every distinct record with its outcome: 'good' or the first failing rule.

    Rejects carry their position, raw key and value, the consumer's name and the time of
    the split. Good and rejected rows together are exactly the distinct input records.
    """
    at = failed_at if failed_at is not None else F.current_timestamp()
    recs = distinct_records(log.where(F.col("topic") == topic), ["key", "value"])
    text = js.utf8_text("value")
    v = recs.select("*", text.alias("_t"), js.parse_object(text).alias("_v"))
    outcome = F.when(F.col("_t").isNull(), F.lit("not_utf8")).otherwise(_event_checks("_v"))
    return v.select("partition", "offset", "key", "value", outcome.alias("outcome"),
                    F.lit(consumer).alias("consumer"),
                    F.when(outcome != "good", at).alias("failed_at"))


def schema_upcast(log: DataFrame, topic: str) -> DataFrame:
    """Order events of versions 1 and 2 in one schema.

    Version 2 renamed ``amount`` to ``total`` and added ``currency``; version 1 gets the
    default currency 'USD'. Records of other or unreadable versions are left out.
    """
    v = log.where(F.col("topic") == topic).select("partition", "offset", js.value_object("value").alias("_v"))
    ver = js.get_long("_v", "$.event_version")
    v = v.withColumn("_ver", ver).where(F.col("_ver").isin(1, 2))
    amount = F.when(F.col("_ver") == 1, js.get_double("_v", "$.data.amount")).otherwise(
        js.get_double("_v", "$.data.total"))
    currency = F.when(F.col("_ver") == 1, F.lit("USD")).otherwise(js.get_string("_v", "$.data.currency"))
    return v.select("partition", "offset", js.get_string("_v", "$.event_id").alias("event_id"),
                    F.col("_ver").cast("int").alias("event_version"), amount.alias("amount"),
                    currency.alias("currency")).distinct()


def curate_events(log: DataFrame, topic: str, *carried: str) -> DataFrame:
    """Order events for a curated topic: free text dropped and the e-mail replaced by its SHA-256.

    Kept are decodable events with a string event_type and an object data. The note and
    the e-mail never reach the output. ``carried`` columns of the log are kept as they are.
    """
    v = log.where(F.col("topic") == topic).select("partition", "offset", *carried, js.value_object("value").alias("_v"))
    v = v.where(js.is_string("_v", "$.event_type") & js.is_object("_v", "$.data"))
    s = js.get_string
    email = s("_v", "$.data.email")
    return v.select("partition", "offset", *carried, s("_v", "$.event_id").alias("event_id"),
                    s("_v", "$.event_type").alias("event_type"), s("_v", "$.data.order_id").alias("order_id"),
                    s("_v", "$.data.customer_id").alias("customer_id"), s("_v", "$.data.status").alias("status"),
                    F.sha2(F.encode(email, "UTF-8"), 256).alias("email_sha256")).distinct()


def curated_record_json() -> Column:
    """The curated record as JSON text, for publishing to the curated topic."""
    return F.to_json(F.struct("event_id", "event_type", "order_id", "customer_id", "status", "email_sha256"),
                     JSON_OPTIONS)


def classify_order_events(log: DataFrame, topic: str) -> DataFrame:
    """Order events with ``error`` (null when good) and the fields of good ones, upcast.

    Copies of a record are not removed here; callers that need one row per record
    de-duplicate the (narrow) result.
    """
    recs = log.where(F.col("topic") == topic).select("topic", "partition", "offset", "key", "value", "timestamp")
    text = js.utf8_text("value")
    v = recs.select("*", text.alias("_t"), js.once(js.parse_object(text)).alias("_v"))
    ver = js.get_long("_v", "$.event_version")
    amount_ok = F.when(ver == 1, js.is_number("_v", "$.data.amount")).when(
        ver == 2, js.is_number("_v", "$.data.total")).otherwise(F.lit(False))
    error = (F.when(F.col("_t").isNull(), F.lit("not_utf8"))
             .when(F.col("_v").isNull(), F.lit("not_json"))
             .when(~js.is_string("_v", "$.event_id"), F.lit("bad_event_id"))
             .when(~js.is_string("_v", "$.event_type"), F.lit("bad_event_type"))
             .when(~F.coalesce(ver.isin(1, 2), F.lit(False)), F.lit("bad_event_version"))
             .when(~js.is_object("_v", "$.data"), F.lit("bad_data"))
             .when(~amount_ok, F.lit("bad_amount")))
    s = js.get_string
    return v.select(
        "topic", "partition", "offset", "key", "value", "timestamp", error.alias("error"),
        s("_v", "$.event_id").alias("event_id"), s("_v", "$.event_type").alias("event_type"),
        F.try_to_timestamp(s("_v", "$.occurred_at")).alias("occurred_at"),
        s("_v", "$.data.order_id").alias("order_id"), s("_v", "$.data.customer_id").alias("customer_id"),
        s("_v", "$.data.status").alias("status"),
        F.when(ver == 1, js.get_double("_v", "$.data.amount")).otherwise(js.get_double("_v", "$.data.total"))
        .alias("amount"),
        F.when(ver == 1, F.lit("USD")).otherwise(s("_v", "$.data.currency")).alias("currency"))


def curated_order_events(log: DataFrame, topic: str, failed_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw order events to (curated table, quarantine).

    Good events are brought to one schema, duplicates of an event id are dropped (keeping
    the first in log order) and personal fields are left out. The quarantine holds the bad
    records with their position, raw bytes, error and time.
    """
    return split_classified(classify_order_events(log, topic), failed_at)


def split_classified(c: DataFrame, failed_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(curated table, quarantine) from classified order events (see ``classify_order_events``)."""
    at = failed_at if failed_at is not None else F.current_timestamp()
    fields = ["event_type", "occurred_at", "order_id", "customer_id", "status", "amount", "currency"]
    curated = pick_per_key(c.where(F.col("error").isNull()), ["event_id"], fields, latest=False)
    # Copies of a record are identical; the (few) rejects are de-duplicated after filtering.
    quarantine = (c.where(F.col("error").isNotNull())
                  .select("topic", "partition", "offset", "key", "value", "error").distinct()
                  .withColumn("failed_at", at))
    return curated.select("event_id", *fields), quarantine


def dispatch_outputs(outputs: DataFrame, enriched_topic: str, top_words_topic: str) -> DataFrame:
    """Read the enriched and top-words topics together and project each record for display.

    Enriched records show the sentence cut to 60 characters, its counts and the time cut
    to 19 characters; snapshots show the sentence cut to 55 and the top five as
    ``word=count, ...``. Records of other topics are left out.
    """
    recs = outputs.where(F.col("topic").isin(enriched_topic, top_words_topic))
    v = recs.select("topic", "partition", "offset", js.value_object("value").alias("_v"))
    is_enriched = F.col("topic") == enriched_topic
    top = F.try_variant_get("_v", "$.top_words", "array<struct<word:string,count:bigint>>")
    top5 = F.array_join(F.transform(F.slice(top, 1, 5),
                                    lambda e: F.concat(e["word"], F.lit("="), e["count"].cast("string"))), ", ")
    return v.select(
        "topic", "partition", "offset",
        F.when(is_enriched, F.lit("transform")).otherwise(F.lit("word-count")).alias("kind"),
        F.when(is_enriched, F.substring(F.coalesce(js.get_string("_v", "$.original"), F.lit("")), 1, 60))
        .otherwise(F.substring(F.coalesce(js.get_string("_v", "$.sentence"), F.lit("")), 1, 55)).alias("text"),
        F.when(is_enriched, js.get_long("_v", "$.word_count")).alias("word_count"),
        F.when(is_enriched, js.get_long("_v", "$.char_count")).alias("char_count"),
        F.when(is_enriched, F.substring(F.coalesce(js.get_string("_v", "$.processed_at"), F.lit("")), 1, 19))
        .alias("at"),
        F.when(~is_enriched, F.coalesce(top5, F.lit(""))).alias("top5"))
