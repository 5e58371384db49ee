"""Jobs over record payloads: encoding, decoding, envelopes, checks, curation and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.fields import field_inventory
from logweave.operators import records as ops
from logweave.operators import routing
from logweave.operators import words
from logweave.plans import job
from logweave.plans import sqlparts as q
from logweave.session import job_dir
from logweave.sources.tables import CUSTOMERS, LOG, ORDERS, SEND_ATTEMPTS, TOPIC_SETTINGS, read_table

ORDER_EVENTS = "shop.order-events"
SENSORS = "sensor.readings"


def _log(spark, base):
    return read_table(spark, base, LOG)


@job
def encode_records(spark: SparkSession, base: str) -> DataFrame:
    """Customer rows as record key and value bytes."""
    return ops.encode_records(read_table(spark, base, CUSTOMERS))


@job
def decode_records(spark: SparkSession, base: str) -> DataFrame:
    """Sensor records decoded into typed columns."""
    fields = {"sensor_id": "string", "reading": "double", "unit": "string", "sequence": "bigint"}
    return ops.decode_records(_log(spark, base), SENSORS, fields)


DECODE_RECORDS_SQL = f"""
WITH {q.records(SENSORS)}
SELECT "partition", "offset", nullif({q.text('key')}, '') AS key_text, js IS NOT NULL AS decoded,
       {q.s('js', '$.sensor_id')} AS sensor_id, {q.d('js', '$.reading')} AS reading,
       {q.s('js', '$.unit')} AS unit, {q.i('js', '$.sequence')} AS sequence
FROM r
"""


@job
def row_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Order rows wrapped in the sync envelope, keyed by id."""
    return ops.row_envelope(read_table(spark, base, ORDERS), "orders")


# Every column but emitted_at, the time of the run.
ROW_ENVELOPE_SQL = """
SELECT CAST(id AS VARCHAR) AS key, 'mysql' AS source, 'orders' AS table_name,
       'snapshot_or_insert' AS operation,
       {'id': id, 'customer_id': customer_id, 'product': product, 'amount': amount, 'status': status,
        'created_at': created_at, 'updated_at': updated_at} AS data
FROM shop_orders
"""


@job
def event_envelope(spark: SparkSession, base: str) -> DataFrame:
    """A versioned business event per order, keyed by customer."""
    return ops.event_envelope(read_table(spark, base, ORDERS))


EVENT_ENVELOPE_SQL = """
SELECT 'evt-' || lpad(CAST(id AS VARCHAR), CAST(greatest(15, length(CAST(id AS VARCHAR))) AS INTEGER), '0') AS event_id,
       CAST(customer_id AS VARCHAR) AS key, 'order_' || coalesce(status, 'pending') AS event_type,
       1 AS event_version, timezone('UTC', created_at) AS occurred_at,
       {'order_id': 'ORD-' || CAST(id AS VARCHAR), 'customer_id': CAST(customer_id AS VARCHAR),
        'status': coalesce(status, 'pending'), 'amount': CAST(amount AS DOUBLE)} AS data
FROM shop_orders
"""


@job
def unwrap_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Order events flattened into envelope and payload columns."""
    return ops.unwrap_envelope(_log(spark, base), ORDER_EVENTS)


UNWRAP_ENVELOPE_SQL = f"""
WITH {q.records(ORDER_EVENTS)}
SELECT "partition", "offset", {q.s('js', '$.event_id')} AS event_id, {q.s('js', '$.event_type')} AS event_type,
       CAST({q.i('js', '$.event_version')} AS INTEGER) AS event_version,
       {q.s('js', '$.occurred_at')} AS occurred_at, {q.s('js', '$.data.order_id')} AS order_id,
       {q.s('js', '$.data.customer_id')} AS customer_id, {q.s('js', '$.data.status')} AS status,
       {q.d('js', '$.data.amount')} AS amount, {q.d('js', '$.data.total')} AS total,
       {q.s('js', '$.data.currency')} AS currency
FROM r
"""


@job
def keyed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Sentences printed as key:value lines and loaded back."""
    return ops.keyed_lines(_log(spark, base), "text.sentences")


KEYED_LINES_SQL = f"""
WITH {q.records('text.sentences')},
l AS (SELECT "partition", "offset", coalesce({q.text('key')}, 'null') || ':' || txt AS line FROM r WHERE txt IS NOT NULL)
SELECT "partition", "offset", line,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS parsed_key,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE line END AS parsed_value
FROM l
"""


@job
def size_limit(spark: SparkSession, base: str) -> DataFrame:
    """Records split into accepted and too large by their topic's byte limit."""
    return ops.size_limit(_log(spark, base), read_table(spark, base, TOPIC_SETTINGS))


SIZE_LIMIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM log_records)
SELECT r.topic, r."partition", r."offset",
       CAST(coalesce(octet_length(r.key), 0) + coalesce(octet_length(r.value), 0) AS BIGINT) AS size,
       s.max_message_bytes IS NULL
         OR coalesce(octet_length(r.key), 0) + coalesce(octet_length(r.value), 0) <= s.max_message_bytes AS accepted
FROM r LEFT JOIN topic_settings s ON s.topic = r.topic
"""


@job
def dead_letter_split(spark: SparkSession, base: str) -> DataFrame:
    """Order events split into good and dead-lettered records; the rejects are written aside."""
    split = ops.dead_letter_split(_log(spark, base), ORDER_EVENTS, "order-sink")
    out = job_dir(spark, "dead_letter_split")
    split.write.partitionBy("outcome").mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    return written.select("partition", "offset", "key", "value", "outcome", "consumer", "failed_at")


# Every column but failed_at, the time of the split.
DEAD_LETTER_SPLIT_SQL = f"""
WITH {q.records(ORDER_EVENTS)}
SELECT "partition", "offset", key, value,
  CASE WHEN txt IS NULL THEN 'not_utf8'
       WHEN js IS NULL THEN 'not_json'
       WHEN NOT ({q.present('js', '$.event_id')} AND {q.present('js', '$.event_type')} AND {q.is_obj('js', '$.data')})
         THEN 'missing_field'
       WHEN NOT {q.is_str('js', '$.event_id')} OR NOT {q.is_str('js', '$.event_type')}
         OR ({q.present('js', '$.event_version')} AND NOT {q.is_int('js', '$.event_version')})
         OR ({q.present('js', '$.data.amount')} AND NOT {q.is_num('js', '$.data.amount')})
         OR ({q.present('js', '$.data.total')} AND NOT {q.is_num('js', '$.data.total')}) THEN 'bad_type'
       ELSE 'good' END AS outcome,
  'order-sink' AS consumer
FROM r
"""


@job
def schema_upcast(spark: SparkSession, base: str) -> DataFrame:
    """Order events of both versions in one schema."""
    return ops.schema_upcast(_log(spark, base), ORDER_EVENTS)


SCHEMA_UPCAST_SQL = f"""
WITH {q.records(ORDER_EVENTS)},
v AS (SELECT *, {q.i('js', '$.event_version')} AS ver FROM r)
SELECT "partition", "offset", {q.s('js', '$.event_id')} AS event_id, CAST(ver AS INTEGER) AS event_version,
       CASE WHEN ver = 1 THEN {q.d('js', '$.data.amount')} ELSE {q.d('js', '$.data.total')} END AS amount,
       CASE WHEN ver = 1 THEN 'USD' ELSE {q.s('js', '$.data.currency')} END AS currency
FROM v WHERE ver IN (1, 2)
"""


@job
def curate_events(spark: SparkSession, base: str) -> DataFrame:
    """Order events curated for a downstream topic: no free text, e-mail hashed.

    The curated records are published to a new topic table under the job's folder.
    """
    out = job_dir(spark, "curate_events")
    (ops.curate_events(_log(spark, base), ORDER_EVENTS, "key", "timestamp", "timestamp_type")
     .write.mode("overwrite").parquet(f"{out}/curated"))
    curated = spark.read.parquet(f"{out}/curated")
    (curated.select(F.lit(ORDER_EVENTS + ".curated").alias("topic"), "partition", "offset", "key",
                    F.encode(ops.curated_record_json(), "UTF-8").alias("value"), "timestamp", "timestamp_type")
     .write.mode("overwrite").parquet(f"{out}/topic"))
    return curated.drop("key", "timestamp", "timestamp_type")


CURATE_EVENTS_SQL = f"""
WITH {q.records(ORDER_EVENTS)}
SELECT "partition", "offset", {q.s('js', '$.event_id')} AS event_id, {q.s('js', '$.event_type')} AS event_type,
       {q.s('js', '$.data.order_id')} AS order_id, {q.s('js', '$.data.customer_id')} AS customer_id,
       {q.s('js', '$.data.status')} AS status, sha256({q.s('js', '$.data.email')}) AS email_sha256
FROM r WHERE {q.is_str('js', '$.event_type')} AND {q.is_obj('js', '$.data')}
"""


@job
def curated_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Raw order events to a curated table, with bad records quarantined beside it.

    Both outputs are written under the job's folder; the curated table is read back.
    """
    out = job_dir(spark, "curated_order_events")
    # One pass over the raw topic: the classified (narrow) records are staged once and
    # both outputs are derived from the staged table.
    # Raw bytes are kept only on rejected rows, the only ones the quarantine needs.
    classified = ops.classify_order_events(_log(spark, base), ORDER_EVENTS)
    bad = F.col("error").isNotNull()
    (classified.withColumn("key", F.when(bad, F.col("key"))).withColumn("value", F.when(bad, F.col("value")))
     .write.mode("overwrite").parquet(f"{out}/classified"))
    curated, quarantine = ops.split_classified(spark.read.parquet(f"{out}/classified"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    curated.write.mode("overwrite").parquet(f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")


CURATED_ORDER_EVENTS_SQL = f"""
WITH {q.records(ORDER_EVENTS)},
v AS (SELECT *, {q.i('js', '$.event_version')} AS ver FROM r),
good AS (
  SELECT *, {q.s('js', '$.event_id')} AS event_id FROM v
  WHERE js IS NOT NULL AND {q.is_str('js', '$.event_id')} AND {q.is_str('js', '$.event_type')}
    AND ver IN (1, 2) AND {q.is_obj('js', '$.data')}
    AND ((ver = 1 AND {q.is_num('js', '$.data.amount')}) OR (ver = 2 AND {q.is_num('js', '$.data.total')}))),
ranked AS ({q.first_in_log_order('event_id', 'good')})
SELECT event_id, {q.s('js', '$.event_type')} AS event_type,
       TRY_CAST({q.s('js', '$.occurred_at')} AS TIMESTAMPTZ) AS occurred_at,
       {q.s('js', '$.data.order_id')} AS order_id, {q.s('js', '$.data.customer_id')} AS customer_id,
       {q.s('js', '$.data.status')} AS status,
       CASE WHEN ver = 1 THEN {q.d('js', '$.data.amount')} ELSE {q.d('js', '$.data.total')} END AS amount,
       CASE WHEN ver = 1 THEN 'USD' ELSE {q.s('js', '$.data.currency')} END AS currency
FROM ranked WHERE _lo = 1
"""


@job
def fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Sentences copied to an archive and an audit topic."""
    return routing.fan_out(_log(spark, base), "text.sentences",
                           ["text.sentences.archive", "text.sentences.audit"])


FAN_OUT_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM log_records WHERE topic = 'text.sentences')
SELECT t.target_topic, r."partition" AS source_partition, r."offset" AS source_offset, r.key, r.value
FROM r CROSS JOIN (VALUES ('text.sentences.archive'), ('text.sentences.audit')) t(target_topic)
"""


@job
def route_records(spark: SparkSession, base: str) -> DataFrame:
    """Each topic's source table and index by lookup, with its record count."""
    return routing.route_records(_log(spark, base), read_table(spark, base, TOPIC_SETTINGS))


ROUTE_RECORDS_SQL = """
WITH c AS (SELECT topic, count(*) AS records FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
           GROUP BY topic)
SELECT c.topic, s.source_table, s.index_name, c.records FROM c LEFT JOIN topic_settings s ON s.topic = c.topic
"""


@job
def partition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The default partition of every record key for 3 and 6 partitions."""
    return routing.partition_by_key(_log(spark, base))


@job
def key_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Keys spread over several partitions, and keys that would move when growing from 3 to 6."""
    return routing.key_affinity(_log(spark, base))


@job
def log_publish(spark: SparkSession, base: str) -> DataFrame:
    """Orders published to a new 3-partition topic; records written by topic and partition."""
    out = job_dir(spark, "log_publish")
    routing.log_publish(read_table(spark, base, ORDERS), "orders.export", 3) \
        .write.mode("overwrite").parquet(f"{out}/receipts")
    receipts = spark.read.parquet(f"{out}/receipts")
    (routing.publish_rows(receipts).write.partitionBy("topic", "partition").mode("overwrite")
     .option("compression", "zstd").parquet(f"{out}/topic"))
    return receipts


@job
def assign_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Write receipts for accepted sends, continuing each partition's offsets."""
    return routing.assign_offsets(read_table(spark, base, SEND_ATTEMPTS), _log(spark, base))


ASSIGN_OFFSETS_SQL = """
WITH ok AS (SELECT * FROM send_attempts WHERE error IS NULL AND "partition" IS NOT NULL),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY 1, 2)
SELECT ok.attempt_id, ok.topic, ok."partition",
       coalesce(e.end_offset, 0) + row_number() OVER (PARTITION BY ok.topic, ok."partition"
                                                      ORDER BY ok.acked_at ASC NULLS LAST, ok.attempt_id) - 1 AS "offset"
FROM ok LEFT JOIN e ON e.topic = ok.topic AND e."partition" = ok."partition"
"""

ENRICHED_TOPIC = "text.sentences.enriched"
TOP_WORDS_TOPIC = "text.sentences.top-words"


@job
def dispatch_outputs(spark: SparkSession, base: str) -> DataFrame:
    """The display view of the sentence job's two output topics, read together.

    The enriched sentences and the top-word snapshots are produced from the sentence topic
    by the batch forms of the stream jobs, published as records, and then projected for
    display by topic.
    """
    txt = words.texts(_log(spark, base), "text.sentences")
    enriched = words.enrich_text(txt).select(
        F.lit(ENRICHED_TOPIC).alias("topic"), "partition", "offset",
        F.to_json(F.struct("original", "upper", "word_count", "char_count", "processed_at"),
                  ops.JSON_OPTIONS).alias("json"))
    snaps = words.top_words_snapshots(txt, 10).select(
        F.lit(TOP_WORDS_TOPIC).alias("topic"), "partition", "offset",
        F.to_json(F.struct(F.col("snapshot_at").alias("timestamp"), "sentence", "top_words"),
                  ops.JSON_OPTIONS).alias("json"))
    outputs = enriched.unionByName(snaps).select("topic", "partition", "offset",
                                                 F.encode("json", "UTF-8").alias("value"))
    return ops.dispatch_outputs(outputs, ENRICHED_TOPIC, TOP_WORDS_TOPIC)


@job
def topic_field_inventory(spark: SparkSession, base: str) -> DataFrame:
    """The JSON fields that the records of each topic really hold, with their types and shares."""
    return field_inventory(read_table(spark, base, LOG))
