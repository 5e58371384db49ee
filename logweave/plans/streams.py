"""Streaming and scheduled jobs, each drained over the whole log table.

The log table is read as a file stream (``availableNow``), so a job processes everything
present and stops; on a live source the same jobs run with a processing-time trigger.
Each run keeps its state (checkpoints, sinks, commits, marks) in a fresh folder under the
session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans import job
from logweave.plans import logs as _logs
from logweave.plans import sqlparts as _q
from logweave.plans import words as _words
from logweave.session import job_dir
from logweave.sources.log import read_log_stream
from logweave.sources.tables import (CUSTOMERS, DOC_INDEX, GROUP_COMMITS, LOG, ORDERS, TOPIC_SETTINGS,
                                     read_table, table_path)
from logweave.streaming import lag as lagjobs
from logweave.streaming import orders
from logweave.streaming import sensors
from logweave.streaming import text as textjobs
from logweave.streaming import upsert as upjobs
from logweave.streaming.state import BatchTable, CommitLog, LatestSink
from logweave.streaming.sync import IncrementalSync, LogToIndexSync

SENTENCES = "text.sentences"
ENRICHED = "text.sentences.enriched"


def _stream(spark, base):
    return read_log_stream(spark, table_path(base, LOG))


@job
def stream_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Sentences enriched to the enriched topic by a stateless stream."""
    d = job_dir(spark, "stream_enrich")
    sink = BatchTable(spark, f"{d}/out")
    textjobs.start_enrich(_stream(spark, base), SENTENCES, ENRICHED, sink, f"{d}/checkpoint")
    return textjobs.enriched_result(sink)


@job
def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts kept in checkpointed streaming state; the final counts."""
    d = job_dir(spark, "stream_word_count")
    counts = BatchTable(spark, f"{d}/counts")
    textjobs.start_word_counts(_stream(spark, base), SENTENCES, counts, None, f"{d}/checkpoint")
    return textjobs.final_counts(counts)


@job
def stream_top_words(spark: SparkSession, base: str) -> DataFrame:
    """A top-ten snapshot per micro-batch; the final snapshot."""
    d = job_dir(spark, "stream_top_words")
    counts, snaps = BatchTable(spark, f"{d}/counts"), BatchTable(spark, f"{d}/snapshots")
    textjobs.start_word_counts(_stream(spark, base), SENTENCES, counts, snaps, f"{d}/checkpoint")
    return textjobs.final_snapshot(snaps)


@job
def sentence_stream_analytics(spark: SparkSession, base: str) -> DataFrame:
    """The whole sentence job: enrichment stream, word counts in checkpointed state, and a
    top-ten snapshot after every sentence; returns the final top ten."""
    d = job_dir(spark, "sentence_stream_analytics")
    enriched = BatchTable(spark, f"{d}/enriched")
    counts, tops = textjobs.word_totals(spark, f"{d}/counts"), BatchTable(spark, f"{d}/tops")
    snaps = BatchTable(spark, f"{d}/snapshots")
    # The two queries share nothing but their source, so they run side by side.
    queries = [textjobs.start_enrich(_stream(spark, base), SENTENCES, ENRICHED, enriched, f"{d}/checkpoint-enrich",
                                     wait=False),
               textjobs.start_sentence_snapshots(_stream(spark, base), SENTENCES, counts, tops, snaps,
                                                 f"{d}/checkpoint-top", wait=False)]
    for q in queries:
        q.awaitTermination()
    return textjobs.final_snapshot(tops)


@job
def stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per sensor through an at-least-once streaming upsert."""
    d = job_dir(spark, "stream_upsert")
    sink = LatestSink(spark, f"{d}/sink", "sink_key", ["reading", "unit", "sequence"])
    upjobs.start_upsert(_stream(spark, base), "sensor.readings", upjobs.sensor_records, sink,
                        BatchTable(spark, f"{d}/dead_letters"), CommitLog(spark, f"{d}/commits"),
                        BatchTable(spark, f"{d}/stats"), "sensor-sink", f"{d}/checkpoint")
    return sink.current().select("sink_key", "partition", "offset", "reading", "unit", "sequence")


@job
def reliable_order_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Order events consumed at least once into a keyed sink holding the latest event per key."""
    d = job_dir(spark, "reliable_order_delivery")
    sink = LatestSink(spark, f"{d}/sink", "sink_key", ["event_id", "event_type", "data_json"])
    upjobs.start_upsert(_stream(spark, base), "shop.order-events", upjobs.order_event_records, sink,
                        BatchTable(spark, f"{d}/dead_letters"), CommitLog(spark, f"{d}/commits"),
                        BatchTable(spark, f"{d}/stats"), "order-sink", f"{d}/checkpoint")
    return sink.current().select("sink_key", "event_id", "event_type", "data_json", "partition", "offset")


@job
def stream_dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    """Order events with repeats dropped by a stream keeping seen ids in state."""
    d = job_dir(spark, "stream_dedupe_events")
    upjobs.start_dedupe_events(_stream(spark, base), "shop.order-events", f"{d}/out", f"{d}/checkpoint")
    return spark.read.parquet(f"{d}/out")


@job
def stream_lag_watch(spark: SparkSession, base: str) -> DataFrame:
    """Consumer lag refreshed from a stream of end offsets; the final refresh, once the log is read."""
    d = job_dir(spark, "stream_lag_watch")
    refreshes = BatchTable(spark, f"{d}/lag")
    lagjobs.start_lag_watch(_stream(spark, base), lambda: tuple(read_table(spark, base, t) for t in (GROUP_COMMITS, TOPIC_SETTINGS, DOC_INDEX)),
                            BatchTable(spark, f"{d}/ends"), refreshes, BatchTable(spark, f"{d}/counts"),
                            f"{d}/checkpoint", trigger={"availableNow": True})
    return lagjobs.latest_refresh(refreshes)


@job
def stream_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Each order's latest status and the time it reached each stage, kept by a stream of its events."""
    d = job_dir(spark, "stream_order_status")
    table = orders.order_table(spark, f"{d}/orders")
    orders.start_order_status(_stream(spark, base), "shop.order-events", table, f"{d}/dead_letters", f"{d}/checkpoint")
    return orders.current_orders(table)


def _sources(spark, base):
    return {"customers": read_table(spark, base, CUSTOMERS), "orders": read_table(spark, base, ORDERS)}


@job
def incremental_sync(spark: SparkSession, base: str) -> DataFrame:
    """One poll of the table-to-log sync from fresh marks: every row published once."""
    sync = IncrementalSync(spark, job_dir(spark, "incremental_sync"))
    return sync.run_once(_sources(spark, base), read_table(spark, base, TOPIC_SETTINGS))


@job
def log_to_index_sync(spark: SparkSession, base: str) -> DataFrame:
    """The document index after consuming the envelope topics."""
    job = LogToIndexSync(spark, job_dir(spark, "log_to_index_sync"))
    index = read_table(spark, base, DOC_INDEX)
    job.run_once(read_table(spark, base, LOG), read_table(spark, base, TOPIC_SETTINGS))
    return job.index(index)


@job
def source_to_index_sync(spark: SparkSession, base: str) -> DataFrame:
    """End to end: publish every source row as an envelope, then index the envelopes."""
    d = job_dir(spark, "source_to_index_sync")
    settings = read_table(spark, base, TOPIC_SETTINGS)
    sync = IncrementalSync(spark, f"{d}/sync")
    sync.run_once(_sources(spark, base), settings)
    job = LogToIndexSync(spark, f"{d}/index")
    index = read_table(spark, base, DOC_INDEX)
    job.run_once(sync.topics.read(), settings)
    return job.index(index).select("index_name", "doc_id", "document_json",
                                   (F.col("result") != "unchanged").alias("from_source"))


@job
def stream_sensor_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hourly statistics per sensor and unit, late readings included."""
    d = job_dir(spark, "stream_sensor_hours")
    hours = sensors.hours_table(spark, f"{d}/hours")
    sensors.start_sensor_hours(_stream(spark, base), "sensor.readings", hours, f"{d}/ck")
    return sensors.sensor_hours(hours)


# ---------------------------------------------------------------- SQL checks
# A drained stream must equal its batch form, so the batch SQL states its result.

STREAM_ENRICH_SQL = _words.ENRICH_TEXT_SQL  # all but processed_at
STREAM_WORD_COUNT_SQL = _words.WORD_COUNT_SQL
STREAM_TOP_WORDS_SQL = _words.TOP_WORDS_SQL
SENTENCE_STREAM_ANALYTICS_SQL = _words.TOP_WORDS_SQL
STREAM_LAG_WATCH_SQL = _logs.CONSUMER_LAG_SQL

# The event ids only: which copy of an event is kept is left open.
STREAM_DEDUPE_EVENTS_SQL = f"""
WITH {_q.records('shop.order-events')}
SELECT DISTINCT {_q.s('js', '$.event_id')} AS event_id FROM r WHERE {_q.is_str('js', '$.event_id')}
"""

STREAM_UPSERT_SQL = f"""
WITH {_q.records('sensor.readings')},
v AS (SELECT *, coalesce(nullif({_q.text('key')}, ''), topic || '-' || "partition" || '-' || "offset") AS sink_key
      FROM r WHERE js IS NOT NULL),
ranked AS ({_q.first_in_log_order('sink_key', 'v', latest=True)})
SELECT sink_key, "partition", "offset", {_q.d('js', '$.reading')} AS reading, {_q.s('js', '$.unit')} AS unit,
       {_q.i('js', '$.sequence')} AS sequence
FROM ranked WHERE _lo = 1
"""

STREAM_SENSOR_HOURS_SQL = f"""
WITH {_q.records('sensor.readings')},
v AS (SELECT *, {_q.s('js', '$.sensor_id')} AS sensor_id, {_q.s('js', '$.unit')} AS unit, {_q.d('js', '$.reading')} AS reading FROM r)
SELECT sensor_id, unit, date_trunc('hour', "timestamp") AS hour, count(*) AS readings, avg(reading) AS avg_reading,
       min(reading) AS min_reading, max(reading) AS max_reading, arg_max(reading, ("timestamp", "partition", "offset")) AS last_reading
FROM v WHERE sensor_id IS NOT NULL AND reading IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_ORDER_STATUS_SQL = f"""
WITH {_q.records('shop.order-events')},
t AS (SELECT *, {_q.s('js', '$.event_id')} AS event_id, {_q.s('js', '$.occurred_at')} AS at_text, {_q.s('js', '$.data.order_id')} AS order_id,
             {_q.s('js', '$.data.customer_id')} AS customer_id, {_q.s('js', '$.data.status')} AS status FROM r),
e AS (SELECT *, TRY_CAST(at_text AS TIMESTAMPTZ) AS occurred_at FROM t
      WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND status IS NOT NULL AND regexp_matches(at_text, '^[0-9-]{{10}}[Tt][0-9:]{{5}}')),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY occurred_at DESC, encode(event_id) DESC, "partition" DESC, "offset" DESC) AS n
      FROM e WHERE occurred_at IS NOT NULL)
SELECT order_id, max(customer_id) FILTER (WHERE n = 1) AS customer_id, max(status) FILTER (WHERE n = 1) AS status,
       count(DISTINCT event_id) AS events, {', '.join(f"min(occurred_at) FILTER (WHERE status = '{x}') AS {x}_at" for x in orders.STAGES)}
FROM n GROUP BY 1
"""

# Every column but data_json, which is compared parsed.
RELIABLE_ORDER_DELIVERY_SQL = f"""
WITH {_q.records('shop.order-events')},
v AS (SELECT *, coalesce(nullif({_q.text('key')}, ''), topic || '-' || "partition" || '-' || "offset") AS sink_key
      FROM r WHERE {_q.is_str('js', '$.event_id')}),
ranked AS ({_q.first_in_log_order('sink_key', 'v', latest=True)})
SELECT sink_key, {_q.s('js', '$.event_id')} AS event_id, {_q.s('js', '$.event_type')} AS event_type,
       "partition", "offset"
FROM ranked WHERE _lo = 1
"""

# Every column but data_json, which is compared parsed.
INCREMENTAL_SYNC_SQL = """
SELECT 'db.customers' AS topic, CAST(id AS VARCHAR) AS key, 'customers' AS table_name,
       'snapshot_or_insert' AS operation, id AS row_id FROM shop_customers
UNION ALL
SELECT 'db.orders', CAST(id AS VARCHAR), 'orders', 'snapshot_or_insert', id FROM shop_orders
"""

LOG_TO_INDEX_SYNC_SQL = f"""
WITH routes AS (SELECT topic, index_name FROM topic_settings WHERE source_table IS NOT NULL AND index_name IS NOT NULL),
r0 AS (SELECT DISTINCT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp", routes.index_name
       FROM log_records l JOIN routes ON routes.topic = l.topic),
r1 AS (SELECT *, {_q.text('value')} AS txt FROM r0),
r2 AS (SELECT *, {_q.obj('txt')} AS js FROM r1),
env AS (SELECT *, coalesce(nullif({_q.text('key')}, ''),
                           CASE WHEN json_type(js, '$.data.id') = 'VARCHAR' THEN json_extract_string(js, '$.data.id')
                                ELSE CAST(json_extract(js, '$.data.id') AS VARCHAR) END) AS doc_id
        FROM r2 WHERE js IS NOT NULL AND {_q.is_obj('js', '$.data')}),
ranked AS ({_q.first_in_log_order('index_name, doc_id', '(SELECT * FROM env WHERE doc_id IS NOT NULL)', latest=True)}),
w AS (SELECT index_name, doc_id, txt, "offset" FROM ranked WHERE _lo = 1),
cur AS (SELECT DISTINCT index_name, doc_id, document FROM doc_index)
SELECT coalesce(c.index_name, w.index_name) AS index_name, coalesce(c.doc_id, w.doc_id) AS doc_id,
       coalesce(w.txt, c.document) AS document_json,
       CASE WHEN c.document IS NULL THEN 'created' WHEN w.txt IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS result,
       w."offset" AS source_offset
FROM cur c FULL OUTER JOIN w ON w.index_name = c.index_name AND w.doc_id = c.doc_id
"""

# Every column but document_json, whose emitted_at is the time of the run.
SOURCE_TO_INDEX_SYNC_SQL = """
WITH src AS (SELECT 'idx-customers' AS index_name, CAST(id AS VARCHAR) AS doc_id FROM shop_customers
             UNION ALL SELECT 'idx-orders', CAST(id AS VARCHAR) FROM shop_orders)
SELECT coalesce(s.index_name, d.index_name) AS index_name, coalesce(s.doc_id, d.doc_id) AS doc_id,
       s.doc_id IS NOT NULL AS from_source
FROM src s FULL OUTER JOIN (SELECT DISTINCT index_name, doc_id FROM doc_index
                            WHERE index_name IN ('idx-customers', 'idx-orders')) d
  ON d.index_name = s.index_name AND d.doc_id = s.doc_id
"""
