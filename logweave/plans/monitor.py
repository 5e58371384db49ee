"""Monitoring jobs: consumption, delivery, latency, skew, probes and sync dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import monitor as ops
from logweave.plans import job
from logweave.plans import sqlparts as q
from logweave.plans.logs import RETENTION_AS_OF, _as_of
from logweave.session import job_dir
from logweave.sources.tables import (CONSUMER_READS, CUSTOMERS, DOC_INDEX, GROUP_POLLS, LOG, ORDERS, SEND_ATTEMPTS,
                                     TOPIC_SETTINGS, read_table)

PROBES = "probe.events"


def _t(spark, base, name):
    return read_table(spark, base, name)


@job
def group_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer of each group: partitions read and messages per partition and in all."""
    return ops.group_consumption(_t(spark, base, CONSUMER_READS))


GROUP_CONSUMPTION_SQL = """
WITH per AS (SELECT group_id, consumer_id, "partition", count(*) AS n FROM consumer_reads GROUP BY 1, 2, 3)
SELECT group_id, consumer_id, list_sort(list("partition")) AS partitions,
       map_from_entries(list({'k': "partition", 'v': n})) AS counts, CAST(sum(n) AS BIGINT) AS messages
FROM per GROUP BY 1, 2
"""


@job
def index_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per routed topic beside documents per index."""
    return ops.index_topic_counts(_t(spark, base, TOPIC_SETTINGS), _t(spark, base, LOG), _t(spark, base, DOC_INDEX))


INDEX_TOPIC_COUNTS_SQL = """
WITH e AS (SELECT topic, CAST(sum(e) AS BIGINT) AS m FROM (
             SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY 1, 2) GROUP BY 1),
d AS (SELECT index_name, count(*) AS n FROM doc_index GROUP BY 1)
SELECT s.topic, coalesce(e.m, 0) AS messages, s.index_name, coalesce(d.n, 0) AS documents
FROM topic_settings s LEFT JOIN e ON e.topic = s.topic LEFT JOIN d ON d.index_name = s.index_name
WHERE s.index_name IS NOT NULL
"""


@job
def delivery_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per producer run: attempts, successes, errors, elapsed time, rate and average latency."""
    return ops.delivery_stats(_t(spark, base, SEND_ATTEMPTS))


DELIVERY_STATS_SQL = """
WITH g AS (SELECT run_id, count(*) AS sent, count(*) FILTER (WHERE error IS NULL) AS success,
                  round((epoch_us(max(coalesce(acked_at, sent_at))) - epoch_us(min(sent_at))) / 1e6, 3) AS elapsed_s
           FROM send_attempts GROUP BY run_id)
SELECT run_id, sent, success, sent - success AS errors, elapsed_s,
       CASE WHEN elapsed_s <> 0 THEN round(sent / elapsed_s, 1) END AS msg_per_sec,
       round(elapsed_s * 1000 / sent, 2) AS avg_latency_ms
FROM g
"""


@job
def redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per group: processed reads, distinct records, redelivered records and sink keys."""
    return ops.redelivery_audit(_t(spark, base, CONSUMER_READS), _t(spark, base, LOG))


REDELIVERY_AUDIT_SQL = """
WITH per AS (SELECT group_id, topic, "partition", "offset", count(*) AS n FROM consumer_reads
             WHERE outcome = 'processed' GROUP BY 1, 2, 3, 4),
k AS (SELECT DISTINCT topic, "partition", "offset",
             coalesce(nullif(try(decode(key)), ''), topic || '-' || "partition" || '-' || "offset") AS sk
      FROM log_records)
SELECT group_id, CAST(sum(n) AS BIGINT) AS processed, count(*) AS distinct_records,
       count(*) FILTER (WHERE n >= 2) AS redelivered, count(DISTINCT sk) AS sink_keys
FROM per LEFT JOIN k USING (topic, "partition", "offset") GROUP BY group_id
"""

_SEND_LATENCY_SQL = """
lat AS (SELECT topic, (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0 AS v FROM send_attempts
        WHERE error IS NULL AND acked_at IS NOT NULL)
"""


def _disc_sql(src: str, group: str) -> str:
    return f"""
ranked AS (SELECT {group}, v, row_number() OVER (PARTITION BY {group} ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY {group}) AS n FROM {src})
SELECT {group}, any_value(n) AS n, avg(v) AS avg_ms, max(v) AS max_ms,
       max(v) FILTER (WHERE rn = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_ms,
       max(v) FILTER (WHERE rn = CAST(ceil(n * 0.99) AS BIGINT)) AS p99_ms
FROM ranked GROUP BY {group}
"""


@job
def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact send-latency statistics per topic."""
    return ops.latency_percentiles(_t(spark, base, SEND_ATTEMPTS))


LATENCY_PERCENTILES_SQL = f"WITH {_SEND_LATENCY_SQL}, {_disc_sql('lat', 'topic')}"


@job
def latency_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate send-latency median and 99th percentile per topic."""
    return ops.latency_percentiles_approx(_t(spark, base, SEND_ATTEMPTS))


@job
def log_volume(spark: SparkSession, base: str) -> DataFrame:
    """Records and payload bytes per partition, and their rates."""
    return ops.log_volume(_t(spark, base, LOG))


LOG_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM log_records),
g AS (SELECT topic, "partition", count(*) AS records,
             CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
             (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_s
      FROM r GROUP BY 1, 2)
SELECT topic, "partition", records, bytes, span_s,
       CASE WHEN span_s <> 0 THEN records / span_s END AS records_per_s,
       CASE WHEN span_s <> 0 THEN bytes / span_s END AS bytes_per_s
FROM g
"""


@job
def partition_skew(spark: SparkSession, base: str) -> DataFrame:
    """Each partition's share of its topic and its heaviest key."""
    return ops.partition_skew(_t(spark, base, LOG))


PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
p AS (SELECT topic, "partition", count(*) AS records FROM r GROUP BY 1, 2),
k AS (SELECT topic, "partition", key, count(*) AS n FROM r WHERE key IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS rn FROM k)
      WHERE rn = 1)
SELECT p.topic, p."partition", p.records, p.records / sum(p.records) OVER (PARTITION BY p.topic) AS share,
       t.key AS top_key, coalesce(t.n, 0) AS top_key_records
FROM p LEFT JOIN t ON t.topic = p.topic AND t."partition" = p."partition"
"""


@job
def hot_key_report(spark: SparkSession, base: str) -> DataFrame:
    """The five heaviest keys of each topic."""
    return ops.hot_key_report(_t(spark, base, LOG), 5)


HOT_KEY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
a AS (SELECT topic, count(*) AS total FROM r GROUP BY 1),
k AS (SELECT topic, key, count(*) AS records, count(DISTINCT "partition") AS partitions_seen
      FROM r WHERE key IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k)
SELECT t.topic, CAST(t.rank AS INTEGER) AS rank, t.key, t.records, t.records / a.total AS share, t.partitions_seen
FROM t JOIN a ON a.topic = t.topic WHERE t.rank <= 5
"""


@job
def roundtrip_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which produced probe ids were read back from the probe topic."""
    return ops.roundtrip_audit(_t(spark, base, SEND_ATTEMPTS), _t(spark, base, LOG), PROBES)


_PROBES_SQL = f"""
{q.records(PROBES)},
produced AS (SELECT DISTINCT message_id FROM send_attempts WHERE topic = '{PROBES}' AND error IS NULL),
seen AS (SELECT DISTINCT {q.s('js', '$.event_id')} AS message_id FROM r)
"""

ROUNDTRIP_AUDIT_SQL = f"""
WITH {_PROBES_SQL}
SELECT p.message_id, p.message_id IN (SELECT message_id FROM seen WHERE message_id IS NOT NULL) AS found
FROM produced p
"""


@job
def health_probe_report(spark: SparkSession, base: str) -> DataFrame:
    """Round-trip probe health: expected, found and missing probes, and send latency.

    The missing probe ids are written as a side output under the job's folder.
    """
    summary, missing = ops.health_probe_report(_t(spark, base, SEND_ATTEMPTS), _t(spark, base, LOG), PROBES)
    missing.write.mode("overwrite").parquet(job_dir(spark, "health_probe_report") + "/missing")
    return summary


HEALTH_PROBE_REPORT_SQL = f"""
WITH {_PROBES_SQL},
a AS (SELECT count(*) AS expected,
             count(*) FILTER (WHERE message_id IN (SELECT message_id FROM seen WHERE message_id IS NOT NULL)) AS found
      FROM produced),
l AS (SELECT avg((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS avg_latency_ms,
             max((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS max_latency_ms
      FROM send_attempts WHERE topic = '{PROBES}' AND error IS NULL AND acked_at IS NOT NULL)
SELECT expected, found, expected - found AS missing, avg_latency_ms, max_latency_ms FROM a, l
"""


@job
def propagation_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per order row: time to reach the orders topic and the orders index."""
    return ops.propagation_latency(_t(spark, base, ORDERS), _t(spark, base, LOG), _t(spark, base, DOC_INDEX),
                                   "db.orders", "idx-orders")


PROPAGATION_LATENCY_SQL = """
WITH o AS (SELECT id, CAST(id AS VARCHAR) AS kid, timezone('UTC', created_at) AS ins FROM shop_orders),
l AS (SELECT o.id, min(r."timestamp") AS t FROM o JOIN log_records r
        ON r.topic = 'db.orders' AND try(decode(r.key)) = o.kid AND r."timestamp" >= o.ins GROUP BY o.id),
x AS (SELECT o.id, min(d.indexed_at) AS t FROM o JOIN doc_index d
        ON d.index_name = 'idx-orders' AND d.doc_id = o.kid AND d.indexed_at >= o.ins GROUP BY o.id),
j AS (SELECT o.id, (epoch_us(l.t) - epoch_us(o.ins)) / 1000.0 AS a, (epoch_us(x.t) - epoch_us(o.ins)) / 1000.0 AS b
      FROM o LEFT JOIN l ON l.id = o.id LEFT JOIN x ON x.id = o.id)
SELECT id AS row_id, a AS to_log_ms, coalesce(a <= 60000, false) AS log_in_time,
       b AS to_index_ms, coalesce(b <= 60000, false) AS index_in_time FROM j
"""


@job
def consumer_read_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per group: latency from log time to first processing."""
    return ops.consumer_read_latency(_t(spark, base, CONSUMER_READS), _t(spark, base, LOG))


CONSUMER_READ_LATENCY_SQL = """
WITH f AS (SELECT group_id, topic, "partition", "offset", min(read_at) AS rd FROM consumer_reads
           WHERE outcome = 'processed' GROUP BY 1, 2, 3, 4),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
lat AS (SELECT f.group_id, (epoch_us(f.rd) - epoch_us(r."timestamp")) / 1000.0 AS v
        FROM f JOIN r USING (topic, "partition", "offset")),
""" + """
ranked AS (SELECT group_id, v, row_number() OVER (PARTITION BY group_id ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY group_id) AS n FROM lat)
SELECT group_id, any_value(n) AS records, avg(v) AS avg_ms, max(v) AS max_ms,
       max(v) FILTER (WHERE rn = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_ms,
       max(v) FILTER (WHERE rn = CAST(ceil(n * 0.99) AS BIGINT)) AS p99_ms
FROM ranked GROUP BY group_id
"""


@job
def sync_monitor_report(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard per source table: rows, topic record total and index documents."""
    tables = {"customers": _t(spark, base, CUSTOMERS), "orders": _t(spark, base, ORDERS)}
    return ops.sync_monitor_report(tables, _t(spark, base, TOPIC_SETTINGS), _t(spark, base, LOG),
                                   _t(spark, base, DOC_INDEX))


SYNC_MONITOR_REPORT_SQL = """
WITH c AS (SELECT 'customers' AS t, count(*) AS n FROM shop_customers UNION ALL
           SELECT 'orders', count(*) FROM shop_orders),
e AS (SELECT topic, CAST(sum(e) AS BIGINT) AS m FROM (
             SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY 1, 2) GROUP BY 1),
d AS (SELECT index_name, count(*) AS n FROM doc_index GROUP BY 1)
SELECT s.source_table AS table_name, coalesce(c.n, 0) AS source_rows, s.topic, coalesce(e.m, 0) AS topic_total,
       s.index_name, coalesce(d.n, 0) AS index_docs
FROM topic_settings s LEFT JOIN c ON c.t = s.source_table LEFT JOIN e ON e.topic = s.topic
LEFT JOIN d ON d.index_name = s.index_name
WHERE s.source_table IS NOT NULL
"""


@job
def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per producer run: failed attempts and writes that duplicated an earlier write."""
    return ops.retry_duplicates(_t(spark, base, SEND_ATTEMPTS))


RETRY_DUPLICATES_SQL = """
WITH g AS (SELECT run_id, count(*) AS attempts, count(*) FILTER (WHERE error IS NULL) AS written,
                  count(DISTINCT {'p': producer_id, 't': topic, 'q': "partition", 's': sequence})
                    FILTER (WHERE error IS NULL) AS sends_written
           FROM send_attempts GROUP BY run_id)
SELECT run_id, attempts, attempts - written AS failed, written, sends_written, written - sends_written AS duplicate_writes
FROM g
"""


@job
def group_assignment_balance(spark: SparkSession, base: str) -> DataFrame:
    """The partitions and records of each consumer between two rebalances of its group."""
    return ops.assignment_balance(_t(spark, base, GROUP_POLLS))


GROUP_ASSIGNMENT_BALANCE_SQL = """
WITH c AS (SELECT group_id, generation, consumer_id, CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
                  coalesce(list_sort(list(DISTINCT {'topic': topic, 'partition': "partition"})
                                     FILTER (WHERE topic IS NOT NULL AND "partition" IS NOT NULL)), []) AS partitions
           FROM group_polls GROUP BY 1, 2, 3)
SELECT group_id, generation, consumer_id, partitions, records,
       records / nullif(sum(records) OVER (PARTITION BY group_id, generation), 0) AS share
FROM c
"""


@job
def index_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Indexed documents older than their source row, as of the end of the week.

    The number of stale documents and the longest staleness of each index are written to a table.
    """
    folder = job_dir(spark, "index_staleness")
    pairs = {"idx-customers": _t(spark, base, CUSTOMERS), "idx-orders": _t(spark, base, ORDERS)}
    ops.index_staleness(pairs, _t(spark, base, DOC_INDEX), _as_of()).write.parquet(f"{folder}/documents")
    stale = spark.read.parquet(f"{folder}/documents")
    ops.staleness_summary(stale).write.parquet(f"{folder}/summary")
    return stale


INDEX_STALENESS_SQL = f"""
WITH src AS (SELECT 'idx-customers' AS index_name, CAST(id AS VARCHAR) AS doc_id, updated_at FROM shop_customers
             UNION ALL SELECT 'idx-orders', CAST(id AS VARCHAR), updated_at FROM shop_orders),
d AS (SELECT DISTINCT index_name, doc_id, {q.obj('document')} AS js FROM doc_index),
e AS (SELECT index_name, doc_id, TRY_CAST({q.s('js', '$.emitted_at')} AS TIMESTAMPTZ) AS emitted_at FROM d)
SELECT index_name, doc_id, emitted_at, CAST(updated_at AS TIMESTAMPTZ) AS updated_at,
       (epoch_us(TIMESTAMP '{RETENTION_AS_OF}') - epoch_us(updated_at)) / 1000.0 AS stale_ms
FROM e JOIN src USING (index_name, doc_id) WHERE emitted_at < CAST(updated_at AS TIMESTAMPTZ)
"""
