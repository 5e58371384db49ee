"""Jobs that read logs and track offsets, commits and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import offsets as ops
from logweave.operators import positions
from logweave.plans import job
from logweave.session import job_dir
from logweave.sources import log as logs
from logweave.sources.tables import CONSUMER_READS, GROUP_COMMITS, LOG, TOPIC_SETTINGS, read_table

# The as-of time of the retention jobs.
RETENTION_AS_OF = "2026-03-09 00:00:00"


def _log(spark, base):
    return read_table(spark, base, LOG)


def _commits(spark, base):
    return read_table(spark, base, GROUP_COMMITS)


@job
def log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the sensor topic."""
    return logs.log_scan(_log(spark, base), "sensor.readings")


LOG_SCAN_SQL = """
SELECT DISTINCT "partition", "offset", key, value, "timestamp", timestamp_type
FROM log_records WHERE topic = 'sensor.readings'
"""


@job
def log_subscribe(spark: SparkSession, base: str) -> DataFrame:
    """Records of the order-event topics, local and mirrored, chosen by pattern."""
    return logs.log_subscribe(_log(spark, base), pattern=r"^(shop|east)\.")


LOG_SUBSCRIBE_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
FROM log_records WHERE regexp_matches(topic, '^(shop|east)\\.')
"""


@job
def log_assign(spark: SparkSession, base: str) -> DataFrame:
    """The even partitions of the sensor topic, read outside any group."""
    return logs.log_assign(_log(spark, base), "sensor.readings", F.col("partition") % 2 == 0)


LOG_ASSIGN_SQL = """
SELECT DISTINCT "partition", "offset", key, value, "timestamp"
FROM log_records WHERE topic = 'sensor.readings' AND "partition" % 2 = 0
"""


@job
def log_seek(spark: SparkSession, base: str) -> DataFrame:
    """The synced-orders topic read from offset 1000 in every partition."""
    return logs.log_seek(_log(spark, base), "db.orders", 1000)


LOG_SEEK_SQL = """
WITH b AS (SELECT "partition", min("offset") AS b, max("offset") + 1 AS e
           FROM log_records WHERE topic = 'db.orders' GROUP BY 1)
SELECT DISTINCT r."partition", r."offset", r.key, r.value
FROM log_records r JOIN b USING ("partition")
WHERE r.topic = 'db.orders' AND r."offset" >= greatest(1000, b.b) AND r."offset" < b.e
"""


@job
def log_replay(spark: SparkSession, base: str) -> DataFrame:
    """Everything retained in the order-event topic, for the order-sink group."""
    return logs.log_replay(_log(spark, base), "shop.order-events")


LOG_REPLAY_SQL = """
SELECT DISTINCT "partition", "offset", key, value FROM log_records WHERE topic = 'shop.order-events'
"""


@job
def log_take(spark: SparkSession, base: str) -> DataFrame:
    """The first 1000 records of the change topic in (partition, offset) order."""
    return logs.log_take(_log(spark, base), "cdc.orders", 1000)


LOG_TAKE_SQL = """
SELECT "partition", "offset", key, value FROM (
  SELECT DISTINCT "partition", "offset", key, value FROM log_records WHERE topic = 'cdc.orders')
ORDER BY "partition", "offset" LIMIT 1000
"""


@job
def partition_range_read(spark: SparkSession, base: str) -> DataFrame:
    """Standalone read of the two smallest order-event partitions from offset 100, 500 at most."""
    log = _log(spark, base)
    parts = logs.smallest_partitions(log, "shop.order-events", 2)
    return logs.partition_range_read(log, "shop.order-events", parts, 100, 500)


PARTITION_RANGE_READ_SQL = """
WITH p AS (SELECT DISTINCT "partition" FROM log_records WHERE topic = 'shop.order-events'
           ORDER BY 1 LIMIT 2)
SELECT "partition", "offset", key, value, "timestamp" FROM (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM log_records
  WHERE topic = 'shop.order-events' AND "partition" IN (SELECT "partition" FROM p) AND "offset" >= 100)
ORDER BY "partition", "offset" LIMIT 500
"""


@job
def log_resume(spark: SparkSession, base: str) -> DataFrame:
    """Where each group resumes, partition by partition, and how much it has left."""
    return positions.log_resume(_log(spark, base), _commits(spark, base))


_CURRENT_COMMITS_SQL = """
cur AS (SELECT group_id, topic, "partition", committed FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed DESC) AS rn
  FROM group_commits) WHERE rn = 1)
"""

LOG_RESUME_SQL = f"""
WITH {_CURRENT_COMMITS_SQL},
pairs AS (SELECT DISTINCT group_id, topic FROM group_commits),
b AS (SELECT topic, "partition", min("offset") AS bo, max("offset") + 1 AS eo FROM log_records GROUP BY 1, 2),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
plan AS (
  SELECT p.group_id, p.topic, b."partition",
         CASE WHEN c.committed >= 0 THEN greatest(c.committed, b.bo) ELSE b.bo END AS start_offset
  FROM pairs p JOIN b ON p.topic = b.topic
  LEFT JOIN cur c ON c.group_id = p.group_id AND c.topic = p.topic AND c."partition" = b."partition")
SELECT plan.group_id, plan.topic, plan."partition", plan.start_offset,
       (SELECT count(*) FROM recs r WHERE r.topic = plan.topic AND r."partition" = plan."partition"
          AND r."offset" >= plan.start_offset) AS pending
FROM plan
"""


@job
def partition_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per partition: earliest offset, next offset, offsets available and records present."""
    return ops.partition_bounds(_log(spark, base))


PARTITION_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS begin_offset, max("offset") + 1 AS end_offset,
       greatest(max("offset") + 1 - min("offset"), 0) AS available,
       count(DISTINCT "offset") AS records
FROM log_records GROUP BY 1, 2
"""


@job
def topic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Records ever written per topic."""
    return ops.topic_totals(_log(spark, base))


TOPIC_TOTALS_SQL = """
SELECT topic, CAST(sum(e) AS BIGINT) AS total FROM (
  SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY 1, 2) GROUP BY 1
"""


@job
def topic_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Topics with their partition count and whether they are system topics."""
    return ops.topic_inventory(_log(spark, base))


TOPIC_INVENTORY_SQL = """
SELECT topic, count(DISTINCT "partition") AS partitions, starts_with(topic, '_') AS is_system
FROM log_records GROUP BY 1
"""


@job
def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Lag of every group on every partition of the topics it commits on."""
    return ops.consumer_lag(_log(spark, base), _commits(spark, base))


CONSUMER_LAG_SQL = f"""
WITH {_CURRENT_COMMITS_SQL},
pairs AS (SELECT DISTINCT group_id, topic FROM group_commits),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY 1, 2)
SELECT p.group_id, p.topic, e."partition", c.committed, e.end_offset,
       CASE WHEN c.committed IS NULL OR c.committed < 0 THEN e.end_offset
            ELSE greatest(e.end_offset - c.committed, 0) END AS lag,
       CASE WHEN c.committed IS NULL OR c.committed < 0 THEN 'no committed offset'
            WHEN e.end_offset - c.committed <= 0 THEN 'caught up' ELSE 'behind' END AS status
FROM pairs p JOIN e ON p.topic = e.topic
LEFT JOIN cur c ON c.group_id = p.group_id AND c.topic = p.topic AND c."partition" = e."partition"
"""


@job
def lag_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total lag and partitions without a commit, per group and topic."""
    return ops.lag_summary(_log(spark, base), _commits(spark, base))


LAG_SUMMARY_SQL = f"""
WITH lag AS ({CONSUMER_LAG_SQL}),
pairs AS (SELECT DISTINCT group_id, topic FROM group_commits)
SELECT p.group_id, p.topic, count(l."partition") AS partitions,
       count(*) FILTER (WHERE l.status = 'no committed offset') AS without_commit,
       CAST(coalesce(sum(l.lag), 0) AS BIGINT) AS total_lag
FROM pairs p LEFT JOIN lag l ON l.group_id = p.group_id AND l.topic = p.topic
GROUP BY 1, 2
"""


@job
def commit_offsets(spark: SparkSession, base: str) -> DataFrame:
    """New group positions after processing; the moved positions are appended to a copy of
    the commit history under the job's folder."""
    positions = ops.commit_offsets(read_table(spark, base, CONSUMER_READS), _commits(spark, base))
    out = job_dir(spark, "commit_offsets") + "/group_commits"
    positions.write.mode("overwrite").parquet(out + "-positions")
    positions = spark.read.parquet(out + "-positions")
    _commits(spark, base).write.mode("append").parquet(out)
    ops.new_commit_rows(positions).write.mode("append").parquet(out)
    return positions


COMMIT_OFFSETS_SQL = f"""
WITH {_CURRENT_COMMITS_SQL},
o AS (SELECT group_id, topic, "partition", CASE WHEN committed >= 0 THEN committed END AS old_committed FROM cur),
d AS (SELECT group_id, topic, "partition", max("offset") FILTER (WHERE outcome = 'processed') + 1 AS processed_next
      FROM consumer_reads GROUP BY 1, 2, 3)
SELECT coalesce(o.group_id, d.group_id) AS group_id, coalesce(o.topic, d.topic) AS topic,
       coalesce(o."partition", d."partition") AS "partition", o.old_committed, d.processed_next,
       CASE WHEN o.old_committed IS NULL THEN d.processed_next
            WHEN d.processed_next IS NULL THEN o.old_committed
            ELSE greatest(o.old_committed, d.processed_next) END AS new_committed
FROM o FULL OUTER JOIN d ON o.group_id = d.group_id AND o.topic = d.topic AND o."partition" = d."partition"
"""


@job
def offset_reset(spark: SparkSession, base: str) -> DataFrame:
    """Dry-run plan moving the lag-watch group to the earliest offsets of the order-event topic."""
    return ops.offset_reset(_log(spark, base), _commits(spark, base), "lag-watch", "shop.order-events")


OFFSET_RESET_SQL = f"""
WITH {_CURRENT_COMMITS_SQL},
b AS (SELECT "partition", min("offset") AS begin_offset, max("offset") + 1 AS end_offset
      FROM log_records WHERE topic = 'shop.order-events' GROUP BY 1)
SELECT b."partition", c.committed, b.begin_offset, b.end_offset, b.begin_offset AS new_offset
FROM b LEFT JOIN cur c ON c.group_id = 'lag-watch' AND c.topic = 'shop.order-events' AND c."partition" = b."partition"
"""


def _as_of():
    return F.lit(RETENTION_AS_OF.replace(" ", "T") + "Z").cast("timestamp")


@job
def log_retention(spark: SparkSession, base: str) -> DataFrame:
    """Records surviving each topic's time retention as of the end of the week."""
    return ops.log_retention(_log(spark, base), read_table(spark, base, TOPIC_SETTINGS), _as_of())


_RETAINED_SQL = f"""
r AS (
  SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp",
    CASE WHEN s.topic IS NULL THEN l."timestamp" >= TIMESTAMPTZ '{RETENTION_AS_OF}+00' - INTERVAL 168 HOUR
         WHEN NOT contains(s.cleanup_policy, 'delete') THEN true
         ELSE l."timestamp" >= TIMESTAMPTZ '{RETENTION_AS_OF}+00'
              - to_milliseconds(coalesce(s.retention_ms, 604800000)) END AS kept
  FROM log_records l LEFT JOIN topic_settings s ON s.topic = l.topic)
"""

LOG_RETENTION_SQL = f"""
WITH {_RETAINED_SQL}
SELECT topic, "partition", "offset", "timestamp" FROM r WHERE kept
"""


@job
def retained_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Partition bounds after retention."""
    return ops.retained_bounds(_log(spark, base), read_table(spark, base, TOPIC_SETTINGS), _as_of())


RETAINED_BOUNDS_SQL = f"""
WITH {_RETAINED_SQL}
SELECT topic, "partition", coalesce(min("offset") FILTER (WHERE kept), max("offset") + 1) AS begin_offset,
       max("offset") + 1 AS end_offset, count(*) FILTER (WHERE kept) AS retained
FROM r GROUP BY 1, 2
"""


@job
def log_compact(spark: SparkSession, base: str) -> DataFrame:
    """Compaction of the change topic: latest record per key and partition."""
    return ops.log_compact(_log(spark, base), "cdc.orders")


LOG_COMPACT_SQL = """
SELECT "partition", "offset", key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM log_records WHERE topic = 'cdc.orders' AND key IS NOT NULL) WHERE rn = 1
"""


@job
def compaction_savings(spark: SparkSession, base: str) -> DataFrame:
    """What compaction keeps of each compacted topic, in records and payload bytes."""
    return ops.compaction_savings(_log(spark, base), read_table(spark, base, TOPIC_SETTINGS))


COMPACTION_SAVINGS_SQL = """
WITH r AS (SELECT DISTINCT l.topic, l."partition", l."offset", l.key, l.value IS NULL AS tomb,
                  coalesce(octet_length(l.key), 0) + coalesce(octet_length(l.value), 0) AS size
           FROM log_records l JOIN topic_settings s ON s.topic = l.topic AND contains(s.cleanup_policy, 'compact')),
b AS (SELECT topic, count(*) AS records, CAST(sum(size) AS BIGINT) AS bytes FROM r GROUP BY 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
                     FROM r WHERE key IS NOT NULL) WHERE rn = 1),
a AS (SELECT topic, count(*) AS n, CAST(sum(size) AS BIGINT) AS sz, count(*) FILTER (WHERE tomb) AS t FROM l GROUP BY 1)
SELECT b.topic, b.records, b.bytes, coalesce(a.n, 0) AS compacted_records, coalesce(a.sz, 0) AS compacted_bytes,
       coalesce(a.t, 0) AS tombstone_keys
FROM b LEFT JOIN a ON a.topic = b.topic
"""


@job
def lag_history(spark: SparkSession, base: str) -> DataFrame:
    """Each commit in the history with the lag it left against the log at that moment."""
    return ops.lag_history(_log(spark, base), _commits(spark, base))


LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed, committed_at FROM group_commits),
e AS (SELECT c.group_id, c.topic, c."partition", c.committed, c.committed_at,
             coalesce((SELECT max(r."offset") FROM log_records r WHERE r.topic = c.topic
                       AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at), -1) + 1 AS end_offset
      FROM c)
SELECT *, CASE WHEN committed < 0 THEN end_offset ELSE greatest(end_offset - committed, 0) END AS lag FROM e
"""
