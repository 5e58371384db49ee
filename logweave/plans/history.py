"""Jobs for deduplication, per-key history and cross-cluster mirroring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import history as ops
from logweave.operators import mirror
from logweave.operators.records import classify_order_events, split_classified
from logweave.operators.replay import read_text_amounts, settle_dead_letters
from logweave.operators.versions import row_versions
from logweave.plans import job
from logweave.plans import sqlparts as q
from logweave.session import job_dir
from logweave.sources.tables import GROUP_COMMITS, LOG, MIRROR_CHECKPOINTS, SEND_ATTEMPTS, read_table

ORDER_EVENTS = "shop.order-events"


def _t(spark, base, name):
    return read_table(spark, base, name)


@job
def dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    """The first record of each order event id."""
    return ops.dedupe_events(_t(spark, base, LOG), ORDER_EVENTS)


DEDUPE_EVENTS_SQL = f"""
WITH {q.records(ORDER_EVENTS)},
v AS (SELECT *, {q.s('js', '$.event_id')} AS event_id FROM r),
ranked AS ({q.first_in_log_order('event_id', '(SELECT * FROM v WHERE event_id IS NOT NULL)')})
SELECT event_id, "partition", "offset" FROM ranked WHERE _lo = 1
"""


@job
def dedupe_retries(spark: SparkSession, base: str) -> DataFrame:
    """Written sends without their retries."""
    return ops.dedupe_retries(_t(spark, base, SEND_ATTEMPTS))


DEDUPE_RETRIES_SQL = """
SELECT attempt_id, producer_id, topic, "partition", sequence, message_id FROM (
  SELECT *, row_number() OVER (PARTITION BY producer_id, topic, "partition", sequence
                               ORDER BY sent_at, attempt_id) AS rn
  FROM send_attempts WHERE error IS NULL) WHERE rn = 1
"""


@job
def key_history(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's order events in the order written, with the previous event type."""
    return ops.key_history(_t(spark, base, LOG), ORDER_EVENTS)


KEY_HISTORY_SQL = f"""
WITH {q.records(ORDER_EVENTS)},
v AS (SELECT *, {q.s('js', '$.event_type')} AS event_type FROM r WHERE octet_length(key) > 0),
s AS (SELECT *, min("partition") OVER (PARTITION BY key) = max("partition") OVER (PARTITION BY key) AS _single FROM v),
o AS (SELECT *, row_number() OVER w AS seq, lag(event_type) OVER w AS prev_event_type FROM s
      WINDOW w AS (PARTITION BY key ORDER BY CASE WHEN _single THEN NULL ELSE "timestamp" END,
                   "partition", "offset"))
SELECT {q.text('key')} AS key, "partition", "offset", seq, event_type, prev_event_type FROM o
"""


@job
def mirror_topics(spark: SparkSession, base: str) -> DataFrame:
    """The shop topics copied to the backup cluster under the 'primary' alias."""
    return mirror.mirror_topics(_t(spark, base, LOG), r"^shop\.", "primary")


MIRROR_TOPICS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM log_records
           WHERE regexp_matches(topic, '^shop\\.'))
SELECT 'primary.' || topic AS target_topic, "partition", "offset" AS source_offset,
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS target_offset, key, value
FROM r
"""


@job
def mirror_merge(spark: SparkSession, base: str) -> DataFrame:
    """Local and mirrored order events merged without loops or duplicates."""
    return mirror.mirror_merge(_t(spark, base, LOG), ORDER_EVENTS, "east." + ORDER_EVENTS)


MIRROR_MERGE_SQL = f"""
WITH r0 AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp", headers FROM log_records
            WHERE topic IN ('{ORDER_EVENTS}', 'east.{ORDER_EVENTS}')),
r1 AS (SELECT * FROM r0 WHERE NOT (topic = 'east.{ORDER_EVENTS}' AND
        coalesce(len(list_filter(headers, lambda h: h.key = 'origin' AND h.value = 'local'::BLOB)) > 0, false))),
r2 AS (SELECT *, {q.text('value')} AS txt FROM r1),
r AS (SELECT *, {q.obj('txt')} AS js FROM r2),
v AS (SELECT *, {q.s('js', '$.event_id')} AS event_id FROM r)
SELECT event_id, topic, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM v WHERE event_id IS NOT NULL) WHERE rn = 1
"""


@job
def offset_translate(spark: SparkSession, base: str) -> DataFrame:
    """Each group's commits translated into offsets of the mirrored topic."""
    return mirror.offset_translate(_t(spark, base, GROUP_COMMITS), _t(spark, base, MIRROR_CHECKPOINTS))


OFFSET_TRANSLATE_SQL = f"""
WITH {q.CURRENT_COMMITS},
p AS (SELECT DISTINCT source_alias, group_id, topic, "partition" FROM mirror_checkpoints),
rows AS (SELECT p.*, CASE WHEN c.committed >= 0 THEN c.committed END AS committed FROM p
         LEFT JOIN cur c ON c.group_id = p.group_id AND c.topic = p.topic AND c."partition" = p."partition"),
cand AS (SELECT rows.*, m.upstream_offset, m.downstream_offset,
                row_number() OVER (PARTITION BY rows.source_alias, rows.group_id, rows.topic, rows."partition"
                                   ORDER BY m.upstream_offset DESC, m.downstream_offset ASC) AS rn
         FROM rows JOIN mirror_checkpoints m ON m.source_alias = rows.source_alias AND m.group_id = rows.group_id
              AND m.topic = rows.topic AND m."partition" = rows."partition" AND m.upstream_offset <= rows.committed)
SELECT rows.source_alias, rows.group_id, rows.topic, rows."partition", rows.source_alias || '.' || rows.topic AS mirror_topic,
       rows.committed, c.upstream_offset, c.downstream_offset
FROM rows LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.source_alias = rows.source_alias
     AND c.group_id = rows.group_id AND c.topic = rows.topic AND c."partition" = rows."partition"
"""


@job
def mirror_failover(spark: SparkSession, base: str) -> DataFrame:
    """Where each group resumes on the backup cluster, with the records it reads again or for the first time.

    The translated offsets are written as commits on the mirrored topics, beside those of the source.
    """
    folder = job_dir(spark, "mirror_failover")
    mirror.failover_positions(_t(spark, base, LOG), _t(spark, base, GROUP_COMMITS),
                              _t(spark, base, MIRROR_CHECKPOINTS)).write.parquet(f"{folder}/positions")
    positions = spark.read.parquet(f"{folder}/positions")
    mirror.mirrored_commits(positions).write.parquet(f"{folder}/commits")
    return positions


MIRROR_FAILOVER_SQL = f"""
WITH resumed AS ({OFFSET_TRANSLATE_SQL}),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT a.source_alias, a.group_id, a.topic, a."partition", a.mirror_topic, a.committed,
       a.upstream_offset AS resume_upstream, a.downstream_offset AS resume_downstream,
       count(r."offset") FILTER (WHERE r."offset" < a.committed) AS reread,
       count(r."offset") FILTER (WHERE a.committed IS NULL OR r."offset" >= a.committed) AS unread
FROM resumed a LEFT JOIN recs r ON r.topic = a.topic AND r."partition" = a."partition"
  AND r."offset" >= coalesce(a.upstream_offset, 0)
GROUP BY ALL
"""


@job
def order_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each order with the time it was valid, from the orders' change log."""
    return row_versions(_t(spark, base, LOG), "cdc.orders").withColumnRenamed("key", "order_id")


ORDER_VERSION_HISTORY_SQL = f"""
WITH {q.records('cdc.orders')},
v AS (SELECT *, {q.text('key')} AS order_id, CASE WHEN value IS NULL THEN 'delete' ELSE {q.s('js', '$.operation')} END AS op,
             {q.i('js', '$.data.customer_id')} AS customer_id, {q.s('js', '$.data.product')} AS product,
             {q.d('js', '$.data.amount')} AS amount, {q.s('js', '$.data.status')} AS status
      FROM r WHERE octet_length(key) > 0),
c AS (SELECT *, CASE WHEN op <> 'delete' THEN {{'c': customer_id, 'p': product, 'a': amount, 's': status}} END AS state
      FROM v WHERE order_id IS NOT NULL AND op IN ('insert', 'update', 'delete')),
o AS ({q.first_in_log_order('order_id', 'c')}),
e AS (SELECT *, max("timestamp") OVER w AS since, lag(state) OVER w AS was FROM o WINDOW w AS (PARTITION BY order_id ORDER BY _lo)),
b AS (SELECT *, lead(since) OVER (PARTITION BY order_id ORDER BY _lo) AS ends FROM e WHERE state IS DISTINCT FROM was)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY _lo) AS version, customer_id, product, amount, status,
       since AS valid_from, ends AS valid_to
FROM b WHERE state IS NOT NULL
"""


@job
def dead_letter_replay(spark: SparkSession, base: str) -> DataFrame:
    """What becomes of each dead-lettered order event once amounts written as text can be read.

    Recovered events join the good ones in the curated table; rejected records stay dead letters.
    """
    folder, log = job_dir(spark, "dead_letter_replay"), _t(spark, base, LOG)
    events = read_text_amounts(classify_order_events(log, ORDER_EVENTS))
    # Each record is parsed here only; the raw bytes are needed for dead letters alone.
    raw = {c: F.when(F.col("was_error").isNotNull(), F.col(c)) for c in ("key", "value")}
    events.withColumns(raw).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")
    settle_dead_letters(events).write.parquet(f"{folder}/letters")
    letters = spark.read.parquet(f"{folder}/letters")
    good = events.where("was_error IS NULL").drop("was_error")
    recovered = letters.where("outcome = 'recovered'").select(*good.columns)
    split_classified(good.unionByName(recovered))[0].write.parquet(f"{folder}/curated")
    split_classified(letters.where("outcome = 'rejected'"))[1].write.parquet(f"{folder}/rejected")
    return letters.select("partition", "offset", "outcome", *[F.when(F.col("outcome") != "rejected", F.col(c)).alias(c)
                                                              for c in ("event_id", "amount")])


DEAD_LETTER_REPLAY_SQL = f"""
WITH {q.records(ORDER_EVENTS)},
v AS (SELECT *, {q.s('js', '$.event_id')} AS event_id,
             CASE {q.i('js', '$.event_version')} WHEN 1 THEN '$.data.amount' WHEN 2 THEN '$.data.total' END AS place,
             {q.is_str('js', '$.event_id')} AND {q.is_str('js', '$.event_type')} AND {q.is_obj('js', '$.data')} AS whole FROM r),
w AS (SELECT *, json_type(js, place) AS kind, json_extract_string(js, place) AS written FROM v),
x AS (SELECT *, coalesce(whole AND kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), false) AS good,
             coalesce(whole AND kind = 'VARCHAR' AND regexp_full_match(written, '-?[0-9]+([.][0-9]+)?'), false) AS mended FROM w),
o AS ({q.first_in_log_order('event_id', '(SELECT * FROM x WHERE mended)')}),
f AS (SELECT "partition", "offset" FROM o WHERE _lo = 1 AND event_id NOT IN (SELECT event_id FROM x WHERE good))
SELECT x."partition", x."offset",
       CASE WHEN NOT mended THEN 'rejected' WHEN f."offset" IS NULL THEN 'duplicate' ELSE 'recovered' END AS outcome,
       CASE WHEN mended THEN event_id END AS event_id, CASE WHEN mended THEN CAST(written AS DOUBLE) END AS amount
FROM x LEFT JOIN f ON f."partition" = x."partition" AND f."offset" = x."offset" WHERE NOT good
"""
