"""Jobs about consumer groups that stopped, fell behind retention or passed over records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import positions
from logweave.plans import job
from logweave.plans.logs import _RETAINED_SQL, _as_of
from logweave.plans.sqlparts import CURRENT_COMMITS
from logweave.session import job_dir
from logweave.sources.log import broker_options, partition_bounds_of, write_log
from logweave.sources.tables import CONSUMER_READS, GROUP_COMMITS, LOG, TOPIC_SETTINGS, read_table
from logweave.streaming.catchup import GroupCatchUp


@job
def group_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Every record that a consumer group has not read yet, handed over before its position is committed."""
    groups = GroupCatchUp(spark, job_dir(spark, "group_catch_up"), read_table(spark, base, GROUP_COMMITS))
    return groups.run_once(read_table(spark, base, LOG))


GROUP_CATCH_UP_SQL = f"""
WITH {CURRENT_COMMITS},
pairs AS (SELECT DISTINCT group_id, topic FROM group_commits)
SELECT DISTINCT p.group_id, r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM pairs p JOIN log_records r ON r.topic = p.topic
LEFT JOIN cur c ON c.group_id = p.group_id AND c.topic = r.topic AND c."partition" = r."partition"
WHERE r."offset" >= coalesce(c.committed, 0)
"""


@job
def retention_loss_report(spark: SparkSession, base: str) -> DataFrame:
    """What each group can still read after retention, and what it lost unread.

    Partition bounds are saved before the log is trimmed, so emptied partitions stay in the report.
    """
    log, saved = read_table(spark, base, LOG), f"{job_dir(spark, 'retention_loss_report')}/bounds"
    partition_bounds_of(log).write.parquet(saved)
    return positions.retention_loss(log, read_table(spark, base, TOPIC_SETTINGS), read_table(spark, base, GROUP_COMMITS),
                                    _as_of(), spark.read.parquet(saved))


RETENTION_LOSS_REPORT_SQL = f"""
WITH {CURRENT_COMMITS},
{_RETAINED_SQL},
pairs AS (SELECT DISTINCT group_id, topic FROM group_commits)
SELECT p.group_id, r.topic, r."partition", c.committed,
       coalesce(min(r."offset") FILTER (WHERE kept), max(r."offset") + 1) AS begin_offset, max(r."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE NOT kept AND r."offset" >= coalesce(c.committed, 0)) AS lost,
       count(*) FILTER (WHERE kept AND r."offset" >= coalesce(c.committed, 0)) AS readable
FROM pairs p JOIN r ON r.topic = p.topic
LEFT JOIN cur c ON c.group_id = p.group_id AND c.topic = r.topic AND c."partition" = r."partition"
GROUP BY 1, 2, 3, 4
"""


@job
def missed_record_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Records that groups committed past without processing them; they are written to recovery topics.

    The topics go to the broker that the session configures, if any, and to a table in any case.
    """
    folder = job_dir(spark, "missed_record_recovery")
    positions.missed_records(*[read_table(spark, base, t) for t in (LOG, GROUP_COMMITS, CONSUMER_READS)]).write.parquet(f"{folder}/missed")
    missed = spark.read.parquet(f"{folder}/missed")
    again = positions.recovery_records(missed)
    write_log(again, f"{folder}/topics")
    if broker_options(spark):
        write_log(again, kafka_options=broker_options(spark))
    return missed.drop("key", "value")


MISSED_RECORD_RECOVERY_SQL = f"""
WITH {CURRENT_COMMITS},
pairs AS (SELECT DISTINCT group_id, topic FROM consumer_reads),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT p.group_id, l.topic, l."partition", l."offset", count(*) FILTER (WHERE r.outcome = 'failed') AS failures,
       nullif(arg_max(coalesce(r.error, chr(0)), (r.read_at, r.read_id)) FILTER (WHERE r.outcome = 'failed'), chr(0)) AS last_error
FROM pairs p JOIN recs l ON l.topic = p.topic
JOIN cur c ON c.group_id = p.group_id AND c.topic = l.topic AND c."partition" = l."partition"
  AND c.committed >= 0 AND l."offset" < c.committed
LEFT JOIN consumer_reads r ON r.group_id = p.group_id AND r.topic = l.topic AND r."partition" = l."partition" AND r."offset" = l."offset"
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (WHERE r.outcome = 'processed') = 0
"""
