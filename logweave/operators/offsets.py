"""Offsets, commits and lag: partition bounds, topic totals, group positions and resets.

All of these aggregate the log down to one row per partition before any join, so the
joins that follow are between small tables (partitions x groups).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.ordering import current_commits
from logweave.sources.log import distinct_records, partition_bounds_of

DEFAULT_RETENTION_MS = 168 * 3600 * 1000


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per partition: earliest offset, next offset, offsets available and records present.

    ``available`` is offset arithmetic, so it exceeds ``records`` on a log with gaps.
    """
    recs = distinct_records(log).select("topic", "partition", "offset")
    return (recs.groupBy("topic", "partition")
            .agg(F.min("offset").alias("begin_offset"),
                 (F.max("offset") + 1).alias("end_offset"),
                 F.count(F.lit(1)).alias("records"))
            .select("topic", "partition", "begin_offset", "end_offset",
                    F.greatest(F.col("end_offset") - F.col("begin_offset"), F.lit(0)).alias("available"),
                    "records"))


def topic_totals(log: DataFrame) -> DataFrame:
    """Records ever written per topic: the sum of its partitions' end offsets."""
    return (partition_bounds_of(log).groupBy("topic")
            .agg(F.sum("end_offset").cast("bigint").alias("total")))


def topic_inventory(log: DataFrame) -> DataFrame:
    """Topics with their partition count; names starting with '_' are system topics."""
    return (log.select("topic", "partition").distinct().groupBy("topic")
            .agg(F.count(F.lit(1)).alias("partitions"))
            .withColumn("is_system", F.col("topic").startswith("_")))


def _lag_columns(committed: Column, end: Column) -> tuple[Column, Column]:
    no_commit = committed.isNull() | (committed < 0)
    lag = F.when(no_commit, end).otherwise(F.greatest(end - committed, F.lit(0)))
    status = (F.when(no_commit, F.lit("no committed offset"))
              .when(lag == 0, F.lit("caught up")).otherwise(F.lit("behind")))
    return lag, status


def consumer_lag(log: DataFrame, commits: DataFrame, saved_bounds: DataFrame | None = None) -> DataFrame:
    """Per group, topic and partition: committed offset, end offset, lag and status.

    Rows are every (group, topic) that has commits, times every partition of the topic in
    the log. Without a commit (or with a negative one) the lag is the whole end offset. Bounds
    saved earlier keep partitions whose records have all gone.
    """
    pairs = commits.select("group_id", "topic").distinct()
    ends = partition_bounds_of(log.join(F.broadcast(pairs.select("topic").distinct()), "topic", "left_semi"), saved_bounds)
    cur = current_commits(commits)
    rows = (pairs.join(ends.select("topic", "partition", "end_offset"), "topic")
            .join(cur, ["group_id", "topic", "partition"], "left"))
    lag, status = _lag_columns(F.col("committed"), F.col("end_offset"))
    return rows.select("group_id", "topic", "partition", "committed", "end_offset",
                       lag.cast("bigint").alias("lag"), status.alias("status"))


def lag_summary(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and topic: partitions, partitions without a commit, and total lag."""
    lag = consumer_lag(log, commits)
    per = (lag.groupBy("group_id", "topic")
           .agg(F.count(F.lit(1)).alias("partitions"),
                F.count_if(F.col("status") == "no committed offset").alias("without_commit"),
                F.sum("lag").cast("bigint").alias("total_lag")))
    pairs = commits.select("group_id", "topic").distinct()
    return (pairs.join(per, ["group_id", "topic"], "left")
            .select("group_id", "topic",
                    F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                    F.coalesce("without_commit", F.lit(0)).cast("bigint").alias("without_commit"),
                    F.coalesce("total_lag", F.lit(0)).cast("bigint").alias("total_lag")))


def commit_offsets(reads: DataFrame, commits: DataFrame) -> DataFrame:
    """A group's new position after processing, never moving a commit backwards.

    ``processed_next`` is the largest processed offset + 1; ``new_committed`` the greater of
    that and the current commit (a negative current commit counts as none).
    """
    keys = ["group_id", "topic", "partition"]
    cur = (current_commits(commits)
           .select(*keys, F.when(F.col("committed") >= 0, F.col("committed")).alias("old_committed")))
    # Every partition a group read appears, even when none of its reads were processed.
    done = (reads.groupBy(*keys)
            .agg((F.max(F.when(F.col("outcome") == "processed", F.col("offset"))) + 1).alias("processed_next")))
    both = cur.join(done, keys, "full_outer")
    return both.select(*keys, "old_committed", "processed_next",
                       F.greatest("old_committed", "processed_next").alias("new_committed"))


def new_commit_rows(positions: DataFrame, committed_at: Column | None = None,
                    metadata: str | None = None) -> DataFrame:
    """Commit-history rows for the positions that moved, ready to append to the history."""
    at = committed_at if committed_at is not None else F.current_timestamp()
    return (positions.where(F.col("new_committed").isNotNull()
                            & ~F.col("new_committed").eqNullSafe(F.col("old_committed")))
            .select("group_id", "topic", "partition", F.col("new_committed").alias("committed"),
                    F.lit(metadata).cast("string").alias("metadata"), at.alias("committed_at")))


def offset_reset(log: DataFrame, commits: DataFrame, group_id: str, topic: str,
                 to: str = "earliest") -> DataFrame:
    """Plan moving a group to the earliest (or latest) offset of every partition of a topic.

    The plan is a dry run; ``reset_commit_rows`` turns it into commits to append.
    """
    bounds = partition_bounds_of(log.where(F.col("topic") == topic))
    cur = current_commits(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    target = F.col("begin_offset") if to == "earliest" else F.col("end_offset")
    return (bounds.join(cur.select("partition", "committed"), "partition", "left")
            .select("partition", "committed", "begin_offset", "end_offset", target.alias("new_offset")))


def reset_commit_rows(plan: DataFrame, group_id: str, topic: str, committed_at: Column | None = None) -> DataFrame:
    """Execute a reset plan: one commit per partition at its new offset."""
    at = committed_at if committed_at is not None else F.current_timestamp()
    return plan.select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition",
                       F.col("new_offset").alias("committed"), F.lit("offset-reset").alias("metadata"),
                       at.alias("committed_at"))


def _retention_cutoff(settings: DataFrame, as_of: Column) -> DataFrame:
    """Per topic: the oldest timestamp kept, or null when the topic is not deleted by age."""
    ret = F.coalesce(F.col("retention_ms"), F.lit(DEFAULT_RETENTION_MS))
    deletes = F.col("cleanup_policy").contains("delete")
    return settings.select("topic", deletes.alias("_deletes"),
                           F.timestamp_micros(F.unix_micros(as_of) - ret * 1000).alias("_cutoff"))


def retained(log: DataFrame, settings: DataFrame, as_of: Column) -> DataFrame:
    """Distinct records with a flag ``_kept``: not older than their topic's retention at ``as_of``.

    A topic without a settings row has the default policy (delete after 168 hours).
    Records are judged one by one, so a late record can go while later offsets stay.
    """
    cut = _retention_cutoff(settings, as_of)
    recs = distinct_records(log, ["timestamp"])
    joined = recs.join(F.broadcast(cut), "topic", "left")
    default_cut = F.timestamp_micros(F.unix_micros(as_of) - F.lit(DEFAULT_RETENTION_MS * 1000))
    kept = (F.when(F.col("_deletes").isNull(), F.col("timestamp") >= default_cut)
            .when(~F.col("_deletes"), F.lit(True))
            .otherwise(F.col("timestamp") >= F.col("_cutoff")))
    return joined.withColumn("_kept", kept).drop("_deletes", "_cutoff")


def log_retention(log: DataFrame, settings: DataFrame, as_of: Column) -> DataFrame:
    """Records that survive time retention at ``as_of``; offsets keep their numbers."""
    return (retained(log, settings, as_of).where("_kept")
            .select("topic", "partition", "offset", "timestamp"))


def retained_bounds(log: DataFrame, settings: DataFrame, as_of: Column) -> DataFrame:
    """Partition bounds after retention: what a reader can still get."""
    r = retained(log, settings, as_of)
    g = (r.groupBy("topic", "partition")
         .agg((F.max("offset") + 1).alias("end_offset"),
              F.min(F.when(F.col("_kept"), F.col("offset"))).alias("_begin"),
              F.count_if("_kept").alias("retained")))
    return g.select("topic", "partition",
                    F.coalesce("_begin", "end_offset").alias("begin_offset"),
                    "end_offset", F.col("retained").cast("bigint").alias("retained"))


def log_compact(log: DataFrame, topic: str) -> DataFrame:
    """Compaction: the latest record per key in each partition, with its original offset.

    Records without a key are dropped; a tombstone (null value) that is latest is kept.
    Keys compare byte-exact. Compacting the result again changes nothing.
    """
    recs = log.where((F.col("topic") == topic) & F.col("key").isNotNull())
    last = (recs.groupBy("partition", "key")
            .agg(F.max_by(F.struct("offset", "value"), F.col("offset")).alias("_r")))
    return last.select("partition", F.col("_r.offset").alias("offset"), "key", F.col("_r.value").alias("value"))


def compaction_savings(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Per compacted topic: records and payload bytes now and after compaction, and tombstoned keys.

    Compaction keeps the latest record per (partition, key) and drops records without a
    key; a key whose latest record is a tombstone (null value) counts in ``tombstone_keys``.
    """
    compacted_topics = settings.where(F.col("cleanup_policy").contains("compact")).select("topic")
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    recs = (log.join(F.broadcast(compacted_topics), "topic", "left_semi")
            .select("topic", "partition", "offset", "key", F.col("value").isNull().alias("_tomb"),
                    size.cast("bigint").alias("_size")).distinct())
    before = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.sum("_size").alias("bytes"))
    last = (recs.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
            .agg(F.max_by(F.struct("_size", "_tomb"), F.col("offset")).alias("_l")))
    after = last.groupBy("topic").agg(F.count(F.lit(1)).alias("compacted_records"),
                                      F.sum("_l._size").alias("compacted_bytes"),
                                      F.count_if("_l._tomb").alias("tombstone_keys"))
    return (before.join(after, "topic", "left")
            .select("topic", "records", F.col("bytes").cast("bigint").alias("bytes"),
                    F.coalesce("compacted_records", F.lit(0)).cast("bigint").alias("compacted_records"),
                    F.coalesce("compacted_bytes", F.lit(0)).cast("bigint").alias("compacted_bytes"),
                    F.coalesce("tombstone_keys", F.lit(0)).cast("bigint").alias("tombstone_keys")))


MINUTE_MICROS = 60_000_000


def lag_history(log: DataFrame, commits: DataFrame, bucket_micros: int = MINUTE_MICROS) -> DataFrame:
    """Each commit's lag against the log as it stood at the commit time.

    The end offset at time T is one past the largest offset whose record timestamp is at or
    before T (0 when there is none). It is an as-of lookup in two parts: the running
    maximum over whole time buckets before T's bucket (a window over per-bucket maxima, one
    row per bucket), and the records of T's own bucket up to T (a join bounded by a bucket).
    """
    keys = ["topic", "partition"]
    ident = ["group_id", *keys, "committed", "committed_at"]
    c = (commits.select(*ident).distinct()
         .withColumn("_m", F.floor(F.unix_micros("committed_at") / bucket_micros)))
    scoped = log.join(F.broadcast(c.select(*keys).distinct()), keys, "left_semi")
    recs = scoped.select(*keys, "offset", "timestamp",
                         F.floor(F.unix_micros("timestamp") / bucket_micros).alias("_m"))
    per_bucket = recs.groupBy(*keys, "_m").agg(F.max("offset").alias("_mx"))
    # Commit rows sort before their own bucket's row, so only earlier buckets precede them.
    events = (c.select(*ident, "_m", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_mx"))
              .unionByName(per_bucket.select(F.lit(None).cast("string").alias("group_id"), *keys,
                                             F.lit(None).cast("bigint").alias("committed"),
                                             F.lit(None).cast("timestamp").alias("committed_at"),
                                             "_m", F.lit(1).alias("_kind"), "_mx")))
    w = Window.partitionBy(*keys).orderBy("_m", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.withColumn("_before", F.max("_mx").over(w))
               .where(F.col("_kind") == 0).select(*ident, "_before"))
    own = (c.join(recs, [*keys, "_m"]).where(F.col("timestamp") <= F.col("committed_at"))
           .groupBy(*ident).agg(F.max("offset").alias("_own")))
    j = earlier.join(own, ident, "left")
    j = j.withColumn("end_offset", F.coalesce(F.greatest("_before", "_own"), F.lit(-1)) + 1)
    lag, _status = _lag_columns(F.col("committed"), F.col("end_offset"))
    return j.select(*ident, "end_offset", lag.cast("bigint").alias("lag"))
