"""What consumer groups have yet to read, can no longer read, or passed without processing.

A group's position is its current commit on a partition. Records are compared with positions by
offset block: whole blocks after a position are counted once for all groups, and only the block in
which a position lies is looked at record by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.ordering import current_commits
from logweave.operators.offsets import retained
from logweave.sources.log import distinct_records, partition_bounds_of

BLOCK = 1 << 16
PARTITION = ["topic", "partition"]
POSITION = ["group_id", *PARTITION]


def positions(log: DataFrame, commits: DataFrame, saved_bounds: DataFrame | None = None) -> DataFrame:
    """Every (group, topic) with commits, times the topic's partitions: current commit and bounds.

    ``saved_bounds`` (topic, partition, end_offset) from earlier add partitions that have no records left.
    """
    pairs = commits.select("group_id", "topic").distinct()
    return (pairs.join(partition_bounds_of(log, saved_bounds), "topic")
            .join(current_commits(commits), POSITION, "left")
            .select(*POSITION, "committed", "begin_offset", "end_offset"))


def start_of(reset: str = "earliest") -> Column:
    """Where a group resumes: its commit, raised to the earliest record; without one, where ``reset`` says."""
    fallback = F.col("begin_offset" if reset == "earliest" else "end_offset")
    return F.when(F.col("committed") >= 0, F.greatest("committed", "begin_offset")).otherwise(fallback)


def count_from(records: DataFrame, starts: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """``starts`` (with group_id, topic, partition and start_offset) with the number of distinct
    ``records`` from each start on, for every condition in ``counts``."""
    flags = [c.cast("bigint").alias(name) for name, c in counts.items()]
    recs = records.select(*PARTITION, "offset", F.floor(F.col("offset") / BLOCK).alias("_block"), *flags)
    total = [F.sum(name).alias(name) for name in counts]
    blocks = recs.groupBy(*PARTITION, "_block").agg(*total)
    at = starts.select(*POSITION, "start_offset", F.floor(F.col("start_offset") / BLOCK).alias("_at"))
    later = at.join(blocks, PARTITION).where(F.col("_block") > F.col("_at"))
    within = (at.withColumnRenamed("_at", "_block").join(recs, [*PARTITION, "_block"])
              .where(F.col("offset") >= F.col("start_offset")))
    found = later.select(*POSITION, *counts).unionByName(within.select(*POSITION, *counts)).groupBy(*POSITION).agg(*total)
    return (starts.join(found, POSITION, "left")
            .select(*starts.columns, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts]))


def log_resume(log: DataFrame, commits: DataFrame, reset: str = "earliest") -> DataFrame:
    """Per group and partition: where the group resumes and how many records it has yet to read.

    The current commit is the latest by commit time. Without a commit (or with a negative one) the
    group starts at the earliest retained offset, or at the end for ``latest``.
    """
    starts = positions(log, commits).select(*POSITION, start_of(reset).alias("start_offset"))
    return count_from(distinct_records(log), starts, {"pending": F.lit(True)})


def unread_records(log: DataFrame, commits: DataFrame, reset: str = "earliest") -> DataFrame:
    """The records each group has yet to read, once per group: from where it resumes to the end.

    The least start of each topic bounds the scan, so a log that most groups have read is mostly skipped.
    """
    starts = positions(log, commits).select(*POSITION, start_of(reset).alias("_start"))
    least = starts.groupBy("topic").agg(F.min("_start").alias("start")).limit(1000).collect()
    if len(least) < 1000:  # beyond that the filter would be too long; the join alone gives the same rows
        wanted = F.lit(False)
        for r in least:
            wanted = wanted | ((F.col("topic") == r.topic) & (F.col("offset") >= r.start))
        log = log.where(wanted)
    return (distinct_records(log, ["key", "value", "timestamp"]).join(starts, PARTITION)
            .where(F.col("offset") >= F.col("_start"))
            .select("group_id", "topic", "partition", "offset", "key", "value", "timestamp"))


def retention_loss(log: DataFrame, settings: DataFrame, commits: DataFrame, as_of: Column,
                   saved_bounds: DataFrame | None = None) -> DataFrame:
    """What each group can still read once retention has trimmed the log at ``as_of``, and what it lost unread.

    ``saved_bounds`` (topic, partition, begin_offset, end_offset), taken before earlier trims, keep
    partitions in the report that have no records left in ``log``. Unread offsets that they hold
    and ``log`` no longer does count as lost too.
    """
    records = retained(log, settings, as_of)
    kept = records.where("_kept").groupBy(*PARTITION).agg(F.min("offset").alias("_kept_from"))
    at = positions(log, commits, saved_bounds).withColumn(
        "start_offset", F.when(F.col("committed") >= 0, F.col("committed")).otherwise(F.lit(0)))
    found = count_from(records, at, {"lost": ~F.col("_kept"), "readable": F.col("_kept")}).join(kept, PARTITION, "left")
    if saved_bounds is not None:
        known = saved_bounds.select(*PARTITION, F.col("begin_offset").alias("_saved_from"))
        gone = F.greatest(F.col("begin_offset") - F.greatest("start_offset", "_saved_from"), F.lit(0))
        found = found.join(known, PARTITION, "left").withColumn("lost", F.col("lost") + F.coalesce(gone, F.lit(0)))
    return found.select(*POSITION, "committed", F.coalesce("_kept_from", "end_offset").alias("begin_offset"), "end_offset",
                        "lost", "readable")


def missed_records(log: DataFrame, commits: DataFrame, reads: DataFrame) -> DataFrame:
    """Records below a group's commit that none of its reads has processed, with their failed reads.

    Only groups and topics that occur in ``reads`` are looked at. The record's key and value come along.
    """
    ends = (current_commits(commits).where(F.col("committed") >= 0)
            .join(reads.select("group_id", "topic").distinct(), ["group_id", "topic"]))
    failed = F.col("outcome") == "failed"
    seen = (reads.groupBy(*POSITION, "offset")
            .agg(F.max(F.col("outcome") == "processed").alias("_done"), F.count_if(failed).alias("failures"),
                 F.max_by(F.when(failed, F.struct("error")), F.when(failed, F.struct("read_at", "read_id"))).alias("_last")))
    passed = distinct_records(log, ["key", "value"]).join(ends, PARTITION).where(F.col("offset") < F.col("committed"))
    return (passed.join(seen, [*POSITION, "offset"], "left").where(~F.coalesce("_done", F.lit(False)))
            .select(*POSITION, "offset", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                    F.col("_last.error").alias("last_error"), "key", "value"))


def recovery_records(missed: DataFrame, topic: str = "recovery") -> DataFrame:
    """Missed records as records of a recovery topic per group: key and value as they were, and where
    they come from as headers."""
    def header(name: str) -> Column:
        return F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))

    return missed.select(F.concat(F.lit(f"{topic}."), "group_id").alias("topic"), "key", "value",
                         F.array(*[header(c) for c in (*POSITION, "offset")]).alias("headers"))
