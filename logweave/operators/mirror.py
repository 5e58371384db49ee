"""Cross-cluster mirroring: copying topics under an alias, merging clusters, translating offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.ordering import current_commits, number_rows
from logweave.operators.positions import count_from
from logweave.sources.log import distinct_records

OFFSET_BUCKET = 1 << 16


def mirror_topics(log: DataFrame, pattern: str, alias: str) -> DataFrame:
    """Topics matching an anchored pattern copied as ``<alias>.<topic>``, keeping key, value and partition.

    Copies are numbered from 0 per target partition in source-offset order; each row
    pairs the source offset with the target offset for offset translation.
    """
    recs = distinct_records(log.where(F.col("topic").rlike(pattern)), ["key", "value"])
    numbered = number_rows(recs, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / OFFSET_BUCKET),
                           "target_offset")
    return numbered.select(F.concat(F.lit(alias + "."), F.col("topic")).alias("target_topic"), "partition",
                           F.col("offset").alias("source_offset"), "target_offset", "key", "value")


def mirror_merge(log: DataFrame, local_topic: str, mirrored_topic: str, origin: str = "local") -> DataFrame:
    """Local and mirrored order events merged into one log, one record per event id.

    A mirrored record whose ``origin`` header names the local cluster came back to where it
    started and is dropped. Of the rest, the earliest copy of each event id is kept by
    (timestamp, topic, partition, offset).
    """
    # Choosing a minimum is unaffected by copies of a record, so no de-duplication is needed.
    recs = log.where(F.col("topic").isin(local_topic, mirrored_topic)).select(
        "topic", "partition", "offset", "value", "timestamp", "headers")
    looped = F.exists(F.coalesce(F.col("headers"), F.array()),
                      lambda h: (h["key"] == F.lit("origin")) & (h["value"] == F.lit(origin).cast("binary")))
    recs = recs.where(~((F.col("topic") == mirrored_topic) & looped))
    v = recs.select("topic", "partition", "offset", "timestamp", js.value_object("value").alias("_v"))
    v = v.select("topic", "partition", "offset", "timestamp", js.get_string("_v", "$.event_id").alias("event_id"))
    v = v.where(F.col("event_id").isNotNull())
    first = v.groupBy("event_id").agg(
        F.min_by(F.struct("topic", "partition", "offset"), F.struct("timestamp", "topic", "partition", "offset"))
        .alias("_f"))
    return first.select("event_id", "_f.topic", "_f.partition", "_f.offset")


def offset_translate(commits: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each group's committed source offset translated to the mirrored topic.

    The sync point is the checkpoint with the greatest upstream offset at or below the
    commit (smallest downstream offset among equals), so a consumer that fails over
    skips nothing.
    """
    keys = ["source_alias", "group_id", "topic", "partition"]
    pairs = checkpoints.select(*keys).distinct()
    cur = current_commits(commits).select("group_id", "topic", "partition",
                                          F.when(F.col("committed") >= 0, F.col("committed")).alias("committed"))
    rows = pairs.join(cur, ["group_id", "topic", "partition"], "left")
    cand = (rows.where(F.col("committed").isNotNull())
            .join(checkpoints.select(*keys, "upstream_offset", "downstream_offset"), keys)
            .where(F.col("upstream_offset") <= F.col("committed")))
    best = cand.groupBy(*keys).agg(
        F.max_by(F.struct("upstream_offset", "downstream_offset"),
                 F.struct(F.col("upstream_offset"), (-F.col("downstream_offset")).alias("d"))).alias("_s"))
    return (rows.join(best, keys, "left")
            .select(*keys, F.concat_ws(".", "source_alias", "topic").alias("mirror_topic"), "committed",
                    F.col("_s.upstream_offset").alias("upstream_offset"),
                    F.col("_s.downstream_offset").alias("downstream_offset")))


def failover_positions(log: DataFrame, commits: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Where each group resumes in the mirrored topics, and what it reads there again or for the first time.

    ``log`` is the source cluster's. A group resumes at its sync point (see ``offset_translate``), or at
    the earliest record without one. From there on, records before its commit are read again and the
    others for the first time; without a commit, all are new to it.
    """
    at = offset_translate(commits, checkpoints).select(
        "source_alias", "group_id", "topic", "partition", "mirror_topic", "committed",
        F.col("upstream_offset").alias("resume_upstream"), F.col("downstream_offset").alias("resume_downstream"),
        F.coalesce("upstream_offset", F.lit(0)).alias("_start"))
    at = at.withColumn("_mark", F.coalesce("committed", "_start"))
    # Groups that start at the same offset share its count, so the offset stands in for the group.
    starts = (at.select("topic", "partition", F.explode(F.array("_start", "_mark")).alias("start_offset")).distinct()
              .withColumn("group_id", F.col("start_offset")))
    found = count_from(distinct_records(log), starts, {"n": F.lit(True)})
    for start, name in (("_start", "_all"), ("_mark", "unread")):
        at = at.join(found.select("topic", "partition", F.col("start_offset").alias(start), F.col("n").alias(name)),
                     ["topic", "partition", start])
    return at.select("source_alias", "group_id", "topic", "partition", "mirror_topic", "committed", "resume_upstream",
                     "resume_downstream", (F.col("_all") - F.col("unread")).alias("reread"), "unread")


def mirrored_commits(positions: DataFrame) -> DataFrame:
    """``failover_positions`` as commits on the mirrored topics. A group without a sync point gets none,
    and so starts at the earliest record."""
    return positions.where(F.col("resume_downstream").isNotNull()).select(
        "group_id", F.col("mirror_topic").alias("topic"), "partition", F.col("resume_downstream").alias("committed"),
        F.lit("").alias("metadata"), F.current_timestamp().alias("committed_at"))
