"""Consumer groups that catch up in scheduled runs: hand over what is unread, then commit.

Each run reads the log from every group's position to the end, hands the records over and only then
appends the next offsets to the commit history. A stop before the commit hands the same records
over again; a run after it, with nothing new in the log, hands over none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.ordering import current_commits
from logweave.operators.positions import POSITION, unread_records
from logweave.session import job_dir
from logweave.streaming.state import CommitLog


def next_commits(handed: DataFrame, commits: DataFrame) -> DataFrame:
    """One commit per group and partition after its last handed-over record.

    Its time is never before that of an earlier commit, so it becomes the current one even where
    clocks disagree.
    """
    last = commits.groupBy(*POSITION).agg(F.max("committed_at").alias("_last"))
    return (handed.groupBy(*POSITION).agg((F.max("offset") + 1).alias("committed"))
            .join(last, POSITION, "left")
            .select(*POSITION, "committed", F.lit("catch-up").alias("metadata"),
                    F.greatest(F.current_timestamp(), "_last").alias("committed_at")))


class GroupCatchUp:
    """Groups whose commits are those they came with and those made here, kept at ``path``."""

    def __init__(self, spark: SparkSession, path: str, commits: DataFrame):
        self.spark = spark
        self.given = commits
        self.made = CommitLog(spark, f"{path.rstrip('/')}/commits")

    def commits(self) -> DataFrame:
        """The whole commit history."""
        made = self.made.history()
        return self.given if made is None else self.given.unionByName(made)

    def run_once(self, log: DataFrame, hand_over: Callable[[DataFrame], None] = lambda records: None) -> DataFrame:
        """Hand over every record that a group has not read, commit, and return these records.

        The records are written out first, so that ``hand_over`` and the commit see the same ones
        however fast the log grows.
        """
        path = job_dir(self.spark, "catch-up")
        unread_records(log, self.commits()).write.parquet(path)
        records = self.spark.read.parquet(path)
        hand_over(records)
        self.made.append(next_commits(records, self.commits()))
        return records

    def positions(self) -> DataFrame:
        """The current commit of each group and partition."""
        return current_commits(self.commits())
