"""Groups that catch up, lost records or passed over some; database and broker options. All rows are made up."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from logweave.operators import offsets, positions
from logweave.operators.fields import field_inventory
from logweave.sources import database
from logweave.sources.log import partition_bounds_of, write_log
from logweave.streaming.catchup import GroupCatchUp

LOG = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
COMMITS = "group_id string, topic string, partition int, committed long, metadata string, committed_at timestamp"


def log_of(spark, counts, first=0):
    """``counts`` records in each (topic, partition), the first one twice."""
    rows = [(t, p, i, b"k", b"v") for (t, p), n in counts.items() for i in [first, *range(first, first + n)]]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary").withColumn(
        "timestamp", F.timestamp_seconds(F.col("offset")))


def commits_of(spark, *rows):
    return spark.createDataFrame(rows, "group_id string, topic string, partition int, committed long").select(
        "*", F.lit("").alias("metadata"), F.to_timestamp(F.lit("2999-01-01")).alias("committed_at"))  # a clock far ahead


def test_catch_up_hands_over_before_it_commits(spark):
    log = log_of(spark, {("a", 0): 10, ("a", 1): 5, ("b", 0): 3}, first=2)
    commits = commits_of(spark, ("g", "a", 0, 7), ("h", "a", 0, -1), ("h", "a", 1, 99), ("g", "b", 0, 1), ("g", "none", 0, 1))
    groups = GroupCatchUp(spark, tempfile.mkdtemp(prefix="groups-"), commits)
    want = {("g", "a", 0): 5, ("g", "a", 1): 5, ("h", "a", 0): 10, ("g", "b", 0): 3}

    def stop(records):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        groups.run_once(log, stop)
    seen = []
    groups.run_once(log, lambda records: seen.extend(records.collect()))
    assert {k: sum((r.group_id, r.topic, r.partition) == k for r in seen) for k in want} == want and len(seen) == 23
    resumed = positions.log_resume(log, commits).collect()
    assert {(r.group_id, r.topic, r.partition): r.pending for r in resumed if r.pending} == want
    assert groups.run_once(log).count() == 0
    more = log.unionByName(log_of(spark, {("a", 0): 2}, first=12))
    assert sorted((r.group_id, r.offset) for r in groups.run_once(more).collect()) == [("g", 12), ("g", 13), ("h", 12), ("h", 13)]


def test_counts_across_offset_blocks(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK", 4)
    log = log_of(spark, {("a", 0): 30}).where("offset NOT IN (5, 12, 13, 14, 15)")  # gaps, as compaction leaves them
    for start in (0, 3, 4, 5, 12, 16, 29, 30, 99):
        found = positions.log_resume(log, commits_of(spark, ("g", "a", 0, start))).first()
        assert found.pending == sum(i >= start for i in range(30) if i not in (5, 12, 13, 14, 15)), start


def test_emptied_partitions_keep_their_end(spark):
    log = log_of(spark, {("a", 0): 10, ("a", 1): 6})
    saved = partition_bounds_of(log)
    left = log.where("partition = 0 AND offset >= 4")
    commits = commits_of(spark, ("g", "a", 0, 2), ("g", "a", 1, 5))
    assert {(r.partition, r.begin_offset, r.end_offset) for r in partition_bounds_of(left, saved).collect()} == {(0, 4, 10), (1, 6, 6)}
    assert {(r.partition, r.lag) for r in offsets.consumer_lag(left, commits, saved).collect()} == {(0, 8), (1, 1)}
    settings = spark.createDataFrame([("a", "delete", 3000)], "topic string, cleanup_policy string, retention_ms long")
    report = positions.retention_loss(left, settings, commits, F.timestamp_seconds(F.lit(10)), saved)
    # Offsets 2 and 3 went before, 4 to 6 go now; of partition 1, the last record was unread.
    assert {tuple(r)[2:] for r in report.collect()} == {(0, 2, 7, 10, 5, 3), (1, 5, 6, 6, 1, 0)}


def test_missed_records_go_to_a_recovery_topic(spark, tmp_path):
    log = log_of(spark, {("a", 0): 6})
    reads = spark.createDataFrame([("g", "a", 0, 0, "processed", None, 1), ("g", "a", 0, 1, "failed", "old", 2), ("g", "a", 0, 1, "failed", None, 3),
                                   ("g", "a", 0, 2, "failed", "x", 4), ("g", "a", 0, 2, "processed", None, 5), ("h", "a", 0, 3, "processed", None, 6)],
                                  "group_id string, topic string, partition int, offset long, outcome string, error string, read_id long"
                                  ).withColumn("read_at", F.timestamp_seconds(F.lit(0)))
    missed = positions.missed_records(log, commits_of(spark, ("g", "a", 0, 4), ("h", "a", 0, -1)), reads)
    assert sorted(tuple(r)[3:6] for r in missed.collect()) == [(1, 2, None), (3, 0, None)]
    write_log(positions.recovery_records(missed), str(tmp_path / "log"))
    found = spark.read.parquet(str(tmp_path / "log")).collect()
    assert {r.topic for r in found} == {"recovery.g"} and {bytes(r.value) for r in found} == {b"v"}
    assert {tuple((h.key, bytes(h.value)) for h in r.headers)[-1] for r in found} == {("offset", b"1"), ("offset", b"3")}


def test_broker_writes_ask_for_all_replicas(spark, monkeypatch):
    given = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: given.update(format=name) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: given.update(options) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: given.update(columns=self._df.columns))
    write_log(log_of(spark, {("a", 0): 1}), kafka_options={"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1"})
    assert given == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1", "kafka.enable.idempotence": "true",
                     "includeHeaders": "true", "columns": ["topic", "partition", "key", "value"]}


def test_database_reads_are_split_by_id():
    assert database.range_options("t", None, None, 0) == {"dbtable": "t"} == database.range_options("t", 1, 9, 9)
    options = database.range_options("t", 5, 4_999_999, 3_500_000)
    assert options == {"dbtable": "t", "partitionColumn": "id", "lowerBound": "5", "upperBound": "5000000", "numPartitions": "4"}
    assert database.range_options("t", 1, 10 ** 12, 10 ** 12)["numPartitions"] == "200"


def walk(value, path=()):
    """(path, type) of every field, in plain Python."""
    for name, v in value.items():
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
        yield ".".join((*path, name)), kind
        if kind == "object":
            yield from walk(v, (*path, name))


def test_fields_match_a_plain_walk(spark):
    values = ['{"a: BIGINT, b":1}', '{"a":1,"b":"x"}', '{"a":2,"b":"y"}', '{"a.b":1,"a":{"b":2,"c":{"d":{"e":null}}}}', '{"a":1,"a":"x"}',
              '{"`q`":true,"":{"":[{"z":1}]}," s ":1.5e3}', "{}", "[1]", "x", None]
    rows = [("t", 0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    log = spark.createDataFrame([*rows, *rows[:3], ("empty", 0, 0, b"no")], "topic string, partition int, offset long, value binary")
    want = {}
    for v in values[:7]:
        for field in set(walk(json.loads(v))):
            want[field] = want.get(field, 0) + 1
    found = {(r.path, r.json_type): (r.records, r.share) for r in field_inventory(log).collect()}
    assert found == {f: (n, n / 7) for f, n in want.items()}
    assert field_inventory(log.where("topic = 'empty'")).count() == 0
