"""Small fixtures and brute-force checks for operators whose result SQL does not state."""

import datetime as dt
import json
import math
import os

import pytest

from logweave.functions.hashing import positive_hash
from logweave.operators import offsets, records
from logweave.plans import monitor as monitor_plans
from logweave.plans import records as record_plans
from logweave.plans import sync as sync_plans
from logweave.sources.tables import read_table


def murmur2(data: bytes) -> int:
    """Plain-Python 32-bit MurmurHash2 as the log client computes it, masked positive."""
    m, r = 0x5BD1E995, 24
    n = len(data)
    h = (0x9747B28C ^ n) & 0xFFFFFFFF
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail = data[n & ~3:]
    if len(tail) == 3:
        h ^= tail[2] << 16
    if len(tail) >= 2:
        h ^= tail[1] << 8
    if len(tail) >= 1:
        h ^= tail[0]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h & 0x7FFFFFFF


# Check values of the default partitioner: key -> (hash, partition of 3).
PARTITIONER_FIXTURE = {
    b"": (275646681, 0), b"21": (1173551340, 0), b"abc": (479470107, 0), b"C001": (268296737, 2),
    b"C002": (2087122026, 0), b"C003": (797679773, 2), b"foobar": (1357151166, 0),
    b"device-0": (2109092170, 1), "é😀ÿ".encode(): (1669009604, 2),
}


def test_partitioner_fixture(spark):
    df = spark.createDataFrame([(bytearray(k),) for k in PARTITIONER_FIXTURE], "key binary")
    got = {bytes(r.key): (r.h, r.h % 3) for r in df.select("key", positive_hash("key").alias("h")).collect()}
    assert got == PARTITIONER_FIXTURE
    for k, (h, _) in PARTITIONER_FIXTURE.items():
        assert murmur2(k) == h


def test_partition_by_key_matches_python(spark, sf_dir):
    rows = record_plans.partition_by_key(spark, sf_dir).collect()
    keys = {bytes(r.key) for r in read_table(spark, sf_dir, "log_records").where("key is not null")
            .select("key").collect()}
    assert {bytes(r.key) for r in rows} == keys
    for r in rows:
        h = murmur2(bytes(r.key))
        assert (r.hash, r.p3, r.p6) == (h, h % 3, h % 6)


def test_key_affinity_matches_python(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records").where("key is not null").collect()
    parts = {}
    for r in log:
        parts.setdefault((r.topic, bytes(r.key)), set()).add(r.partition)
    got = {(r.topic, bytes(r.key)): r for r in record_plans.key_affinity(spark, sf_dir).collect()}
    assert set(got) == set(parts)
    for k, r in got.items():
        h = murmur2(k[1])
        assert r.partitions_seen == len(parts[k]) and r.spread == (len(parts[k]) > 1)
        assert r.moves == (h % 3 != h % 6)


def test_encode_records_round_trip(spark, sf_dir):
    rows = {r.id: r for r in read_table(spark, sf_dir, "shop_customers").collect()}
    enc = record_plans.encode_records(spark, sf_dir).collect()
    assert len(enc) == len(rows)
    for r in enc:
        assert bytes(r.key).decode() == str(r.id)
        doc = json.loads(bytes(r.value).decode("utf-8"))
        src = rows[r.id]
        for name in ["id", "name", "email", "country"]:
            assert doc[name] == getattr(src, name)
        for name in ["created_at", "updated_at"]:
            want = getattr(src, name)
            assert (doc[name] is None and want is None) or dt.datetime.fromisoformat(doc[name]) == want


def test_log_publish_receipts(spark, sf_dir):
    got = record_plans.log_publish(spark, sf_dir).collect()
    orders = read_table(spark, sf_dir, "shop_orders").select("id").collect()
    assert sorted(r.row_id for r in got) == sorted(r.id for r in orders)
    by_part = {}
    for r in got:
        assert r.partition == murmur2(str(r.row_id).encode()) % 3
        assert json.loads(r.value_json)["id"] == r.row_id
        by_part.setdefault(r.partition, []).append((r.row_id, r.offset))
    for items in by_part.values():
        items.sort()
        assert [o for _, o in items] == list(range(len(items)))


def test_approx_percentiles_rank_within_tolerance(spark, sf_dir):
    got = {r.topic: r for r in monitor_plans.latency_percentiles_approx(spark, sf_dir).collect()}
    sends = read_table(spark, sf_dir, "send_attempts").where("error is null and acked_at is not null").collect()
    lat = {}
    for s in sends:
        lat.setdefault(s.topic, []).append((s.acked_at - s.sent_at) / dt.timedelta(milliseconds=1))
    assert set(got) == set(lat)
    for topic, vals in lat.items():
        vals.sort()
        n = len(vals)
        assert got[topic].n == n
        for q, v in [(0.5, got[topic].p50_ms), (0.99, got[topic].p99_ms)]:
            assert any(abs(v - x) < 1e-6 for x in vals)
            lo = sum(1 for x in vals if x < v - 1e-9) + 1
            hi = sum(1 for x in vals if x <= v + 1e-9)
            target = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_table_describe_and_exploration(spark, sf_dir):
    rows = sync_plans.source_exploration_report(spark, sf_dir).collect()
    orders = {r.column_name: r for r in rows if r.table_name == "shop_orders"}
    assert orders["amount"].data_type == "decimal(10,2)"
    assert orders["created_at"].data_type == "timestamp_ntz"
    assert orders["id"].ordinal == 1 and orders["id"].data_type == "bigint"
    n = read_table(spark, sf_dir, "shop_orders").count()
    assert all(r.row_count == n for r in orders.values())
    assert len(sync_plans.table_describe(spark, sf_dir).collect()) == len(rows)


def test_lag_fixture(spark):
    # Lag example: partition 0 caught up, 1 behind by 3, 2 without a commit.
    log = spark.createDataFrame([("t", 0, 11), ("t", 1, 10), ("t", 2, 3), ("other", 0, 5)],
                                "topic string, partition int, offset long")
    ts = dt.datetime(2026, 3, 2)
    commits = spark.createDataFrame([("g", "t", 0, 12, ts), ("g", "t", 1, 8, ts), ("g", "elsewhere", 0, 1, ts)],
                                    "group_id string, topic string, partition int, committed long, "
                                    "committed_at timestamp")
    got = {r.partition: (r.committed, r.end_offset, r.lag, r.status)
           for r in offsets.consumer_lag(log, commits).where("topic = 't'").collect()}
    assert got == {0: (12, 12, 0, "caught up"), 1: (8, 11, 3, "behind"), 2: (None, 4, 4, "no committed offset")}
    summary = offsets.lag_summary(log, commits).where("topic = 't'").collect()[0]
    assert (summary.total_lag, summary.without_commit, summary.partitions) == (7, 1, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_index_reconciliation_brute_force(spark, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.index_name, r.doc_id): (r.row_id, r.status)
           for r in sync_plans.source_index_reconciliation(spark, sf_dir).collect()}
    index = read_table(spark, sf_dir, "doc_index").collect()
    want = {}
    for index_name, table in [("idx-customers", "shop_customers"), ("idx-orders", "shop_orders")]:
        rows = {str(r.id): r for r in read_table(spark, sf_dir, table).collect()}
        docs = {d.doc_id: d.document for d in index if d.index_name == index_name}
        for doc_id, row in rows.items():
            if doc_id not in docs:
                want[(index_name, doc_id)] = (row.id, "missing")
                continue
            try:
                data = json.loads(docs[doc_id])["data"]
            except (ValueError, KeyError, TypeError):
                want[(index_name, doc_id)] = (row.id, "stale")
                continue
            for name, value in row.asDict().items():
                if name not in data:
                    continue
                doc_value = data[name]
                if isinstance(value, dt.datetime):
                    same = doc_value == value.strftime("%Y-%m-%dT%H:%M:%S.%f")
                elif value is None or doc_value is None:
                    same = value is None and doc_value is None
                elif isinstance(value, str):
                    same = doc_value == value
                else:
                    same = (isinstance(doc_value, (int, float)) and not isinstance(doc_value, bool)
                            and abs(float(doc_value) - float(value)) < 1e-9)
                if not same:
                    want[(index_name, doc_id)] = (row.id, "stale")
                    break
        for doc_id in docs:
            if doc_id not in rows:
                want[(index_name, doc_id)] = (int(doc_id) if doc_id.lstrip("-").isdigit() else None, "extra")
    assert got == want


def test_dispatch_outputs_projection(spark):
    # Made-up output records of the sentence job, one per output topic, plus an unrelated topic.
    enriched = {"original": "x" * 80, "upper": "X" * 80, "word_count": 1, "char_count": 80,
                "processed_at": "2026-03-02T10:11:12.123456+00:00"}
    snap = {"timestamp": "2026-03-02T10:11:12+00:00", "sentence": "y" * 70,
            "top_words": [{"word": w, "count": c} for w, c in [("a", 9), ("b", 8), ("c", 7), ("d", 6), ("e", 5),
                                                               ("f", 4)]]}
    rows = [("enr", 0, 0, bytearray(json.dumps(enriched).encode())),
            ("top", 0, 0, bytearray(json.dumps(snap).encode())),
            ("other", 0, 0, bytearray(b"{}"))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.topic: r for r in records.dispatch_outputs(df, "enr", "top").collect()}
    assert set(got) == {"enr", "top"}
    assert got["enr"].text == "x" * 60 and got["enr"].word_count == 1 and got["enr"].at == "2026-03-02T10:11:12"
    assert got["top"].text == "y" * 55 and got["top"].top5 == "a=9, b=8, c=7, d=6, e=5"


@pytest.mark.parametrize("bucket", [1_000_000, 3_600_000_000])
def test_lag_history_does_not_depend_on_bucket_width(spark, sf_dir, bucket):
    log, commits = read_table(spark, sf_dir, "log_records"), read_table(spark, sf_dir, "group_commits")
    want = sorted(tuple(r) for r in offsets.lag_history(log, commits).collect())
    got = sorted(tuple(r) for r in offsets.lag_history(log, commits, bucket_micros=bucket).collect())
    assert got == want
    rows = log.select("topic", "partition", "offset", "timestamp").collect()
    for r in want[:10]:
        ends = [x.offset for x in rows if (x.topic, x.partition) == (r[1], r[2]) and x.timestamp <= r[4]]
        assert r[5] == (max(ends) + 1 if ends else 0)


def test_offset_reset_execute_and_commit_append(spark, sf_dir):
    from logweave.functions.ordering import current_commits
    log, commits = read_table(spark, sf_dir, "log_records"), read_table(spark, sf_dir, "group_commits")
    plan = offsets.offset_reset(log, commits, "lag-watch", "shop.order-events")
    rows = offsets.reset_commit_rows(plan, "lag-watch", "shop.order-events")
    after = current_commits(commits.unionByName(rows))
    got = {r.partition: r.committed for r in after.where("group_id = 'lag-watch' and topic = 'shop.order-events'")
           .collect()}
    assert got == {r.partition: r.begin_offset for r in plan.collect()}
    moved = offsets.commit_offsets(read_table(spark, sf_dir, "consumer_reads"), commits)
    new = offsets.new_commit_rows(moved)
    latest = {(r.group_id, r.topic, r.partition): r.committed
              for r in current_commits(commits.unionByName(new)).collect()}
    for r in moved.where("new_committed is not null").collect():
        assert latest[(r.group_id, r.topic, r.partition)] == r.new_committed


def test_incremental_sync_on_an_interval(spark, sf_dir):
    """Rows that are added between two polls are published once."""
    import tempfile
    from pyspark.sql import functions as F
    from logweave.streaming.sync import IncrementalSync
    folder = tempfile.mkdtemp(prefix="customers-") + "/table"
    rows = read_table(spark, sf_dir, "shop_customers")
    rows.write.parquet(folder)
    polls = []

    def open_tables():
        if polls:  # made-up rows: later ids
            rows.limit(7).withColumn("id", F.col("id") + 10_000_000).write.mode("append").parquet(folder)
        polls.append(1)
        return {"customers": spark.read.parquet(folder)}

    job = IncrementalSync(spark, tempfile.mkdtemp(prefix="sync-loop-"))
    job.run(open_tables, read_table(spark, sf_dir, "topic_settings"), interval_s=0.1, max_runs=2)
    assert job.topics.read().count() == rows.count() + 7


@pytest.mark.parametrize("text, kept", [
    # Made-up values, most of them deliberately broken.
    ('{"event_id": "a"}', True), (' {"event_id": "a"}\n', True), ('{"event_id": "b", "event_id": "a"}', True),
    ('{"event_id": "a"} x', False), ('{"event_id": "a"}{"b": 2}', False), ('{"event_id": "a"}}', False),
    ('{"event_id": "a"}, {"b": 2}', False), ('{"event_id": "a"}, true', False), ('{"event_id": "a"}]', False),
    ('{"event_id": "a"},true] junk', False),
    ('["event_id"]', False), ("", False)])
def test_only_whole_json_objects_are_read(spark, text, kept):
    from logweave.functions import json as js
    row = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    assert row.select(js.get_string(js.value_object("value"), "$.event_id")).first()[0] == ("a" if kept else None)


def test_required_columns_are_reported(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from logweave.operators.sync import table_describe
    schema = pa.schema([pa.field("id", pa.int64(), nullable=False), pa.field("name", pa.string())])
    pq.write_table(pa.table([[1], ["a"]], schema=schema), tmp_path / "t.parquet")
    found = table_describe(spark, {"t": spark.read.parquet(str(tmp_path / "t.parquet"))}).collect()
    assert [(r.column_name, r.nullable) for r in found] == [("id", False), ("name", True)]


def test_first_job_runs_without_a_checkpoint_folder():
    """A fresh process that sets none can start a job that keeps state."""
    import subprocess
    import sys
    code = ("from logweave.session import build_session, job_dir; s = build_session('local[1]');"
            "s.conf.unset('spark.checkpoint.dir') if s.conf.isModifiable('spark.checkpoint.dir') else None;"
            "s.range(1).write.parquet(job_dir(s, 'first')); s.stop()")
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)


def test_records_without_a_key_go_round_robin(spark):
    from pyspark.sql import functions as F
    from logweave.functions.hashing import partition_for
    # Made-up records: three keyless, two keyed.
    rows = [(None, 0), (None, 1), (None, 2), (bytearray(b"C001"), 3), (bytearray(b"C002"), 4)]
    df = spark.createDataFrame(rows, "key binary, seq long")
    got = [r.p for r in df.select(partition_for("key", 3, F.col("seq")).alias("p")).orderBy("seq").collect()]
    assert got == [0, 1, 2, 2, 0]
