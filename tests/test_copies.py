"""Archives, repartitioned topics, captured changes, row versions, replays and failover. All rows are made up."""

import datetime as dt
import json
import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from logweave.functions.stats import exact_percentiles
from logweave.operators import versions
from logweave.operators.changes import change_records, source_changes
from logweave.operators.mirror import failover_positions, mirrored_commits
from logweave.operators.records import classify_order_events
from logweave.operators.replay import read_text_amounts, replay_dead_letters
from logweave.operators.routing import repartition_topic
from logweave.operators.versions import row_versions
from logweave.sources.archive import LogArchive, by_day, manifest
from logweave.sources.log import read_log_stream
from logweave.streaming.sensors import hours_table, sensor_hours, start_sensor_hours

LOG = ("topic string, partition int, offset long, key binary, value binary, timestamp timestamp, "
       "headers array<struct<key:string,value:binary>>")
START = dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


def record(topic, partition, offset, key=None, value=None, minutes=0, headers=None):
    text = value if value is None or isinstance(value, bytes) else json.dumps(value).encode()
    return (topic, partition, offset, key, text, START + dt.timedelta(minutes=minutes), headers)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archive_adds_each_record_once(spark):
    rows = [record("7", p, i, b"k", b"123456789" if i else None, 30 * i, [("h", b"1")]) for p in (0, 1) for i in range(5)]
    log = spark.createDataFrame(rows + rows[:3], LOG)
    archive = LogArchive(spark, f"{tempfile.mkdtemp(prefix='archive-')}/log", log.schema)
    archive.add(log.where("offset < 2"))
    archive.add(log)
    once = rows_of(manifest(archive.read()))
    archive.add(log)
    assert rows_of(manifest(archive.read())) == once == rows_of(manifest(by_day(log)))
    assert rows_of(archive.read().select(*log.columns)) == rows_of(spark.createDataFrame(rows, LOG))
    first, second = [r for r in manifest(archive.read()).orderBy("partition", "day").collect() if r.partition == 0]
    assert (first.topic, str(first.day), first.records, first.last_offset, first.bytes) == ("7", "2026-03-01", 2, 1, 11)
    assert (second.records, second.checksum) == (3, 3 * zlib.crc32(b"123456789"))
    archive.add(log.where("offset > 99"))
    archive.add(spark.createDataFrame([record("7", 0, 9, minutes=-9999)], LOG))
    assert archive.read().count() == 11


def test_repartitioned_topic_keeps_the_order_of_keys(spark):
    rows = [record("a", i % 3, i, [b"C001", b"", None, b"k%d" % (i % 3)][i % 4], b"v", -i, [("h", b"%d" % i)]) for i in range(60)]
    got = repartition_topic(spark.createDataFrame(rows + rows[:5], LOG), "a", "b").collect()
    assert len(got) == 60 and {r.topic for r in got} == {"b"}
    assert all(r.partition == 268296737 % 6 for r in got if r.key == b"C001")
    assert all(r.partition == r.source_offset % 6 for r in got if r.key is None)
    assert len({(bytes(r.key), r.partition) for r in got if r.key is not None}) == len({bytes(r.key) for r in got if r.key is not None})
    for p in {r.partition for r in got}:
        here = sorted((r for r in got if r.partition == p), key=lambda r: r.offset)
        assert [r.offset for r in here] == list(range(len(here)))
        for old in range(3):
            moved = [r.source_offset for r in here if r.source_partition == old]
            assert moved == sorted(moved)
    assert all(r.headers[0]["value"] == b"%d" % r.source_offset and r.timestamp is not None for r in got)
    assert repartition_topic(spark.createDataFrame([], LOG), "a", "b").count() == 0


def test_published_changes_are_not_found_again(spark):
    table = spark.createDataFrame([(1, "a", 1.50, None), (2, "b", None, START), (3, "c", 3.0, START), (4, "d", 4.0, None)],
                                  "id long, name string, amount double, at timestamp").withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    data = [(1, {"id": 1, "name": "a", "amount": 1.5}, "insert"), (2, {"id": 2, "name": "B", "amount": "2", "at": "2026-03-01T23:00:00"}, "insert"),
            (3, {"id": 3, "name": "c"}, "delete"), (9, {"id": 9}, "update"), (8, {"id": "8"}, "insert")]
    log = spark.createDataFrame([record("t", 0, i, b"%d" % k, {"operation": op, "data": d}) for i, (k, d, op) in enumerate(data)], LOG)
    changes = source_changes(table, log, "t")
    assert rows_of(changes.drop("row")) == [(2, "update", ["amount", "name"]), (3, "insert", []), (4, "insert", []), (9, "delete", [])]
    published = change_records(changes, log, "t", "things")
    assert sorted(r.offset for r in published.collect()) == [5, 6, 7, 8]
    assert json.loads(published.where("key = cast('9' as binary)").first().value)["data"] == {"id": 9}
    assert source_changes(table, log.unionByName(published, allowMissingColumns=True), "t").count() == 0


def plain_versions(records):
    """Versions of each key, from its changes one after another."""
    out = []
    for key in {r[3] for r in records}:
        mine = [r for r in records if r[3] == key]
        single = len({r[1] for r in mine}) == 1
        opened, number, latest = None, 0, START - dt.timedelta(days=99)
        for r in sorted(mine, key=lambda r: r[2] if single else (r[5], r[1], r[2])):
            latest = max(latest, r[5])
            change = {"operation": "delete"} if r[4] is None else json.loads(r[4])
            status = change.get("data", {}).get("status")
            if opened and (change["operation"] == "delete" or opened[2] != status):
                out.append((*opened, latest))
                opened = None
            if not opened and change["operation"] != "delete":
                number += 1
                opened = (key.decode(), number, status, latest)
        if opened:
            out.append((*opened, None))
    return [(*v[:3], *[t and t.replace(tzinfo=None) for t in v[3:]]) for v in out]


@pytest.mark.parametrize("partitions", [1, 3])
def test_versions_across_buckets(spark, monkeypatch, partitions):
    monkeypatch.setattr(versions, "OFFSET_BUCKET", 4)
    rng = random.Random(partitions)
    rows = []
    for i in range(300):
        change = rng.choice([None, {"operation": "delete"}] + 6 * [{"operation": "update", "data": {"status": rng.choice("ab")}}])
        rows.append(record("t", rng.randrange(partitions), i, rng.choice([b"x", b"x", b"y"]), change, rng.randrange(40)))
    ignored = [record("t", 0, 900, b"x", b"{"), record("t", 0, 901, b"", None), record("t", 0, 902, b"\xff", None),
               record("t", 0, 903, b"x", {"operation": "Insert"})]
    got = row_versions(spark.createDataFrame(rows + rows[:9] + ignored, LOG), "t").select("key", "version", "status", "valid_from", "valid_to")
    assert rows_of(got) == sorted(plain_versions(rows), key=repr)


def test_replay_reads_plain_amounts_only(spark):
    texts = {"5": True, "-0.50": True, "1.": False, ".5": False, "1e5": False, " 5": False, "5\n": False, "+5": False, "٥": False, "": False}
    event = {"event_type": "e", "event_version": 1}
    values = [event | {"event_id": f"t{i}", "data": {"amount": t}} for i, t in enumerate(texts)]
    values += [event | {"event_id": "good", "data": {"amount": 1}}, event | {"event_id": "good", "data": {"amount": "1"}},
               event | {"event_id": "t0", "data": {"amount": "6"}}, event | {"event_id": "two", "event_version": 2, "data": {"amount": "1"}}]
    log = spark.createDataFrame([record("t", 0, i, None, v) for i, v in enumerate([*values, b"\xff", None, None])], LOG)
    got = {r.offset: (r.outcome, r.amount) for r in replay_dead_letters(log, "t").collect()}
    want = {i: ("recovered", float(t)) if ok else ("rejected", None) for i, (t, ok) in enumerate(texts.items())}
    assert got == want | {11: ("duplicate", 1.0), 12: ("duplicate", 6.0), 13: ("rejected", None), 14: ("rejected", None),
                          15: ("rejected", None), 16: ("rejected", None)}


def test_filtered_order_events_are_parsed_once(spark):
    """Filters must not repeat the parsing: once to classify an event, once more to read its amount."""
    log = spark.createDataFrame([record("t", 0, i, None, {"event_id": f"e{i}"}) for i in range(3)], LOG)
    classified = classify_order_events(log, "t")
    for events, parses in [(classified.where("error IS NULL"), 1), (read_text_amounts(classified).where("was_error IS NOT NULL"), 2)]:
        plan = events._jdf.queryExecution().executedPlan().toString().lower()
        assert plan.count("parsejson") + plan.count("parse_json") == parses


def test_failover_counts_from_the_sync_point(spark):
    log = spark.createDataFrame([record("a", 0, i) for i in (*range(10), 3)], LOG)
    commits = spark.createDataFrame([(g, "a", 0, c, START) for g, c in (("g", 7), ("early", 2), ("bad", -1))],
                                    "group_id string, topic string, partition int, committed long, committed_at timestamp")
    points = [(g, "a", 0, up, up - 3) for g in ("g", "early", "bad", "none") for up in (4, 9)] + [("g", "gone", 1, 4, 1)]
    checkpoints = spark.createDataFrame(points, "group_id string, topic string, partition int, upstream_offset long, "
                                                "downstream_offset long").withColumn("source_alias", F.lit("east"))
    found = failover_positions(log, commits, checkpoints)
    got = {(r.group_id, r.topic): (r.resume_upstream, r.resume_downstream, r.reread, r.unread) for r in found.collect()}
    assert got == {("g", "a"): (4, 1, 3, 3), ("early", "a"): (None, None, 2, 8), ("bad", "a"): (None, None, 0, 10),
                   ("none", "a"): (None, None, 0, 10), ("g", "gone"): (None, None, 0, 0)}
    assert [(r.group_id, r.topic, r.committed) for r in mirrored_commits(found).collect()] == [("g", "east.a", 1)]


def test_sensor_hours_survive_a_restart(spark):
    folder, state = tempfile.mkdtemp(prefix="readings-"), tempfile.mkdtemp(prefix="hours-")
    rows = [record("s", i % 2, i, None, {"sensor_id": "a", "unit": [None, "C", "c"][i % 3], "reading": i}, 7 * i % 120) for i in range(40)]
    bad = [record("s", 0, 90, None, {"sensor_id": 1, "reading": 1}), record("s", 0, 91, None, {"sensor_id": "a", "reading": "1"})]
    hours = hours_table(spark, f"{state}/hours")
    for part in (rows[20:], rows[:25] + bad):  # the earlier readings come late, and five come again
        spark.createDataFrame(part, LOG).coalesce(1).write.mode("append").parquet(folder)
        start_sensor_hours(read_log_stream(spark, folder), "s", hours, f"{state}/ck")
    want = {}
    for r in rows:
        v = json.loads(r[4])
        want.setdefault((v["sensor_id"], v["unit"], r[5].replace(minute=0, tzinfo=None)), []).append((r[5], r[1], r[2], v["reading"]))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sensor_hours(hours).collect()}
    assert got == {k: (len(v), sum(x[3] for x in v) / len(v), min(x[3] for x in v), max(x[3] for x in v), max(v)[3]) for k, v in want.items()}


def test_percentiles_of_mostly_equal_values(spark):
    df = spark.range(30_000).selectExpr("'g' AS g", "CASE WHEN id < 29000 THEN 5 WHEN id < 29800 THEN id ELSE 1 END AS v")
    values = sorted(r.v for r in df.collect())
    found = exact_percentiles(df, ["g"], "v", {"low": 0.005, "mid": 0.5, "high": 0.99}).first()
    assert (found.n, found.low, found.mid, found.high) == (30_000, values[149], 5, values[29_699])
