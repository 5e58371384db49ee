"""Streams and scheduled syncs survive restarts: results equal a clean run."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from logweave.operators import sync as sync_ops
from logweave.operators import words
from logweave.sources.log import read_log_stream
from logweave.sources.tables import read_table
from logweave.streaming import text as textjobs
from logweave.streaming import upsert as upjobs
from logweave.streaming.state import BatchTable, CommitLog, LatestSink
from logweave.streaming.sync import IncrementalSync, LogToIndexSync


def _split_log(spark, sf_dir, topic, files):
    """The topic's records as about ``files`` Parquet files, written one after another in
    (partition, offset) order, so that a file stream reads them as batches in log order."""
    folder = tempfile.mkdtemp(prefix="log-split-")
    log = read_table(spark, sf_dir, "log_records").where(F.col("topic") == topic)
    parts = sorted(r[0] for r in log.select("partition").distinct().collect())
    per_part = max(1, files // len(parts))
    for p in parts:
        top = log.where(F.col("partition") == p).agg(F.max("offset")).collect()[0][0]
        step = top // per_part + 1
        for lo in range(0, top + 1, step):
            chunk = log.where((F.col("partition") == p) & (F.col("offset") >= lo) & (F.col("offset") < lo + step))
            chunk.coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.05)
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_counts_survive_restart_and_batch_size(spark, sf_dir):
    folder = _split_log(spark, sf_dir, "text.sentences", 6)
    schema = spark.read.parquet(folder).schema
    want = _rows(words.word_count(words.clean_words(
        words.texts(read_table(spark, sf_dir, "log_records"), "text.sentences"))))
    for per_trigger in [1, 4]:
        state = tempfile.mkdtemp(prefix="wc-")
        counts = BatchTable(spark, f"{state}/counts")
        snaps = BatchTable(spark, f"{state}/snaps")
        # First run stops after two batches; the second resumes from the checkpoint.
        stream = read_log_stream(spark, folder, schema=schema, max_files_per_trigger=per_trigger)
        q = textjobs.start_word_counts(stream, "text.sentences", counts, snaps, f"{state}/ck",
                                       trigger={"processingTime": "0 seconds"})
        while q.lastProgress is None or q.lastProgress["batchId"] < 1:
            q.awaitTermination(0.5)
        q.stop()
        stream = read_log_stream(spark, folder, schema=schema, max_files_per_trigger=per_trigger)
        textjobs.start_word_counts(stream, "text.sentences", counts, snaps, f"{state}/ck")
        assert _rows(textjobs.final_counts(counts)) == want
        top = _rows(words.top_words(words.clean_words(
            words.texts(read_table(spark, sf_dir, "log_records"), "text.sentences")), 10))
        assert _rows(textjobs.final_snapshot(snaps)) == top


class StoppingCommits(CommitLog):
    """Commits that stop the stream once ``left`` of them are made, as a crash before a commit would."""

    def __init__(self, spark, path, left):
        super().__init__(spark, path)
        self.left = left

    def append(self, rows):
        if self.left == 0:
            raise RuntimeError("stopped before a commit")
        self.left -= 1
        super().append(rows)


def test_bounded_upsert_survives_a_stop_between_parts(spark, sf_dir):
    """One batch holds the whole topic; it is applied 1,000 records at a time."""
    log = read_table(spark, sf_dir, "log_records").where(F.col("topic") == "sensor.readings")
    folder = tempfile.mkdtemp(prefix="log-one-")
    log.coalesce(1).write.mode("append").parquet(folder)

    def run(state, left=-1, limit=1000):
        sink = LatestSink(spark, f"{state}/sink", "sink_key", ["reading", "unit", "sequence"])
        commits = StoppingCommits(spark, f"{state}/commits", left)
        upjobs.start_upsert(read_log_stream(spark, folder, schema=log.schema), "sensor.readings", upjobs.sensor_records, sink,
                            BatchTable(spark, f"{state}/dlq"), commits, BatchTable(spark, f"{state}/stats"), "g", f"{state}/ck",
                            max_records=limit)
        return sink, commits

    clean_state, crash_state = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="crash-")
    clean, commits = run(clean_state)
    distinct = log.select("partition", "offset").distinct().count()
    sizes = [r.records for r in BatchTable(spark, f"{clean_state}/stats").read().collect()]
    assert len(sizes) >= 3 and max(sizes) <= 1000 and sum(sizes) == distinct
    ends = {r.partition: r.end for r in log.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    assert {r.partition: r.committed for r in commits.current("g").collect()} == ends
    with pytest.raises(Exception):
        run(crash_state, left=1)
    assert CommitLog(spark, f"{crash_state}/commits").history().count() > 0
    upjobs.COMPACT_EVERY = 2  # the resumed run compacts, so its reads go through a snapshot
    try:
        resumed, _ = run(crash_state, limit=400)  # the parts planned before the stop still hold
    finally:
        upjobs.COMPACT_EVERY = 50
    assert resumed._snapshots().exists()
    assert _rows(resumed.current()) == _rows(clean.current())
    report = upjobs.processed_report(resumed, BatchTable(spark, f"{crash_state}/stats")).collect()[0]
    assert (report.processed, report.sink_keys) == (distinct, resumed.current().count())


def test_incremental_sync_second_run_publishes_nothing(spark, sf_dir):
    state = tempfile.mkdtemp(prefix="sync-")
    tables = {"customers": read_table(spark, sf_dir, "shop_customers"),
              "orders": read_table(spark, sf_dir, "shop_orders")}
    settings = read_table(spark, sf_dir, "topic_settings")
    job = IncrementalSync(spark, state)
    first = job.run_once(tables, settings)
    assert first.count() == sum(t.count() for t in tables.values())
    assert IncrementalSync(spark, state).run_once(tables, settings).count() == 0
    # New rows above the mark arrive once.
    more = tables["orders"].select((F.col("id") + 10_000_000).alias("id"), *tables["orders"].columns[1:]).limit(3)
    tables["orders"] = tables["orders"].unionByName(more)
    again = IncrementalSync(spark, state).run_once(tables, settings)
    assert again.count() == 3
    marks = {r.table_name: r.mark for r in job.topics.marks().collect()}
    assert marks["orders"] == more.agg(F.max("id")).collect()[0][0]
    # Offsets continue across runs: per partition they are exactly 0 .. n-1.
    per_part = job.topics.read().groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"), F.min("offset").alias("lo"),
        F.max("offset").alias("hi")).collect()
    assert per_part and all(r.n == r.d == r.hi + 1 and r.lo == 0 for r in per_part)


def test_stopped_table_sync_reuses_its_positions(spark, sf_dir):
    tables = {"orders": read_table(spark, sf_dir, "shop_orders").limit(40)}
    settings = read_table(spark, sf_dir, "topic_settings")
    job = IncrementalSync(spark, tempfile.mkdtemp(prefix="sync-"))

    def stop(*args):
        raise KeyboardInterrupt

    complete, job.topics.complete = job.topics.complete, stop
    with pytest.raises(KeyboardInterrupt):
        job.run_once(tables, settings)
    assert job.topics.read() is None
    job.topics.complete = complete
    job.run_once(tables, settings)
    log = job.topics.read()
    assert log.count() == log.select("topic", "partition", "offset").distinct().count() == 40


def test_log_to_index_restart_gives_same_index(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    settings = read_table(spark, sf_dir, "topic_settings")
    index = read_table(spark, sf_dir, "doc_index")
    once = LogToIndexSync(spark, tempfile.mkdtemp(prefix="idx-"))
    once.run_once(log, settings)
    twice = LogToIndexSync(spark, tempfile.mkdtemp(prefix="idx-"))
    # The first run sees only the start of each partition, as if stopped partway.
    twice.run_once(log.where(F.col("offset") < 500), settings)
    # A new process finds its place in what was stored, also after a stop between index and commit.
    stopped = LogToIndexSync(spark, os.path.dirname(twice.staging))
    stopped.commits.append = lambda rows: None
    stopped.run_once(log, settings)
    LogToIndexSync(spark, os.path.dirname(twice.staging)).run_once(log, settings)
    batches = twice.next_batch()
    twice.run_once(log, settings)
    assert twice.next_batch() == batches == 2
    want = _rows(sync_ops.index_after_upsert(log, settings, index).drop("result", "source_offset"))
    assert _rows(once.index(index).drop("result", "source_offset")) == want
    assert _rows(twice.index(index).drop("result", "source_offset")) == want


def test_per_text_snapshots_continue_across_batches(spark, sf_dir):
    folder = _split_log(spark, sf_dir, "text.sentences", 4)
    schema = spark.read.parquet(folder).schema
    state = tempfile.mkdtemp(prefix="snap-")
    tables = [textjobs.word_totals(spark, f"{state}/counts"), BatchTable(spark, f"{state}/tops"),
              BatchTable(spark, f"{state}/snaps")]
    stream = read_log_stream(spark, folder, schema=schema, max_files_per_trigger=1)
    textjobs.COMPACT_EVERY = 2  # compact often, so that reads go through snapshots
    try:
        textjobs.start_sentence_snapshots(stream, "text.sentences", *tables, f"{state}/ck")
    finally:
        textjobs.COMPACT_EVERY = 50
    txt = words.texts(read_table(spark, sf_dir, "log_records"), "text.sentences")
    want = {(r.partition, r.offset): [tuple(t) for t in r.top_words]
            for r in words.top_words_snapshots(txt, 10).collect()}
    got = {(r.partition, r.offset): [tuple(t) for t in r.top_words] for r in tables[2].read().collect()}
    assert got == want
    assert _rows(textjobs.final_snapshot(tables[1])) == _rows(words.top_words(words.clean_words(txt), 10))


def test_lag_watch_over_several_batches_equals_batch_lag(spark, sf_dir):
    from logweave.operators import offsets
    from logweave.streaming import lag as lagjobs
    folder = tempfile.mkdtemp(prefix="log-all-")
    log = read_table(spark, sf_dir, "log_records")
    for i in range(4):
        log.where(F.col("offset") % 4 == i).coalesce(1).write.mode("append").parquet(folder)
    state = tempfile.mkdtemp(prefix="lag-")
    refreshes = BatchTable(spark, f"{state}/lag")
    commits = read_table(spark, sf_dir, "group_commits")
    stream = read_log_stream(spark, folder, schema=spark.read.parquet(folder).schema, max_files_per_trigger=1)
    lagjobs.start_lag_watch(stream, lambda: [read_table(spark, sf_dir, t) for t in ("group_commits", "topic_settings", "doc_index")],
                            BatchTable(spark, f"{state}/ends"), refreshes, BatchTable(spark, f"{state}/counts"), f"{state}/ck",
                            trigger={"availableNow": True})
    assert refreshes.read().select("batch").distinct().count() >= 2
    assert _rows(lagjobs.latest_refresh(refreshes)) == _rows(offsets.consumer_lag(log, commits))


def test_lag_watch_shows_new_commits_while_the_log_is_quiet(spark, sf_dir):
    from logweave.streaming import lag as lagjobs
    folder, state = tempfile.mkdtemp(prefix="log-quiet-"), tempfile.mkdtemp(prefix="lag-")
    log = read_table(spark, sf_dir, "log_records").where("topic = 'probe.events'")
    log.coalesce(1).write.mode("append").parquet(folder)
    schema = read_table(spark, sf_dir, "group_commits").schema
    commit = "SELECT 'g' AS group_id, 'probe.events' AS topic, partition, {} AS committed, '' AS metadata, now() AS committed_at FROM {{log}}"
    spark.sql(commit.format("0L"), log=log.select("partition").distinct()).write.parquet(f"{state}/commits")
    refreshes = BatchTable(spark, f"{state}/lag")
    q = lagjobs.start_lag_watch(read_log_stream(spark, folder, schema=log.schema),
                                lambda: (spark.read.schema(schema).parquet(f"{state}/commits"), read_table(spark, sf_dir, "topic_settings"),
                                         read_table(spark, sf_dir, "doc_index")),
                                BatchTable(spark, f"{state}/ends"), refreshes, BatchTable(spark, f"{state}/counts"), f"{state}/ck",
                                trigger={"processingTime": "1 second"})

    def lag_after(batches):
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] < batches):
            q.awaitTermination(0.5)
        return lagjobs.latest_refresh(refreshes).agg(F.sum("lag")).first()[0], q.lastProgress["batchId"]

    try:
        before, batch = lag_after(1)
        ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        assert before == ends.agg(F.sum("end")).first()[0] > 0
        spark.sql(commit.format("end"), log=ends).write.mode("append").parquet(f"{state}/commits")
        assert lag_after(batch + 3)[0] == 0
    finally:
        q.stop()


def test_order_status_is_the_same_for_any_arrival_order_and_after_a_restart(spark, sf_dir):
    from logweave.streaming import orders
    log = read_table(spark, sf_dir, "log_records").where("topic = 'shop.order-events' AND partition < 2")
    results = []
    for salt in (1, 2):
        folder, state = tempfile.mkdtemp(prefix="log-mixed-"), tempfile.mkdtemp(prefix="orders-")
        table = orders.order_table(spark, f"{state}/orders")
        for part in range(3):  # the stream stops after each part and resumes from its checkpoint
            log.where(F.pmod(F.xxhash64("offset", F.lit(salt)), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
            stream = read_log_stream(spark, folder, schema=log.schema)
            orders.start_order_status(stream, "shop.order-events", table, f"{state}/rejected", f"{state}/ck")
        rejected = spark.read.parquet(f"{state}/rejected").select("partition", "offset", "error").distinct()
        results.append((_rows(orders.current_orders(table)), _rows(rejected)))
    assert results[0] == results[1] and all(results[0])
