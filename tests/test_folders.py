"""Streaming jobs read a log table that is a folder of files like one that is a single file. All rows are made up."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import rows_of_spark
from logweave.plans import streams

START = dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc)
STREAMING = ["reliable_order_delivery", "sentence_stream_analytics", "stream_dedupe_events", "stream_enrich",
             "stream_lag_watch", "stream_order_status", "stream_sensor_hours", "stream_top_words", "stream_upsert",
             "stream_word_count"]


def _log():
    rows = []
    for i in range(12):
        event = {"event_id": f"e{i}", "event_type": "order", "occurred_at": f"2026-03-02T10:{i:02}:00Z",
                 "data": {"order_id": f"o{i % 4}", "customer_id": f"c{i % 2}", "status": ("placed", "paid")[i % 2]}}
        reading = {"sensor_id": f"s{i % 3}", "reading": i / 4, "unit": "C", "sequence": i}
        for topic, key, value in [("shop.order-events", f"c{i % 2}", json.dumps(event)), ("sensor.readings", f"s{i % 3}", json.dumps(reading)),
                                  ("text.sentences", f"t{i}", f"river {'stone ' * (i % 3)}bird{i % 5}")]:
            rows.append({"topic": topic, "partition": i % 2, "offset": i // 2, "key": key.encode(), "value": value.encode(),
                         "timestamp": START + dt.timedelta(minutes=7 * i)})
    return pa.Table.from_pylist(rows)


@pytest.fixture(scope="module")
def layouts(tmp_path_factory):
    """The same tables twice: the log as one file, and as a folder of three."""
    log, out = _log(), []
    others = {"group_commits": [{"group_id": "g", "topic": "text.sentences", "partition": 0, "committed": 2, "committed_at": START}],
              "topic_settings": [{"topic": "text.sentences", "index_name": "idx"}], "doc_index": [{"index_name": "idx", "doc_id": "1"}]}
    for name in ("file", "folder"):
        base = tmp_path_factory.mktemp(name)
        for table, rows in others.items():
            pq.write_table(pa.Table.from_pylist(rows), base / f"{table}.parquet")
        out.append(str(base))
    pq.write_table(log, f"{out[0]}/log_records.parquet")
    os.mkdir(f"{out[1]}/log_records.parquet")
    for i in range(3):
        pq.write_table(log.slice(i * 12, 12), f"{out[1]}/log_records.parquet/part-{i}.parquet")
    return out


@pytest.mark.parametrize("name", STREAMING)
def test_streaming_job_reads_a_folder_like_a_file(spark, layouts, name):
    one, many = [rows_of_spark(getattr(streams, name)(spark, base).drop("processed_at")) for base in layouts]
    assert one and many == one
