"""One row per order, kept current from the stream of order events.

The state of an order is built only from maxima, minima and a set of event ids. So neither the order
of arrival, nor repeated records, nor a restart changes it, however late an event comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.streaming.state import CountTable
from logweave.streaming.text import _run

# Order statuses whose first time is kept.
STAGES = ("placed", "paid", "shipped", "delivered", "cancelled")

# Micro-batches between compactions of the order table.
COMPACT_EVERY = 50


def status_events(stream: DataFrame, topic: str) -> DataFrame:
    """The records of ``topic`` with their order fields, and ``error`` where one of those is unusable."""
    v = stream.where(F.col("topic") == topic).select("topic", "partition", "offset", "key", "value", js.once(js.value_object("value")).alias("_v"))
    error = (F.when(F.col("_v").isNull(), "not_json_object")
             .when(~js.is_string("_v", "$.event_id"), "bad_event_id")
             .when(js.get_time("_v", "$.occurred_at").isNull(), "bad_occurred_at")
             .when(~(js.is_string("_v", "$.data.order_id") & js.is_string("_v", "$.data.status")), "bad_data"))
    return v.select("topic", "partition", "offset", "key", "value", error.alias("error"),
                    js.get_string("_v", "$.event_id").alias("event_id"), js.get_time("_v", "$.occurred_at").alias("occurred_at"),
                    *[js.get_string("_v", f"$.data.{c}").alias(c) for c in ("order_id", "customer_id", "status")])


def order_table(spark, path: str) -> CountTable:
    """The table that ``start_order_status`` keeps."""
    return CountTable(spark, path, "order_id", {"events": F.max, "last": F.max, **{f"{s}_at": F.min for s in STAGES}})


def start_order_status(stream: DataFrame, topic: str, orders: CountTable, dead_letters: str, checkpoint: str,
                       trigger: dict | None = None) -> list:
    """Keep ``orders`` current and append rejected records to the table at ``dead_letters``.

    Returns the two queries, each with its own checkpoint under ``checkpoint``.
    """
    events = status_events(stream, topic)
    first = [F.min(F.when(F.col("status") == s, F.col("occurred_at"))).alias(f"{s}_at") for s in STAGES]
    state = (events.where(F.col("error").isNull()).groupBy("order_id")
             .agg(F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
                  F.max(F.struct("occurred_at", "event_id", "partition", "offset", "status", "customer_id")).alias("last"), *first))

    def write(updates: DataFrame, batch_id: int) -> None:
        orders.write(updates, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            orders.compact(batch_id)

    rejected = (events.where(F.col("error").isNotNull())
                .select("topic", "partition", "offset", "key", "value", "error", F.current_timestamp().alias("failed_at")))
    trigger = trigger or {"availableNow": True}
    queries = [_run(state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{checkpoint}/orders"),
                    trigger, wait=False),
               _run(rejected.writeStream.format("parquet").option("path", dead_letters).option("checkpointLocation", f"{checkpoint}/rejected"),
                    trigger, wait=False)]
    if trigger.get("availableNow"):
        for q in queries:
            q.awaitTermination()
    return queries


def current_orders(orders: CountTable) -> DataFrame:
    """One row per order: its latest status and customer, its number of events and the time of each stage."""
    return orders.state().select("order_id", "last.customer_id", "last.status", "events", *[f"{s}_at" for s in STAGES])
