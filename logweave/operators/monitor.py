"""Pipeline monitoring: consumption, delivery statistics, latency, skew, probes and sync counts.

Every report aggregates first (partial aggregation absorbs hot keys) and joins small,
already-aggregated tables afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.stats import approx_percentiles, exact_percentiles
from logweave.sources.log import distinct_records, partition_bounds_of

PERCENTILES = {"p50_ms": 0.5, "p99_ms": 0.99}


def _ms_between(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / 1000.0).cast("double")


def group_consumption(reads: DataFrame) -> DataFrame:
    """Per consumer of each group: partitions read, reads per partition and reads in all."""
    per = (reads.groupBy("group_id", "consumer_id", "partition")
           .agg(F.count(F.lit(1)).alias("n")))
    return (per.groupBy("group_id", "consumer_id")
            .agg(F.sort_array(F.collect_list("partition")).alias("partitions"),
                 F.map_from_entries(F.collect_list(F.struct("partition", "n"))).alias("counts"),
                 F.sum("n").cast("bigint").alias("messages")))


def topic_end_totals(log: DataFrame) -> DataFrame:
    """Per topic: the sum of its partitions' end offsets (records ever written)."""
    return partition_bounds_of(log).groupBy("topic").agg(F.sum("end_offset").cast("bigint").alias("messages"))


def index_doc_counts(index: DataFrame) -> DataFrame:
    return index.groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"))


def index_topic_counts(settings: DataFrame, log: DataFrame, index: DataFrame) -> DataFrame:
    """Messages per routed topic beside documents per index; a missing index counts 0."""
    routes = settings.where(F.col("index_name").isNotNull()).select("topic", "index_name")
    msgs = topic_end_totals(log.join(F.broadcast(routes.select("topic")), "topic", "left_semi"))
    docs = index_doc_counts(index.join(F.broadcast(routes.select("index_name")), "index_name", "left_semi"))
    return (routes.join(msgs, "topic", "left").join(docs, "index_name", "left")
            .select("topic", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "index_name",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")))


def delivery_stats(sends: DataFrame) -> DataFrame:
    """Per producer run: sent, successes, errors, elapsed seconds, rate and average latency.

    Rate and latency divide by all attempts, failures included; elapsed time runs from the
    first send to the last acknowledgement (or send, where none came).
    """
    g = sends.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("error").isNull()).alias("success"),
        F.min("sent_at").alias("_first"),
        F.max(F.coalesce("acked_at", "sent_at")).alias("_last"))
    elapsed = F.round(((F.unix_micros("_last") - F.unix_micros("_first")) / 1e6).cast("double"), 3)
    g = g.withColumn("elapsed_s", elapsed)
    return g.select("run_id", "sent", "success", (F.col("sent") - F.col("success")).alias("errors"),
                    "elapsed_s",
                    F.when(F.col("elapsed_s") != 0, F.round(F.col("sent") / F.col("elapsed_s"), 1)).alias("msg_per_sec"),
                    F.round(F.col("elapsed_s") * 1000 / F.col("sent"), 2).alias("avg_latency_ms"))


def sink_key(topic: str = "topic") -> Column:
    """The sink key of a record: its key text, or 'topic-partition-offset' without a usable key."""
    return F.coalesce(js.key_text("key"),
                      F.concat_ws("-", F.col(topic), F.col("partition").cast("string"), F.col("offset").cast("string")))


def redelivery_audit(reads: DataFrame, log: DataFrame) -> DataFrame:
    """Per group: processed reads against distinct records and sink keys, and redelivered records."""
    per = (reads.where(F.col("outcome") == "processed")
           .groupBy("group_id", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n")))
    keys = distinct_records(log, ["key"]).select("topic", "partition", "offset", sink_key().alias("sink_key"))
    j = per.join(keys, ["topic", "partition", "offset"], "left")
    return j.groupBy("group_id").agg(
        F.sum("n").cast("bigint").alias("processed"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("n") >= 2).alias("redelivered"),
        F.countDistinct("sink_key").alias("sink_keys"))


def _send_latencies(sends: DataFrame) -> DataFrame:
    ok = sends.where(F.col("error").isNull() & F.col("acked_at").isNotNull())
    return ok.select("topic", _ms_between(F.col("acked_at"), F.col("sent_at")).alias("latency_ms"))


def latency_percentiles(sends: DataFrame) -> DataFrame:
    """Per topic: count, average, maximum, and exact discrete median and 99th percentile of send latency."""
    lat = _send_latencies(sends)
    base = lat.groupBy("topic").agg(F.avg("latency_ms").alias("avg_ms"), F.max("latency_ms").alias("max_ms"))
    pct = exact_percentiles(lat, ["topic"], "latency_ms", PERCENTILES)
    return pct.join(base, "topic").select("topic", "n", "avg_ms", "max_ms", "p50_ms", "p99_ms")


def latency_percentiles_approx(sends: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact count and approximate median and 99th percentile of send latency."""
    return approx_percentiles(_send_latencies(sends), ["topic"], "latency_ms", PERCENTILES, accuracy)


def log_volume(log: DataFrame) -> DataFrame:
    """Records and payload bytes per partition, and both per second over its time span."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    recs = log.select("topic", "partition", "offset", "timestamp", size.alias("_size")).distinct()
    g = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_size").cast("bigint").alias("bytes"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6).cast("double").alias("span_s"))
    nz = F.col("span_s") != 0
    return g.select("topic", "partition", "records", "bytes", "span_s",
                    F.when(nz, F.col("records") / F.col("span_s")).alias("records_per_s"),
                    F.when(nz, F.col("bytes") / F.col("span_s")).alias("bytes_per_s"))


def partition_skew(log: DataFrame) -> DataFrame:
    """Each partition's share of its topic and its heaviest key (ties to the smallest key)."""
    recs = distinct_records(log, ["key"])
    per_part = recs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    per_key = (recs.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("n")))
    top = per_key.groupBy("topic", "partition").agg(
        F.min_by(F.struct("key", "n"), F.struct((-F.col("n")).alias("neg"), F.col("key"))).alias("_t"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return (per_part.join(top, ["topic", "partition"], "left")
            .select("topic", "partition", "records", share.cast("double").alias("share"),
                    F.col("_t.key").alias("top_key"),
                    F.coalesce(F.col("_t.n"), F.lit(0)).cast("bigint").alias("top_key_records")))


def hot_key_report(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` heaviest keys of each topic, their share of the topic and the partitions they span."""
    recs = distinct_records(log, ["key"])
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    per_key = (recs.where(F.col("key").isNotNull()).groupBy("topic", "key")
               .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("partition").alias("partitions_seen")))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key"))
    top = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "records",
                    (F.col("records") / F.col("_all")).cast("double").alias("share"), "partitions_seen"))


def _probe_ids_in_log(log: DataFrame, topic: str) -> DataFrame:
    recs = log.where(F.col("topic") == topic).select(js.value_object("value").alias("_v"))
    return recs.select(js.get_string("_v", "$.event_id").alias("message_id")).where("message_id is not null").distinct()


def produced_probes(sends: DataFrame, topic: str) -> DataFrame:
    return (sends.where((F.col("topic") == topic) & F.col("error").isNull())
            .select("message_id").distinct())


def roundtrip_audit(sends: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Which produced probe ids can be read back from the probe topic."""
    produced = produced_probes(sends, topic)
    found = _probe_ids_in_log(log, topic).withColumn("found", F.lit(True))
    return (produced.join(found, "message_id", "left")
            .select("message_id", F.coalesce("found", F.lit(False)).alias("found")))


def health_probe_report(sends: DataFrame, log: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """(summary, missing ids): expected against found probes, and send latency of delivered probes."""
    audit = roundtrip_audit(sends, log, topic)
    counts = audit.agg(F.count(F.lit(1)).alias("expected"), F.count_if("found").alias("found"))
    lat = _send_latencies(sends.where(F.col("topic") == topic)).agg(
        F.avg("latency_ms").alias("avg_latency_ms"), F.max("latency_ms").alias("max_latency_ms"))
    summary = counts.select(
        F.col("expected").cast("bigint"), F.col("found").cast("bigint"),
        (F.col("expected") - F.col("found")).cast("bigint").alias("missing"),
        lat.select("avg_latency_ms").scalar().alias("avg_latency_ms"),
        lat.select("max_latency_ms").scalar().alias("max_latency_ms"))
    missing = audit.where(~F.col("found")).select("message_id")
    return summary, missing


def propagation_latency(orders: DataFrame, log: DataFrame, index: DataFrame, topic: str, index_name: str,
                        limit_ms: int = 60_000) -> DataFrame:
    """Per inserted row: time to reach the log and the index, and whether each came within the limit."""
    rows = orders.select(F.col("id").alias("row_id"), F.col("id").cast("string").alias("_kid"),
                         F.col("created_at").cast("timestamp").alias("_ins"))
    recs = (log.where(F.col("topic") == topic)
            .select(js.utf8_text("key").alias("_kid"), F.col("timestamp").alias("_ts")))
    first_log = (rows.join(recs, "_kid").where(F.col("_ts") >= F.col("_ins"))
                 .groupBy("row_id").agg(F.min("_ts").alias("_log_at")))
    docs = (index.where(F.col("index_name") == index_name)
            .select(F.col("doc_id").alias("_kid"), F.col("indexed_at").alias("_idx")))
    first_idx = (rows.join(docs, "_kid").where(F.col("_idx") >= F.col("_ins"))
                 .groupBy("row_id").agg(F.min("_idx").alias("_index_at")))
    j = rows.join(first_log, "row_id", "left").join(first_idx, "row_id", "left")
    to_log = _ms_between(F.col("_log_at"), F.col("_ins"))
    to_idx = _ms_between(F.col("_index_at"), F.col("_ins"))
    return j.select("row_id", to_log.alias("to_log_ms"),
                    F.coalesce(to_log <= limit_ms, F.lit(False)).alias("log_in_time"),
                    to_idx.alias("to_index_ms"),
                    F.coalesce(to_idx <= limit_ms, F.lit(False)).alias("index_in_time"))


def consumer_read_latency(reads: DataFrame, log: DataFrame) -> DataFrame:
    """Per group: latency from a record's log time to its first processing (redeliveries ignored)."""
    first = (reads.where(F.col("outcome") == "processed")
             .groupBy("group_id", "topic", "partition", "offset").agg(F.min("read_at").alias("_read")))
    recs = distinct_records(log, ["timestamp"])
    lat = (first.join(recs, ["topic", "partition", "offset"])
           .select("group_id", _ms_between(F.col("_read"), F.col("timestamp")).alias("latency_ms")))
    base = lat.groupBy("group_id").agg(F.avg("latency_ms").alias("avg_ms"), F.max("latency_ms").alias("max_ms"))
    pct = exact_percentiles(lat, ["group_id"], "latency_ms", PERCENTILES)
    return (pct.join(base, "group_id")
            .select("group_id", F.col("n").alias("records"), "avg_ms", "max_ms", "p50_ms", "p99_ms"))


def sync_monitor_report(tables: Mapping[str, DataFrame], settings: DataFrame, log: DataFrame,
                        index: DataFrame) -> DataFrame:
    """Per routed source table: its rows, its topic's record total and its index's documents."""
    routes = settings.where(F.col("source_table").isNotNull()).select(
        F.col("source_table").alias("table_name"), "topic", "index_name")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(name).alias("table_name"), "source_rows")
        counts = c if counts is None else counts.unionByName(c)
    msgs = topic_end_totals(log.join(F.broadcast(routes.select("topic")), "topic", "left_semi"))
    docs = index_doc_counts(index)
    return (routes.join(counts, "table_name", "left").join(msgs, "topic", "left").join(docs, "index_name", "left")
            .select("table_name", F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"), "topic",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("topic_total"), "index_name",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("index_docs")))


def retry_duplicates(sends: DataFrame) -> DataFrame:
    """Per producer run: attempts, failures, writes, and writes that repeated an earlier write.

    A retry repeats producer id, topic, partition and sequence; when more than one attempt
    of the same send was written, the log holds the record more than once and an
    idempotent producer would have dropped the extra copies.
    """
    send_id = F.struct("producer_id", "topic", "partition", "sequence")
    g = sends.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNull()).alias("written"),
        F.countDistinct(F.when(F.col("error").isNull(), send_id)).alias("sends_written"))
    return g.select("run_id", "attempts", (F.col("attempts") - F.col("written")).alias("failed"), "written",
                    "sends_written", (F.col("written") - F.col("sends_written")).alias("duplicate_writes"))


def assignment_balance(polls: DataFrame) -> DataFrame:
    """Per group, generation (the polls between two rebalances) and consumer: its partitions, its records
    and its share of the generation's records. Idle consumers have an empty list."""
    which = ["group_id", "generation"]
    read = F.when(F.col("topic").isNotNull() & F.col("partition").isNotNull(), F.struct("topic", "partition"))
    each = polls.groupBy(*which, "consumer_id").agg(
        F.sort_array(F.collect_set(read)).alias("partitions"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    total = F.sum("records").over(Window.partitionBy(*which))
    return each.select("*", F.when(total != 0, F.col("records") / total).alias("share"))


def index_staleness(pairs: Mapping[str, DataFrame], index: DataFrame, as_of: Column) -> DataFrame:
    """Documents whose envelope was emitted before their source row's last update, and for how long.

    ``pairs`` maps an index name to its source table. Documents without a row or a readable ``emitted_at``
    are left out.
    """
    rows = None
    for name, table in pairs.items():
        ids = table.select(F.lit(name).alias("index_name"), F.col("id").cast("string").alias("doc_id"),
                           F.col("updated_at").cast("timestamp").alias("updated_at")).where(F.col("updated_at").isNotNull())
        rows = ids if rows is None else rows.unionByName(ids)
    docs = (index.where(F.col("index_name").isin(list(pairs)))
            .select("index_name", "doc_id", js.get_time(js.parse_object("document"), "$.emitted_at").alias("emitted_at")).distinct())
    late = docs.join(rows, ["index_name", "doc_id"]).where(F.col("emitted_at") < F.col("updated_at"))
    return late.select("index_name", "doc_id", "emitted_at", "updated_at",
                       ((F.unix_micros(as_of) - F.unix_micros("updated_at")) / 1000).alias("stale_ms"))


def staleness_summary(stale: DataFrame) -> DataFrame:
    """Per index: its number of stale documents and the longest staleness."""
    return stale.groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"), F.max("stale_ms").alias("longest_ms"))
