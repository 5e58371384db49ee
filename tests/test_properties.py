"""Laws the operators must keep: idempotence under replay, and splits that lose nothing."""

from pyspark.sql import functions as F

from logweave.operators import history, offsets, records, sync
from logweave.sources.log import distinct_records
from logweave.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_is_idempotent(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    once = offsets.log_compact(log, "cdc.orders")
    again = offsets.log_compact(once.withColumn("topic", F.lit("cdc.orders")), "cdc.orders")
    assert _rows(again) == _rows(once)


def test_dedupe_events_on_its_own_output(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    once = history.dedupe_events(log, "shop.order-events")
    kept = log.join(once.select("partition", "offset"), ["partition", "offset"], "left_semi") \
        .where(F.col("topic") == "shop.order-events")
    assert _rows(history.dedupe_events(kept, "shop.order-events")) == _rows(once)


def test_upserts_unchanged_by_replay(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    recs = distinct_records(log.where(F.col("topic") == "east.shop.order-events"), ["key", "value", "timestamp"])
    replayed = recs.unionByName(recs.where(F.col("offset") % 3 == 0))
    assert _rows(sync.keyed_upsert(replayed)) == _rows(sync.keyed_upsert(recs))
    settings, index = read_table(spark, sf_dir, "topic_settings"), read_table(spark, sf_dir, "doc_index")
    doubled = log.unionByName(log.where(F.col("topic").startswith("db.")))
    assert _rows(sync.index_after_upsert(doubled, settings, index)) == \
        _rows(sync.index_after_upsert(log, settings, index))
    assert _rows(sync.cdc_apply(doubled.unionByName(log), "cdc.orders")) == _rows(sync.cdc_apply(log, "cdc.orders"))


def test_dead_letter_split_loses_nothing(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    split = records.dead_letter_split(log, "shop.order-events", "order-sink")
    distinct = distinct_records(log.where(F.col("topic") == "shop.order-events"))
    assert split.count() == distinct.count()
    assert split.select("partition", "offset").distinct().count() == split.count()
    good = split.where("outcome = 'good'").count()
    assert 0 < good < split.count()
    assert split.where("outcome = 'good' and failed_at is not null").count() == 0


def test_curated_counts_add_up(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    curated, quarantine = records.curated_order_events(log, "shop.order-events")
    classified = records.classify_order_events(log, "shop.order-events").select(
        "partition", "offset", "error", "event_id").distinct()
    good = classified.where("error is null").count()
    distinct = distinct_records(log.where(F.col("topic") == "shop.order-events")).count()
    assert curated.count() + quarantine.count() + (good - curated.count()) == distinct
    assert curated.select("event_id").distinct().count() == curated.count()


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    log = read_table(spark, sf_dir, "log_records")
    a = history.key_history(log, "shop.order-events")
    b = history.key_history(log.repartition(7, "offset"), "shop.order-events")
    assert _rows(a) == _rows(b)
