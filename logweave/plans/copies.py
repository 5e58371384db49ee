"""Jobs that copy topics elsewhere, or bring a topic up to date with its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.changes import change_records, source_changes
from logweave.operators.routing import repartition_topic
from logweave.plans import job
from logweave.plans import sqlparts as q
from logweave.session import job_dir
from logweave.sources.archive import LogArchive, manifest
from logweave.sources.log import write_log
from logweave.sources.tables import CUSTOMERS, LOG, ORDERS, read_table


@job
def log_archive(spark: SparkSession, base: str) -> DataFrame:
    """The whole log archived by topic and day; returns the archive's manifest."""
    log = read_table(spark, base, LOG)
    archive = LogArchive(spark, f"{job_dir(spark, 'log_archive')}/log", log.schema)
    archive.add(log)
    return manifest(archive.read()).select("topic", "partition", "day", "records", "first_offset", "last_offset", "bytes", "checksum")


@job
def topic_repartition(spark: SparkSession, base: str) -> DataFrame:
    """The order events republished to twice as many partitions; returns where each record went."""
    folder = f"{job_dir(spark, 'topic_repartition')}/topics"
    write_log(repartition_topic(read_table(spark, base, LOG), "shop.order-events", "shop.order-events.v2"), folder)
    return spark.read.parquet(folder).select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "key",
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))


@job
def source_change_capture(spark: SparkSession, base: str) -> DataFrame:
    """New, updated and deleted rows of the source tables, published to the tables' topics."""
    folder, log = job_dir(spark, "source_change_capture"), read_table(spark, base, LOG)
    for table, name, topic in ((CUSTOMERS, "customers", "db.customers"), (ORDERS, "orders", "db.orders")):
        source_changes(read_table(spark, base, table), log, topic).write.parquet(f"{folder}/changes/table_name={name}")
        changes = spark.read.parquet(f"{folder}/changes/table_name={name}")
        write_log(change_records(changes, log, topic, name), f"{folder}/topics")
    return (spark.read.schema("row_id bigint, operation string, changed array<string>, table_name string")
            .parquet(f"{folder}/changes").select("table_name", "row_id", "operation", "changed"))


def _changes_sql(table: str, name: str, texts: tuple, numbers: tuple) -> str:
    differs = {c: f"CAST(s.{c} AS DOUBLE) IS DISTINCT FROM {q.d('p.js', '$.data.' + c)}" for c in numbers}
    differs |= {c: f"s.{c} IS DISTINCT FROM {q.s('p.js', '$.data.' + c)}" for c in texts}
    differs |= {c: f"s.{c} IS DISTINCT FROM TRY_CAST({q.s('p.js', '$.data.' + c)} AS TIMESTAMP)" for c in ("created_at", "updated_at")}
    names = ", ".join(f"CASE WHEN {differs[c]} THEN '{c}' END" for c in sorted(differs))
    return f"""
SELECT * FROM (
  WITH {q.records('db.' + name)},
  i AS (SELECT *, {q.i('js', '$.data.id')} AS row_id FROM r),
  o AS ({q.first_in_log_order('row_id', '(SELECT * FROM i WHERE row_id IS NOT NULL)', latest=True)}),
  p AS (SELECT row_id, js FROM o WHERE _lo = 1 AND {q.s('js', '$.operation')} IS DISTINCT FROM 'delete'),
  b AS (SELECT coalesce(s.id, p.row_id) AS row_id, s.id IS NULL AS gone, p.row_id IS NULL AS fresh,
               list_filter([{names}], lambda x: x IS NOT NULL) AS names
        FROM {table} s FULL OUTER JOIN p ON p.row_id = s.id)
  SELECT '{name}' AS table_name, row_id, CASE WHEN gone THEN 'delete' WHEN fresh THEN 'insert' ELSE 'update' END AS operation,
         CASE WHEN gone OR fresh THEN [] ELSE names END AS changed
  FROM b WHERE gone OR fresh OR len(names) > 0)
"""


SOURCE_CHANGE_CAPTURE_SQL = (_changes_sql("shop_customers", "customers", ("name", "email", "country"), ()) + "UNION ALL"
                             + _changes_sql("shop_orders", "orders", ("product", "status"), ("customer_id", "amount")))

# DuckDB has no CRC-32, so the sums of the values' are left out.
LOG_ARCHIVE_SQL = """
SELECT topic, "partition", CAST("timestamp" AS DATE) AS day, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM log_records) GROUP BY 1, 2, 3
"""
