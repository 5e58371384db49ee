"""Jobs over the relational sources, the sync topics and the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import sales
from logweave.operators import sync as ops
from logweave.plans import job
from logweave.plans import sqlparts as q
from logweave.session import job_dir
from logweave.sources.database import read_source
from logweave.sources.log import distinct_records
from logweave.sources.tables import CUSTOMERS, DOC_INDEX, LOG, ORDERS, TOPIC_SETTINGS, read_table

# The extract's high-water mark: the largest order id created before this time.
EXTRACT_BEFORE = "2026-03-05 00:00:00"


def _t(spark, base, name):
    return read_table(spark, base, name)


def _sources(spark, base):
    return {"shop_customers": _t(spark, base, CUSTOMERS), "shop_orders": _t(spark, base, ORDERS)}


@job
def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """All rows and columns of the orders table."""
    return _t(spark, base, ORDERS)


TABLE_SCAN_SQL = "SELECT * FROM shop_orders"


@job
def table_describe(spark: SparkSession, base: str) -> DataFrame:
    """The source tables' columns with type and nullability."""
    return ops.table_describe(spark, _sources(spark, base))


_DUCK_TYPE = """CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
  WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DOUBLE' THEN 'double'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BLOB' THEN 'binary' ELSE lower(column_type) END"""


def _describe_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal,
       {_DUCK_TYPE} AS data_type, "null" = 'YES' AS nullable FROM (DESCRIBE {table})"""


TABLE_DESCRIBE_SQL = f"{_describe_sql('shop_customers')}\nUNION ALL\n{_describe_sql('shop_orders')}"

SOURCE_EXPLORATION_REPORT_SQL = f"""
WITH d AS ({TABLE_DESCRIBE_SQL}),
c AS (SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
      UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders)
SELECT d.*, c.row_count FROM d JOIN c USING (table_name)
"""


@job
def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count per source table."""
    return ops.table_counts(_sources(spark, base))


TABLE_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
"""


@job
def source_exploration_report(spark: SparkSession, base: str) -> DataFrame:
    """Each source table's columns with their types, beside its row count."""
    return ops.source_exploration_report(spark, _sources(spark, base))


@job
def table_sample(spark: SparkSession, base: str) -> DataFrame:
    """The first five customers by id."""
    return ops.table_sample(_t(spark, base, CUSTOMERS), 5)


TABLE_SAMPLE_SQL = "SELECT * FROM shop_customers ORDER BY id LIMIT 5"


@job
def incremental_extract(spark: SparkSession, base: str) -> DataFrame:
    """Orders added after the mark of orders created before the fourth day of the week."""
    orders = _t(spark, base, ORDERS)
    mark = ops.mark_of(orders, F.col("created_at") < F.lit(EXTRACT_BEFORE).cast("timestamp_ntz"))
    return ops.incremental_extract(orders, mark)


INCREMENTAL_EXTRACT_SQL = f"""
WITH m AS (SELECT coalesce(max(id), 0) AS mark FROM shop_orders WHERE created_at < TIMESTAMP '{EXTRACT_BEFORE}'),
n AS (SELECT o.* FROM shop_orders o, m WHERE o.id > m.mark)
SELECT *, row_number() OVER (ORDER BY id) AS position, max(id) OVER () AS new_mark FROM n
"""


@job
def orders_with_customers(spark: SparkSession, base: str) -> DataFrame:
    """Orders with their customer's name."""
    return ops.orders_with_customers(_t(spark, base, ORDERS), _t(spark, base, CUSTOMERS))


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.id AS order_id, c.name AS customer, o.product, o.amount, o.status, o.created_at
FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id
"""


@job
def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Orders naming a customer that does not exist."""
    return ops.orphan_rows(_t(spark, base, ORDERS), _t(spark, base, CUSTOMERS))


ORPHAN_ROWS_SQL = """
SELECT id AS order_id, customer_id FROM shop_orders WHERE customer_id NOT IN (SELECT id FROM shop_customers)
"""


@job
def document_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Whether every order id is in the orders index, with its document."""
    ids = _t(spark, base, ORDERS).select(F.col("id").cast("string").alias("doc_id"))
    return ops.document_lookup(ids, _t(spark, base, DOC_INDEX), "idx-orders")


DOCUMENT_LOOKUP_SQL = """
SELECT CAST(o.id AS VARCHAR) AS doc_id, d.doc_id IS NOT NULL AS found, d.document, d.doc_version
FROM shop_orders o LEFT JOIN (SELECT DISTINCT doc_id, document, doc_version FROM doc_index
                              WHERE index_name = 'idx-orders') d ON d.doc_id = CAST(o.id AS VARCHAR)
"""


@job
def table_append(spark: SparkSession, base: str) -> DataFrame:
    """One new monitoring customer per country, appended to the job's copy of the customer table.

    The folder of tables itself is never written to. Returns the appended rows.
    """
    customers = _t(spark, base, CUSTOMERS)
    rows = ops.table_append(customers)
    out = job_dir(spark, "table_append") + "/shop_customers"
    customers.write.parquet(out)
    rows.write.mode("append").parquet(out)
    return spark.read.parquet(out).where(F.col("id") > ops.mark_of(customers).scalar())


# Every column but the two insert times.
TABLE_APPEND_SQL = """
WITH c AS (SELECT DISTINCT country FROM shop_customers),
m AS (SELECT coalesce(max(id), 0) AS mx FROM shop_customers)
SELECT mx + row_number() OVER (ORDER BY CAST(country AS BLOB)) AS id, 'Monitor ' || country AS name,
       replace(lower('Monitor ' || country), ' ', '.') || '@example.com' AS email, country
FROM c, m
"""


@job
def document_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Every envelope write labelled created or updated; the new documents are written to an index table."""
    log, settings, index = _t(spark, base, LOG), _t(spark, base, TOPIC_SETTINGS), _t(spark, base, DOC_INDEX)
    out = job_dir(spark, "document_upsert")
    # The envelope topics are decoded once; labels and documents both come from the staged writes.
    ops.routed_envelopes(log, settings).where(F.col("error").isNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp").write.mode("overwrite").parquet(f"{out}/writes")
    writes = spark.read.parquet(f"{out}/writes")
    ops.index_after_upsert(writes, settings, index).where(F.col("result") != "unchanged") \
        .write.mode("overwrite").parquet(f"{out}/index")
    return ops.document_upsert(writes, settings, index)


_ENVELOPES_SQL = f"""
routes AS (SELECT topic, index_name FROM topic_settings WHERE source_table IS NOT NULL AND index_name IS NOT NULL),
r0 AS (SELECT DISTINCT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp", routes.index_name
       FROM log_records l JOIN routes ON routes.topic = l.topic),
r1 AS (SELECT *, {q.text('value')} AS txt FROM r0),
r2 AS (SELECT *, {q.obj('txt')} AS js FROM r1),
env AS (SELECT *, coalesce(nullif({q.text('key')}, ''),
                           CASE WHEN json_type(js, '$.data.id') = 'VARCHAR' THEN json_extract_string(js, '$.data.id')
                                ELSE CAST(json_extract(js, '$.data.id') AS VARCHAR) END) AS doc_id
        FROM r2 WHERE js IS NOT NULL AND {q.is_obj('js', '$.data')})
"""

DOCUMENT_UPSERT_SQL = f"""
WITH {_ENVELOPES_SQL},
ranked AS ({q.first_in_log_order('index_name, doc_id', 'env')})
SELECT topic, "partition", "offset", index_name, doc_id,
       CASE WHEN _lo = 1 AND NOT EXISTS (SELECT 1 FROM doc_index d WHERE d.index_name = ranked.index_name
                                         AND d.doc_id = ranked.doc_id) THEN 'created' ELSE 'updated' END AS result
FROM ranked WHERE doc_id IS NOT NULL
"""


@job
def source_index_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Source rows missing, stale or extra in the document index."""
    pairs = {"idx-customers": _t(spark, base, CUSTOMERS), "idx-orders": _t(spark, base, ORDERS)}
    return ops.source_index_reconciliation(pairs, _t(spark, base, DOC_INDEX))


SOURCE_INDEX_RECONCILIATION_SQL = """SELECT * FROM (
SELECT 'idx-customers' AS index_name, coalesce(CAST(s.id AS VARCHAR), d.doc_id) AS doc_id,
       coalesce(s.id, TRY_CAST(d.doc_id AS BIGINT)) AS row_id,
       CASE WHEN d.doc_id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
            WHEN NOT (json_valid(d.document) AND json_type(d.document) = 'OBJECT') THEN 'stale'
            WHEN NOT ((json_type(d.document, '$.data.id') IS NULL OR CASE WHEN s.id IS NULL THEN json_type(d.document, '$.data.id') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract(d.document, '$.data.id') AS DECIMAL(38,10)) = CAST(s.id AS DECIMAL(38,10)), false) END)
         AND (json_type(d.document, '$.data.name') IS NULL OR CASE WHEN s.name IS NULL THEN json_type(d.document, '$.data.name') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.name') = 'VARCHAR' AND json_extract_string(d.document, '$.data.name') = s.name, false) END)
         AND (json_type(d.document, '$.data.email') IS NULL OR CASE WHEN s.email IS NULL THEN json_type(d.document, '$.data.email') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.email') = 'VARCHAR' AND json_extract_string(d.document, '$.data.email') = s.email, false) END)
         AND (json_type(d.document, '$.data.country') IS NULL OR CASE WHEN s.country IS NULL THEN json_type(d.document, '$.data.country') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.country') = 'VARCHAR' AND json_extract_string(d.document, '$.data.country') = s.country, false) END)
         AND (json_type(d.document, '$.data.created_at') IS NULL OR CASE WHEN s.created_at IS NULL THEN json_type(d.document, '$.data.created_at') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.created_at') = 'VARCHAR' AND json_extract_string(d.document, '$.data.created_at') = strftime(s.created_at, '%Y-%m-%dT%H:%M:%S.%f'), false) END)
         AND (json_type(d.document, '$.data.updated_at') IS NULL OR CASE WHEN s.updated_at IS NULL THEN json_type(d.document, '$.data.updated_at') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.updated_at') = 'VARCHAR' AND json_extract_string(d.document, '$.data.updated_at') = strftime(s.updated_at, '%Y-%m-%dT%H:%M:%S.%f'), false) END)) THEN 'stale' END AS status
FROM shop_customers s FULL OUTER JOIN (SELECT DISTINCT doc_id, document FROM doc_index WHERE index_name = 'idx-customers') d
  ON d.doc_id = CAST(s.id AS VARCHAR)
UNION ALL
SELECT 'idx-orders' AS index_name, coalesce(CAST(s.id AS VARCHAR), d.doc_id) AS doc_id,
       coalesce(s.id, TRY_CAST(d.doc_id AS BIGINT)) AS row_id,
       CASE WHEN d.doc_id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
            WHEN NOT (json_valid(d.document) AND json_type(d.document) = 'OBJECT') THEN 'stale'
            WHEN NOT ((json_type(d.document, '$.data.id') IS NULL OR CASE WHEN s.id IS NULL THEN json_type(d.document, '$.data.id') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract(d.document, '$.data.id') AS DECIMAL(38,10)) = CAST(s.id AS DECIMAL(38,10)), false) END)
         AND (json_type(d.document, '$.data.customer_id') IS NULL OR CASE WHEN s.customer_id IS NULL THEN json_type(d.document, '$.data.customer_id') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.customer_id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract(d.document, '$.data.customer_id') AS DECIMAL(38,10)) = CAST(s.customer_id AS DECIMAL(38,10)), false) END)
         AND (json_type(d.document, '$.data.product') IS NULL OR CASE WHEN s.product IS NULL THEN json_type(d.document, '$.data.product') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.product') = 'VARCHAR' AND json_extract_string(d.document, '$.data.product') = s.product, false) END)
         AND (json_type(d.document, '$.data.amount') IS NULL OR CASE WHEN s.amount IS NULL THEN json_type(d.document, '$.data.amount') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract(d.document, '$.data.amount') AS DECIMAL(38,10)) = CAST(s.amount AS DECIMAL(38,10)), false) END)
         AND (json_type(d.document, '$.data.status') IS NULL OR CASE WHEN s.status IS NULL THEN json_type(d.document, '$.data.status') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.status') = 'VARCHAR' AND json_extract_string(d.document, '$.data.status') = s.status, false) END)
         AND (json_type(d.document, '$.data.created_at') IS NULL OR CASE WHEN s.created_at IS NULL THEN json_type(d.document, '$.data.created_at') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.created_at') = 'VARCHAR' AND json_extract_string(d.document, '$.data.created_at') = strftime(s.created_at, '%Y-%m-%dT%H:%M:%S.%f'), false) END)
         AND (json_type(d.document, '$.data.updated_at') IS NULL OR CASE WHEN s.updated_at IS NULL THEN json_type(d.document, '$.data.updated_at') = 'NULL' ELSE coalesce(json_type(d.document, '$.data.updated_at') = 'VARCHAR' AND json_extract_string(d.document, '$.data.updated_at') = strftime(s.updated_at, '%Y-%m-%dT%H:%M:%S.%f'), false) END)) THEN 'stale' END AS status
FROM shop_orders s FULL OUTER JOIN (SELECT DISTINCT doc_id, document FROM doc_index WHERE index_name = 'idx-orders') d
  ON d.doc_id = CAST(s.id AS VARCHAR)) WHERE status IS NOT NULL
"""


@job
def table_to_log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Order rows never published, or published more than once, to the orders topic."""
    return ops.table_to_log_reconciliation(_t(spark, base, ORDERS), _t(spark, base, LOG), "db.orders")


TABLE_TO_LOG_RECONCILIATION_SQL = f"""
WITH {q.records('db.orders')},
p AS (SELECT {q.i('js', '$.data.id')} AS row_id, count(*) AS n FROM r GROUP BY 1),
j AS (SELECT coalesce(o.id, p.row_id) AS row_id, coalesce(p.n, 0) AS publications, o.id IS NOT NULL AS in_source
      FROM (SELECT id FROM shop_orders) o FULL OUTER JOIN (SELECT * FROM p WHERE row_id IS NOT NULL) p ON p.row_id = o.id)
SELECT * FROM j WHERE publications <> 1 OR NOT in_source
"""


@job
def keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest mirrored order event per key in a keyed sink."""
    log = _t(spark, base, LOG)
    recs = distinct_records(log.where(F.col("topic") == "east.shop.order-events"), ["key", "value", "timestamp"])
    return ops.keyed_upsert(recs)


def _keyed_upsert_sql(topic: str) -> str:
    return f"""
WITH {q.records(topic)},
v AS (SELECT *, coalesce(nullif({q.text('key')}, ''), topic || '-' || "partition" || '-' || "offset") AS sink_key
      FROM r WHERE {q.is_str('js', '$.event_id')}),
ranked AS ({q.first_in_log_order('sink_key', 'v', latest=True)})
SELECT sink_key, {q.s('js', '$.event_id')} AS event_id, {q.s('js', '$.event_type')} AS event_type,
       "partition", "offset"
FROM ranked WHERE _lo = 1
"""


# Every column but data_json, which is compared parsed (see the tests).
KEYED_UPSERT_SQL = _keyed_upsert_sql("east.shop.order-events")


@job
def cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    """The orders table rebuilt from the change topic."""
    return ops.cdc_apply(_t(spark, base, LOG), "cdc.orders")


CDC_APPLY_SQL = f"""
WITH {q.records('cdc.orders')},
c AS (SELECT *, CASE WHEN value IS NULL THEN 'delete' ELSE {q.s('js', '$.operation')} END AS op
      FROM r WHERE octet_length(key) > 0),
v AS (SELECT * FROM c WHERE op IN ('insert', 'update', 'delete')),
ranked AS ({q.first_in_log_order('key', 'v', latest=True)})
SELECT TRY_CAST(trim({q.text('key')}) AS BIGINT) AS id, {q.i('js', '$.data.customer_id')} AS customer_id,
       {q.s('js', '$.data.product')} AS product, {q.d('js', '$.data.amount')} AS amount,
       {q.s('js', '$.data.status')} AS status
FROM ranked WHERE _lo = 1 AND op <> 'delete' AND TRY_CAST(trim({q.text('key')}) AS BIGINT) IS NOT NULL
"""


@job
def daily_sales_export(spark: SparkSession, base: str) -> DataFrame:
    """Orders and their amount per day, customer country and status, exported with one folder per day.

    The source tables come from the database that the session configures, if any.
    """
    folder = f"{job_dir(spark, 'daily_sales_export')}/sales"
    result = sales.daily_sales(read_source(spark, base, ORDERS), read_source(spark, base, CUSTOMERS))
    sales.export_by_day(result, folder)
    return spark.read.schema(result.schema).parquet(folder).select("day", "country", "status", "orders", "amount")


DAILY_SALES_EXPORT_SQL = r"""
SELECT CAST(o.created_at AS DATE) AS day, lower(regexp_replace(c.country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS country,
       coalesce(o.status, 'pending') AS status, count(*) AS orders, CAST(sum(o.amount) AS DECIMAL(20, 2)) AS amount
FROM shop_orders o LEFT JOIN shop_customers c ON c.id = o.customer_id
GROUP BY 1, 2, 3
"""
