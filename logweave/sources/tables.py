"""Loading the platform's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Loading is lazy: Catalyst prunes columns and
pushes filters into the scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG = "log_records"
SEND_ATTEMPTS = "send_attempts"
CONSUMER_READS = "consumer_reads"
GROUP_COMMITS = "group_commits"
CUSTOMERS = "shop_customers"
ORDERS = "shop_orders"
DOC_INDEX = "doc_index"
MIRROR_CHECKPOINTS = "mirror_checkpoints"
TOPIC_SETTINGS = "topic_settings"
GROUP_POLLS = "group_polls"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
