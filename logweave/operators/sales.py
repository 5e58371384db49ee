"""Sales per day from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_STATUS = "pending"  # what the source gives an order without a status


def daily_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and their amount per day of creation, country of the customer and status.

    Every order counts. Countries are lower-cased and trimmed of white space; an order whose customer
    does not exist has none. Orders are added up by customer before the join, so a customer with a
    large share of them is one row per day and status there.
    """
    per = (orders.groupBy(F.to_date("created_at").alias("day"), "customer_id", F.coalesce("status", F.lit(DEFAULT_STATUS)).alias("status"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    country = F.lower(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    return (per.join(customers.select(F.col("id").alias("customer_id"), country.alias("country")), "customer_id", "left")
            .groupBy("day", "country", "status")
            .agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("amount")))


def export_by_day(sales: DataFrame, path: str) -> None:
    """Write one folder per day, so that a day can be read or replaced alone."""
    sales.repartition("day").sortWithinPartitions("country", "status").write.partitionBy("day").parquet(path)
