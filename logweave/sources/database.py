"""Source tables from the relational database they live in, read in parallel by ranges of their id.

Without a database configured, the same tables are read from a folder of Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.sources.tables import read_table

SETTINGS = "spark.logweave.jdbc."
ROWS_PER_RANGE = 1_000_000


def database_settings(spark: SparkSession) -> dict:
    """The session's settings under ``spark.logweave.jdbc.`` (url, user, driver...); empty without a database."""
    return {k[len(SETTINGS):]: v for k, v in spark.sparkContext.getConf().getAll() if k.startswith(SETTINGS)}


def range_options(table: str, first: int | None, last: int | None, rows: int, column: str = "id",
                  rows_per_range: int = ROWS_PER_RANGE, most_ranges: int = 200) -> dict:
    """Reader options that split ``table`` into ranges of ``column`` of about equal width.

    ``most_ranges`` bounds the connections the database has to serve at once. Rows outside the bounds,
    added since they were asked for, fall into the outer ranges.
    """
    if first is None or last is None or rows <= rows_per_range:
        return {"dbtable": table}
    ranges = min(most_ranges, last - first + 1, -(-rows // rows_per_range))
    return {"dbtable": table, "partitionColumn": column, "lowerBound": str(first), "upperBound": str(last + 1),
            "numPartitions": str(ranges)}


def read_source(spark: SparkSession, base: str, table: str, column: str = "id") -> DataFrame:
    """A source table: from the configured database, else ``<base>/<table>.parquet``."""
    settings = database_settings(spark)
    if not settings:
        return read_table(spark, base, table)
    reader = spark.read.format("jdbc").options(**{"fetchsize": "10000", **settings})
    bounds = reader.option("query", f"SELECT min({column}) AS a, max({column}) AS b, count(*) AS n FROM {table}").load().first()
    reader = spark.read.format("jdbc").options(**{"fetchsize": "10000", **settings})
    return reader.options(**range_options(table, bounds[0], bounds[1], int(bounds[2]), column)).load()
