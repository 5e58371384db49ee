"""logweave: event-log, sync and stream-analytics jobs written as Spark DataFrame operators.

A *log* is an ordinary DataFrame in the shape of Spark's Kafka source
(``topic, partition, offset, key, value, timestamp, timestampType, headers``), so the
same operator runs on a live topic, a Parquet table or a file stream.

Layout:

* ``logweave.sources``   - readers for logs and relational source tables
* ``logweave.functions`` - column expressions (JSON typing, text cleaning, key hashing, ordering)
* ``logweave.operators`` - batch operators, plain functions from DataFrames to DataFrames
* ``logweave.streaming`` - Structured Streaming jobs built on the batch operators
* ``logweave.plans``     - ready-made jobs binding operators to a folder of tables
"""

__all__ = ["session"]
