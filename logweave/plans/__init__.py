"""Ready-made jobs: each binds operators to a folder of the platform's tables.

Every job is a function ``(spark, folder) -> DataFrame``. Where a job's result can be
stated in SQL, the SQL sits beside it as a constant named ``<JOB>_SQL``; it is written for
DuckDB over the same tables (registered as views under their table names) and serves as
an independent check of the Spark plan.
"""

import functools

from logweave.functions.json import allow_repeated_keys


def job(fn):
    """Mark a job entry point. Jobs read and write times as UTC (the platform's convention),
    so the session time zone is set to UTC before the job builds its plan."""
    @functools.wraps(fn)
    def run(spark, base):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        allow_repeated_keys(spark)
        return fn(spark, base)
    return run
