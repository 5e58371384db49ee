"""The mixture runs inside the SQL engine: no Python on its path."""

from logweave.llm import jobs


def test_mixing_needs_no_python(spark, sf_dir):
    plan = jobs.mix_sources(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_mixing_deals_no_rows_by_source_alone(spark, sf_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if all tables were large
    try:
        plan = jobs.mix_sources(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert joins and all("_bucket" in line for line in joins)
