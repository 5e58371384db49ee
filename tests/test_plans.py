"""Physical plans keep the shape the jobs are designed for at scale."""

import importlib
import pkgutil

import pytest

import logweave.plans as plans_pkg

# Jobs that run streams or write state while building their result are left out: their
# plans are checked through the operators they share with the batch jobs.
_RUNS_WHEN_BUILT = {"streams"}

# The only jobs with a Python stage: the per-text replay of top-k snapshots.
PYTHON_JOBS = {"top_words_snapshots", "dispatch_outputs"}

# Windows without a partition key, each over input that is already reduced: the ten rows
# of a top-ten (rank numbering), or per-bucket totals of a bucketed numbering.
UNPARTITIONED_WINDOW_JOBS = {"top_words", "incremental_extract", "top_words_snapshots", "dispatch_outputs"}

# Jobs reading a single topic, whose topic filter must reach the Parquet scan.
SINGLE_TOPIC_JOBS = ["log_scan", "log_seek", "log_replay", "log_take", "log_assign", "decode_records",
                     "unwrap_envelope", "schema_upcast", "clean_words", "word_count", "top_words", "enrich_text",
                     "running_word_count", "key_history", "order_version_history", "dedupe_events", "log_compact", "cdc_apply",
                     "keyed_upsert", "fan_out", "keyed_lines", "table_to_log_reconciliation", "offset_reset"]


def _jobs():
    out = {}
    for m in pkgutil.iter_modules(plans_pkg.__path__):
        if m.name in _RUNS_WHEN_BUILT or m.name == "sqlparts":
            continue
        mod = importlib.import_module(f"logweave.plans.{m.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__wrapped__", None) is not None and fn.__module__ == mod.__name__:
                out[name] = fn
    return out


JOBS = _jobs()


@pytest.fixture(scope="module")
def plans(spark, sf_dir):
    return {name: fn(spark, sf_dir)._jdf.queryExecution().executedPlan().toString() for name, fn in JOBS.items()}


def _unpartitioned_windows(plan: str) -> int:
    """Window specs whose first item is an ordering (or the frame): no partition key."""
    count = 0
    for spec in plan.split("windowspecdefinition(")[1:]:
        first = spec.split(", ")[0]
        count += first.startswith("specifiedwindowframe") or " ASC " in first or " DESC " in first
    return count


def test_no_cartesian_products(plans):
    bad = [n for n, p in plans.items() if "CartesianProduct" in p or "BroadcastNestedLoopJoin" in p]
    assert bad == []


def test_python_stages_only_in_snapshot_jobs(plans):
    markers = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")
    assert {n for n, p in plans.items() if any(m in p for m in markers)} == PYTHON_JOBS


def test_unpartitioned_windows_only_over_reduced_input(plans):
    assert {n for n, p in plans.items() if _unpartitioned_windows(p)} == UNPARTITIONED_WINDOW_JOBS


@pytest.mark.parametrize("name", SINGLE_TOPIC_JOBS)
def test_topic_filter_reaches_the_scan(plans, name):
    assert "EqualTo(topic," in plans[name]


def test_log_reads_prune_columns(plans):
    # Reading offsets and bounds never loads record values.
    for name in ["partition_bounds", "topic_totals", "topic_inventory", "consumer_lag", "lag_summary"]:
        schemas = [part.split("\n")[0] for part in plans[name].split("ReadSchema: ")[1:]]
        assert schemas and all("value:binary" not in sch for sch in schemas), name
