"""Every job with SQL beside it must return exactly what the SQL returns in DuckDB."""

import importlib
import pkgutil

import pytest

import logweave.plans as plans_pkg
from conftest import rows_of_duck, rows_of_spark


def _pairs():
    out = []
    for m in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"logweave.plans.{m.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    cols = [d[0] for d in duck.execute(sql).description]
    got = job(spark, sf_dir).select(*cols)
    want = rows_of_duck(duck, sql)
    have = rows_of_spark(got)
    assert len(have) == len(want)
    assert have == want


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    """The same check over a small copy of the tables with nulls, repeated rows and repeated keys."""
    cols = [d[0] for d in duck_odd.execute(sql).description]
    got = job(spark, odd_dir).select(*cols)
    assert rows_of_spark(got) == rows_of_duck(duck_odd, sql)
