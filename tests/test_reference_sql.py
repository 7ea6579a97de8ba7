"""Every job that carries reference SQL (a ``<NAME>_SQL`` constant beside it) must
return the rows that SQL returns in DuckDB, on the sf0.01 tables and on the small
tables with nulls, repeated rows and repeated keys."""

import importlib
import pkgutil

import pytest

import starforge.jobs
from tests.support import assert_same_rows

ORDERED = {"open_request_aging", "monthly_trend"}


def _pairs():
    out = []
    for m in pkgutil.iter_modules(starforge.jobs.__path__):
        mod = importlib.import_module(f"starforge.jobs.{m.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append(pytest.param(getattr(mod, job), getattr(mod, name), id=job))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=job.__name__ in ORDERED)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd, ordered=job.__name__ in ORDERED)
