"""Every query that has oracle SQL equals it on the smallest tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from tests.compare import diff, duck_connection

PLAN_MODULES = ("quotes", "fundamentals", "analysis", "volatility", "sentiment", "panels", "forum", "streams", "raw_schema", "screening")


def _cases():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"marketlens.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower(), name))
    return out


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck_connection(d)


@pytest.mark.parametrize("module,query,sql_name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_oracle(spark, tables, module, query, sql_name):
    d, con = tables
    mod = importlib.import_module(f"marketlens.plans.{module}")
    result = getattr(mod, query)(spark, d)
    assert diff(result, con, getattr(mod, sql_name)) == ""
