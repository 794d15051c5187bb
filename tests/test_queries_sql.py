"""Every query with a SQL statement beside it returns the same rows as
DuckDB running that statement, on the 0.01 scale and on the odd tables
(nulls, copies, repeated keys)."""

import importlib
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from sql_compare import compare, duck

MODULES = ["alerts", "rolling", "windows", "readings", "ingest", "words", "jobs", "streams", "maintenance"]
# Queries whose SQL constant carries another name.
ALIASES = {"word_totals": "WORD_COUNT_SQL"}


def pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"heatline.plans.{m}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            sql_name = ALIASES.get(name, f"{name.upper()}_SQL")
            if isinstance(getattr(mod, sql_name, None), str):
                out.append((m, name, sql_name))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql_name", pairs())
def test_query_matches_sql(spark, data_dir, scale, module, name, sql_name):
    folder = os.path.join(data_dir, scale)
    mod = importlib.import_module(f"heatline.plans.{module}")
    ok, n_got, n_exp = compare(getattr(mod, name)(spark, folder), duck(folder), getattr(mod, sql_name))
    assert ok, (name, n_got, n_exp)
