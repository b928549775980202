"""Each report equals its reference SQL (run by DuckDB) on the test tables.

The tables are the small scale factor and the ``odd`` copy, which carries
NULLs, repeated rows and repeated keys. Rows are compared as multisets;
doubles to nine significant digits.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from shoplens.operators.reference_sql import available, reference_sql
from shoplens.plans import jobs

TABLES = ("dim_customers", "dim_products", "fact_sales", "customers_raw", "transactions_raw",
          "tier_extracts", "events")


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date()
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _folders(root):
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, duck, name):
    for folder, con in duck.items():
        want = con.execute(reference_sql(name)).fetchall()
        df = getattr(jobs, name)(spark, folder)
        got = [tuple(r) for r in df.collect()]
        assert len(got) == len(want), (folder, name)
        missing = _bag(want) - _bag(got)
        extra = _bag(got) - _bag(want)
        assert not missing and not extra, (folder, name, list(missing.items())[:5],
                                           list(extra.items())[:5])
