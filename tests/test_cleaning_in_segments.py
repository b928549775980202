"""Transactions cleaned within their segments: the same rows, shuffled once."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from shoplens.operators import cleansing as C
from shoplens.operators import transactions as T
from shoplens.plans import jobs

RAW = ("transaction_id bigint, customer_id bigint, transaction_date string, "
       "amount decimal(12,2), complete_status string")
CUSTOMERS = ("customer_id bigint, first_name string, last_name string, email string, "
             "phone string, signup_date string, tier string")
DATES = ["2023-01-05", "2023/01/05", "01-05-2023", "2023-02-10", " 2023-02-10", "soon", "", None]


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up transactions with many repeats, repeated ids and NULLs in every column."""
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, 1, 1, 1, 2, 3, 4]),
             rng.choice(DATES), rng.choice([None, Decimal("5.00"), Decimal("7.10")]),
             rng.choice(["complete", "PENDING", None])) for _ in range(600)]
    out = tempfile.mkdtemp(prefix="shoplens-segments-")
    spark.createDataFrame(rows, RAW).write.parquet(f"{out}/transactions_raw.parquet")
    people = [(i, "A", "B", None, None, None, "Gold") for i in (1, 1, 2, 3, 9, None)]
    spark.createDataFrame(people, CUSTOMERS).write.parquet(f"{out}/customers_raw.parquet")
    return out


def bag(df):
    return Counter(map(tuple, df.collect()))


def shuffles(df):
    """Partitionings of the shuffles that ran for the rows of ``df``."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"(?<!Reused)Exchange (\w+partitioning)\((\w+)", plan)


@pytest.mark.parametrize("hot_rows", [1, 60, 10 ** 12])
@pytest.mark.parametrize("ordered", [True, False])
def test_same_rows_as_plain_cleaning(spark, folder, hot_rows, ordered):
    raw = spark.read.parquet(f"{folder}/transactions_raw.parquet")
    found = C.clean_transactions(raw, T.hot_customers(raw, hot_rows), ordered)
    assert bag(found.select(*C.TRANSACTION_COLUMNS)) == bag(C.clean_transactions(raw))


@pytest.mark.parametrize("hot_rows", ["1", "60", "100000"])
def test_analyses_equal_those_of_plain_cleaning(spark, folder, hot_rows):
    txns, people = jobs._clean_txns(spark, folder), jobs._clean_customers(spark, folder)
    spark.conf.set(T.HOT_ROWS_SETTING, hot_rows)
    try:
        found = jobs.moving_average_3(spark, folder).collect()
        profile = bag(jobs.customer_activity_profile(spark, folder))
    finally:
        spark.conf.unset(T.HOT_ROWS_SETTING)
    assert Counter(found) == Counter(T.moving_average(txns).collect())
    key = [tuple((v is not None, v) for v in (r.customer_id, r.transaction_date,
                                              r.transaction_id, r.amount)) for r in found]
    assert key == sorted(key)
    assert profile == bag(T.customer_activity_profile(people, txns, T.transaction_gaps(txns)))


def test_moving_average_shuffles_rows_once(spark, folder):
    assert shuffles(jobs.moving_average_3(spark, folder)) == [("rangepartitioning", "_segment")]


def test_activity_profile_shuffles_transactions_once(spark, folder):
    """Spend and gaps of a customer come from the same shuffled rows."""
    found = shuffles(jobs.customer_activity_profile(spark, folder))
    assert [by for by in found if by[1] != "customer_id"] == [("hashpartitioning", "_segment")]
