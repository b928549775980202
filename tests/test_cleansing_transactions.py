"""Cleaners and per-customer window analyses on small hand-made tables.

All names, e-mail addresses and phone numbers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleansing as C
from shoplens.operators import transactions as T
from tests.conftest import rows

D = dt.date

RAW_CUSTOMERS = "customer_id bigint, first_name string, last_name string, email string, " \
                "phone string, signup_date string, tier string"
RAW_TXNS = "transaction_id bigint, customer_id bigint, transaction_date string, " \
           "amount decimal(12,2), complete_status string"
TXNS = "transaction_id bigint, customer_id bigint, amount decimal(12,2), transaction_date date"


@pytest.fixture(scope="module")
def customers_raw(spark):
    return spark.createDataFrame([
        (1, "  aLICE ", "o'NEIL", " A@example.com ", " 555-0101 ", "2023/1/5", "Gold"),
        (2, "   ", None, "", None, "03-04-2023", "Gold"),
        (3, "mARY ann", "SMITH-JONES", "m@example.com", "  ", "2023-02-30", "Gold"),
        (4, "bo", "li", None, "555-0104", "2023-12-31", "Silver"),
        (5, "cy", "wu", "c@example.com", "555-0105", None, "Silver"),
        (6, "\tdan", "ZE", "d@example.com", "1", " 2023-5-7 ", "Bronze"),
        (7, "ed", "ox", "e@example.com", "2", "23-05-07", "Bronze"),
        (8, "fi", "oy", "f@example.com", "3", "2023-05-01 10:00", "Bronze"),
        (9, "gu", "pi", "g@example.com", "4", "unknown", "Bronze"),
    ], RAW_CUSTOMERS)


def test_clean_customers(customers_raw):
    out = C.clean_customers(customers_raw)
    assert out.columns == list(C.CUSTOMER_COLUMNS)
    assert rows(out) == [
        (1, "Alice", "O'neil", "A@example.com", "555-0101", D(2023, 1, 5), "Gold"),
        (2, "Unknown", "Unknown", "Unknown", None, D(2023, 4, 3), "Gold"),
        (3, "Mary ann", "Smith-jones", "m@example.com", "", None, "Gold"),
        (4, "Bo", "Li", "Unknown", "555-0104", D(2023, 12, 31), "Silver"),
        (5, "Cy", "Wu", "c@example.com", "555-0105", None, "Silver"),
        (6, "\tdan", "Ze", "d@example.com", "1", D(2023, 5, 7), "Bronze"),
        (7, "Ed", "Ox", "e@example.com", "2", None, "Bronze"),
        (8, "Fi", "Oy", "f@example.com", "3", None, "Bronze"),
        (9, "Gu", "Pi", "g@example.com", "4", None, "Bronze"),
    ]


@pytest.fixture(scope="module")
def txns_raw(spark):
    return spark.createDataFrame([
        (1, 1, "2023-01-01", Dec("10.00"), "COMPLETE"),
        (2, 1, "2023-01-01", Dec("10.00"), "pending"),
        (3, 1, "2023/01/01", Dec("10.00"), "complete"),
        (4, 2, "03-04-2023", None, "pENDING"),
        (5, 2, "03-04-2023", None, None),
        (6, None, "2023-02-01", Dec("35.00"), "failed"),
        (7, None, "2023-02-01", Dec("35.00"), None),
        (8, 3, "soon", Dec("20.03"), "complete"),
    ], RAW_TXNS)


def test_duplicate_report(txns_raw):
    assert rows(C.duplicate_transactions_report(txns_raw)) == [
        (None, Dec("35.00"), "2023-02-01", 2),
        (1, Dec("10.00"), "2023-01-01", 2),
        (2, Dec("20.01"), "03-04-2023", 2)]


def test_clean_transactions(txns_raw):
    out = C.clean_transactions(txns_raw)
    assert out.columns == list(C.TRANSACTION_COLUMNS)
    assert rows(out) == [
        (1, 1, Dec("10.00"), "Complete", D(2023, 1, 1)),
        (3, 1, Dec("10.00"), "Complete", D(2023, 1, 1)),
        (4, 2, Dec("20.01"), "Pending", D(2023, 3, 4)),
        (6, None, Dec("35.00"), "Failed", D(2023, 2, 1)),
        (7, None, Dec("35.00"), None, D(2023, 2, 1)),
        (8, 3, Dec("20.03"), "Complete", None)]


def test_dedup_equals_literal_anti_join(spark, txns_raw):
    """The grouped-minimum delete equals the self-join delete it replaces."""
    df = C.fix_status_and_impute(txns_raw)
    a, b = df.alias("a"), df.alias("b")
    cond = ((F.col("a.customer_id") == F.col("b.customer_id"))
            & (F.col("a.amount") == F.col("b.amount"))
            & (F.col("a.transaction_date") == F.col("b.transaction_date"))
            & (F.col("a.transaction_id") > F.col("b.transaction_id")))
    literal = a.join(b, cond, "left_anti")
    assert rows(C.dedup_keep_lowest(df)) == rows(literal)


def test_all_null_amount_stays_null(spark):
    df = spark.createDataFrame([(1, 1, "2023-01-01", None, "x")], RAW_TXNS)
    assert C.clean_transactions(df).collect()[0].amount is None


@pytest.fixture(scope="module")
def txns(spark):
    return spark.createDataFrame([
        (1, 1, Dec("10.00"), D(2023, 1, 1)), (2, 1, Dec("10.01"), D(2023, 1, 31)),
        (3, 1, Dec("40.00"), D(2023, 3, 3)), (4, 1, None, D(2023, 3, 3)),
        (5, 2, Dec("20.00"), None), (6, 2, Dec("20.00"), None),
        (7, 2, Dec("20.01"), D(2023, 5, 1)), (8, 3, Dec("100.00"), D(2023, 6, 1)),
        (9, 4, Dec("5.00"), D(2023, 6, 1)), (10, None, Dec("1.00"), D(2023, 1, 1)),
        (11, None, Dec("2.00"), D(2023, 6, 1)),
    ], TXNS)


def test_gaps_and_status(txns):
    gaps = T.transaction_gaps(txns)
    assert rows(gaps) == [
        (1, D(2023, 1, 1), D(2023, 1, 31), 30), (1, D(2023, 1, 31), D(2023, 3, 3), 31),
        (1, D(2023, 3, 3), D(2023, 3, 3), 0), (2, None, None, None), (2, None, D(2023, 5, 1), None)]
    assert rows(T.activity_status(gaps)) == [
        (1, "IRREGULAR"), (1, "REGULAR"), (1, "REGULAR"), (2, "REGULAR"), (2, "REGULAR")]


def test_period_over_period_and_moving_average(txns):
    pop = {r.transaction_id: (r.prev_amount, r.change_amount)
           for r in T.period_over_period(txns).collect()}
    mov = {r.transaction_id: r.moving_avg_3 for r in T.moving_average(txns).collect()}
    expected = {1: (None, None, "10.00"), 2: ("10.00", "0.01", "10.01"),
                3: ("10.01", "29.99", "20.00"), 4: ("40.00", None, "25.01"),
                5: (None, None, "20.00"), 6: ("20.00", "0.00", "20.00"),
                7: ("20.00", "0.01", "20.00"), 8: (None, None, "100.00"),
                9: (None, None, "5.00"), 10: (None, None, "1.00"), 11: ("1.00", "1.00", "1.50")}
    for tid, (prev, change, avg) in expected.items():
        as_dec = (lambda v: None if v is None else Dec(v))
        assert pop[tid] == (as_dec(prev), as_dec(change)), tid
        assert mov[tid] == Dec(avg), tid


@pytest.mark.parametrize("analysis", [T.period_over_period, T.moving_average])
def test_tables_to_be_stored_are_not_sorted(txns, analysis):
    stored = analysis(txns, ordered=False)
    assert rows(stored) == rows(analysis(txns))
    assert "rangepartitioning" not in stored._jdf.queryExecution().executedPlan().toString()


def test_tier_spend_rank(customers_raw, txns):
    customers = C.clean_customers(customers_raw)
    out = T.tier_spend_rank(customers, txns)
    assert rows(out, ["customer_id", "amount", "tier", "tier_rank"]) == [
        (1, Dec("60.01"), "Gold", 1), (2, Dec("60.01"), "Gold", 1),
        (3, Dec("100.00"), "Gold", 2), (4, Dec("5.00"), "Silver", 1)]


def test_dense_rank_by_ranges_matches_window(spark):
    from pyspark.sql import Window
    values = list(range(-120, 300)) * 2 + [None, 10 ** 9, 10 ** 9 + 1, -(10 ** 12)]
    data = [(t, v) for t in ("a", "b", None) for v in values]
    df = spark.createDataFrame(data, "tier string, v bigint")
    got = T.dense_rank_by_ranges(df, "tier", "v", "r", digits=1)
    want = df.withColumn("r", F.dense_rank().over(
        Window.partitionBy("tier").orderBy(F.col("v").asc_nulls_first())))
    assert rows(got, ["tier", "v", "r"]) == rows(want, ["tier", "v", "r"])
    cents = [Dec(x) for x in ("-1.50", "-0.50", "-0.01", "0.00", "0.30", "0.99", "1.00",
                              "9.99", "10.00", "99.99", "100.00", "100.00", "123456.78")]
    dec = spark.createDataFrame([("a", v) for v in cents], "tier string, v decimal(22,2)")
    got = T.dense_rank_by_ranges(dec, "tier", "v", "r")
    assert [r.r for r in got.orderBy("v").collect()] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11,
                                                         12]


def test_activity_profile_and_share(spark, customers_raw, txns):
    customers = C.clean_customers(customers_raw)
    gaps = T.transaction_gaps(txns)
    prof = {r.customer_id: r for r in T.customer_activity_profile(customers, txns, gaps).collect()}
    assert prof[1].txn_count == 4 and prof[1].irregular_gaps == 1 and prof[1].max_gap_days == 31
    assert prof[5].txn_count == 0 and prof[5].total_amount is None and prof[5].irregular_gaps == 0
    share = rows(T.irregular_activity_share(customers, gaps))
    assert share == [("Gold", 2023, 4, 1, 0.25)]
