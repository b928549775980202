"""Edge cases: empty inputs, negative means, skipped years, repeated anchors."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.functions.expressions import int_mean, mean_half_up
from shoplens.operators import cleansing, sales, transactions

D = dt.date
FACTS = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
         "shipping_date date, due_date date, sales_amount int, quantity smallint, price int")
RAW = ("transaction_id bigint, customer_id bigint, transaction_date string, "
       "amount decimal(12,2), complete_status string")
CUSTOMERS_RAW = ("customer_id bigint, first_name string, last_name string, email string, "
                 "phone string, signup_date string, tier string")


def test_empty_inputs(spark):
    facts = spark.createDataFrame([], FACTS)
    products = spark.createDataFrame([], "product_key bigint, product_name string, "
                                         "category string, cost int")
    customers = spark.createDataFrame([], "customer_key bigint")
    for df in (sales.monthly_sales_trend(facts), sales.running_sales(facts),
               sales.product_performance(facts, products), sales.category_share(facts, products),
               sales.product_cost_bands(products), sales.customer_spending(facts, customers),
               sales.monthly_category_sales(facts, products),
               sales.customer_cohort_retention(facts), sales.shipping_performance(facts)):
        assert df.count() == 0
    raw = spark.createDataFrame([], RAW)
    txns = cleansing.clean_transactions(raw)
    assert txns.count() == 0
    assert transactions.transaction_gaps(txns).count() == 0
    assert transactions.moving_average(txns).count() == 0
    people = cleansing.clean_customers(spark.createDataFrame([], CUSTOMERS_RAW))
    assert transactions.tier_spend_rank(people, txns).count() == 0


def test_integer_means_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1, -7), (1, 0), (2, 7), (2, 0), (3, None)], "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(int_mean("v").alias("m")).collect()}
    assert got == {1: -3, 2: 3, 3: None}
    halves = spark.createDataFrame([(-1, 2), (1, 2), (-3, 2), (5, 0)], "s int, n int")
    rounded = [r[0] for r in halves.select(
        mean_half_up(F.col("s").cast("decimal(12,2)") / 100, F.col("n"))).collect()]
    assert [str(v) if v is not None else None for v in rounded] == ["-0.01", "0.01", "-0.02",
                                                                      None]


def test_previous_year_skips_missing_years(spark):
    facts = spark.createDataFrame([
        ("SO1", 1, 1, D(2020, 5, 1), None, None, 100, 1, 100),
        ("SO2", 1, 1, D(2022, 5, 1), None, None, 80, 1, 80),
        ("SO3", 1, 1, D(2023, 5, 1), None, None, 80, 1, 80)], FACTS)
    products = spark.createDataFrame([(1, "Wheel", "Components", 50)],
                                     "product_key bigint, product_name string, "
                                     "category string, cost int")
    rows = {r.order_year: r for r in sales.product_performance(facts, products).collect()}
    assert rows[2022].py_sales == 100 and rows[2022].py_change == "Decrease"
    assert rows[2023].py_change == "No change" and rows[2020].avg_sales == 86
