"""Properties: the Spark plans equal their literal definitions on random inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as Dec

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import cleansing, sales, transactions
from shoplens.sources.tables import Tables

TXNS = "transaction_id bigint, customer_id bigint, amount decimal(12,2), transaction_date date"
RAW = ("transaction_id bigint, customer_id bigint, transaction_date string, "
       "amount decimal(12,2), complete_status string")

txn_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 30)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.sampled_from([Dec("1.00"), Dec("2.50"), Dec("9.99")])),
    st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2023, 3, 31)))),
    max_size=25)

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@SLOW
@given(rows=txn_rows)
def test_gaps_equal_self_join(spark, rows):
    df = spark.createDataFrame(rows, TXNS).filter(F.col("customer_id").isNotNull())
    order = transactions.row_order(df)
    numbered = df.withColumn("rn", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*order)))
    a, b = numbered.alias("a"), numbered.alias("b")
    literal = (a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                      & (F.col("b.rn") == F.col("a.rn") + 1))
               .select(F.col("a.customer_id").alias("customer_id"),
                       F.col("a.transaction_date").alias("current_txn"),
                       F.col("b.transaction_date").alias("next_txn")))
    assert bag(transactions.transaction_gaps(df), ["customer_id", "current_txn", "next_txn"]) \
        == bag(literal)


raw_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 12)),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from(["2023-01-01", "2023/01/01", "01-02-2023", "x"])),
    st.one_of(st.none(), st.sampled_from([Dec("1.00"), Dec("2.00")])),
    st.one_of(st.none(), st.sampled_from(["COMPLETE", "pending", " x"]))),
    max_size=25)


@SLOW
@given(rows=raw_rows)
def test_dedup_equals_anti_join_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, RAW)
    a, b = df.alias("a"), df.alias("b")
    cond = ((F.col("a.customer_id") == F.col("b.customer_id"))
            & (F.col("a.amount") == F.col("b.amount"))
            & (F.col("a.transaction_date") == F.col("b.transaction_date"))
            & (F.col("a.transaction_id") > F.col("b.transaction_id")))
    once = cleansing.dedup_keep_lowest(df)
    assert bag(once) == bag(a.join(b, cond, "left_anti"))
    assert bag(cleansing.dedup_keep_lowest(once)) == bag(once)


def test_text_cleaning_is_idempotent(spark):
    people = spark.createDataFrame(
        [(1, "  aLICE ", " ", " A@x.org ", " 5 "), (2, None, "", None, None)],
        "customer_id bigint, first_name string, last_name string, email string, phone string")
    cols = ("first_name", "last_name", "email")
    once = cleansing.fill_placeholder(cleansing.trim_columns(people, cols + ("phone",)), cols)
    twice = cleansing.fill_placeholder(cleansing.trim_columns(once, cols + ("phone",)), cols)
    assert bag(once) == bag(twice)


def test_imputation_leaves_values_alone(spark, data_root):
    raw = Tables(spark, f"{data_root}/sf0.01").transactions_raw
    imputed = cleansing.impute_mean(raw)
    joined = raw.alias("r").join(imputed.alias("i"),
                                 F.col("r.transaction_id") == F.col("i.transaction_id"))
    changed = joined.filter(F.col("r.amount").isNotNull()
                            & (F.col("r.amount") != F.col("i.amount"))).count()
    assert changed == 0
    assert imputed.filter(F.col("amount").isNull()).count() == 0


def test_running_total_and_partitioning(spark, data_root):
    facts = Tables(spark, f"{data_root}/sf0.01").fact_sales
    last = sales.running_sales(facts, "year").orderBy(F.desc("order_date")).first()
    total = sales.monthly_sales_trend(facts).agg(F.sum("total_sales")).first()[0]
    assert last.running_total_sales == total
    shuffled = facts.repartition(13, "order_number")
    assert bag(sales.monthly_category_sales(shuffled, Tables(
        spark, f"{data_root}/sf0.01").dim_products)) == bag(sales.monthly_category_sales(
            facts, Tables(spark, f"{data_root}/sf0.01").dim_products))
