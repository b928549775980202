"""Star-schema reports on small hand-made tables with hand-derived results.

The tables cover a 12-month lifespan shorter than a year, spends of 5000
and 5001, an undated sale, orphan keys, a quantity above 127, a customer
with no sales, every cost band edge and a NULL cost.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import sales as S
from tests.conftest import rows

D = dt.date

FACT_SCHEMA = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
               "sales_amount int, quantity smallint, price int")


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,)], "customer_key bigint")
    products = spark.createDataFrame(
        [(1, "Road Bike", "Bikes", 1000), (2, "Helmet", "Accessories", 99),
         (3, "Jersey", "Clothing", 100), (4, "Frame", "Components", 500),
         (5, "Fork", "Components", 501), (6, "Tandem", "Bikes", 1001),
         (7, "Sticker", "Accessories", None)],
        "product_key bigint, product_name string, category string, cost int")
    facts = spark.createDataFrame(
        [("SO1", 1, 1, D(2022, 1, 31), 3000, 1, 3000),
         ("SO2", 1, 1, D(2023, 1, 1), 2001, 1, 2001),
         ("SO3", 1, 2, D(2022, 1, 15), 4900, 1, 4900),
         ("SO4", 2, 2, D(2023, 1, 20), 100, 2, 50),
         ("SO5", 2, 3, D(2022, 6, 1), 100, 5, 20),
         ("SO6", 3, 3, None, 1899, 1, 1899),
         ("SO7", 99, 99, D(2023, 3, 1), 400, 200, 2),
         ("SO8", 98, 3, D(2022, 6, 2), 100, 1, 100)], FACT_SCHEMA)
    return facts, products, customers


def test_monthly_sales_trend(star):
    facts, _, _ = star
    out = S.monthly_sales_trend(facts)
    assert [f.dataType.simpleString() for f in out.schema] == ["int", "int", "bigint", "bigint",
                                                                "bigint"]
    assert [tuple(r) for r in out.collect()] == [
        (2022, 1, 7900, 2, 2), (2022, 6, 200, 1, 6), (2023, 1, 2101, 2, 3), (2023, 3, 400, 1, 200)]


def test_running_sales_by_year(star):
    facts, _, _ = star
    out = S.running_sales(facts, "year")
    assert [tuple(r) for r in out.collect()] == [
        (D(2022, 1, 1), 8100, 8100, 2005), (D(2023, 1, 1), 2501, 10601, 1344)]


def test_product_performance(star):
    facts, products, _ = star
    out = S.product_performance(facts, products)
    assert [tuple(r) for r in out.collect()] == [
        (2022, None, 100, 250, -150, "Below AVG", None, None, "No change"),
        (2023, None, 400, 250, 150, "Above AVG", 100, 300, "Increase"),
        (2022, "Helmet", 100, 100, 0, "AVG", None, None, "No change"),
        (2023, "Helmet", 100, 100, 0, "AVG", 100, 0, "No change"),
        (2022, "Road Bike", 7900, 4950, 2950, "Above AVG", None, None, "No change"),
        (2023, "Road Bike", 2001, 4950, -2949, "Below AVG", 7900, -5899, "Decrease")]


def test_category_share(star):
    facts, products, _ = star
    out = S.category_share(facts, products)
    assert [tuple(r) for r in out.collect()] == [
        ("Bikes", 9901, 12500, "79.21%"), ("Clothing", 1899, 12500, "15.19%"),
        (None, 500, 12500, "4%"), ("Accessories", 200, 12500, "1.6%")]


def test_product_cost_bands(star):
    _, products, _ = star
    assert rows(S.product_cost_bands(products)) == [
        ("100-500", 2), ("500-1000", 2), ("Above 1000", 2), ("Below 100", 1)]


def test_customer_spending_and_segments(star):
    facts, _, customers = star
    spending = S.customer_spending(facts, customers)
    assert rows(spending) == [
        (None, 400, D(2023, 3, 1), D(2023, 3, 1), 0),
        (1, 5001, D(2022, 1, 31), D(2023, 1, 1), 12),
        (2, 5000, D(2022, 1, 15), D(2023, 1, 20), 12),
        (3, 2099, D(2022, 6, 1), D(2022, 6, 2), 0)]
    assert rows(S.customer_segments(spending)) == [("New", 1), ("Regular", 1), ("VIP", 1)]


def test_repeated_dimension_key_multiplies_facts(spark, star):
    facts, products, customers = star
    doubled = customers.unionByName(spark.createDataFrame([(1,)], "customer_key bigint"))
    spending = dict((r[0], r[1]) for r in S.customer_spending(facts, doubled).collect())
    assert spending[1] == 2 * 5001
    dup_products = products.unionByName(products.filter("product_key = 2"))
    share = dict((r[0], r[1]) for r in S.category_share(facts, dup_products).collect())
    assert share["Accessories"] == 400


def test_percent_text_edges(spark):
    from pyspark.sql import functions as F

    from shoplens.functions.expressions import percent_text
    df = spark.createDataFrame([(1, 8), (None, 8), (5, 0), (1, 3), (2, 3), (8, 8), (-1, 8)],
                               "a bigint, b bigint")
    got = [r[0] for r in df.select(percent_text(F.col("a"), F.col("b"))).collect()]
    assert got == ["12.5%", "%", "%", "33.33%", "66.67%", "100%", "-12.5%"]


def test_segment_summary_and_quantiles(star):
    facts, _, customers = star
    spending = S.customer_spending(facts, customers)
    summary = rows(S.segment_spend_summary(spending))
    assert summary == [("New", 1, 2099, 2099.0, 0, 0), ("Regular", 1, 5000, 5000.0, 12, 12),
                       ("VIP", 1, 5001, 5001.0, 12, 12)]
    q = S.approx_spend_quantiles(spending).collect()
    assert len(q) == 27 and {r.spend for r in q} == {2099, 5000, 5001}


def test_monthly_category_sales_sums_to_trend(star):
    facts, products, _ = star
    cat = S.monthly_category_sales(facts, products)
    from pyspark.sql import functions as F
    per_month = rows(cat.groupBy("order_year", "order_month").agg(F.sum("total_sales")))
    trend = rows(S.monthly_sales_trend(facts).select("order_year", "order_month", "total_sales"))
    assert per_month == trend


def test_approx_distinct_within_bounds(spark, data_root):
    from pyspark.sql import functions as F

    from shoplens.plans import jobs
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        approx = jobs.approx_monthly_distinct_customers(spark, d)
        exact = jobs.monthly_sales_trend(spark, d).select("order_year", "order_month",
                                                          "total_customers")
        joined = approx.join(exact, ["order_year", "order_month"])
        assert joined.count() == exact.count() == approx.count()
        for r in joined.select("approx_customers", F.col("total_customers")).collect():
            exact = r.total_customers
            if exact < 100:
                assert r.approx_customers == exact
            else:
                assert abs(r.approx_customers - exact) <= 0.05 * exact


def test_running_sales_by_month(star):
    facts, _, _ = star
    # Mean prices of the months: 3950, 60, 1025 (from 1025.5) and 2.
    assert [tuple(r) for r in S.running_sales(facts, "month").collect()] == [
        (D(2022, 1, 1), 7900, 7900, 3950), (D(2022, 6, 1), 200, 8100, 2005),
        (D(2023, 1, 1), 2101, 10201, 1678), (D(2023, 3, 1), 400, 10601, 1259)]


def test_category_yearly_share(star):
    facts, products, _ = star
    out = S.category_yearly_share(facts, products)
    assert rows(out, ["order_year", "category", "total_sales", "percentage_of_total"]) == [
        (2022, None, 100, "1.23%"), (2022, "Accessories", 100, "1.23%"),
        (2022, "Bikes", 7900, "97.53%"),
        (2023, None, 400, "15.99%"), (2023, "Accessories", 100, "4%"),
        (2023, "Bikes", 2001, "80.01%")]


def test_sales_star_view_keeps_every_line(spark):
    facts = spark.createDataFrame([("SO1", 1, 1, D(2022, 1, 31), 30, 1, 30),
                                   ("SO2", 9, None, None, 5, 1, 5)], FACT_SCHEMA)
    products = spark.createDataFrame(
        [(1, "Bike", "Bikes", "Road", 10), (1, "Bike 2", "Bikes", None, 11)],
        "product_key bigint, product_name string, category string, subcategory string, cost int")
    customers = spark.createDataFrame([(1, "France"), (None, "Nowhere")],
                                      "customer_key bigint, country string")
    line = ("SO1", 1, 1, D(2022, 1, 31), 30, 1, 30)
    assert rows(S.sales_star_view(facts, products, customers)) == [
        (*line, "Bike", "Bikes", "Road", 10, "France"),
        (*line, "Bike 2", "Bikes", None, 11, "France"),
        ("SO2", 9, None, None, 5, 1, 5, None, None, None, None, None)]


def test_customer_cohort_retention(spark):
    facts = spark.createDataFrame(
        [(1, D(2022, 1, 31)), (1, D(2022, 2, 1)), (1, D(2022, 2, 2)), (2, D(2022, 1, 5)),
         (3, D(2022, 2, 9)), (3, None), (None, D(2022, 1, 1))],
        "customer_key bigint, order_date date")
    assert rows(S.customer_cohort_retention(facts), [
        "cohort_month", "months_since", "active_customers", "cohort_size", "retention"]) == [
        (D(2022, 1, 1), 0, 2, 2, 1.0), (D(2022, 1, 1), 1, 1, 2, 0.5),
        (D(2022, 2, 1), 0, 1, 1, 1.0)]


def test_shipping_performance(spark):
    due = D(2022, 1, 10)
    facts = spark.createDataFrame(
        [(D(2022, 1, 1), D(2022, 1, 3), due), (D(2022, 1, 5), D(2022, 1, 20), due),
         (D(2022, 1, 6), None, due), (D(2022, 1, 7), D(2022, 1, 2), due),
         (D(2022, 2, 1), None, None), (None, D(2022, 1, 2), due)],
        "order_date date, shipping_date date, due_date date")
    assert [tuple(r) for r in S.shipping_performance(facts).collect()] == [
        (2022, 1, 4, 2, 8.5, 15, 1, 1, 1), (2022, 2, 1, 0, None, None, 0, 1, 0)]


def test_rank_error_of_spend_quantiles(spark):
    """Spends are a permutation of 0 to 50,020, so a value is its own rank."""
    n, accuracy = 50_021, 1000
    spending = spark.range(n).selectExpr(
        "id AS customer_key", f"id * 7919 % {n} AS total_spend", "0 AS life_span_month")
    found = S.approx_spend_quantiles(spending, accuracy=accuracy).collect()
    assert [r["quantile"] for r in found] == list(S.DECILES)
    for r in found:
        assert abs(r["spend"] - r["quantile"] * n) <= n / accuracy + 1


def test_subtotals_gather_customers_before_forming_levels(spark):
    sales = spark.createDataFrame(
        [(1, 1, dt.date(2023, 1, 1), 10, 1), (1, 1, dt.date(2024, 1, 1), 5, None),
         (2, 1, dt.date(2023, 1, 1), 7, 2), (2, None, None, 3, 1)],
        "product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int")
    products = spark.createDataFrame([(1, "A"), (2, None)], "product_key bigint, category string")
    customers = spark.createDataFrame([(1, "X"), (1, "Y")], "customer_key bigint, country string")
    got = S.sales_subtotals(sales, products, customers)
    by_level = {}
    for r in got.collect():
        by_level.setdefault(r.level, {})[(r.category, r.country, r.order_year)] = (
            r.total_sales, r.total_customers, r.total_quantity)
    assert by_level["all"] == {(None, None, None): (47, 1, 7)}
    assert by_level["category"] == {("A", None, None): (30, 1, 2), (None, None, None): (17, 1, 5)}
    assert by_level["country"] == {(None, "X", None): (22, 1, 3), (None, "Y", None): (22, 1, 3),
                                   (None, None, None): (3, 0, 1)}
    assert len(by_level) == 8
    plan = got._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Generate explode")[0]
    assert above != plan and "hashpartitioning(customer_key" not in above
