"""Plan shapes: what Catalyst should make of the jobs.

No job evaluates Python row by row or joins without keys; customer
cleaning is one narrow stage; the gap analysis is a window, not a
self-join, when no customer is hot; filters and column pruning reach the
Parquet scan.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplens.plans import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLAIN_JOBS = (
    "monthly_sales_trend", "approx_monthly_distinct_customers", "running_sales_by_year",
    "running_sales_by_month", "product_performance", "category_share", "category_yearly_share",
    "monthly_category_sales", "product_cost_bands", "customer_spending", "customer_segments",
    "segment_spend_summary", "approx_spend_quantiles", "sales_star_view",
    "duplicate_transactions_report", "transaction_gaps", "activity_status", "tier_spend_rank",
    "period_over_period", "moving_average_3", "customer_activity_profile",
    "irregular_activity_share", "dimension_duplicate_keys", "customer_cohort_retention",
    "shipping_performance")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas",
               "BroadcastNestedLoopJoin"):
        assert op not in text, (name, op)


def test_customer_cleaning_is_narrow(spark, data_root):
    from shoplens.operators.cleansing import clean_customers
    from shoplens.sources.tables import read_table
    text = plan(clean_customers(read_table(spark, f"{data_root}/sf0.001", "customers_raw")))
    assert "Exchange" not in text


def final_plan(df) -> str:
    """The plan that adaptive execution ended up running."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in text
    return text.split("\n+- == Initial Plan ==")[0]


def test_gaps_are_a_window_not_a_join(spark, data_root):
    gaps = final_plan(jobs.transaction_gaps(spark, f"{data_root}/sf0.001"))
    assert gaps.count("Window [") == 1
    # The joins below the window belong to transaction cleaning (mean and repeats).
    cleaning = final_plan(jobs._clean_txns(spark, f"{data_root}/sf0.001"))
    assert gaps.count("Join") == cleaning.count("Join") > 0


def test_pushdown_and_pruning(spark, data_root):
    text = plan(jobs.monthly_sales_trend(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(order_date)]" in text
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:int," \
           "quantity:smallint>" in text
