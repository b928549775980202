"""Jobs: each reads the warehouse tables of a data folder and runs one report.

A job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` may also
name a catalog database. Jobs that must
persist a result (cleaned tables, quarantines, merges) write it below
``out_dir`` -- by default a folder in the warehouse named after the
data folder -- and return the written data, so a rerun overwrites rather
than appends.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    churn,
    cleansing,
    customers,
    events,
    merge,
    products,
    quality,
    sales,
    transactions,
)
from shoplens.session import output_path
from shoplens.sources.sinks import save
from shoplens.sources.tables import Tables


def default_out_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for one data folder, stable across reruns."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, "shoplens-output", tag)


def _out(spark, data_dir, out_dir, name):
    return f"{(out_dir or default_out_dir(spark, data_dir)).rstrip('/')}/{name}"


# ---------------------------------------------------------------------------
# Star-schema reports


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, exact distinct customers and quantity per calendar month."""
    return sales.monthly_sales_trend(Tables(spark, data_dir).fact_sales)


def approx_monthly_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend with a HyperLogLog distinct-customer estimate."""
    return sales.approx_monthly_sales_trend(Tables(spark, data_dir).fact_sales)


def running_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales, running total and cumulative mean of yearly mean prices."""
    return sales.running_sales(Tables(spark, data_dir).fact_sales, "year")


def running_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, running total and cumulative mean of monthly mean prices."""
    return sales.running_sales(Tables(spark, data_dir).fact_sales, "month")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales per product name against its mean year and previous year."""
    t = Tables(spark, data_dir)
    return sales.product_performance(t.fact_sales, t.dim_products)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's sales and its share of all sales, as text."""
    t = Tables(spark, data_dir)
    return sales.category_share(t.fact_sales, t.dim_products)


def category_yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its order year's sales, as text."""
    t = Tables(spark, data_dir)
    return sales.category_yearly_share(t.fact_sales, t.dim_products)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend split by product category."""
    t = Tables(spark, data_dir)
    return sales.monthly_category_sales(t.fact_sales, t.dim_products)


def product_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows per cost band."""
    return sales.product_cost_bands(Tables(spark, data_dir).dim_products)


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime spend, first and last order and month span per dimension customer."""
    t = Tables(spark, data_dir)
    return sales.customer_spending(t.fact_sales, t.dim_customers)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per spending segment (VIP, Regular, New)."""
    return sales.customer_segments(customer_spending(spark, data_dir))


def segment_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: customers, total and mean spend, month span range."""
    return sales.segment_spend_summary(customer_spending(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of lifetime spend per segment."""
    return sales.approx_spend_quantiles(customer_spending(spark, data_dir))


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product and customer attributes."""
    t = Tables(spark, data_dir)
    return sales.sales_star_view(t.fact_sales, t.dim_products, t.dim_customers)


# ---------------------------------------------------------------------------
# Cleaning and transaction analyses


def clean_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Clean the customer extract and write it next to, not over, the source."""
    cleaned = cleansing.clean_customers(Tables(spark, data_dir).customers_raw)
    return save(cleaned, _out(spark, data_dir, out_dir, "customers"))


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Clean the transaction feed; write it and the repeat report beside it."""
    raw = Tables(spark, data_dir).transactions_raw
    save(cleansing.duplicate_transactions_report(raw),
         _out(spark, data_dir, out_dir, "duplicate_transactions_report"))
    return save(cleansing.clean_transactions(raw), _out(spark, data_dir, out_dir, "transactions"))


def duplicate_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat groups of the transaction feed after imputation, before deletion."""
    return cleansing.duplicate_transactions_report(Tables(spark, data_dir).transactions_raw)


def _clean_txns(spark, data_dir) -> DataFrame:
    return cleansing.clean_transactions(Tables(spark, data_dir).transactions_raw)


def _clean_customers(spark, data_dir) -> DataFrame:
    return cleansing.clean_customers(Tables(spark, data_dir).customers_raw)


def _hot(spark, data_dir) -> DataFrame:
    return transactions.hot_customers(Tables(spark, data_dir).transactions_raw)


def _txns_in_segments(spark, data_dir, ordered=False) -> DataFrame:
    """Cleaned transactions, shuffled once for the cleaning and the analysis that follows."""
    return cleansing.clean_transactions(Tables(spark, data_dir).transactions_raw,
                                        _hot(spark, data_dir), ordered)


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each customer's consecutive cleaned transactions."""
    return transactions.transaction_gaps(_clean_txns(spark, data_dir),
                                         hot=_hot(spark, data_dir))


def activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular or irregular label for every gap."""
    return transactions.activity_status(transaction_gaps(spark, data_dir))


def tier_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per cleaned customer, densely ranked within its tier, lowest first."""
    return transactions.tier_spend_rank(_clean_customers(spark, data_dir),
                                        _clean_txns(spark, data_dir))


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's previous amount for the customer and the change."""
    return transactions.period_over_period(_clean_txns(spark, data_dir),
                                           hot=_hot(spark, data_dir))


def moving_average_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-transaction moving average of amount per customer."""
    return transactions.moving_average(_txns_in_segments(spark, data_dir, ordered=True), 3)


def customer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned customer: transactions, spend, dates and gaps."""
    txns = _txns_in_segments(spark, data_dir)
    return transactions.customer_activity_profile(
        _clean_customers(spark, data_dir), txns, transactions.transaction_gaps(txns))


def irregular_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier and year: gaps, irregular gaps and their share."""
    return transactions.irregular_activity_share(_clean_customers(spark, data_dir),
                                                 transaction_gaps(spark, data_dir))


# ---------------------------------------------------------------------------
# Quality and merges


def fact_sales_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Count failing fact rows per check; the rows go to a quarantine table."""
    t = Tables(spark, data_dir)
    quarantine = save(quality.fact_quarantine(t.fact_sales, t.dim_products, t.dim_customers),
                      _out(spark, data_dir, out_dir, "fact_sales_quarantine"),
                      partition_by=["check_name"])
    return quality.check_counts(quarantine)


def dimension_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys held by more than one row."""
    t = Tables(spark, data_dir)
    return quality.dimension_duplicate_keys(t.dim_customers, t.dim_products)


def customers_merge(spark: SparkSession, data_dir: str, target: str | None = None
                    ) -> DataFrame:
    """Upsert the cleaned customer extract into a table keyed by customer_id."""
    target = target or _out(spark, data_dir, None, "customers_merged")
    return merge.upsert(spark, _clean_customers(spark, data_dir), target, "customer_id")


def incremental_transactions_merge(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Merge the transaction history and each daily batch not merged yet."""
    t = Tables(spark, data_dir)
    merged = merge.merge_new_batches(spark, t.transactions_raw, t.transaction_batches,
                                     _out(spark, data_dir, out_dir, "transactions_merged"),
                                     _out(spark, data_dir, out_dir, "transactions_merge_log"))
    return merge.merged_transactions(merged)


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged tier per customer, from dated extracts."""
    return customers.customer_tier_history(Tables(spark, data_dir).tier_extracts)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that belong to one person."""
    return customers.customer_identity_groups(_clean_customers(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance."""
    return products.products_bought_together(Tables(spark, data_dir).fact_sales)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly quantity per product for the coming quarter."""
    return products.product_demand_forecast(Tables(spark, data_dir).fact_sales)


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model on the cleaned history; score each customer's latest row."""
    scored, _ = churn.churn_risk(_clean_txns(spark, data_dir), _clean_customers(spark, data_dir),
                                 hot=_hot(spark, data_dir))
    return scored


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-order month cohort still ordering N months later."""
    return sales.customer_cohort_retention(Tables(spark, data_dir).fact_sales)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: shipping lead times and late, missing or suspect shipments."""
    return sales.shipping_performance(Tables(spark, data_dir).fact_sales)


def expected_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected number of orders of each customer in the coming year."""
    return customers.expected_customer_orders(Tables(spark, data_dir).fact_sales)


def spend_by_tier_at_purchase(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Spend per tier and year, by the tier at the time; writes the transactions with it."""
    extracts = Tables(spark, data_dir).tier_extracts
    txns = save(customers.with_tier_at_purchase(_clean_txns(spark, data_dir), extracts),
                _out(spark, data_dir, out_dir, "transactions_with_tier"))
    return customers.spend_by_tier(txns)


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost at the time of sale and margin per product and year."""
    t = Tables(spark, data_dir)
    return products.product_margin(t.fact_sales, t.dim_products)


def unusual_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a product's sales leave its own trend and season."""
    return products.unusual_sales_months(Tables(spark, data_dir).fact_sales)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by category, country and year with every subtotal and the grand total."""
    t = Tables(spark, data_dir)
    return sales.sales_subtotals(t.fact_sales, t.dim_products, t.dim_customers)


def orders_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines ordered but not yet shipped on each day, and their value."""
    return sales.orders_under_way(Tables(spark, data_dir).fact_sales)


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, which end after 30 minutes without an event."""
    return events.user_visits(Tables(spark, data_dir).events)


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who view, click and purchase in this order within a day, and where others stop."""
    return events.visit_funnel(Tables(spark, data_dir).events)
