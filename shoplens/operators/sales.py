"""Star-schema sales reports over ``fact_sales`` and its two dimensions.

Scale notes. Fact tables are the only inputs that grow without bound, and
one product or customer may hold a large share of the lines. Every report
that joins a dimension therefore aggregates the facts on the join key (and
the report's own grouping keys) *before* the join: Spark combines partial
aggregates map-side, so a hot key costs one partial row per task instead of
one shuffled row per line, and the join sees one row per key. Joins are
left to Catalyst and adaptive execution, which broadcast a dimension only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffle both sides. Repeated dimension keys multiply facts
exactly as the row-level join would, by joining the pre-aggregates to the
dimension rows themselves.

Windows without a partition (running totals, grand totals) are applied only
after aggregation, to one row per period or category.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import int_mean_of, month_boundaries, percent_text


def _dated(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("order_date").isNotNull())


# ---------------------------------------------------------------------------
# Monthly trend


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Sales, exact distinct customers and quantity per calendar month.

    Undated lines are dropped; months without lines do not appear. The
    distinct count is planned by Spark as a two-level aggregation
    (month and customer first, then month), which spreads a hot customer.
    """
    return (_dated(sales)
            .groupBy(F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_year", "order_month"))


def approx_monthly_sales_trend(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """The monthly trend with a HyperLogLog estimate of distinct customers.

    Sketches are merged map-side, so no (month, customer) pairs are
    shuffled. With ``lg_config_k=14`` the relative standard error is about
    0.8%, and counts below about 1,500 are exact (the sketch keeps the
    individual hashes until then).
    """
    return (_dated(sales)
            .groupBy(F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_config_k))
                 .cast("long").alias("approx_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_year", "order_month"))


# ---------------------------------------------------------------------------
# Running totals


def running_sales(sales: DataFrame, grain: str = "year") -> DataFrame:
    """Sales per period with a running total and a cumulative mean price.

    ``grain`` is ``"year"`` or ``"month"``; ``order_date`` is the period's
    first day. A period's mean price is its truncated integer mean; the
    moving average is the truncated mean of the non-NULL period means so
    far (a cumulative mean, not a sliding one).
    """
    per = (_dated(sales)
           .groupBy(F.trunc("order_date", grain).alias("order_date"))
           .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                F.sum("price").alias("_price_sum"),
                F.count("price").alias("_price_n"))
           .withColumn("_mean_price", int_mean_of(F.col("_price_sum"), F.col("_price_n"))))
    # One row per period at most: the unpartitioned window runs on a tiny table.
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per
            .select("order_date", "total_sales",
                    F.sum("total_sales").over(w).cast("long").alias("running_total_sales"),
                    int_mean_of(F.sum("_mean_price").over(w),
                                F.count("_mean_price").over(w)).alias("moving_average_price"))
            .orderBy("order_date"))


# ---------------------------------------------------------------------------
# Product performance


def _sales_by(sales: DataFrame, keys: list[Column | str], **aggs: Column) -> DataFrame:
    return sales.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against its mean year and previous year.

    ``avg_change`` compares a year with the name's truncated mean over its
    years (``Above AVG``/``Below AVG``/``AVG``); ``py_change`` compares it
    with the name's latest earlier year present (``Increase``/``Decrease``/
    ``No change``; the first year is ``No change``). Orphan facts form the
    NULL name.
    """
    per_key = _sales_by(_dated(sales), [F.year("order_date").alias("order_year"), "product_key"],
                        s=F.sum("sales_amount"))
    named = per_key.join(products.select("product_key", "product_name"), "product_key", "left")
    yearly = (named.groupBy("order_year", "product_name")
              .agg(F.sum("s").cast("long").alias("current_sales")))
    by_name = Window.partitionBy("product_name")
    ordered = by_name.orderBy("order_year")
    avg_sales = int_mean_of(F.sum("current_sales").over(by_name),
                            F.count("current_sales").over(by_name))
    out = (yearly
           .withColumn("avg_sales", avg_sales)
           .withColumn("py_sales", F.lag("current_sales").over(ordered))
           .withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales"))
           .withColumn("diff_py", F.col("current_sales") - F.col("py_sales")))
    return (out.select(
        "order_year", "product_name", "current_sales", "avg_sales", "diff_avg",
        F.when(F.col("diff_avg") > 0, "Above AVG").when(F.col("diff_avg") < 0, "Below AVG")
        .otherwise("AVG").alias("avg_change"),
        "py_sales", "diff_py",
        F.when(F.col("diff_py") > 0, "Increase").when(F.col("diff_py") < 0, "Decrease")
        .otherwise("No change").alias("py_change"))
        .orderBy("product_name", "order_year"))


# ---------------------------------------------------------------------------
# Category share


def _category_sales(sales: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of sales per ``keys`` and category, aggregated before the join."""
    per_key = sales.groupBy(*keys, "product_key").agg(F.sum("sales_amount").alias("s"))
    joined = per_key.join(products.select("product_key", "category"), "product_key", "left")
    return joined.groupBy(*keys, "category").agg(
        F.sum("s").cast("long").alias("total_sales"))


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and share of all sales as text (``79.21%``).

    All lines count, undated ones included; orphan facts and NULL
    categories form one NULL category; category text is compared exactly.
    """
    per_cat = _category_sales(sales, products, [])
    total = Window.partitionBy()
    return (per_cat
            .withColumn("overall_sales", F.sum("total_sales").over(total).cast("long"))
            .withColumn("percentage_of_total",
                        percent_text(F.col("total_sales"), F.col("overall_sales")))
            .select("category", "total_sales", "overall_sales", "percentage_of_total")
            .orderBy(F.desc("total_sales")))


def category_yearly_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Category share of each order year's sales, as text."""
    per = (_dated(sales).withColumn("order_year", F.year("order_date")))
    per_cat = _category_sales(per, products, ["order_year"])
    year = Window.partitionBy("order_year")
    return (per_cat
            .withColumn("year_sales", F.sum("total_sales").over(year).cast("long"))
            .select("order_year", "category", "total_sales", "year_sales",
                    percent_text(F.col("total_sales"), F.col("year_sales"))
                    .alias("percentage_of_total"))
            .orderBy("order_year", F.desc("total_sales")))


def monthly_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The monthly trend split by product category.

    Lines get their category first, so that the only grouping is by month,
    category and customer. ``share_of_month`` is the category's share of the
    month's sales.
    """
    joined = _dated(sales).join(products.select("product_key", "category"), "product_key", "left")
    cat = (joined.groupBy(F.year("order_date").alias("order_year"),
                          F.month("order_date").alias("order_month"), "category")
           .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                F.count_distinct("customer_key").alias("total_customers"),
                F.sum("quantity").cast("long").alias("total_quantity")))
    month = Window.partitionBy("order_year", "order_month")
    month_total = F.sum("total_sales").over(month)
    return (cat.withColumn(
        "share_of_month",
        F.when(month_total != 0, F.col("total_sales").cast("double") / month_total.cast("double")))
        .orderBy("order_year", "order_month", "category"))


# ---------------------------------------------------------------------------
# Products and customers


def product_cost_bands(products: DataFrame, edges: tuple[int, int, int] = (100, 500, 1000)
                       ) -> DataFrame:
    """Product rows per cost band; NULL cost falls into the top band."""
    low, mid, high = edges
    cost = F.col("cost")
    band = (F.when(cost < low, f"Below {low}")
            .when(cost.between(low, mid), f"{low}-{mid}")
            .when((cost > mid) & (cost <= high), f"{mid}-{high}")
            .otherwise(f"Above {high}"))
    return (products.groupBy(band.alias("cost_range"))
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.desc("total_products")))


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per fact customer key: sum of sales, first and last order date."""
    return (sales.groupBy("customer_key")
            .agg(F.sum("sales_amount").alias("s"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def customer_spending_from_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`customer_spending` from per-key totals (``customer_totals``).

    Totals may hold several rows per key (partial results); they are summed.
    """
    dim = customers.select(F.col("customer_key").alias("dim_key"))
    joined = totals.join(dim, totals["customer_key"] == dim["dim_key"], "left")
    out = (joined.groupBy(F.col("dim_key").alias("customer_key"))
           .agg(F.sum("s").cast("long").alias("total_spend"),
                F.min("first_order").alias("first_order"),
                F.max("last_order").alias("last_order")))
    return out.withColumn("life_span_month", month_boundaries("first_order", "last_order"))


def customer_spending(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend, first and last order and month span per customer key.

    Grouped by the *dimension's* key: orphan facts form one NULL group, a
    key repeated in the dimension repeats its facts, customers without
    sales do not appear. Facts are aggregated per customer first; each
    dimension row then contributes one copy of its customer's totals.
    """
    return customer_spending_from_totals(customer_totals(sales), customers)


def segment_of(spending: DataFrame, min_months: int = 12, vip_spend: int = 5000) -> Column:
    """``VIP``/``Regular``/``New`` for a customer_spending row; NULLs are ``New``."""
    span, spend = spending["life_span_month"], spending["total_spend"]
    return (F.when((span >= min_months) & (spend > vip_spend), "VIP")
            .when((span >= min_months) & (spend <= vip_spend), "Regular")
            .otherwise("New"))


def customer_segments(spending: DataFrame, min_months: int = 12, vip_spend: int = 5000
                      ) -> DataFrame:
    """Customers per spending segment; the NULL-key row is not counted."""
    return (spending.groupBy(segment_of(spending, min_months, vip_spend).alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customer"))
            .orderBy(F.desc("total_customer")))


def segment_spend_summary(spending: DataFrame, min_months: int = 12, vip_spend: int = 5000
                          ) -> DataFrame:
    """Per segment: customers, total and mean lifetime spend, month span range."""
    keyed = spending.filter(F.col("customer_key").isNotNull())
    return (keyed.groupBy(segment_of(keyed, min_months, vip_spend).alias("customer_segment"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_spend").cast("long").alias("total_spend"),
                 F.count("total_spend").alias("_n"),
                 F.min("life_span_month").alias("min_span_month"),
                 F.max("life_span_month").alias("max_span_month"))
            .select("customer_segment", "customers", "total_spend",
                    F.when(F.col("_n") > 0, F.col("total_spend").cast("double") / F.col("_n"))
                    .alias("mean_spend"),
                    "min_span_month", "max_span_month")
            .orderBy(F.desc("customers")))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_spend_quantiles(spending: DataFrame, quantiles=DECILES, accuracy: int = 10000,
                           min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """Approximate quantiles of lifetime spend per segment.

    ``percentile_approx`` keeps a mergeable quantile summary per segment and
    returns values that occur in the data; its rank error is about
    ``n / accuracy``.
    """
    keyed = spending.filter(F.col("customer_key").isNotNull() & F.col("total_spend").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per = (keyed.groupBy(segment_of(keyed, min_months, vip_spend).alias("customer_segment"))
           .agg(F.percentile_approx("total_spend", qs, accuracy).alias("values")))
    return (per.select("customer_segment",
                       F.posexplode(F.arrays_zip(qs.alias("quantile"), F.col("values")))
                       .alias("i", "z"))
            .select("customer_segment", F.col("z.quantile").alias("quantile"),
                    F.col("z.values").cast("long").alias("spend"))
            .orderBy("customer_segment", "quantile"))


def sales_star_view(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with product and customer attributes (left joins).

    Every line is kept; repeated dimension keys repeat it. This is the one
    report that cannot aggregate before joining, so a hot product lands in
    one join partition; adaptive execution's skew-join handling splits it.
    """
    prod = products.select("product_key", "product_name", "category", "subcategory", "cost")
    cust = customers.select("customer_key", "country")
    return (sales.select("order_number", "product_key", "customer_key", "order_date",
                         "sales_amount", "quantity", "price")
            .join(prod, "product_key", "left")
            .join(cust, "customer_key", "left")
            .select("order_number", "product_key", "customer_key", "order_date",
                    "sales_amount", "quantity", "price", "product_name", "category",
                    "subcategory", "cost", "country"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-order cohort still ordering N months later.

    A customer's cohort is the calendar month of its first dated order.
    For every cohort and month offset with orders: ``active_customers``
    ordering in that month, ``cohort_size`` and their ratio. Lines are
    collapsed to (customer, month) first, so a customer weighs at most one
    row per month whatever its number of lines.
    """
    months = (_dated(sales).filter(F.col("customer_key").isNotNull())
              .groupBy("customer_key", F.trunc("order_date", "month").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("_lines")))
    first = months.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    active = (months.join(first, "customer_key")
              .groupBy("cohort_month",
                       month_boundaries("cohort_month", "order_month").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(cohort)
    return (active.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_customers").cast("double")
                        / F.col("cohort_size").cast("double"))
            .orderBy("cohort_month", "months_since"))


def shipping_performance(sales: DataFrame) -> DataFrame:
    """Per order month: how fast lines shipped, and how many were late or suspect.

    ``days_to_ship`` is shipping date minus order date. Its mean and maximum
    cover lines shipped on or after the order date; lines shipped *before*
    it are counted as suspect instead, lines without a shipping date as
    missing, and lines shipped after their due date as late. One aggregation,
    combined map-side.
    """
    days = F.datediff("shipping_date", "order_date")
    valid = days >= 0
    return (_dated(sales)
            .groupBy(F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(valid, days)).alias("_days"),
                 F.count(F.when(valid, 1)).alias("shipped_lines"),
                 F.max(F.when(valid, days)).alias("max_days_to_ship"),
                 F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1))
                 .alias("late_lines"),
                 F.count(F.when(F.col("shipping_date").isNull(), 1)).alias("missing_shipping"),
                 F.count(F.when(days < 0, 1)).alias("shipped_before_order"))
            .select("order_year", "order_month", "lines", "shipped_lines",
                    F.when(F.col("shipped_lines") > 0,
                           F.col("_days").cast("double") / F.col("shipped_lines"))
                    .alias("mean_days_to_ship"),
                    "max_days_to_ship", "late_lines", "missing_shipping",
                    "shipped_before_order")
            .orderBy("order_year", "order_month"))


def sales_subtotals(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by category, country and order year with every subtotal and the grand total.

    ``level`` names the columns that a row is grouped by (``all`` for none), which
    tells a subtotal from a group whose value is NULL. Lines are added up per customer,
    category and year, and a customer's sums are gathered once: the eight levels are
    formed within each customer, so only one row per group and task is left to add up.
    """
    names = ("category", "country", "order_year")
    levels = [chosen for n in range(len(names), -1, -1) for chosen in combinations(names, n)]
    placed = (sales.join(products.select("product_key", "category"), "product_key", "left")
              .groupBy("customer_key", "category", F.year("order_date").alias("order_year"))
              .agg(F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"))
              .repartition("customer_key")
              .join(customers.select("customer_key", "country"), "customer_key", "left"))
    types = dict(placed.dtypes)
    groups = F.array(*[F.struct(
        F.lit(i).alias("_level"),
        *[(F.col(n) if n in chosen else F.lit(None).cast(types[n])).alias(n) for n in names])
        for i, chosen in enumerate(levels)])
    per_customer = (placed.select("customer_key", "s", "q", F.explode(groups).alias("g"))
                    .select("customer_key", "s", "q", "g.*")
                    .groupBy("customer_key", "_level", *names)
                    .agg(F.sum("s").alias("s"), F.sum("q").alias("q")))
    totals = per_customer.groupBy("_level", *names).agg(
        F.sum("s").cast("long").alias("total_sales"),
        F.count("customer_key").alias("total_customers"),
        F.sum("q").cast("long").alias("total_quantity"))
    level = F.array(*[F.lit(",".join(chosen) or "all") for chosen in levels])[F.col("_level")]
    return totals.select(level.alias("level"), *names, "total_sales", "total_customers",
                         "total_quantity")


def orders_under_way(sales: DataFrame) -> DataFrame:
    """Per calendar day: order lines ordered but not yet shipped, and their value.

    A line is under way from its order date up to the day before it is shipped. It
    adds to the day it starts and takes away from the day it ends; running totals
    over the days give the figures, so no line is repeated for each of its days.
    Lines without a shipping date are counted apart, as ``undated_lines``.
    """
    amount = F.coalesce(F.col("sales_amount"), F.lit(0)).cast("long")

    def change(day: str, lines: int, value: Column, undated: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(lines).alias("lines"), value.alias("amount"),
                        F.lit(undated).alias("undated"))

    changes = F.when(F.col("shipping_date").isNull(), F.array(
        change("order_date", 0, F.lit(0).cast("long"), 1))).when(
        F.col("shipping_date") > F.col("order_date"), F.array(
            change("order_date", 1, amount, 0), change("shipping_date", -1, -amount, 0)))
    changes = _dated(sales).select(F.explode(changes).alias("c")).groupBy("c.day").agg(
        *[F.sum(f"c.{n}").alias(n) for n in ("lines", "amount", "undated")])
    span = sales.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).filter("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select("day", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for c, name in (
            ("lines", "open_lines"), ("amount", "open_amount"), ("undated", "undated_lines"))])
