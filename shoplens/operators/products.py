"""What products earn, how demand for them moves, and which sell together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.as_of import join_as_of


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    A product counts once per order. ``lift`` is the number of shared orders over
    the number expected if products were ordered independently. Every pair that
    occurs is returned, and counts are added up before they are shuffled.
    """
    lines = (fact.filter(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
             .select("order_number", "product_key").distinct())
    pairs = (lines.withColumnRenamed("product_key", "product_a")
             .join(lines.withColumnRenamed("product_key", "product_b"), "order_number")
             .filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = lines.groupBy("product_key").agg(F.count("*").alias("orders"))
    all_orders = lines.agg(F.count_distinct("order_number")).scalar()
    together = F.col("orders_together").cast("double")
    return (pairs
            .join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (together * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def product_demand_forecast(fact: DataFrame, first_month: dt.date = dt.date(2024, 10, 1),
                            months: int = 3, history: int = 12) -> DataFrame:
    """Expected monthly quantity per product for ``months`` months from ``first_month``.

    The forecast is the median of the product's monthly quantities over the last
    ``history`` months, months without sales included, or since its first sale if
    that is later. A median is the figure with the least absolute error, and a
    single bulk order does not move it. Only rows before ``first_month`` are used.
    """
    start = F.lit(first_month)
    month = F.trunc("order_date", "month")
    monthly = (fact.filter(F.col("product_key").isNotNull() & (F.col("order_date") < start))
               .groupBy("product_key", month.alias("month"))
               .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")))
    oldest = F.add_months(start, -history)
    recent = F.when(F.col("month") >= oldest, F.struct("month", "quantity"))
    products = monthly.groupBy("product_key").agg(
        F.greatest(F.min("month"), oldest).alias("since"),
        F.map_from_entries(F.collect_list(recent)).alias("sold"))  # at most `history` entries
    one_month = F.expr("INTERVAL 1 MONTH")
    window = F.sequence("since", F.add_months(start, -1), one_month)
    ordered = products.withColumn("q", F.sort_array(
        F.transform(window, lambda m: F.coalesce(F.col("sold")[m], F.lit(0)))))
    median = F.expr("(q[(size(q) - 1) div 2] + q[size(q) div 2]) / 2D")
    return ordered.select(
        "product_key",
        F.explode(F.sequence(start, F.add_months(start, months - 1), one_month))
        .alias("forecast_month"),
        F.greatest(median, F.lit(0.0)).alias("forecast_quantity"))


def product_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost at the time of sale and margin per product and order year.

    A line's unit cost is that of the product version valid on its order date, or of
    the first version if all start later; of versions that start together the
    highest cost counts. Lines whose amount, quantity or cost is unknown are only
    counted, as ``uncosted_lines``. Lines are added up per product and day before
    costs are joined, so a product with very many lines needs no special care.
    """
    known = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    days = fact.filter("order_date IS NOT NULL").groupBy("product_key", "order_date").agg(
        F.sum(F.when(known, F.col("sales_amount"))).alias("s"),
        F.sum(F.when(known, F.col("quantity"))).alias("q"),
        F.count(F.when(known, 1)).alias("known"), F.count(F.lit(1)).alias("lines"))
    costs = products.filter("cost IS NOT NULL").groupBy("product_key", "start_date").agg(
        F.max("cost").cast("long").alias("unit_cost"))
    costed = join_as_of(days, costs, "product_key", "order_date", "start_date", first_is_open=True)
    priced = F.col("unit_cost").isNotNull()
    yearly = costed.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.sum(F.when(priced, F.col("s"))).alias("sales"),
        F.sum(F.col("q") * F.col("unit_cost")).alias("cost"),
        F.sum(F.col("lines") - F.when(priced, F.col("known")).otherwise(0)).alias("uncosted_lines"))
    return yearly.select("product_key", "order_year", "sales", "cost",
                         (F.col("sales") - F.col("cost")).alias("margin"), "uncosted_lines")


def unusual_sales_months(fact: DataFrame, reach: int = 6, factor: float = 5.0,
                         season_months: int = 36) -> DataFrame:
    """Months in which a product's sales leave its own trend and season.

    The trend is the median of the months at most ``reach`` away, the season the
    median distance from the trend in months of the same name (with at least
    ``season_months`` months of history). A month is unusual if it is more than
    ``factor`` times as far off as the product's median month. Medians keep single
    large orders from distorting what is expected. Lines are added up by month
    first, so the windows see a row per product and month, however many lines there are.
    """
    known = fact.filter("product_key IS NOT NULL AND order_date IS NOT NULL")
    month = F.trunc("order_date", "month")
    monthly = known.groupBy("product_key", month.alias("month")).agg(F.sum("sales_amount").alias("sold"))
    latest = known.agg(F.max(month)).scalar()
    months = monthly.groupBy("product_key").agg(F.min("month").alias("first")).select(
        "product_key", F.explode(F.sequence("first", latest, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    product = Window.partitionBy("product_key")
    near = product.orderBy("month").rowsBetween(-reach, reach)
    season = Window.partitionBy("product_key", F.month("month"))
    series = months.join(monthly, ["product_key", "month"], "left").select(
        "product_key", "month", F.coalesce("sold", F.lit(0)).cast("long").alias("total"))
    series = series.withColumn("near", F.sort_array(F.collect_list("total").over(near))).withColumn(
        "trend", F.expr("(near[(size(near) - 1) div 2] + near[size(near) div 2]) / 2D")).withColumn(
        "n", F.count(F.lit(1)).over(product))
    series = series.withColumn("expected", F.col("trend") + F.when(
        F.col("n") >= season_months, F.median(F.col("total") - F.col("trend")).over(season)).otherwise(0.0))
    off = F.abs(F.col("total") - F.col("expected"))
    judged = series.withColumn("usual", F.median(off).over(product))
    return judged.filter((F.col("usual") > 0) & (off > factor * F.col("usual"))).select(
        "product_key", F.col("month").alias("sales_month"), F.col("total").alias("total_sales"),
        F.col("expected").alias("expected_sales"))
