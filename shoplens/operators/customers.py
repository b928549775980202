"""Who a customer is, which tier they had and how often they will order."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.as_of import join_as_of
from shoplens.operators.components import connected_components

UNKNOWN = "unknown"  # the placeholder that cleaning puts in empty fields, in lower case


def customer_tier_history(extracts: DataFrame) -> DataFrame:
    """Periods of unchanged tier per customer, from dated extracts.

    One row per unbroken run of extracts with the same tier text (NULL is a tier
    of its own); an extract that leaves a customer out says nothing about them.
    ``valid_to`` is the start of the next run and NULL for the latest. Repeated
    rows are removed first, so a customer has one row per extract in the window.
    """
    by_date = Window.partitionBy("customer_id").orderBy("extract_date")
    stated = extracts.select("customer_id", "extract_date", "tier").distinct()
    runs = (stated
            .withColumn("previous_tier", F.lag("tier").over(by_date))
            .withColumn("_first", F.row_number().over(by_date) == 1)
            .filter(F.col("_first") | ~F.col("tier").eqNullSafe(F.col("previous_tier"))))
    return runs.select("customer_id", F.col("extract_date").alias("valid_from"),
                       F.lead("extract_date").over(by_date).alias("valid_to"),
                       "tier", "previous_tier")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids that belong to one person, from cleaned customers.

    Ids are linked by an equal email (ignoring case) or by equal phone, first and
    last name, and links carry over. Placeholders and missing phones link nothing.
    Each id is linked only to the smallest id that shares its email or phone and
    name, so an email used by many rows adds one link per id, not one per pair.
    ``person_id`` is the person's smallest id, ``id_count`` their number of ids.
    """
    known = customers.filter(F.col("customer_id").isNotNull())

    def given(col):
        return F.lower(col) != UNKNOWN

    emails = known.filter(given("email")).select("customer_id", F.lower("email").alias("email"))
    phones = known.filter(given("first_name") & given("last_name") & (F.col("phone") != "")) \
        .select("customer_id", "phone", "first_name", "last_name")
    links = _to_smallest(emails, ["email"]).union(
        _to_smallest(phones, ["phone", "first_name", "last_name"]))
    people = known.select("customer_id").distinct().join(
        connected_components(links).withColumnRenamed("node", "customer_id"),
        "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "id_count")


def _to_smallest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Links from each id to the smallest id with equal keys."""
    smallest = rows.groupBy(*keys).agg(F.min("customer_id").alias("b"))
    return rows.join(smallest, keys).select(F.col("customer_id").alias("a"), "b")


def with_tier_at_purchase(txns: DataFrame, extracts: DataFrame) -> DataFrame:
    """Cleaned transactions with the ``tier`` that their customer had on that day.

    It is the tier in the newest extract that lists the customer and is not later
    than the transaction; NULL without one.
    """
    stated = extracts.select("customer_id", "extract_date", "tier").distinct()
    return join_as_of(txns, stated, "customer_id", "transaction_date", "extract_date")


def spend_by_tier(txns: DataFrame) -> DataFrame:
    """Transactions, customers and spend per tier and year of :func:`with_tier_at_purchase`."""
    return txns.groupBy("tier", F.year("transaction_date").alias("txn_year")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"))


def expected_customer_orders(fact: DataFrame, first_day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Expected number of orders of each customer in the year that starts on ``first_day``.

    The rate of a customer's orders in the last year and that of the years before
    are each drawn towards what is usual. How far is learned one year earlier: from
    the orders before last year, least squares predict those of last year. Customers
    are weighted by the inverse of their order rate, as the spread of a count grows
    with it, so a customer with very many orders doesn't decide for the others.
    Without any order before last year, customers are expected to repeat it.
    """
    end, last, before_last = (F.add_months(F.lit(first_day), -12 * years) for years in range(3))
    dated = fact.filter(F.col("customer_key").isNotNull() & F.col("order_number").isNotNull()
                        & (F.col("order_date") < end))
    day = F.col("order_date")
    periods = {"past": F.lit(True), "recent": day >= last, "earlier": day < last,
               "recent_then": (day >= before_last) & (day < last), "earlier_then": day < before_last}
    # An order counts once in each period it has lines in.
    orders = dated.groupBy("customer_key", "order_number").agg(
        F.min("order_date").alias("first"), *[F.bool_or(p).alias(name) for name, p in periods.items()])
    counts = orders.groupBy("customer_key").agg(
        F.min("first").alias("first"), *[F.count_if(name).alias(name) for name in periods])

    def rates(recent: str, earlier: str, until: Column) -> list[Column]:
        years = F.greatest(F.months_between(until, "first") / 12, F.lit(1.0))
        return [F.lit(1.0), F.col(recent).cast("double"), F.col(earlier) / years]

    then = rates("recent_then", "earlier_then", before_last)
    weight = 1 / (1 + then[1] + then[2])
    pairs = [(i, j) for i in range(3) for j in range(3)]
    sums = counts.filter(F.col("first") < last).agg(
        *[F.sum(weight * then[i] * then[j]) for i, j in pairs],
        *[F.sum(weight * x * F.col("recent")) for x in then]).first()
    if sums[0] is None:
        factors = [0.0, 1.0, 0.0]
    else:
        factors = np.linalg.lstsq(np.reshape(sums[:9], (3, 3)), np.array(sums[9:]), rcond=1e-9)[0]
    expected = sum(float(f) * x for f, x in zip(factors, rates("recent", "earlier", last)))
    return counts.select("customer_key", F.col("past").alias("past_orders"),
                         F.greatest(expected, F.lit(0.0)).alias("expected_orders"))
