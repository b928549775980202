"""Per-customer window analyses over cleaned transactions.

Within a customer, rows are ordered by transaction date with NULL dates
first, then by transaction id (then amount and status, for repeated ids),
so that same-day rows have one defined order.

Scale notes. Neighbouring rows (gaps, previous amount, moving average)
come from :mod:`shoplens.operators.sequences`, which splits a customer with
at least ``HOT_ROWS`` transactions into segments that run in parallel.
Rank within tier spreads each tier over many tasks with
:func:`dense_rank_by_ranges`, which ranks within value ranges and adds
per-range offsets.
Aggregates (spend, profile, shares) are computed per customer before any
join, so a customer with many transactions costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import mean_half_up
from shoplens.operators.sequences import (NEXT, SEGMENT, hot_keys, in_segments, previous,
                                          with_neighbours)

# A customer with at least this many transactions has its sequence split
# into segments (see shoplens.operators.sequences); the session setting
# below overrides it.
HOT_ROWS = 100000
HOT_ROWS_SETTING = "spark.shoplens.hotCustomerRows"

ROW_ORDER = ("transaction_date", "transaction_id", "amount", "complete_status")


def row_order(df: DataFrame) -> list[Column]:
    """Sort keys of a customer's rows: date (NULLs first), id, amount, status.

    Amount and status break any remaining tie (a repeated id), so every
    row has one defined place; rows equal on all four are interchangeable.
    Keys missing from ``df`` are skipped.
    """
    return [F.col(c).asc_nulls_first() for c in ROW_ORDER if c in df.columns]


def hot_rows_setting(spark) -> int:
    """The hot-customer threshold: the session setting, else ``HOT_ROWS``."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))


def hot_customers(raw: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Customers with at least ``hot_rows`` rows in ``raw``, as :func:`hot_keys` gives them.

    Counting on the raw feed reads two columns and needs no cleaning; since
    cleaning only removes rows, every customer hot after cleaning is in it.
    The threshold defaults to the session's ``spark.shoplens.hotCustomerRows``.
    """
    hot_rows = hot_rows_setting(raw.sparkSession) if hot_rows is None else hot_rows
    return hot_keys(raw, "customer_id", hot_rows)


def _sequences(txns: DataFrame, hot: DataFrame | None) -> DataFrame:
    if SEGMENT in txns.columns:  # cleaned in segments
        return txns
    return in_segments(txns, "customer_id", hot_customers(txns) if hot is None else hot)


def transaction_gaps(txns: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Days between each customer's consecutive transactions.

    A customer with n rows gives n-1 pairs, pairs with NULL dates included;
    rows without a customer give none. ``hot`` may give the result of
    :func:`hot_customers` on the raw feed, here and below.
    """
    known = txns.filter(F.col("customer_id").isNotNull())
    # Rows of one date give the same gaps in any order, so only the date is read.
    order = row_order(known.select("transaction_date"))
    rows = with_neighbours(_sequences(known, hot), order, ["transaction_date"])
    return (rows.filter(F.col(NEXT).isNotNull())
            .select("customer_id", F.col("transaction_date").alias("current_txn"),
                    F.col(f"{NEXT}.transaction_date").alias("next_txn"))
            .withColumn("days_between", F.datediff("next_txn", "current_txn")))


def churn_status(days: Column, max_gap_days: int = 30) -> Column:
    """``IRREGULAR`` above the limit, else ``REGULAR`` (NULL included)."""
    return F.when(days > max_gap_days, "IRREGULAR").otherwise("REGULAR")


def activity_status(gaps: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """One label per gap (not per customer)."""
    return gaps.select("customer_id",
                       churn_status(F.col("days_between"), max_gap_days).alias("churn_status"))


def by_customer(df: DataFrame) -> DataFrame:
    """Rows in the order of customers and, within one, of its sequence.

    The segments of a customer follow each other in that order, so rows that
    have a segment are sorted by it, which needs no shuffle if they lie so already.
    """
    first = SEGMENT if SEGMENT in df.columns else "customer_id"
    return df.orderBy(F.col(first).asc_nulls_first(), *row_order(df)).drop(SEGMENT)


def period_over_period(txns: DataFrame, hot: DataFrame | None = None,
                       ordered: bool = True) -> DataFrame:
    """Previous amount of the same customer and the change from it.

    ``ordered=False`` leaves out the sort of the result, for tables to be stored.
    """
    rows = with_neighbours(_sequences(txns, hot), row_order(txns), ["amount"])
    out = (rows.select("transaction_id", "customer_id", "transaction_date", "amount",
                       F.col(f"{previous(1)}.amount").alias("prev_amount"))
           .withColumn("change_amount", F.col("amount") - F.col("prev_amount")))
    return by_customer(out) if ordered else out


def moving_average(txns: DataFrame, n: int = 3, scale: int = 2, name: str = "moving_avg_3",
                   hot: DataFrame | None = None, ordered: bool = True) -> DataFrame:
    """Mean of the non-NULL amounts among this row and the n-1 before it.

    A NULL amount takes a slot but is not averaged. The mean is rounded
    half up to ``scale`` places, exactly. ``ordered=False`` leaves out the sort
    of the result, for tables to be stored.
    """
    amount_type = txns.schema["amount"].dataType
    out_type = f"decimal({getattr(amount_type, 'precision', 12) + 4},{scale})"
    in_order = ordered and SEGMENT in txns.columns
    # Rows that only differ in status have the same place in every frame, so it is not read.
    order = row_order(txns.drop("complete_status"))
    rows = with_neighbours(_sequences(txns, hot), order, ["amount"], before=n - 1,
                           ordered=in_order)
    frame = [F.col("amount"), *[F.col(f"{previous(i)}.amount") for i in range(1, n)]]
    total = F.aggregate(F.array(*[F.coalesce(a, F.lit(0)).cast("decimal(38,2)") for a in frame]),
                        F.lit(0).cast("decimal(38,2)"), lambda acc, x: acc + x)
    count = sum((a.isNotNull().cast("int") for a in frame), F.lit(0))
    out = rows.select("transaction_id", "customer_id", "transaction_date", "amount",
                      mean_half_up(total, count, scale).cast(out_type).alias(name),
                      *([SEGMENT] if in_order else []))
    return by_customer(out) if ordered else out


def magnitude_bucket(value: Column, digits: int = 3) -> Column:
    """An integer that never decreases as ``value`` grows: its sign, its number
    of integer digits and its first ``digits`` significant digits.

    Each bucket is a contiguous value range about ``10**(1-digits)`` wide
    relative to its values, so with ``digits=3`` a bucket spans about 1%.
    NULL stays NULL (and sorts first). For integral and decimal values.
    """
    whole = F.floor(F.abs(value)).cast("decimal(38,0)").cast("string")
    width = F.length(whole)
    lead = F.substring(F.concat(whole, F.lit("0" * digits)), 1, digits).cast("long")
    magnitude = width.cast("long") * (10 ** digits) + lead
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def dense_rank_by_ranges(df: DataFrame, partition: str, order: str, out: str,
                         digits: int = 3) -> DataFrame:
    """``dense_rank()`` of ``order`` ascending (NULLs first) within ``partition``.

    Exact, but without sorting a whole partition in one task: the distinct
    values are ranked within value ranges (:func:`magnitude_bucket`), each
    range in its own task, each range's offset is the number of distinct
    values in the ranges below it, and the ranks are joined back. The ranges
    are fixed by the values themselves, so there is no sampling pass and
    recomputation gives the same ranges.
    """
    bucket = "_rank_bucket"
    # Distinct values first: a value shared by many rows is one row here
    # (combined map-side), and the join back can be split if it is hot.
    pairs = (df.select(F.col(partition).alias("_p"), F.col(order).alias("_v")).distinct()
             .withColumn(bucket, magnitude_bucket(F.col("_v"), digits)))
    local = pairs.withColumn("_local", F.row_number().over(
        Window.partitionBy("_p", bucket).orderBy(F.col("_v").asc_nulls_first())))
    sizes = local.groupBy("_p", bucket).agg(F.max("_local").alias("_size"))
    below = (Window.partitionBy("_p").orderBy(F.col(bucket).asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    offsets = sizes.select(F.col("_p").alias("_op"), F.col(bucket).alias("_ob"),
                           F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_offset"))
    ranks = (local.join(offsets, F.col("_p").eqNullSafe(F.col("_op"))
                        & F.col(bucket).eqNullSafe(F.col("_ob")))
             .select("_p", "_v", (F.col("_offset") + F.col("_local")).cast("int").alias(out)))
    cond = F.col(partition).eqNullSafe(F.col("_p")) & F.col(order).eqNullSafe(F.col("_v"))
    return df.join(ranks, cond, "left").select(*df.columns, out)


def tier_spend_rank(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Total spend per customer, densely ranked within the tier, lowest first.

    Inner join of cleaned customers and transactions on ``customer_id``; a
    customer row repeated in the extract repeats its transactions, so its
    spend is multiplied by the number of identical rows. Spend is summed
    per customer before the join.
    """
    spend = txns.groupBy("customer_id").agg(F.sum("amount").alias("_spend"))
    cust = (customers.groupBy("customer_id", "first_name", "last_name", "tier")
            .agg(F.count(F.lit(1)).alias("_copies")))
    per = (cust.join(spend, "customer_id", "inner")
           .select("customer_id", "first_name", "last_name",
                   (F.col("_spend") * F.col("_copies")).cast("decimal(22,2)").alias("amount"),
                   "tier"))
    ranked = dense_rank_by_ranges(per, "tier", "amount", "tier_rank")
    return ranked.select("customer_id", "first_name", "last_name", "amount", "tier", "tier_rank")


def customer_tier(customers: DataFrame, require_all_rows: bool = False) -> DataFrame:
    """One tier per non-NULL customer id: the single distinct tier, else NULL.

    With ``require_all_rows`` a NULL tier on any row also disagrees.
    """
    agg = (customers.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_distinct("tier").alias("_nd"), F.count("tier").alias("_nt"),
                F.count(F.lit(1)).alias("_n"), F.max("tier").alias("_tier")))
    agree = F.col("_nd") == 1
    if require_all_rows:
        agree = agree & (F.col("_nt") == F.col("_n"))
    return agg.select("customer_id", F.when(agree, F.col("_tier")).alias("tier"))


def customer_activity_profile(customers: DataFrame, txns: DataFrame, gaps: DataFrame,
                              max_gap_days: int = 30) -> DataFrame:
    """Per cleaned customer: count, spend, first and last date, gaps.

    Customers without transactions appear with a count of 0.
    """
    tiers = customer_tier(customers, require_all_rows=True)
    tx = (txns.groupBy("customer_id")
          .agg(F.count(F.lit(1)).alias("txn_count"),
               F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
               F.min("transaction_date").alias("first_txn"),
               F.max("transaction_date").alias("last_txn")))
    gp = (gaps.groupBy("customer_id")
          .agg(F.max("days_between").cast("int").alias("max_gap_days"),
               F.count(F.when(F.col("days_between") > max_gap_days, 1)).alias("irregular_gaps")))
    return (tiers.join(tx, "customer_id", "left").join(gp, "customer_id", "left")
            .select("customer_id", "tier",
                    F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
                    "total_amount", "first_txn", "last_txn", "max_gap_days",
                    F.coalesce("irregular_gaps", F.lit(0)).cast("long").alias("irregular_gaps")))


def irregular_activity_share(customers: DataFrame, gaps: DataFrame,
                             max_gap_days: int = 30) -> DataFrame:
    """Per tier and year of the later transaction: gaps, irregular gaps, share.

    Gaps are counted per customer and year before the tier is joined.
    """
    tiers = customer_tier(customers)
    counted = (gaps.filter(F.col("next_txn").isNotNull())
               .groupBy("customer_id", F.year("next_txn").alias("gap_year"))
               .agg(F.count(F.lit(1)).alias("gaps"),
                    F.count(F.when(F.col("days_between") > max_gap_days, 1)).alias("irregular")))
    return (counted.join(tiers, "customer_id", "left")
            .groupBy("tier", "gap_year")
            .agg(F.sum("gaps").alias("gaps"), F.sum("irregular").alias("irregular"))
            .withColumn("irregular_share",
                        F.col("irregular").cast("double") / F.col("gaps").cast("double"))
            .orderBy("tier", "gap_year"))
