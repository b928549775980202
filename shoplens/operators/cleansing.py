"""Cleaning the raw customer extract and the raw transaction feed.

The cleaners return new DataFrames; nothing is changed in place, and the
caller writes the result to a target other than the source
(:func:`shoplens.sources.sinks.save`). Step order is part of the result for
transactions: the mean is taken while repeats are still present, and
repeats are found on the raw date text, before parsing.

Scale notes. Customer cleaning is a single narrow projection (no shuffle).
Transaction cleaning needs one scalar aggregate (the mean, a scalar
subquery) and one keyed aggregate for deduplication. Deduplication is a
grouped minimum joined back to the rows rather than a window, so a huge
group of repeats is aggregated map-side and its join partition can be
split by adaptive execution; a window would sort the whole group in one
task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import (
    CUSTOMER_DATE_RULES,
    TRANSACTION_DATE_RULES,
    capitalize_first,
    mean_half_up,
    parse_date_rules,
)
from shoplens.operators.sequences import SEGMENT, in_hot_key, in_segments

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone",
                    "signup_date", "tier")
TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount", "complete_status",
                       "transaction_date")
DEDUP_KEYS = ("customer_id", "amount", "transaction_date")


def trim_columns(df: DataFrame, cols) -> DataFrame:
    """Strip outer space characters (not tabs) from ``cols``; NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def fill_placeholder(df: DataFrame, cols, value: str = "Unknown") -> DataFrame:
    """Replace NULL or empty text in ``cols`` with ``value``."""
    return df.withColumns({c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(value))
                           for c in cols})


def capitalize_columns(df: DataFrame, cols) -> DataFrame:
    """First character upper case, the rest lower case, in ``cols``."""
    return df.withColumns({c: capitalize_first(c) for c in cols})


def parse_dates(df: DataFrame, col: str, rules, out: str | None = None) -> DataFrame:
    """Parse the text column ``col`` into a date column ``out`` by ``rules``."""
    return df.withColumn(out or col, parse_date_rules(F.col(col), rules))


def normalize_signup_date(df: DataFrame, col: str = "signup_date") -> DataFrame:
    """Signup text to a date: a slash is year/month/day, ``dd-dd-dddd`` is
    day first, the rest year first; anything invalid becomes NULL."""
    return parse_dates(df, col, CUSTOMER_DATE_RULES)


def parse_transaction_date(df: DataFrame, col: str = "transaction_date",
                           out: str = "clean_date", rules=TRANSACTION_DATE_RULES) -> DataFrame:
    """Transaction date text to a date in ``out``: ``dd-dd-dddd`` is month
    first, then a dash is year-month-day and a slash year/month/day."""
    return parse_dates(df, col, rules, out)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trim, fill placeholders, capitalize names and parse signup dates.

    Trimming comes first, so a blank name becomes ``Unknown``. ``email``
    keeps its case; ``phone`` is trimmed only. Signup dates with a slash are
    year/month/day, ``dd-dd-dddd`` is day first, the rest year first.
    """
    out = trim_columns(raw, ("first_name", "last_name", "email", "phone"))
    out = fill_placeholder(out, ("first_name", "last_name", "email"))
    out = capitalize_columns(out, ("first_name", "last_name"))
    out = normalize_signup_date(out)
    return out.select(*CUSTOMER_COLUMNS)


def impute_mean(df: DataFrame, col: str = "amount") -> DataFrame:
    """Replace NULLs in ``col`` with the table-wide mean of its non-NULL values.

    The mean is rounded half up to the column's own type. It is an
    uncorrelated scalar subquery: Spark computes the one-row aggregate once
    and uses it as a value inside the projection, with no join. An all-NULL
    column stays NULL.
    """
    col_type = df.schema[col].dataType
    scale = getattr(col_type, "scale", 2)
    mean = df.agg(mean_half_up(F.sum(col), F.count(col), scale)
                  .cast(col_type.simpleString())).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean))


def fix_status_and_impute(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2 of transaction cleaning: status case, then mean amount."""
    out = raw.withColumn("complete_status", capitalize_first("complete_status"))
    return impute_mean(out, "amount")


def duplicate_report(df: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """Groups of rows equal on ``keys`` (NULLs grouped together) with more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") > 1))


def dedup_keep_lowest(df: DataFrame, keys=DEDUP_KEYS, id_col: str = "transaction_id"
                      ) -> DataFrame:
    """Delete a row when another row has equal non-NULL keys and a smaller id.

    Rows with a NULL key or id survive, and rows tied on the lowest id all
    survive. Unlike ``dropDuplicates`` this keeps exact repeats of the
    lowest id.
    """
    lowest = (df.filter(_all_known(keys)).groupBy(*keys)
              .agg(F.min(id_col).alias("_lowest_id")))
    return _up_to_lowest(df.join(lowest, list(keys), "left"), id_col).select(*df.columns)


def _all_known(keys) -> Column:
    return reduce(and_, [F.col(k).isNotNull() for k in keys])


def _up_to_lowest(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter(F.col(id_col).isNull() | F.col("_lowest_id").isNull()
                     | (F.col(id_col) <= F.col("_lowest_id")))


def dedup_in_segments(rows: DataFrame, keys=DEDUP_KEYS, id_col: str = "transaction_id",
                      ordered: bool = False) -> DataFrame:
    """:func:`dedup_keep_lowest` for ``rows`` from :func:`in_segments`, shuffled once.

    Equal rows of an ordinary customer share its segment, so the lowest id is
    found there, and windows over segments can follow without another shuffle.
    Equal rows of a hot customer may lie in several segments; its repeats are
    deleted before, by the grouped minimum. ``ordered`` shuffles by ranges of
    segments, so that a result in the order of segments needs no shuffle either.
    """
    once = rows.filter(~in_hot_key()).unionByName(
        dedup_keep_lowest(rows.filter(in_hot_key()), keys, id_col))
    dealt = once.repartitionByRange(SEGMENT) if ordered else once.repartition(SEGMENT)
    lowest = F.min(id_col).over(Window.partitionBy(SEGMENT, *keys))
    marked = dealt.withColumn("_lowest_id", F.when(_all_known(keys), lowest))
    return _up_to_lowest(marked, id_col).select(*rows.columns)


def replace_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Retype a column: the new column takes over the name and moves last."""
    tmp = f"_{name}_new"
    return df.withColumn(tmp, expr).drop(name).withColumnRenamed(tmp, name)


def clean_transactions(raw: DataFrame, hot: DataFrame | None = None, ordered: bool = False
                       ) -> DataFrame:
    """Status case, mean imputation, deletion of repeats, date parsing.

    Repeats are matched on customer, amount and the raw, untrimmed date
    text; the parsed date replaces the text and comes last. A date written
    ``dd-dd-dddd`` is month first here.

    With ``hot``, the result of ``hot_customers`` on ``raw``, rows also get their
    segment and are already shuffled by it, as the per-customer analyses need
    them; ``ordered`` is for those whose result is in the order of customers.
    """
    date = parse_date_rules(F.col("transaction_date"), TRANSACTION_DATE_RULES)
    out = fix_status_and_impute(raw)
    if hot is None:
        out = replace_column(dedup_keep_lowest(out), "transaction_date", date)
        return out.select(*TRANSACTION_COLUMNS)
    out = dedup_in_segments(in_segments(out, "customer_id", hot, date), ordered=ordered)
    return replace_column(out, "transaction_date", date).select(*TRANSACTION_COLUMNS, SEGMENT)


def clean_transactions_without_imputation(raw: DataFrame) -> DataFrame:
    """Transaction cleaning that keeps amounts as received (NULL stays NULL).

    NULL-amount rows therefore never match another row and always survive.
    """
    out = raw.withColumn("complete_status", capitalize_first("complete_status"))
    out = dedup_keep_lowest(out)
    out = replace_column(out, "transaction_date",
                         parse_date_rules(F.col("transaction_date"), TRANSACTION_DATE_RULES))
    return out.select(*TRANSACTION_COLUMNS)


def duplicate_transactions_report(raw: DataFrame) -> DataFrame:
    """Repeat groups after status fixing and imputation, before deletion."""
    return duplicate_report(fix_status_and_impute(raw)).select(
        "customer_id", "amount", "transaction_date", "cnt")
