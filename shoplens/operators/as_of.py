"""Joining rows with what was valid on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, date: str, since: str,
               first_is_open: bool = False) -> DataFrame:
    """Add to each row the columns of its key's newest version dated on or before the row.

    ``versions`` has one row per ``key`` and ``since``; a NULL ``since`` is earlier
    than any date. Rows without such a version, without a date or without a key
    get NULLs. With ``first_is_open`` a key's first version also holds before its
    own date.

    Each version is turned into a period first, so a row meets exactly one of
    them in an equi-join on the key. A key with very many rows can be split
    among tasks, as only its few versions are repeated.
    """
    order = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first())
    open_start = F.col(since).isNull()
    if first_is_open:
        open_start = open_start | (F.row_number().over(order) == 1)
    values = [c for c in versions.columns if c not in (key, since)]
    periods = versions.select(
        F.col(key).alias("_key"), *values, F.when(~open_start, F.col(since)).alias("_from"),
        F.lead(since).over(order).alias("_until"))
    valid = ((F.col(key) == F.col("_key")) & F.col(date).isNotNull()
             & (F.col("_from").isNull() | (F.col("_from") <= F.col(date)))
             & (F.col("_until").isNull() | (F.col(date) < F.col("_until"))))
    return rows.join(periods, valid, "left").select(*rows.columns, *values)
