"""Small public helpers: labels, table scans and date-rule parsing."""

from __future__ import annotations

import datetime as dt
import tempfile
from shoplens.operators import cleansing as C
from shoplens.sources.sinks import counted, row_count, save
from shoplens.sources.tables import scan_table

D = dt.date


def test_scan_table_reads_a_written_folder(spark):
    target = tempfile.mkdtemp(prefix="shoplens-scan-") + "/t"
    save(spark.createDataFrame([(1, "a")], "k int, v string"), target)
    assert [tuple(r) for r in scan_table(spark, target).collect()] == [(1, "a")]


def test_rows_are_counted_while_they_are_written(spark):
    some = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k int, v string")
    none = some.filter("k > 1")
    grouped = some.join(none, "k").groupBy("k").count()
    for df, want in ((some, 3), (none, 0), (some.limit(0), 0), (grouped, 0)):
        rows, written = counted(df)
        save(rows, tempfile.mkdtemp(prefix="shoplens-counted-") + "/t")
        assert row_count(written) == want


def test_date_rules(spark):
    df = spark.createDataFrame([("03-04-2023",), ("2023-4-3",), ("2023/04/03",), (" 2023-04-03 ",),
                                ("23-4-3",), ("2023-13-01",), ("TBD",), ("",), (None,)],
                               "d string")
    tx = [r.clean_date for r in C.parse_transaction_date(df, "d").collect()]
    assert tx == [D(2023, 3, 4), D(2023, 4, 3), D(2023, 4, 3), D(2023, 4, 3), None, None, None,
                  None, None]
    signup = [r.signup_date for r in C.normalize_signup_date(
        df.withColumnRenamed("d", "signup_date")).collect()]
    assert signup[0] == D(2023, 4, 3) and signup[1:4] == [D(2023, 4, 3)] * 3
    # With the rules in their literal order (a dash first), month-first text is lost.
    literal = ((r"(?s)\A.*-.*\z", r"\A\d{4}-\d{1,2}-\d{1,2}\z", "yyyy-M-d"),
               (r"\A\d{2}-\d{2}-\d{4}\z", r"\A\d{2}-\d{2}-\d{4}\z", "M-d-yyyy"))
    assert C.parse_transaction_date(df, "d", rules=literal).first().clean_date is None


def test_year_zero_is_not_a_date(spark):
    df = spark.createDataFrame([("0000-01-01",), ("01-01-0000",), ("0001-01-01",)], "d string")
    got = [r.clean_date for r in C.parse_transaction_date(df, "d").collect()]
    assert got == [None, None, D(1, 1, 1)]
