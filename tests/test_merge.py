"""Upserts and incremental transaction merges on small hand-made batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as Dec
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleansing, merge
from shoplens.sources import partitions
from shoplens.sources.tables import Tables
from tests.conftest import rows

RAW = "transaction_id bigint, customer_id bigint, transaction_date string, " \
      "amount decimal(12,2), complete_status string"
BATCH_A = [(10, 1, "2023-01-01", Dec("10.00"), "COMPLETE"),
           (11, 1, "2023-01-01", Dec("10.00"), "complete"),
           (12, 2, "2023/02/01", None, "pending"),
           (13, None, "2023-02-01", Dec("30.00"), None)]
BATCH_B = [(5, 1, "2023-01-01", Dec("10.00"), "open"),
           (14, 3, "02-03-2023", Dec("7.00"), "complete"),
           (15, 3, "02-03-2023", None, "complete")]


def _merge(spark, batches, folder=None):
    folder = folder or tempfile.mkdtemp(prefix="shoplens-merge-")
    out = None
    for i, b in enumerate(batches):
        out = merge.merge_transaction_batch(spark, spark.createDataFrame(b, RAW), i,
                                            f"{folder}/t", f"{folder}/log")
    return merge.merged_transactions(out), folder


def test_one_batch_equals_full_cleaning(spark):
    raw = BATCH_A + BATCH_B
    got, _ = _merge(spark, [raw])
    want = cleansing.clean_transactions(spark.createDataFrame(raw, RAW))
    assert rows(got) == rows(want)


def test_late_smaller_id_retracts_and_mean_runs(spark):
    got, folder = _merge(spark, [BATCH_A, BATCH_B])
    by_id = {r.transaction_id: r for r in got.collect()}
    assert 10 not in by_id and 11 not in by_id and 5 in by_id
    # Mean after batch A: (10 + 10 + 30) / 3 = 16.67.
    assert by_id[12].amount == Dec("16.67")
    # Mean after batch B: (10 + 10 + 30 + 10 + 7) / 5 = 13.40.
    assert by_id[15].amount == Dec("13.40") and by_id[14].amount == Dec("7.00")
    before = rows(got)
    again, _ = _merge(spark, [BATCH_A, BATCH_B], folder)
    assert rows(again) == before


def test_upsert_keeps_one_row_per_key(spark):
    target = tempfile.mkdtemp(prefix="shoplens-upsert-") + "/customers"
    schema = "customer_id bigint, name string"
    first = merge.upsert(spark, spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"),
                                                       (None, "x")], schema), target,
                         "customer_id")
    assert rows(first) == [(1, "b"), (2, "c")]
    second = merge.upsert(spark, spark.createDataFrame([(2, "d"), (3, "e")], schema), target,
                          "customer_id")
    second_rows = rows(second)
    assert second_rows == [(1, "b"), (2, "d"), (3, "e")]
    again = merge.upsert(spark, spark.createDataFrame([(2, "d"), (3, "e")], schema), target,
                         "customer_id")
    assert rows(again) == second_rows


def _files(folder):
    return {str(p) for p in Path(folder).rglob("bucket=*/*.parquet")}


def test_stopped_merge_leaves_the_table_as_it_was(spark):
    target = tempfile.mkdtemp(prefix="shoplens-upsert-") + "/customers"
    schema = "customer_id bigint, name string"
    before = rows(merge.upsert(spark, spark.createDataFrame([(1, "a"), (2, "b")], schema),
                               target, "customer_id"))
    failing = spark.createDataFrame([(1, "x"), (3, "stop")], schema).withColumn(
        "name", F.when(F.col("name") == "stop", F.raise_error(F.lit("stopped")).cast("string"))
        .otherwise(F.col("name")))
    with pytest.raises(Exception, match="stopped"):
        merge.upsert(spark, failing, target, "customer_id")
    assert rows(spark.read.parquet(target).drop("bucket")) == before
    after = merge.upsert(spark, spark.createDataFrame([(1, "x")], schema), target, "customer_id")
    assert rows(after) == [(1, "x"), (2, "b")]


def test_untouched_months_keep_their_files(spark):
    folder = tempfile.mkdtemp(prefix="shoplens-merge-")
    _merge(spark, [BATCH_A], folder)
    before = _files(f"{folder}/t")
    march = [(20, 4, "2023-03-05", Dec("1.00"), "open")]
    merge.merge_transaction_batch(spark, spark.createDataFrame(march, RAW), 1, f"{folder}/t",
                                  f"{folder}/log")
    new = _files(f"{folder}/t") - before
    assert new and all("bucket=202303" in f for f in new)
    assert before <= _files(f"{folder}/t")


def test_merge_stopped_while_replacing_is_finished_by_the_next(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="shoplens-upsert-") + "/customers"
    schema = "customer_id bigint, name string"

    def upsert(*changes):
        return merge.upsert(spark, spark.createDataFrame(changes, schema), target, "customer_id")

    upsert((1, "a"), (2, "b"))

    def lose_rows(staged, table):
        """What a stop between deleting and replacing leaves: partitions without their rows."""
        for file in _files(table):
            if staged.filter(F.lit(Path(file).parent.name) == F.concat(
                    F.lit("bucket="), F.col("bucket").cast("string"))).count():
                Path(file).unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(partitions, "_overwrite", lose_rows)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert((2, "c"), (3, "d"))
    assert rows(upsert((4, "e"))) == [(1, "a"), (2, "c"), (3, "d"), (4, "e")]


def test_daily_batches_are_merged_once_and_equal_full_cleaning(spark, data_root):
    """With every amount known, merging day by day gives what cleaning all rows at once gives."""
    data = Tables(spark, f"{data_root}/sf0.001")
    history = data.transactions_raw.filter("amount IS NOT NULL")
    days = data.transaction_batches.filter("amount IS NOT NULL AND batch_date < '2025-01-10'")
    folder = tempfile.mkdtemp(prefix="shoplens-merge-")
    merged = merge.merge_new_batches(spark, history, days, f"{folder}/t", f"{folder}/log")
    want = cleansing.clean_transactions(history.unionByName(days.drop("batch_date")))
    assert rows(merge.merged_transactions(merged)) == rows(want)
    written = _files(f"{folder}/t")
    merge.merge_new_batches(spark, history, days, f"{folder}/t", f"{folder}/log")
    assert _files(f"{folder}/t") == written


def test_waiting_days_are_merged_in_one_rewrite_as_if_one_by_one(spark, monkeypatch):
    batch_c = [(3, 2, "2023/02/01", None, "open"), (16, 4, "2023-02-01", Dec("90.00"), "open")]
    want, _ = _merge(spark, [BATCH_A, BATCH_B, batch_c])
    days = [(dt.date(2023, 3, d), *row) for d, b in ((1, BATCH_B), (2, batch_c)) for row in b]
    rewrites = []
    replace = merge.replace_partitions
    monkeypatch.setattr(merge, "replace_partitions",
                        lambda df, table: (rewrites.append(table), replace(df, table)))
    folder = tempfile.mkdtemp(prefix="shoplens-merge-")
    got = merge.merge_new_batches(spark, spark.createDataFrame(BATCH_A, RAW),
                                  spark.createDataFrame(days, f"batch_date date, {RAW}"),
                                  f"{folder}/t", f"{folder}/log")
    assert rows(merge.merged_transactions(got)) == rows(want)
    assert len(rewrites) == 2
    logged = merge.batch_log(spark, f"{folder}/log")
    assert rows(logged, ["batch_id", "amount_n"]) == [(0, 3), (20230301, 2), (20230302, 1)]
