"""Reports over a loaded warehouse, from sessions that did not load it."""

from __future__ import annotations

import tempfile

import pytest

from shoplens.__main__ import main
from shoplens.plans import jobs
from shoplens.plans.stored_reports import STORED_REPORTS, warehouse_reports
from shoplens.sources.tables import STAR_TABLES, read_table
from tests.conftest import rows


def _forget(spark, db):
    """Leave the files but drop the catalog entries, as the end of a session does."""
    for table in spark.catalog.listTables(db):
        spark.sql(f"DROP TABLE `{db}`.`{table.name}`")


def test_reports_are_stored_in_a_warehouse_loaded_earlier(spark, data_root):
    data = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="shoplens-stored-")
    for name in STAR_TABLES:
        read_table(spark, data, name).write.csv(f"{folder}/exports/{name}", header=True)
    db = "stored_reports_test"
    main(["load", "--exports", f"{folder}/exports", "--db", db, "--location", f"{folder}/gold"])
    _forget(spark, db)
    first = rows(warehouse_reports(spark, db, f"{folder}/gold"))
    assert [r[0] for r in first] == sorted(STORED_REPORTS)
    for name, (report, _) in STORED_REPORTS.items():
        assert rows(spark.table(f"{db}.{name}")) == rows(report(spark, data))
    _forget(spark, db)
    assert rows(warehouse_reports(spark, db, f"{folder}/gold")) == first
    main(["report", "monthly_sales_trend", "--data", db, "--out", f"{folder}/trend"])
    assert rows(spark.read.parquet(f"{folder}/trend")) == rows(
        jobs.monthly_sales_trend(spark, data))
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_a_folder_without_a_warehouse_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        warehouse_reports(spark, "no_warehouse_test", tempfile.mkdtemp(prefix="shoplens-none-"))
    spark.sql("DROP DATABASE no_warehouse_test CASCADE")
