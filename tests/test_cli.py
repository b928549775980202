"""The command line runs a report against a data folder."""

from __future__ import annotations

import tempfile

from shoplens.__main__ import main, report_names


def test_report_names_are_jobs():
    names = report_names()
    assert "monthly_sales_trend" in names and "tier_spend_rank" in names
    assert "default_out_dir" not in names


def test_report_to_folder(spark, data_root):
    out = tempfile.mkdtemp(prefix="shoplens-cli-") + "/bands"
    main(["report", "product_cost_bands", "--data", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 4
