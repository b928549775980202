"""The sales reports as tables of the warehouse, to be queried by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import jobs
from shoplens.sources.warehouse import open_warehouse, store_report

# Each report and the column whose total is kept as a control figure.
STORED_REPORTS = {
    "monthly_sales_trend": (jobs.monthly_sales_trend, "total_sales"),
    "running_sales_by_year": (jobs.running_sales_by_year, "total_sales"),
    "product_performance": (jobs.product_performance, "current_sales"),
    "category_share": (jobs.category_share, "total_sales"),
    "product_cost_bands": (jobs.product_cost_bands, "total_products"),
    "customer_segments": (jobs.customer_segments, "total_customer"),
}


def warehouse_reports(spark: SparkSession, db: str = "gold", location: str | None = None
                      ) -> DataFrame:
    """Run the six sales reports on a loaded warehouse and store each in it.

    Works in a session that did not load the warehouse; see
    :func:`shoplens.sources.warehouse.open_warehouse` for ``location``. A rerun
    replaces the stored reports. Returns each report's row count and control total.
    """
    open_warehouse(spark, db, location)
    summary = None
    for name, (report, column) in STORED_REPORTS.items():
        line = store_report(report(spark, db), db, name).agg(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count"),
            F.sum(column).cast("bigint").alias("control_total"))
        summary = line if summary is None else summary.union(line)
    return summary
