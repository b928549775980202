"""The nightly batch: warehouse load, cleaning, every report, charts.

Each output is written as its own table (a Parquet folder named after the
report below ``out_dir``) with overwrite, so rerunning after a stop or a
success rewrites every output and gives the same counts. Independent
outputs are written concurrently. Cleaned customers
and transactions are written first and every analysis reads them back, so
the cleaning runs once and the analyses start from files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, Observation, SparkSession

from shoplens.operators import cleansing, sales, transactions
from shoplens.plans.charts import build_charts
from shoplens.sources.sinks import counted, row_count, save
from shoplens.sources.tables import read_table
from shoplens.sources.warehouse import warehouse_build


def _run_phase(tasks: dict[str, Callable[[], DataFrame]], parallel: int) -> dict[str, DataFrame]:
    """Run independent writes, up to ``parallel`` Spark jobs at a time.

    Spark schedules jobs submitted from several threads side by side, so
    one report's tail tasks do not leave the cluster idle. Every task runs
    to its end before the first error, if any, is raised.
    """
    if parallel <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        wait(list(futures.values()))
    return {name: future.result() for name, future in futures.items()}


def nightly_refresh(spark: SparkSession, data_dir: str, exports: dict[str, str],
                    reports_folder: str, out_dir: str, db: str = "gold",
                    db_location: str | None = None, parallel: int = 4) -> DataFrame:
    """Run the whole batch and return ``(output_name, row_count)`` per output.

    ``exports`` maps each star table to its CSV export; ``data_dir`` holds
    the raw extracts and the palette; ``reports_folder`` the report files.
    The outputs are written in dependency phases (load; cleaning; reports;
    reports built on other reports), each phase running up to ``parallel``
    writes at once.
    """
    out = out_dir.rstrip("/")
    written: dict[str, DataFrame] = {}

    counts: dict[str, Observation] = {}

    def writer(name: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        def write() -> DataFrame:
            rows, counts[name] = counted(build())
            return save(rows, f"{out}/{name}")
        return write

    written.update(_run_phase({"warehouse_build": writer(
        "warehouse_build", lambda: warehouse_build(spark, exports, db, db_location))}, 1))
    fact = spark.table(f"`{db}`.fact_sales")
    products = spark.table(f"`{db}`.dim_products")
    customers_dim = spark.table(f"`{db}`.dim_customers")

    written.update(_run_phase({
        "clean_customers": writer("clean_customers", lambda: cleansing.clean_customers(
            read_table(spark, data_dir, "customers_raw"))),
        "clean_transactions": writer("clean_transactions", lambda: cleansing.clean_transactions(
            read_table(spark, data_dir, "transactions_raw"))),
    }, parallel))
    save(cleansing.duplicate_transactions_report(read_table(spark, data_dir, "transactions_raw")),
         f"{out}/duplicate_transactions_report")  # a side output, not counted below
    customers, txns = written["clean_customers"], written["clean_transactions"]
    palette = read_table(spark, data_dir, "palette")
    hot = transactions.hot_customers(txns)

    written.update(_run_phase({
        "monthly_sales_trend": writer("monthly_sales_trend",
                                      lambda: sales.monthly_sales_trend(fact)),
        "running_sales_by_year": writer("running_sales_by_year",
                                        lambda: sales.running_sales(fact, "year")),
        "product_performance": writer("product_performance",
                                      lambda: sales.product_performance(fact, products)),
        "category_share": writer("category_share", lambda: sales.category_share(fact, products)),
        "product_cost_bands": writer("product_cost_bands",
                                     lambda: sales.product_cost_bands(products)),
        "customer_spending": writer("customer_spending",
                                    lambda: sales.customer_spending(fact, customers_dim)),
        "monthly_category_sales": writer("monthly_category_sales",
                                         lambda: sales.monthly_category_sales(fact, products)),
        "transaction_gaps": writer("transaction_gaps",
                                   lambda: transactions.transaction_gaps(txns, hot)),
        "tier_spend_rank": writer("tier_spend_rank",
                                  lambda: transactions.tier_spend_rank(customers, txns)),
        "period_over_period": writer("period_over_period", lambda: transactions.period_over_period(
            txns, hot, ordered=False)),
        "moving_average_3": writer("moving_average_3", lambda: transactions.moving_average(
            txns, 3, hot=hot, ordered=False)),
        "bubble_dataset": lambda: build_charts(spark, reports_folder, palette, out),
    }, parallel))

    written.update(_run_phase({
        "customer_segments": writer("customer_segments", lambda: sales.customer_segments(
            written["customer_spending"])),
        "activity_status": writer("activity_status", lambda: transactions.activity_status(
            written["transaction_gaps"])),
    }, parallel))

    summary = [(name, row_count(counts[name]) if name in counts else table.count())
               for name, table in written.items()]
    return spark.createDataFrame(summary, "output_name string not null, row_count bigint not null")
