"""Reading the warehouse's Parquet tables.

Every table is one Parquet dataset named ``<name>.parquet`` below a data
folder, or a table of a catalog database. Reading through ``spark.read.parquet`` keeps column pruning and
filter pushdown: a report that needs two columns scans two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")
EXTRACT_TABLES = ("customers_raw", "transactions_raw")
REPORT_TABLES = ("report_lines", "palette")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    That is a folder if it holds a slash, else the name of a catalog database.
    """
    if "/" not in data_dir:
        return spark.table(f"`{data_dir}`.`{name}`")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a written table (catalog name or folder path)."""
    return spark.read.parquet(table) if "/" in table else spark.table(table)


class Tables:
    """Lazy access to the tables of one data folder or database: ``Tables(spark, d).fact_sales``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
