"""The star-schema warehouse: reset, typed tables and CSV bulk loads.

A load is a full refresh: each table is overwritten from its export, so a
second run gives the same rows, never doubled. CSV exports are read with an
explicit schema (no inference pass), bound by position, and the load fails
on the first row that does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources.sinks import counted, exists, row_count

# Column order and types of the three warehouse tables.
DIM_CUSTOMERS_DDL = (
    "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
    "last_name STRING, country STRING, marital_status STRING, gender STRING, "
    "birthdate DATE, create_date DATE")
DIM_PRODUCTS_DDL = (
    "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
    "category_id STRING, category STRING, subcategory STRING, maintenance STRING, cost INT, "
    "product_line STRING, start_date DATE")
FACT_SALES_DDL = (
    "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
    "shipping_date DATE, due_date DATE, sales_amount INT, quantity SMALLINT, price INT")
STAR_SCHEMA = {
    "dim_customers": DIM_CUSTOMERS_DDL,
    "dim_products": DIM_PRODUCTS_DDL,
    "fact_sales": FACT_SALES_DDL,
}


def reset_warehouse(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Drop database ``db`` with its tables if present, then create it empty."""
    spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE `{db}`{where}")


def create_star_schema(spark: SparkSession, db: str = "gold") -> None:
    """Create the three empty typed tables in ``db``.

    Each has a fixed folder below the database's. What an earlier session left
    there is overwritten, so a load can be repeated in any session.
    """
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    for name, ddl in STAR_SCHEMA.items():
        table = f"`{db}`.`{name}`"
        if not spark.catalog.tableExists(f"{db}.{name}"):
            spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{root}/{name}'")
            reload_table(spark.createDataFrame([], ddl), table)


def open_warehouse(spark: SparkSession, db: str = "gold", location: str | None = None) -> None:
    """Name the tables of an already loaded warehouse in this session's catalog.

    A lasting catalog knows them; Spark's built-in one starts empty in every
    session. ``location`` is the folder that the warehouse was loaded into.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    for name, ddl in STAR_SCHEMA.items():
        if not spark.catalog.tableExists(f"{db}.{name}"):
            if not exists(spark, f"{root}/{name}"):
                raise FileNotFoundError(f"no table {name} in {root}; load the warehouse first")
            spark.sql(f"CREATE TABLE `{db}`.`{name}` ({ddl}) USING parquet "
                      f"LOCATION '{root}/{name}'")


def store_report(df: DataFrame, db: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of ``db``, replacing an earlier session's too."""
    spark = df.sparkSession
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    df.write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"`{db}`.`{name}`")
    return spark.table(f"`{db}`.`{name}`")


def load_csv(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
             mode: str = "FAILFAST", quote: str = '"') -> DataFrame:
    """Typed bulk read of CSV exports: header skipped, fields bound by position.

    ``quote`` (double quotes by default) encloses fields holding the
    separator or a quote, and a doubled quote inside is a quote; pass
    ``quote=""`` to read quotes as ordinary characters. An empty field is
    NULL; dates are ``yyyy-MM-dd``. ``mode="FAILFAST"`` stops at the first
    row that does not parse; ``"DROPMALFORMED"`` skips such rows.
    """
    return (spark.read.schema(schema)
            .options(header="true", sep=sep, quote=quote, escape=quote or "\\", mode=mode,
                     dateFormat="yyyy-MM-dd", enforceSchema="true")
            .csv(path))


def reload_table(df: DataFrame, table: str) -> None:
    """Full refresh: replace the table's rows with ``df``'s, by position."""
    df.write.insertInto(table, overwrite=True)


def warehouse_build(spark: SparkSession, exports: dict[str, str], db: str = "gold",
                    location: str | None = None) -> DataFrame:
    """Recreate ``db`` and load each table from its CSV export.

    ``exports`` maps table name to a CSV file or folder. Returns one row
    per table with the number of rows loaded.
    """
    reset_warehouse(spark, db, location)
    create_star_schema(spark, db)
    counts = []
    for name, ddl in STAR_SCHEMA.items():
        rows, loaded = counted(load_csv(spark, exports[name], ddl))
        reload_table(rows, f"`{db}`.`{name}`")
        counts.append((name, row_count(loaded)))
    return spark.createDataFrame(counts, "table_name string not null, row_count bigint not null")
