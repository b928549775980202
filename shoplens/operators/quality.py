"""Data-quality checks on the star schema.

The fact checks run as one pass over the facts: each row is tagged with
the checks it fails (orphan keys through left joins to the distinct
dimension keys), the tags are exploded into a quarantine, and the counts
come from the quarantine. Repeated lines are found by grouping on all
columns, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_CHECKS = ("no_order_date", "orphan_product", "orphan_customer", "amount_mismatch",
               "missing_amount", "repeated_line")


def _known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(
        flag, F.lit(True))


def fact_quarantine(sales: DataFrame, products: DataFrame, customers: DataFrame
                    ) -> DataFrame:
    """Failing fact rows, tagged ``check_name``, with the number of rows they stand for.

    A row is there once per failed check with ``copies`` 1. A repeated line is
    there once for its repeats, ``copies`` of them, however many there are.
    """
    cols = sales.columns
    tagged = (sales
              .join(_known_keys(products, "product_key", "_known_p"), "product_key", "left")
              .join(_known_keys(customers, "customer_key", "_known_c"), "customer_key", "left"))
    amount, qty, price = F.col("sales_amount"), F.col("quantity"), F.col("price")
    checks = {
        "no_order_date": F.col("order_date").isNull(),
        "orphan_product": F.col("_known_p").isNull(),
        "orphan_customer": F.col("_known_c").isNull(),
        "amount_mismatch": (amount.isNotNull() & qty.isNotNull() & price.isNotNull()
                            & (amount.cast("long") != qty.cast("long") * price.cast("long"))),
        "missing_amount": amount.isNull() | price.isNull(),
    }
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                      lambda x: x.isNotNull())
    row_checks = (tagged.select(*cols, F.explode(failed).alias("check_name"))
                  .select("check_name", *cols, F.lit(1).cast("long").alias("copies")))
    repeats = (sales.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("copies"))
               .filter(F.col("copies") > 0)
               .select(F.lit("repeated_line").alias("check_name"), *cols, "copies"))
    return row_checks.unionByName(repeats)


def check_counts(quarantine: DataFrame) -> DataFrame:
    """Failing rows per check, all checks present (0 when none fail)."""
    counts = quarantine.groupBy("check_name").agg(F.sum("copies").alias("rows"))
    names = quarantine.sparkSession.createDataFrame([(n,) for n in FACT_CHECKS],
                                                    "check_name string")
    return (names.join(counts, "check_name", "left")
            .select("check_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def dimension_duplicate_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys held by more than one row (NULL counts as one value)."""
    def dups(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1)
                .select(F.lit(table).alias("table_name"),
                        F.col(key).cast("long").alias("key_value"), "row_count"))
    return (dups(customers, "dim_customers", "customer_key")
            .unionByName(dups(products, "dim_products", "product_key")))
