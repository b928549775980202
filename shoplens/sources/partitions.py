"""Replacing a few partitions of a Parquet folder, so that a stop never loses rows.

Spark's dynamic partition overwrite replaces just the partitions that the written
rows fall into, but it deletes the old ones first. The new rows are therefore
written beside the table before (``<table>-staged``), with a note once they are
whole (``<table>-pending``). If a run stops while partitions are being replaced,
the next change repeats that step from there. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from shoplens.sources.sinks import exists, save

PARTITION = "bucket"


def read_partitions(spark: SparkSession, table: str, schema: StructType,
                    wanted: Iterable[int] | None = None) -> DataFrame:
    """The table's rows, or those of some partitions; without the partition column.

    A table that does not exist yet is empty.
    """
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    whole = StructType([*schema.fields]).add(PARTITION, IntegerType())
    rows = spark.read.schema(whole).parquet(table)
    return (rows if wanted is None else rows.filter(F.col(PARTITION).isin(*wanted))).drop(PARTITION)


def replace_partitions(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the whole content of the partitions they fall into.

    ``rows`` has the integer column ``bucket`` and may read the table itself.
    Other partitions keep their files.
    """
    # Rebalancing gathers a partition's rows in few files and still splits a large one.
    save(rows.hint("rebalance", PARTITION), f"{table}-staged", [PARTITION])
    _note(rows.sparkSession, table, pending=True)
    finish_change(rows.sparkSession, table)


def finish_change(spark: SparkSession, table: str) -> None:
    """Put staged partitions in place, if there are any; call it before reading for a change."""
    note = f"{table}-pending"
    if exists(spark, note) and spark.read.parquet(note).filter("pending").count():
        _overwrite(spark.read.parquet(f"{table}-staged"), table)
        _note(spark, table, pending=False)


def _overwrite(staged: DataFrame, table: str) -> None:
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(PARTITION).parquet(table)


def _note(spark: SparkSession, table: str, pending: bool) -> None:
    spark.range(1).select(F.lit(pending).alias("pending")).coalesce(1) \
        .write.mode("overwrite").parquet(f"{table}-pending")
