"""Writing results: Parquet folders in the shared work area or catalog tables.

Every write overwrites its target, so a rerun (after a success or a stop)
replaces the output instead of adding to it. Reading the written result
back cuts the lineage: later steps start from files, not from the plan
that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def is_path(target: str) -> bool:
    """Paths contain a slash; anything else is a catalog table name."""
    return "/" in target


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` and the number of rows that its next write stores.

    Write the returned DataFrame once, then read the number with :func:`row_count`.
    Rows are counted while they are written, so the target is not read again.
    """
    written = Observation()
    return df.observe(written, F.count(F.lit(1)).alias("rows")), written


def row_count(written: Observation) -> int:
    """Rows written by the DataFrame that came with ``written`` from :func:`counted`."""
    return written.get["rows"]


def save(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``target`` with ``df`` and return the written data.

    ``target`` is a folder path (written as Parquet) or a table name
    (written with ``saveAsTable``).
    """
    # Static overwrite replaces the whole target even when it is partitioned,
    # whatever the session's partitionOverwriteMode, so no stale partition of
    # an earlier run survives a rerun.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    if is_path(target):
        writer.parquet(target)
    else:
        writer.format("parquet").saveAsTable(target)
        return load(spark, target)
    # With the known schema an empty partitioned result can be read back too.
    return spark.read.schema(df.schema).parquet(target)


def load(spark: SparkSession, target: str) -> DataFrame:
    """Read a target written by :func:`save`."""
    return spark.read.parquet(target) if is_path(target) else spark.table(target)


def exists(spark: SparkSession, target: str) -> bool:
    """Whether ``target`` holds a written result."""
    if not is_path(target):
        return spark.catalog.tableExists(target)
    try:
        spark.read.parquet(target).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
