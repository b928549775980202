"""Upserts into keyed tables and merges of transaction batches.

Targets are partitioned Parquet folders: a merge reads and rewrites only the
partitions that its rows fall into, and can be repeated after a stop
(:mod:`shoplens.sources.partitions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.functions.expressions import (
    TRANSACTION_DATE_RULES,
    capitalize_first,
    mean_half_up,
    parse_date_rules,
)
from shoplens.operators.cleansing import dedup_keep_lowest
from shoplens.sources.partitions import finish_change, read_partitions, replace_partitions
from shoplens.sources.sinks import exists


def _buckets_of(rows: DataFrame) -> list[int]:
    """The partitions that ``rows`` belong to."""
    return [r.bucket for r in rows.select("bucket").distinct().collect()]


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key; among differing rows the largest wins.

    The choice is deterministic (it compares whole rows), so merging the
    same input twice picks the same row.
    """
    others = [c for c in df.columns if c != key]
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(*others)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def upsert(spark: SparkSession, source: DataFrame, target: str, key: str,
           buckets: int = 64) -> DataFrame:
    """Merge ``source`` into the table folder ``target`` by ``key`` and return the new table.

    Matched keys take the source row, unmatched target rows stay, new keys
    are inserted. A missing target starts empty. Rows are spread over ``buckets``
    by a hash of the key; choose the number before the first merge and keep it.
    """
    finish_change(spark, target)
    incoming = one_row_per_key(source, key)
    placed = incoming.withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets)))
    touched = _buckets_of(placed)
    old = read_partitions(spark, target, incoming.schema, touched)
    kept = (old.join(incoming.select(key), key, "left_anti")
            .withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets))))
    replace_partitions(kept.unionByName(placed), target)
    return read_partitions(spark, target, incoming.schema)


# ---------------------------------------------------------------------------
# Incremental transaction cleaning

MERGED_SCHEMA = ("transaction_id bigint, customer_id bigint, amount {amount}, "
                 "complete_status string, transaction_date date, raw_date string, "
                 "batch_id bigint")
LOG_SCHEMA = "batch_id long, amount_sum decimal(38,2), amount_n long"


def _merged_schema(batch: DataFrame) -> StructType:
    amount = batch.schema["amount"].dataType.simpleString()
    return StructType.fromDDL(MERGED_SCHEMA.format(amount=amount))


def batch_log(spark: SparkSession, log: str) -> DataFrame:
    """Per merged batch: its id and the sum and number of its known amounts."""
    if exists(spark, log):
        return spark.read.schema(LOG_SCHEMA).parquet(log)
    return spark.createDataFrame([], LOG_SCHEMA)


def merge_transaction_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                            target: str, log: str) -> DataFrame:
    """Clean one batch of raw transactions and merge it into the table folder ``target``.

    See :func:`merge_transaction_batches`, which merges several at once.
    """
    return merge_transaction_batches(
        spark, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), [batch_id], target, log)


def merge_transaction_batches(spark: SparkSession, batches: DataFrame, batch_ids: list[int],
                              target: str, log: str) -> DataFrame:
    """Clean batches of raw transactions and merge them into the table folder ``target``.

    ``batches`` names each row's batch in ``batch_id``; ``batch_ids`` lists them all.
    The table is the same as after merging them one by one in the order of their ids.

    * Status case is fixed as in full cleaning.
    * A NULL amount takes the mean of all non-NULL amounts received up to its
      batch (earlier ones, also from ``log``, and its own), rounded to cents;
      rows already merged keep their amounts.
    * A row is deleted when the table holds a row with equal customer,
      amount and raw date text and a smaller id, whichever batch either
      came from, so a late row with a smaller id retracts a survivor.
    * Dates are parsed as in full cleaning.

    The table is split by transaction month (undated rows apart). Repeats share
    their date text and thus their month, so a merge rewrites only the months it
    has rows for, once for all batches. Target rows carry their batch id: merging a
    batch again first drops that batch's rows, so a retry after a stop adds nothing
    twice. Returns the merged table.
    """
    finish_change(spark, target)
    amount_type = batches.schema["amount"].dataType
    known = batches.groupBy("batch_id").agg(F.sum("amount").cast("decimal(38,2)").alias("s"),
                                            F.count("amount").alias("n"))
    this = (spark.createDataFrame([(i,) for i in batch_ids], "batch_id long")
            .join(known, "batch_id", "left")
            .select("batch_id", F.coalesce("s", F.lit(0)).cast("decimal(38,2)").alias("amount_sum"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("amount_n")))
    # One row per batch, read by the means and by the log.
    this = spark.createDataFrame(this.collect(), LOG_SCHEMA)
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = (batch_log(spark, log).filter(~F.col("batch_id").isin(batch_ids)).unionByName(this)
             .select("batch_id", mean_half_up(F.sum("amount_sum").over(so_far),
                                              F.sum("amount_n").over(so_far))
                     .cast(amount_type).alias("_mean")))
    date = parse_date_rules(F.col("raw_date"), TRANSACTION_DATE_RULES)
    month = F.coalesce(F.year("transaction_date") * 100 + F.month("transaction_date"), F.lit(0))
    incoming = (batches.join(F.broadcast(means), "batch_id")
                .withColumn("complete_status", capitalize_first("complete_status"))
                .withColumn("amount", F.coalesce("amount", "_mean"))
                .withColumnRenamed("transaction_date", "raw_date")
                .withColumn("transaction_date", date))
    schema = _merged_schema(batches)
    incoming = incoming.select(*schema.names)
    touched = _buckets_of(incoming.select(month.alias("bucket")))
    current = (read_partitions(spark, target, schema, touched)
               .filter(~F.col("batch_id").isin(batch_ids)))
    survivors = dedup_keep_lowest(current.unionByName(incoming),
                                  ("customer_id", "amount", "raw_date"))
    replace_partitions(survivors.withColumn("bucket", month), target)
    (this.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(log))
    return read_partitions(spark, target, schema)


def merge_new_batches(spark: SparkSession, history: DataFrame, batches: DataFrame,
                      target: str, log: str) -> DataFrame:
    """Merge the history and every daily batch that the log does not name yet.

    ``batches`` holds raw transactions with their ``batch_date``. The history is
    merged first, then all waiting days together: on a usual day that is one, and
    after a pause the table is still rewritten only once. Missing amounts take the
    mean as it was on their own day.
    """
    done = {r.batch_id for r in batch_log(spark, log).select("batch_id").collect()}
    if 0 not in done:
        merge_transaction_batch(spark, history, 0, target, log)
    day = F.date_format("batch_date", "yyyyMMdd").cast("long")
    dated = batches.withColumn("batch_id", day).drop("batch_date")
    waiting = sorted({r.batch_id for r in dated.select("batch_id").distinct().collect()} - done)
    if waiting:
        merge_transaction_batches(spark, dated.filter(F.col("batch_id").isin(waiting)), waiting,
                                  target, log)
    return read_partitions(spark, target, _merged_schema(history))


def merged_transactions(merged: DataFrame) -> DataFrame:
    """The merged table in the cleaned-transactions layout."""
    return merged.select("transaction_id", "customer_id", "amount", "complete_status",
                         "transaction_date")
