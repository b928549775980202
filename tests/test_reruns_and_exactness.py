"""Exact division, results without rows, reruns in new sessions, and quoted line endings."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from shoplens.functions import expressions as E
from shoplens.operators import quality
from shoplens.sources.sinks import save

ROOT = Path(__file__).resolve().parent.parent


def test_quotients_just_below_a_step_stay_below(spark):
    row = spark.range(1).select(
        E.int_mean_of(F.lit(5_999_999), F.lit(3_000_000)).alias("mean"),
        E.int_mean_of(F.lit(-5_999_999), F.lit(3_000_000)).alias("negative"),
        E.mean_half_up(F.lit("14999.99").cast("decimal(22,2)"), F.lit(3_000_000)).alias("cents"),
        E.percent_text(F.lit(4_999_999_999), F.lit(10 ** 14)).alias("share"),
        E.percent_text(F.lit(1), F.lit(0)).alias("none")).first()
    assert (row.mean, row.negative, float(row.cents), row.share, row.none) == (1, -1, 0, "0%", "%")


def test_clean_facts_give_six_zeros(spark):
    day = datetime.date(2023, 1, 1)
    facts = spark.createDataFrame(
        [("SO1", 1, 1, day, day, day, 20, 2, 10)],
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity smallint, price int")
    found = quality.fact_quarantine(facts, facts.select("product_key"), facts.select("customer_key"))
    target = tempfile.mkdtemp(prefix="shoplens-quarantine-") + "/q"
    counts = dict(quality.check_counts(save(found, target, ["check_name"])).collect())
    assert counts == dict.fromkeys(quality.FACT_CHECKS, 0)


LOAD = """
import sys
from shoplens.plans import jobs
from shoplens.session import build_session
from shoplens.sources import warehouse as W
folder, data = sys.argv[1:]
spark = build_session(master="local[2]", conf={"spark.sql.warehouse.dir": folder + "/warehouse",
                                               "spark.sql.shuffle.partitions": "2"})
names = list(W.STAR_SCHEMA)
for name in names:
    spark.read.parquet(f"{data}/{name}.parquet").write.mode("overwrite").csv(
        f"{folder}/{name}", header=True)
counts = dict(W.warehouse_build(spark, {n: f"{folder}/{n}" for n in names}).collect())
print("RESULT", sorted(counts.items()), jobs.default_out_dir(spark, data),
      jobs.customers_merge(spark, data).count())
"""


def test_load_and_merge_again_in_a_new_session(data_root):
    folder = tempfile.mkdtemp(prefix="shoplens-sessions-")
    path = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])
    results = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", LOAD, folder, f"{data_root}/sf0.001"],
                             env=os.environ | {"PYTHONPATH": path}, cwd=folder,
                             capture_output=True, text=True, timeout=300)
        results.append([x for x in run.stdout.splitlines() if x.startswith("RESULT")])
        assert results[-1], run.stderr[-2000:]
    assert results[0] == results[1]
