"""Fact checks, dimension key checks, CSV warehouse loads and many report files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import tempfile
from collections import Counter

import pytest

from shoplens.operators import quality
from shoplens.sources import warehouse

D = dt.date
FACTS = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
         "shipping_date date, due_date date, sales_amount int, quantity smallint, price int")


def test_fact_checks_and_quarantine(spark):
    facts = spark.createDataFrame([
        ("SO1", 1, 1, D(2023, 1, 1), None, None, 20, 2, 10),
        ("SO1", 1, 1, D(2023, 1, 1), None, None, 20, 2, 10),
        ("SO1", 1, 1, D(2023, 1, 1), None, None, 20, 2, 10),
        ("SO2", 9, 1, None, None, None, 15, 2, 10),
        ("SO3", None, 7, D(2023, 1, 2), None, None, None, 1, 5),
        ("SO4", 1, None, D(2023, 1, 3), None, None, 5, 200, None),
    ], FACTS)
    products = spark.createDataFrame([(1,), (1,), (2,)], "product_key bigint")
    customers = spark.createDataFrame([(1,), (None,)], "customer_key bigint")
    q = quality.fact_quarantine(facts, products, customers)
    counts = dict(quality.check_counts(q).collect())
    assert counts == {"no_order_date": 1, "orphan_product": 2, "orphan_customer": 2,
                      "amount_mismatch": 1, "missing_amount": 2, "repeated_line": 2}
    tagged = Counter()
    for r in q.collect():
        tagged[r.check_name, r.order_number] += r.copies
    assert tagged[("repeated_line", "SO1")] == 2 and tagged[("amount_mismatch", "SO2")] == 1


def test_dimension_duplicate_keys(spark):
    customers = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "customer_key bigint")
    products = spark.createDataFrame([(5,), (5,), (5,)], "product_key bigint")
    got = sorted(map(tuple, quality.dimension_duplicate_keys(customers, products).collect()),
                 key=lambda t: (t[0], t[1] is not None, t[1]))
    assert got == [("dim_customers", None, 2), ("dim_customers", 1, 2), ("dim_products", 5, 3)]


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_warehouse_load_round_trip_and_failfast(spark):
    root = tempfile.mkdtemp(prefix="shoplens-csv-")
    db = "shoplens_test_gold"
    _write(f"{root}/c", "part-0.csv",
           "customer_key,customer_id,customer_number,first_name,last_name,country,"
           "marital_status,gender,birthdate,create_date\n"
           '1,1,CU1,"Ann, Jr.",O\'Neil,,Married,Female,1990-02-03,2020-01-01\n'
           '1,1,CU1,"Say ""hi""",B,n/a,Single,Male,,2021-05-06\n')
    _write(f"{root}/p", "part-0.csv",
           "product_key,product_id,product_number,product_name,category_id,category,"
           "subcategory,maintenance,cost,product_line,start_date\n"
           "7,7,P7,Road Bike,B1,Bikes,Road,No,1000,R,2020-01-01\n")
    _write(f"{root}/f", "part-0.csv",
           "order_number,product_key,customer_key,order_date,shipping_date,due_date,"
           "sales_amount,quantity,price\n"
           "SO1,7,1,2023-01-01,2023-01-05,2023-01-10,200,200,1\n"
           "SO2,7,99,,,,,1,\n")
    exports = {"dim_customers": f"{root}/c", "dim_products": f"{root}/p",
               "fact_sales": f"{root}/f"}
    for _ in range(2):
        loaded = warehouse.warehouse_build(spark, exports, db, f"{root}/db")
        assert loaded.inputFiles() == []  # the loaded tables are not read again to be counted
        counts = dict(loaded.collect())
        assert counts == {"dim_customers": 2, "dim_products": 1, "fact_sales": 2}
    names = sorted(r.first_name for r in spark.table(f"{db}.dim_customers").collect())
    assert names == ["Ann, Jr.", 'Say "hi"']
    fact = {r.order_number: r for r in spark.table(f"{db}.fact_sales").collect()}
    assert fact["SO1"].quantity == 200 and fact["SO2"].order_date is None
    _write(f"{root}/bad", "part-0.csv", "product_key,product_id\nseven,7\n")
    with pytest.raises(Exception):
        warehouse.load_csv(spark, f"{root}/bad", warehouse.DIM_PRODUCTS_DDL).collect()


def test_csv_quotes_can_be_plain_text(spark):
    root = tempfile.mkdtemp(prefix="shoplens-quote-")
    _write(root, "p.csv", 'product_key,product_name\n1,"Bolt"\n')
    quoted = warehouse.load_csv(spark, root, "product_key bigint, product_name string")
    plain = warehouse.load_csv(spark, root, "product_key bigint, product_name string", quote="")
    assert quoted.first().product_name == "Bolt"
    assert plain.first().product_name == '"Bolt"'
