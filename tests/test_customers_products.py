"""Tier histories, identities, product pairs, demand and peers against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoplens.operators import cleansing, customers, products
from shoplens.operators.components import connected_components
from shoplens.sources.tables import read_table
from tests.conftest import rows

D1, D2, D3, D4 = (dt.date(2022, 7, 1), dt.date(2023, 1, 1), dt.date(2023, 7, 1),
                  dt.date(2024, 1, 1))


def test_tier_history_of_changes_returns_and_missing_tiers(spark):
    extracts = [(1, D1, "Gold"), (1, D2, "Gold"), (1, D3, "gold"), (1, D4, "Gold"),
                (2, D1, None), (2, D1, None), (2, D3, None), (2, D4, "Silver"), (3, D2, "Gold")]
    df = spark.createDataFrame(extracts, "customer_id long, extract_date date, tier string")
    assert rows(customers.customer_tier_history(df)) == rows(spark.createDataFrame([
        (1, D1, D3, "Gold", None), (1, D3, D4, "gold", "Gold"), (1, D4, None, "Gold", "gold"),
        (2, D1, D4, None, None), (2, D4, None, "Silver", None), (3, D2, None, "Gold", None)],
        "a long, b date, c date, d string, e string"))


CUSTOMER = "customer_id long, first_name string, last_name string, email string, phone string"


def test_identities_carry_over_and_placeholders_link_nothing(spark):
    people = [(5, "Ann", "Lee", "ann@x.org", "1"), (3, "Ann", "Lee", "Unknown", "1"),
              (9, "Bo", "Ray", "ANN@x.org", "2"), (2, "Bo", "Ray", "bo@x.org", "2"),
              (2, "Cy", "Fox", "cy@x.org", None), (7, "Dee", "Fox", "CY@x.org", ""),
              (8, "Unknown", "Lee", "unknown", "1"), (10, "Unknown", "Lee", "Unknown", "1"),
              (11, "Eve", "Orr", "Unknown", None), (12, "Eve", "Orr", "Unknown", None),
              (None, "Ann", "Lee", "ann@x.org", "1")]
    got = customers.customer_identity_groups(spark.createDataFrame(people, CUSTOMER))
    assert rows(got) == [(2, 2, 5), (3, 2, 5), (5, 2, 5), (7, 2, 5), (8, 8, 1), (9, 2, 5),
                         (10, 10, 1), (11, 11, 1), (12, 12, 1)]


def test_identities_of_the_extract_match_a_search(spark, data_root):
    table = cleansing.clean_customers(read_table(spark, f"{data_root}/sf0.01", "customers_raw"))
    shared = defaultdict(set)
    for r in table.filter("customer_id IS NOT NULL").collect():
        shared["id", r.customer_id].add(r.customer_id)
        if r.email.lower() != "unknown":
            shared["email", r.email.lower()].add(r.customer_id)
        if r.phone and "unknown" not in (r.first_name.lower(), r.last_name.lower()):
            shared["phone", r.phone, r.first_name, r.last_name].add(r.customer_id)
    near = defaultdict(set)
    for ids in shared.values():
        for i in ids:
            near[i] |= ids
    want = []
    seen = set()
    for start in sorted(near):
        group, todo = set(), [start] if start not in seen else []
        while todo:
            node = todo.pop()
            if node not in group:
                group.add(node)
                todo.extend(near[node])
        seen |= group
        want += [(i, start, len(group)) for i in group]
    assert rows(customers.customer_identity_groups(table)) == sorted(want)


def test_products_bought_together_match_a_count(spark, data_root):
    fact = read_table(spark, f"{data_root}/sf0.001", "fact_sales")
    orders = defaultdict(set)
    for r in fact.select("order_number", "product_key").collect():
        if None not in r:
            orders[r.order_number].add(r.product_key)
    alone = Counter(p for items in orders.values() for p in items)
    pairs = Counter(p for items in orders.values() for p in combinations(sorted(items), 2))
    got = products.products_bought_together(fact).collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b)
            for r in got} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    for r in got:
        chance = r.orders_a * r.orders_b / len(orders)
        assert abs(r.lift - r.orders_together / chance) < 1e-9


SALES = "product_key long, order_date date, quantity int"


def test_forecast_is_the_typical_month_since_the_first_sale(spark):
    sales = [(1, dt.date(2024, 6, 3), 4), (1, dt.date(2024, 6, 9), 2), (1, dt.date(2024, 8, 1), 10),
             (1, dt.date(2024, 9, 1), 90), (1, dt.date(2024, 10, 1), 999),  # too late to be used
             (2, dt.date(2020, 1, 1), 50), (3, dt.date(2024, 9, 30), None),
             (4, dt.date(2024, 11, 1), 5), (None, dt.date(2024, 9, 1), 5), (5, None, 5)]
    got = products.product_demand_forecast(spark.createDataFrame(sales, SALES))
    months = [dt.date(2024, m, 1) for m in (10, 11, 12)]
    assert rows(got) == [(p, m, q) for p, q in ((1, 8.0), (2, 0.0), (3, 0.0)) for m in months]


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    fact = read_table(spark, f"{data_root}/sf0.01", "fact_sales")
    sold = Counter()
    for r in fact.select("product_key", "order_date", "quantity").collect():
        if r.order_date:
            sold[r.product_key, r.order_date.replace(day=1)] += r.quantity or 0
    for first in (dt.date(2024, 10, 1), dt.date(2024, 4, 1)):
        last = (first - dt.timedelta(days=1)).replace(day=1)
        got = products.product_demand_forecast(fact, first).collect()
        actual = [sold[r.product_key, r.forecast_month] for r in got]
        error = sum(abs(r.forecast_quantity - a) for r, a in zip(got, actual, strict=True))
        naive = sum(abs(sold[r.product_key, last] - a) for r, a in zip(got, actual, strict=True))
        assert error <= 0.9 * naive


ORDERS = "customer_key long, order_number string, order_date date"


def test_expected_orders_count_each_order_once(spark):
    def first(year):
        return dt.date(year, 1, 1)

    lines = [(1, "a", first(2023)), (1, "a", first(2023)), (1, "b", dt.date(2023, 12, 31)),
             (1, "late", first(2024)), (2, "late", first(2024)), (None, "c", first(2023)),
             (3, None, first(2023)), (3, "d", None), (4, "e", first(2023))]
    got = customers.expected_customer_orders(spark.createDataFrame(lines, ORDERS))
    assert rows(got) == [(1, 2, 2.0), (4, 1, 1.0)]  # no earlier year: expected to repeat the last
    older = [(k, f"{k}-{y}-{i}", first(y)) for k in range(5, 9) for y in (2021, 2022, 2023)
             for i in range(k)]
    got = customers.expected_customer_orders(spark.createDataFrame(older, ORDERS))
    assert [(r[0], r[1], round(r[2], 6)) for r in rows(got)] == [(k, 3 * k, k) for k in range(5, 9)]
    assert customers.expected_customer_orders(spark.createDataFrame([], ORDERS)).count() == 0


@pytest.mark.parametrize("year", [2023, 2024])
def test_expected_orders_beat_repeating_the_last_year(spark, data_root, year):
    fact = read_table(spark, f"{data_root}/sf0.01", "fact_sales")
    placed = defaultdict(set)
    for r in fact.select("customer_key", "order_number", "order_date").collect():
        if r.order_date and r.order_number:
            placed[r.customer_key, r.order_date.year].add(r.order_number)
    got = customers.expected_customer_orders(fact, dt.date(year, 1, 1)).collect()
    actual = [len(placed[r.customer_key, year]) for r in got]
    error = sum(abs(r.expected_orders - a) for r, a in zip(got, actual, strict=True))
    repeated = sum(abs(len(placed[r.customer_key, year - 1]) - a)
                   for r, a in zip(got, actual, strict=True))
    assert len(got) > 1000 and error <= 0.9 * repeated
    assert abs(sum(r.expected_orders for r in got) / sum(actual) - 1) < 0.2


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert roots == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
