"""Visits, funnels, as-of joins and running day counts on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest

from shoplens.operators import as_of, events, products, sales
from tests.conftest import rows

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 30, 23, 0) + dt.timedelta(minutes=minutes)


FIRST = [(1, at(0), 1, "view"), (2, at(30), 1, "click"), (3, at(61), 1, None), (3, at(61), 1, None),
         (4, at(0), 2, "view"), (5, None, 2, "view"), (6, at(5), None, "view")]
LATE = [(7, at(45), 1, "view"), (1, at(10), 1, "view"), (8, at(95.5), 2, "click")]


def test_funnel_needs_the_order_and_the_time_limit(spark):
    hour = 60
    taken = {
        1: [(0, "view"), (1, "click"), (2, "purchase")],
        2: [(0, "view"), (0, "click"), (5, "purchase")],  # not strictly later
        3: [(0, "view"), (hour, "click"), (24 * hour, "purchase")],  # exactly at the limit
        4: [(0, "view"), (hour, "click"), (24 * hour + 1, "purchase")],  # too late
        5: [(0, "view"), (hour, "click"), (2 * hour, "view"), (25 * hour, "purchase")],
        6: [(0, "view"), (hour, "view"), (2 * hour, "click"), (25 * hour, "purchase")],  # later start
        7: [(0, "click"), (1, "purchase")]}
    data = [(i, at(m), user, kind) for user, steps in taken.items() for i, (m, kind) in enumerate(steps)]
    found = events.visit_funnel(spark.createDataFrame(data, EVENTS))
    assert rows(found) == [(1, "view", 6, 1), (2, "click", 5, 2), (3, "purchase", 3, 3)]
    none = events.visit_funnel(spark.createDataFrame([], EVENTS))
    assert rows(none) == [(1, "view", 0, 0), (2, "click", 0, 0), (3, "purchase", 0, 0)]
    again = events.visit_funnel(spark.createDataFrame(data, EVENTS), ("view", "view"), 2)
    assert rows(again) == [(1, "view", 6, 4), (2, "view", 2, 2)]


@pytest.mark.parametrize("open_start, before", [(False, None), (True, "old")])
def test_rows_meet_the_version_valid_on_their_date(spark, open_start, before):
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    versions = spark.createDataFrame([(1, day[2], "old"), (1, day[4], "new"), (2, None, "always")],
                                     "key int, since date, value string")
    data = [(1, day[0]), (1, day[2]), (1, day[3]), (1, day[4]), (1, None), (2, day[0]), (3, day[0]),
            (None, day[0])]
    found = as_of.join_as_of(spark.createDataFrame(data, "key int, day date"), versions, "key", "day",
                             "since", open_start)
    values = [before, "old", "old", "new", None, "always", None, None]
    assert {(r.key, r.day): r.value for r in found.collect()} == dict(zip(data, values))


def test_open_orders_on_small_rows(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    schema = "order_date date, shipping_date date, sales_amount int"
    lines = [(day[0], day[2], 10), (day[1], day[1], 99), (day[1], None, 5), (day[3], day[6], None),
             (None, day[2], 7)]
    found = sales.orders_under_way(spark.createDataFrame(lines, schema))
    assert rows(found) == [(day[0], 1, 10, 0), (day[1], 1, 10, 1), (day[2], 0, 0, 1), (day[3], 1, 0, 1)]
    assert sales.orders_under_way(spark.createDataFrame([], schema)).count() == 0


def test_new_costs_leave_earlier_margins_alone(spark):
    lines = spark.createDataFrame([(1, dt.date(2023, 5, 1), 100, 2), (1, dt.date(2024, 5, 1), 100, 2),
                                   (1, dt.date(2024, 6, 1), None, 2)],
                                  "product_key int, order_date date, sales_amount int, quantity int")
    costs = [(1, 30, dt.date(2020, 1, 1))]
    schema = "product_key int, cost int, start_date date"
    before = rows(products.product_margin(lines, spark.createDataFrame(costs, schema)))
    costs.append((1, 45, dt.date(2024, 1, 1)))
    after = rows(products.product_margin(lines, spark.createDataFrame(costs, schema)))
    assert before == [(1, 2023, 100, 60, 40, 0), (1, 2024, 100, 60, 40, 1)]
    assert after == [before[0], (1, 2024, 100, 90, 10, 1)]
