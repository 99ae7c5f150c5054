"""Delivery cleaning against its reference SQL, plus hand-checked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens.plans import pizza
from tests.support import CHECKED_SETS, assert_matches_sql, rows_of, schema_of

CASES = {
    "clean_customer_orders": (pizza.run_clean_customer_orders, pizza.CLEAN_CUSTOMER_ORDERS_SQL,
                              "order_id bigint, customer_id bigint, pizza_id int, "
                              "exclusions string, extras string, order_time timestamp_ntz"),
    "clean_runner_orders": (pizza.run_clean_runner_orders, pizza.CLEAN_RUNNER_ORDERS_SQL,
                            "order_id bigint, runner_id bigint, pickup_time string, "
                            "distance double, duration double, cancellation string"),
    "load": (pizza.run_load, pizza.LOAD_SQL, "table_name string, rows_written bigint"),
    "topping_usage": (pizza.run_topping_usage, pizza.TOPPING_USAGE_SQL,
                      "topping_id int, times_excluded bigint, times_added bigint"),
    "runner_speed": (pizza.run_runner_speed, pizza.RUNNER_SPEED_SQL,
                     "runner_id bigint, deliveries bigint, avg_distance_km double, "
                     "avg_duration_min double, avg_speed_kmh double"),
}


@pytest.mark.parametrize("data_set", CHECKED_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name, data_set):
    run, sql, schema = CASES[name]
    folder = os.path.join(root, data_set)
    df = run(spark, folder)
    assert schema_of(df) == schema
    assert_matches_sql(df, folder, sql)


def test_runner_orders_parse_units(spark):
    # Made-up deliveries with spellings as in hand-entered data.
    rows = [(71, 9, "2021-03-04 12:30:05", "6km", "18 minutes", ""),
            (72, 9, "null", "3.7 km", "9mins", "null"),
            (73, 8, None, "11KM", "41minute", None),
            (74, 8, "NULL", "null", "null", "Restaurant Cancellation"),
            (75, 7, "2021-03-05 07:45:00", " 14 ", "33 Minutes", "NULL"),
            (76, 7, "2021-03-05 09:10:00", "n/a", "", "Customer Cancellation - nobody at home")]
    raw = spark.createDataFrame(rows, "order_id bigint, runner_id bigint, pickup_time string, "
                                      "distance string, duration string, cancellation string")
    got = rows_of(pizza.clean_runner_orders(raw))
    assert got == [
        (71, 9, "2021-03-04 12:30:05", 6.0, 18.0, None),
        (72, 9, None, 3.7, 9.0, None),
        (73, 8, None, 11.0, 41.0, None),
        (74, 8, None, None, None, "Restaurant Cancellation"),
        (75, 7, "2021-03-05 07:45:00", 14.0, 33.0, None),
        (76, 7, "2021-03-05 09:10:00", None, None, "Customer Cancellation - nobody at home"),
    ]


def test_customer_orders_keep_every_row(spark):
    # Made-up order lines for the test.
    t = dt.datetime(2021, 3, 4, 12, 11)
    rows = [(71, 520, 2, "", "null", t), (71, 520, 2, "", "null", t),
            (72, 533, 1, "5, 11", "NULL", t), (73, 541, 2, None, "8,3", t)]
    raw = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, pizza_id int, "
                                      "exclusions string, extras string, order_time timestamp_ntz")
    got = rows_of(pizza.clean_customer_orders(raw).select("exclusions", "extras"))
    assert got == [(None, None), (None, None), ("5, 11", None), (None, "8,3")]


def test_topping_lists_with_uneven_spacing(spark):
    # Made-up order lines with the list spellings seen in hand-entered data.
    rows = [(1, 1, 1, "2, 6", "1,4", None), (2, 1, 1, "7 ,9", " 5", None),
            (3, 1, 1, "null", "", None), (3, 1, 1, "2", "x, 4", None)]
    raw = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, pizza_id int, "
                                      "exclusions string, extras string, order_time timestamp_ntz")
    got = {r[0]: (r[1], r[2]) for r in rows_of(pizza.topping_usage(raw))}
    assert got == {1: (0, 1), 2: (2, 0), 4: (0, 2), 5: (0, 1), 6: (1, 0), 7: (1, 0), 9: (1, 0)}


@pytest.mark.parametrize("module_name, namespace", [("pizza", "pizza_round_trip"),
                                                    ("bank", "bank_round_trip")])
def test_load_round_trips_every_row(spark, root, module_name, namespace):
    import importlib

    from marketlens.sources.tables import read_table
    module = importlib.import_module(f"marketlens.plans.{module_name}")
    folder = os.path.join(root, "odd")
    module.load(spark, folder, namespace=namespace).collect()
    tables = getattr(module, f"{module_name.upper()}_TABLES")
    for name, (raw, _) in tables.items():
        written = spark.table(f"{namespace}.{name}")
        source = read_table(spark, folder, raw)
        assert written.exceptAll(source).count() == 0
        assert source.exceptAll(written).count() == 0


def test_kitchen_tickets(spark):
    from marketlens.sources.tables import SCHEMAS
    made_up = [(1, 1, 1, " 2,2", "3, 9 ,x"), (1, 1, 1, "2", "9,3"), (1, 1, 1, "null", "1,1,4"), (1, 1, 7, "1", None), (2, 1, 7, "", "2")]
    orders = spark.createDataFrame([(*row, dt.datetime(2021, 1, 1)) for row in made_up], SCHEMAS["pizza_customer_orders"])
    recipes = spark.createDataFrame([(1, "1, 2 ,3")], SCHEMAS["pizza_recipes"])
    toppings = spark.createDataFrame([(1, "Ham"), (2, " corn"), (3, "olives"), (4, "Feta")], SCHEMAS["pizza_toppings"])
    got = sorted((r.order_id, r.pizza_id, r.toppings, r.pizzas) for r in pizza.kitchen_tickets(orders, recipes, toppings).collect())
    assert got == [(1, 1, ["3xHam", " corn", "olives", "Feta"], 1), (1, 1, ["Ham", "2xolives", "9"], 2), (1, 7, [], 1), (2, 7, [" corn"], 1)]


def test_kitchen_tickets_count_every_pizza(spark, root):
    folder = os.path.join(root, "odd")
    tickets = pizza.run_kitchen_tickets(spark, folder)
    assert schema_of(tickets) == "order_id bigint, pizza_id int, toppings array<string>, pizzas bigint"
    rows = tickets.collect()
    assert len({(r.order_id, r.pizza_id, tuple(r.toppings)) for r in rows}) == len(rows)
    assert sum(r.pizzas for r in rows) == spark.read.parquet(f"{folder}/pizza_customer_orders.parquet").count()
