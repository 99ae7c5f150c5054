"""Jobs on small tables whose results were worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from marketlens.plans import bank, diner, mart, pizza, retail
from marketlens.sources.tables import SCHEMAS
from tests.support import rows_of


@pytest.fixture
def table(spark):
    return lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def in_order(df) -> list[tuple]:
    return sorted(rows_of(df), key=repr)


def test_node_traffic_counts_each_entry_once(table):
    nodes = table("bank_customer_nodes", [
        (1, 7, 3, day("2022-01-01"), day("2022-01-31")),
        (1, 7, 3, day("2022-01-01"), day("2022-01-31")),
        (1, 7, 5, day("2022-01-20"), None),
        (1, None, 4, day("2022-02-10"), day("9999-12-31")),
        (1, 8, 4, day("2022-02-10"), day("9999-12-31")),
        (2, None, 3, day("2022-01-01"), day("2022-01-02"))])
    ledger = table("bank_transactions", [
        (1, day("2022-01-19"), "deposit", 10), (1, day("2022-01-20"), "purchase", 20),
        (1, day("2022-01-20"), "purchase", 20), (1, day("2022-02-10"), "deposit", None),
        (2, day("2022-01-02"), "deposit", 5), (2, day("2022-01-03"), "deposit", 6), (3, None, "deposit", 7)])
    assert in_order(bank.node_traffic(ledger, nodes)) == sorted([
        (7, 3, 1, 1, 10), (7, 5, 2, 1, 40), (8, 4, 1, 1, None), (None, 3, 1, 1, 5), (None, None, 2, 2, 13)], key=repr)


def test_member_retention_has_no_gaps(table):
    members = table("diner_members", [("k", day("2022-03-10")), ("k", day("2022-05-01")), ("l", day("2022-03-31")),
                                      ("m", None), ("n", day("2022-07-01"))])
    sales = table("diner_sales", [("k", day("2022-03-09"), 1), ("l", day("2022-03-31"), None), ("k", day("2022-05-02"), 9),
                                  ("l", day("2022-05-30"), 1), ("m", day("2022-04-01"), 1), ("K", day("2022-04-01"), 1)])
    expected = [("2022-03-01", "2022-03-01", 2, 1, 0.5), ("2022-03-01", "2022-04-01", 2, 0, 0.0),
                ("2022-03-01", "2022-05-01", 2, 2, 1.0)]
    assert in_order(diner.member_retention(sales, members)) == expected
    assert in_order(diner.member_retention(sales.union(sales), members.union(members))) == expected
    assert rows_of(diner.member_retention(sales.limit(0), members)) == []


def test_change_by_area_adds_up_per_area(table):
    raw = table("mart_weekly_sales", [
        ("23/3/20", "NORTH", "Shop", "C1", "New", 1, 300), ("14/06/20", "NORTH", "Shop", "F4", "New", 1, 100),
        ("15/6/20", None, "Shop", "null", "New", 1, 500), ("6/9/20", "NORTH", "Web", "C1", "Old", 1, None),
        ("7/9/20", "SOUTH", "Web", "C1", "Old", 1, 900), ("22/3/20", "SOUTH", "Web", "C1", "Old", 1, 900)])
    assert in_order(mart.change_by_area(raw)) == sorted([
        ("region", "NORTH", 400, 0, -100.0), ("region", None, 0, 500, None),
        ("platform", "Shop", 400, 500, 25.0), ("platform", "Web", 0, 0, None),
        ("age_band", "Young Adults", 300, 0, -100.0), ("age_band", "Retirees", 100, 0, -100.0),
        ("age_band", "Unknown", 0, 500, None), ("demographic", "Couples", 300, 0, -100.0),
        ("demographic", "Families", 100, 0, -100.0), ("demographic", "Unknown", 0, 500, None),
        ("customer_type", "New", 400, 500, 25.0), ("customer_type", "Old", 0, 0, None)], key=repr)


def test_ingredient_totals_follow_recipe_and_changes(table):
    orders = table("pizza_customer_orders", [
        (1, 1, 1, "2, 9", "3 ,3", at("2022-01-01")), (1, 1, 1, "null", "", at("2022-01-01")),
        (2, 1, 1, None, "x,20", at("2022-01-01")), (3, 1, 5, "1", " 1", at("2022-01-01"))])
    recipes = table("pizza_recipes", [(1, "1, 2,2"), (2, "4")])
    toppings = table("pizza_toppings", [(1, "Basil"), (2, "Leek"), (3, "Corn"), (4, "Tofu")])
    assert in_order(pizza.ingredient_totals(orders, recipes, toppings)) == sorted([
        (1, "Basil", 1, 1, 4), (2, "Leek", 1, 0, 2), (3, "Corn", 0, 2, 2), (4, "Tofu", 0, 0, 0),
        (9, None, 1, 0, 0), (20, None, 0, 1, 1)], key=repr)


ORDERS = [(1, 11, 1, None, None, at("2022-01-01 10:00:00")), (1, 11, 2, None, None, at("2022-01-01 10:00:00")),
          (2, 12, 1, None, None, at("2022-01-01 11:00:00")), (3, 13, 1, None, None, at("2022-01-01 12:00:00")),
          (4, 14, 1, None, None, at("2022-01-01 13:00:00")), (5, 15, 1, None, None, at("2022-01-01 14:00:00"))]
DELIVERIES = [(1, 7, "2022-01-01 10:10:30", "5km", "9 mins", "null"), (1, 7, "2022-01-01 10:10:30", " 5 ", "9", ""),
              (2, 7, "null", "null", "null", "Customer Cancellation"), (3, 8, "2022-01-01 12:20:00", "1", "2", None),
              (3, 8, "2022-01-01 12:40:00", "1", "2", None), (4, 8, "soon", "", "", ""),
              (9, 8, "2022-01-01 12:20:00", "1", "2", None)]


def test_pickup_delay_counts_orders_once(table):
    orders, deliveries = table("pizza_customer_orders", ORDERS), table("pizza_runner_orders", DELIVERIES)
    expected = [(7, 1, 10.5), (8, 2, 30.0)]
    assert in_order(pizza.pickup_delay(orders, deliveries)) == expected
    assert in_order(pizza.pickup_delay(orders.union(orders), deliveries.union(deliveries))) == expected


def test_order_fulfilment_states_each_order(table):
    fulfilled = pizza.order_fulfilment(table("pizza_customer_orders", ORDERS),
                                       pizza.distinct_deliveries(table("pizza_runner_orders", DELIVERIES)))
    assert in_order(fulfilled) == [
        (1, 11, "2022-01-01 10:00:00", 2, "delivered", 7, "2022-01-01 10:10:30", 5.0, 9.0, 10.5),
        (2, 12, "2022-01-01 11:00:00", 1, "cancelled", 7, None, None, None, None),
        (3, 13, "2022-01-01 12:00:00", 1, "conflict", None, None, None, None, None),
        (4, 14, "2022-01-01 13:00:00", 1, "open", 8, None, None, None, None),
        (5, 15, "2022-01-01 14:00:00", 1, "open", None, None, None, None, None)]


def test_basket_rules_match_brute_force(table):
    baskets = [{1, 2, 3}, {1, 2}, {2, 3}, {1}, set()] + [{4, 5}] + [{4}] * 94
    lines = [(txn, item, 1, 5, 0, True, at("2022-01-01")) for txn, items in enumerate(baskets) for item in items | {99}]
    lines += [(0, 4, 0, 5, 0, True, at("2022-01-01")), lines[0]]  # no unit, and a repeated line
    products = table("retail_product_details", [(i, f"p{i}", 1, 1, "s", 1, "c") for i in range(1, 6)])

    def having(items) -> int:
        return sum(set(items) <= basket for basket in baskets)

    def rules(least: int) -> list[tuple]:
        found = []
        for size in (2, 3):
            for items in combinations(range(1, 6), size):
                n = having(items)
                for one in items if n >= least else ():
                    rest = [i for i in items if i != one]
                    found.append((rest, one, n, n / 100, pytest.approx(n / having(rest)),
                                  pytest.approx(n * 100 / having(rest) / having([one]))))
        return found

    for percent in (1, 2):  # of 100 baskets
        got = rows_of(retail.basket_rules(table("retail_sales", lines), products, percent))
        assert sorted(got, key=lambda r: (len(r[0]), sorted([*r[0], r[1]]), r[1])) == rules(percent)
    assert rows_of(retail.basket_rules(table("retail_sales", []), products)) == []
