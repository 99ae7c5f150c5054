"""Restaurant loyalty analytics against their reference SQL, plus hand-checked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens.plans import diner
from tests.support import CHECKED_SETS, assert_matches_sql, rows_of, schema_of

CASES = {
    "total_spend": (diner.run_total_spend, diner.TOTAL_SPEND_SQL,
                    "customer_id string, total_amount string"),
    "visit_days": (diner.run_visit_days, diner.VISIT_DAYS_SQL,
                   "customer_id string, num_days_visited bigint"),
    "first_visit_items": (diner.run_first_visit_items, diner.FIRST_VISIT_ITEMS_SQL,
                          "customer_id string, food_items string"),
    "most_ordered_item": (diner.run_most_ordered_item, diner.MOST_ORDERED_ITEM_SQL,
                          "product_name string, order_count bigint"),
    "least_ordered_items": (diner.run_least_ordered_items, diner.LEAST_ORDERED_ITEMS_SQL,
                            "customer_id string, fav_food string"),
    "most_ordered_items": (diner.run_most_ordered_items, diner.MOST_ORDERED_ITEMS_SQL,
                           "customer_id string, fav_food string"),
    "items_before_joining": (diner.run_items_before_joining, diner.ITEMS_BEFORE_JOINING_SQL,
                             "customer_id string, product_name string"),
    "items_on_joining": (diner.run_items_on_joining, diner.ITEMS_ON_JOINING_SQL,
                         "customer_id string, product_name string"),
    "pre_member_spend": (diner.run_pre_member_spend, diner.PRE_MEMBER_SPEND_SQL,
                         "customer_id string, num_items bigint, total_price string"),
    "points": (diner.run_points, diner.POINTS_SQL, "customer_id string, points bigint"),
    "promo_points_after_joining": (diner.run_promo_points_after_joining,
                                   diner.PROMO_POINTS_AFTER_JOINING_SQL,
                                   "customer_id string, customer_points bigint"),
    "promo_points_through_cutoff": (diner.run_promo_points_through_cutoff,
                                    diner.PROMO_POINTS_THROUGH_CUTOFF_SQL,
                                    "customer_id string, customer_points bigint"),
    "member_purchases_ranked": (diner.run_member_purchases_ranked,
                                diner.MEMBER_PURCHASES_RANKED_SQL,
                                "customer_id string, order_date date, product_name string, "
                                "price int, is_member string, ranking bigint"),
    "purchases_ranked": (diner.run_purchases_ranked, diner.PURCHASES_RANKED_SQL,
                         "customer_id string, order_date date, product_name string, "
                         "price int, is_member string, ranking bigint"),
}


@pytest.mark.parametrize("data_set", CHECKED_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name, data_set):
    run, sql, schema = CASES[name]
    folder = os.path.join(root, data_set)
    df = run(spark, folder)
    assert schema_of(df) == schema
    assert_matches_sql(df, folder, sql)


@pytest.fixture(scope="module")
def small(spark):
    """A made-up noodle bar: two items on a first visit, a purchase on the join day,
    repeated rows, a second and a missing join date, and a customer who never joins."""
    jan, feb = (lambda day: dt.date(2021, 1, day)), (lambda day: dt.date(2021, 2, day))
    sales = spark.createDataFrame([
        ("kim", jan(3), 6), ("kim", jan(3), 5), ("kim", jan(12), 4), ("kim", jan(15), 5), ("kim", jan(18), 4),
        ("kim", jan(30), 4), ("lee", jan(5), 4), ("lee", jan(5), 4), ("lee", jan(25), 6), ("lee", feb(3), 6),
        ("mo", jan(9), 5), ("mo", jan(9), None),
    ], "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(4, "sushi", 9), (5, "udon", 11), (6, "tofu", 6)],
                                 "product_id int, product_name string, price int")
    members = spark.createDataFrame([("kim", jan(15)), ("lee", dt.date(2021, 6, 1)), ("lee", jan(20)), ("lee", None)],
                                    "customer_id string, join_date date")
    return sales, menu, members


def _as_dict(df):
    return {r[0]: tuple(r[1:]) if len(r) > 2 else r[1] for r in rows_of(df)}


def test_spend_and_points(small):
    sales, menu, _ = small
    assert _as_dict(diner.total_spend(sales, menu)) == {"kim": "$ 55", "lee": "$ 30", "mo": "$ 11"}
    assert _as_dict(diner.points(sales, menu)) == {"kim": 820, "lee": 480, "mo": 110}


def test_first_and_favourite_items(small):
    sales, menu, _ = small
    assert _as_dict(diner.first_visit_items(sales, menu)) == {"kim": "tofu,udon", "lee": "sushi", "mo": "udon"}
    assert _as_dict(diner.most_ordered_items(sales, menu)) == {"kim": "sushi", "lee": "sushi,tofu", "mo": "udon"}
    assert _as_dict(diner.least_ordered_items(sales, menu)) == {"kim": "tofu", "lee": "sushi,tofu", "mo": "udon"}
    assert rows_of(diner.most_ordered_item(sales, menu)) == [("sushi", 5)]


def test_membership_windows(small):
    sales, menu, members = small
    assert _as_dict(diner.items_before_joining(sales, menu, members)) == {"kim": "sushi", "lee": "sushi"}
    assert _as_dict(diner.items_on_joining(sales, menu, members)) == {"kim": "udon", "lee": "tofu"}
    assert _as_dict(diner.pre_member_spend(sales, menu, members)) == {"kim": (3, "$ 26"), "lee": (2, "$ 18")}
    assert _as_dict(diner.promo_points_after_joining(sales, menu, members)) == {"kim": 580, "lee": 120}
    assert _as_dict(diner.promo_points_through_cutoff(sales, menu, members)) == {"kim": 930, "lee": 480}


def test_rankings(small):
    sales, menu, members = small

    def ranks(rows, customer):
        return sorted(r[5] for r in rows if r[0] == customer and r[5] is not None)

    written = rows_of(diner.member_purchases_ranked(sales, menu, members))
    assert len(written) == 10
    assert (ranks(written, "kim"), ranks(written, "lee")) == ([3, 4, 5], [2, 3])
    every = rows_of(diner.purchases_ranked(sales, menu, members))
    assert len(every) == 11
    assert (ranks(every, "kim"), ranks(every, "lee")) == ([1, 2, 3], [1, 2])
    assert all(r[4] == "N" and r[5] is None for r in every if r[0] == "mo")


def test_load_matches_input_counts(spark, root):
    folder = os.path.join(root, "odd")
    df = diner.load(spark, folder, namespace="diner_load_check")
    assert_matches_sql(df, folder, diner.LOAD_SQL)
    again = diner.load(spark, folder, namespace="diner_load_check")
    assert sorted(rows_of(again)) == sorted(rows_of(df))
    sales = spark.table("diner_load_check.sales")
    assert sales.schema.simpleString() == (
        "struct<customer_id:string,order_date:date,product_id:int>")
    assert sales.exceptAll(spark.read.parquet(os.path.join(folder, "diner_sales.parquet"))).count() == 0


def test_members_without_a_price_have_no_points(spark):
    day = dt.date(2021, 1, 5)
    # Made-up rows: one member who only bought an item that has no price.
    sales = spark.createDataFrame([("Z", day, 1)], "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(1, "tea", None)], "product_id int, product_name string, price int")
    members = spark.createDataFrame([("Z", day)], "customer_id string, join_date date")
    for points in (diner.promo_points_after_joining, diner.promo_points_through_cutoff):
        assert [tuple(r) for r in points(sales, menu, members).collect()] == [("Z", 0)]
