"""Visit streaks and item sequences against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from marketlens.plans import habits
from marketlens.sources.tables import SCHEMAS, read_table
from tests.support import CHECKED_SETS, assert_matches_sql, schema_of


@pytest.mark.parametrize("data_set", CHECKED_SETS)
def test_streaks_match_reference_sql(spark, root, data_set):
    folder = os.path.join(root, data_set)
    df = habits.run_visit_streak(spark, folder)
    assert schema_of(df) == "customer_id string, first_week date, last_week date, weeks bigint"
    assert_matches_sql(df, folder, habits.VISIT_STREAK_SQL)


def test_streak_over_a_new_year_and_ties(spark):
    d = dt.date
    # Made-up visits: A in three weeks over a new year, B in two runs of equal length.
    rows = [("A", d(2020, 12, 26), 1), ("A", d(2020, 12, 27), 1), ("A", d(2021, 1, 9), None), ("A", d(2021, 1, 9), None),
            ("B", d(2021, 3, 1), 1), ("B", d(2021, 5, 1), 1), ("a", d(2021, 3, 7), 1), ("A", d(2021, 1, 2), 5)]
    got = {tuple(r) for r in habits.visit_streak(spark.createDataFrame(rows, SCHEMAS["diner_sales"])).collect()}
    assert got == {("A", d(2020, 12, 20), d(2021, 1, 3), 3), ("B", d(2021, 2, 28), d(2021, 2, 28), 1),
                   ("a", d(2021, 3, 7), d(2021, 3, 7), 1)}


def _followers(visits, sequence):
    """Customers who buy the items one after another, each as early as possible."""
    count = 0
    for dates in visits.values():
        at = 0
        for date in sorted(dates):
            if at < len(sequence) and sequence[at] in dates[date]:
                at += 1
        count += at == len(sequence)
    return count


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_sequences_match_brute_force(spark, root, data_set):
    folder = os.path.join(root, data_set)
    sales, menu = (read_table(spark, folder, f"diner_{name}") for name in ("sales", "menu"))
    items = sorted(r.product_id for r in menu.collect())
    visits = defaultdict(lambda: defaultdict(set))
    for r in sales.collect():
        visits[r.customer_id][r.order_date].add(r.product_id)
    n, expected, grown = len(visits), {}, [(i,) for i in items]
    while grown:  # longer sequences can only grow from those that are frequent
        counts = {(*s, i): _followers(visits, (*s, i)) for s in grown for i in items}
        grown = [s for s, c in counts.items() if 10 * c >= n]
        expected |= {s: (counts[s], counts[s] / n) for s in grown}
    got = habits.item_sequences(sales, menu)
    assert schema_of(got) == "items array<int>, customers bigint, support double"
    assert expected and {tuple(r["items"]): (r.customers, r.support) for r in got.collect()} == expected


def test_sequences_of_an_empty_table(spark):
    sales = spark.createDataFrame([], SCHEMAS["diner_sales"])
    assert habits.item_sequences(sales, spark.createDataFrame([], SCHEMAS["diner_menu"])).count() == 0
