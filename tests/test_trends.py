"""Growth intervals and sales levels against independent computations."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import mart, trends
from marketlens.sources.tables import SCHEMAS, read_table
from tests.support import schema_of


def _week(n):
    """The n-th week from 2 March 2020 as text."""
    return str(np.datetime64("2020-03-02") + 7 * n).replace("-", " ").split()


def _sales(spark, rows):
    """Made-up rows (region, platform, week number, sales)."""
    return spark.createDataFrame([("/".join((d, m, y[2:])), region, platform, "C1", "New", 1, sales)
                                  for region, platform, week, sales in rows for y, m, d in [_week(week)]],
                                 SCHEMAS["mart_weekly_sales"])


def test_interval_holds_the_right_share_of_independent_resamples(spark, root):
    raw = read_table(spark, os.path.join(root, "sf0.01"), "mart_weekly_sales")
    df = trends.growth_interval(raw)
    assert schema_of(df) == ("region string, total_sales_before bigint, total_sales_after bigint, "
                             "percent_growth double, growth_low double, growth_high double")
    rows = {r.region: r for r in df.collect()}
    overall = rows[None]
    clean = mart.clean_weekly_sales(raw).filter("week_date >= '2020-03-23' AND week_date < '2020-09-07'").collect()
    sales = np.array([r.sales or 0 for r in clean])
    after = np.array([r.week_date >= "2020-06-15" for r in clean])
    assert (overall.total_sales_before, overall.total_sales_after) == (sales[~after].sum(), sales[after].sum())
    times = np.random.default_rng(1).poisson(1, (20_000, len(sales)))
    before = times[:, ~after] @ sales[~after]
    growth = (times[:, after] @ sales[after] - before) / before * 100
    for below in (np.mean(growth < overall.growth_low), np.mean(growth > overall.growth_high)):
        assert 0.015 < below < 0.035
    assert overall.growth_low < overall.percent_growth < overall.growth_high


def test_interval_does_not_depend_on_partitioning(spark):
    pick = random.Random(3)
    rows = [(region, "Retail", week, pick.choice([None, 100, 250, 900])) for region in "AB" for week in range(2, 28) for _ in range(6)]
    rows += [("C", "Retail", 20, 50), ("D", "Retail", 5, None)]  # nothing sold before
    results = [sorted(trends.growth_interval(_sales(spark, order).repartition(parts)).collect(), key=str)
               for parts, order in ((1, rows), (9, rows[::-1]))]
    assert results[0] == results[1] and len(results[0]) == 5
    by_region = {r.region: r for r in results[0]}
    assert by_region["C"][1:] == (0, 50, None, None, None) and by_region["D"][1:] == (0, 0, None, None, None)


def test_sums_of_many_regions_are_passed_on_in_small_parts():
    batch = pd.DataFrame([(f"R{i}", True, 10, 1, i) for i in range(400)], columns=["region", "is_after", "sales", "n", "seed"])
    parts = list(trends._resampled(iter([batch])))
    assert max(map(len, parts)) <= 50
    assert [region for part in parts for region in part["region"]] == list(batch["region"])


def test_levels_find_a_planted_shift(spark):
    pick = random.Random(5)
    rows = [("A", "Online", week, 1000 + pick.randint(-50, 50) + (400 if week >= 14 else 0)) for week in range(26)]
    rows += [("A", "Retail", week, 1000 + (week % 2)) for week in range(26)] + [("B", "Retail", 3, 5), ("B", "Retail", 3, 6)]
    rows += [("B", "Retail", 4, None), ("C", "Retail", 1, 7), ("C", "Retail", 2, 7)]
    df = trends.sales_levels(_sales(spark, rows))
    assert schema_of(df) == ("region string, platform string, first_week date, last_week date, weeks bigint, "
                             "mean_sales double")
    got = {(r.region, r.platform, str(r.first_week)): (r.weeks, r.mean_sales) for r in df.collect()}
    online = [s for region, platform, _, s in rows if platform == "Online"]
    assert got == {("A", "Online", "2020-03-02"): (14, sum(online[:14]) / 14), ("A", "Online", "2020-06-08"): (12, sum(online[14:]) / 12),
                   ("A", "Retail", "2020-03-02"): (26, 1000.5), ("B", "Retail", "2020-03-23"): (1, 11.0),
                   ("C", "Retail", "2020-03-09"): (2, 7.0)}


def _plain_split(values):
    values = np.array(values, float)
    n = len(values)
    spread = values.std()
    if n > 1 and spread > 0:
        apart = np.abs(np.cumsum(values)[:-1] - np.arange(1, n) * values.mean()) / (spread * np.sqrt(n))
        if apart.max() > 1.358:
            cut = int(np.argmax(apart.round(9))) + 1
            return _plain_split(values[:cut]) + [cut + k for k in [0, *_plain_split(values[cut:])]]
    return []


@pytest.mark.parametrize("seed", range(5))
def test_split_matches_the_definition(seed):
    pick = random.Random(seed)
    values = [level + pick.randint(0, 30) for level in pick.choices([10, 60, 90], k=6) for _ in range(pick.randint(1, 25))]
    assert [start for start, _ in trends.split_levels(values)][1:] == _plain_split(values)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_levels_cover_every_week(spark, root, data_set):
    raw = read_table(spark, os.path.join(root, data_set), "mart_weekly_sales")
    weeks = raw.filter("sales IS NOT NULL").select("region", "platform", mart.parse_day_month_year(raw.week_date)).distinct().count()
    assert sum(r.weeks for r in trends.sales_levels(raw).collect()) == weeks
