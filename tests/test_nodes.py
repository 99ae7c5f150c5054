"""Node history, peaks and survival against a day-by-day count in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from marketlens.plans import nodes as jobs
from marketlens.sources.tables import SCHEMAS, read_table
from tests.support import schema_of

OPEN = dt.date(9999, 12, 31)
DAY = dt.timedelta(days=1)


def _day(n):
    return dt.date(2020, 1, 1) + n * DAY


def _made_up_allocations():
    pick = random.Random(4)
    rows = []
    for _ in range(260):
        start = pick.randint(0, 40)
        end = pick.choice([None, OPEN] + [_day(start + pick.randint(-3, 15))] * 8)
        rows.append((pick.randint(1, 30), pick.choice([None, 1, 2]), pick.randint(1, 3), _day(start), end))
    return rows + rows[:20]


def _by_day(rows, last):
    """customer -> date -> (region, node) for all dates up to ``last``; an open end reaches beyond it."""
    held = defaultdict(dict)
    for customer, region, node, start, end in sorted(
            set(rows), key=lambda r: (r[3], -r[2], r[1] is not None, -(r[1] or 0))):
        date = start
        while date <= min(end or OPEN, last):
            held[customer][date] = (region, node)
            date += DAY
    return held


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["bank_customer_nodes"]).repartition(5)


def test_history_and_peak_match_a_count_of_every_day(spark):
    rows = _made_up_allocations()
    last = _day(90)
    held = _by_day(rows, last)
    history = [tuple(r) for r in jobs.node_history(_table(spark, rows)).collect()]
    got = defaultdict(dict)
    for customer, region, node, start, end in history:
        date = start
        while date <= min(end, last):
            assert date not in got[customer]
            got[customer][date] = (region, node)
            date += DAY
    for customer, dates in held.items():
        every = {min(dates) + n * DAY for n in range((max(dates) - min(dates)).days + 1)}
        assert got[customer] == {date: dates.get(date, (None, None)) for date in every}
    for customer in held:  # stretches are as long as possible and follow each other
        own = sorted((r for r in history if r[0] == customer), key=lambda r: r[3])
        assert all(a[4] + DAY == b[3] and a[1:3] != b[1:3] for a, b in zip(own, own[1:]))
    counts = Counter((*place, date) for dates in held.values() for date, place in dates.items())
    peaks = {}
    for (region, node, date), n in sorted(counts.items(), key=lambda c: c[0][2]):
        if n > peaks.get((region, node), (0,))[0]:
            peaks[region, node] = (n, date)
    assert {(r.region_id, r.node_id): (r.peak_customers, r.peak_date)
            for r in jobs.node_peak(_table(spark, rows)).collect()} == peaks


def test_survival_with_open_stays(spark):
    regions = spark.createDataFrame([(1, "North"), (2, "South")], SCHEMAS["bank_regions"])
    # Made-up stays of 2, 2, 5 and 9 days; open ones known to last 4 and 0 days.
    rows = [(1, 1, 1, _day(0), _day(2)), (2, 1, 1, _day(1), _day(3)), (3, 1, 2, _day(0), _day(5)), (4, 1, 2, _day(0), _day(9)),
            (5, 1, 3, _day(6), OPEN), (6, 2, 1, _day(10), OPEN), (7, 1, 1, _day(3), None), (8, 1, 1, _day(3), _day(1)),
            (9, None, 1, _day(0), _day(1)), (10, 2, 1, _day(0), _day(4)), (11, 2, 1, _day(0), _day(8))]
    got = {(r.region_id, r.days): (r.at_risk, r.ended, round(r.survival, 9)) for r in
           jobs.stay_survival(_table(spark, rows), regions).collect()}
    assert got == {(1, 2): (5, 2, 0.6), (1, 5): (2, 1, 0.3), (1, 9): (1, 1, 0.0), (2, 4): (2, 1, 0.5), (2, 8): (1, 1, 0.0)}


def test_survival_is_the_plain_share_when_every_stay_has_ended(spark, root):
    nodes = read_table(spark, os.path.join(root, "sf0.01"), "bank_customer_nodes").filter(
        "end_date <> DATE'9999-12-31' AND region_id IS NOT NULL")
    regions = read_table(spark, os.path.join(root, "sf0.01"), "bank_regions")
    days = defaultdict(list)
    for r in nodes.collect():
        days[r.region_id].append((r.end_date - r.start_date).days)
    rows = jobs.stay_survival(nodes, regions).collect()
    assert len(rows) == sum(len(set(own)) for own in days.values())
    for r in rows:
        longer = sum(d > r.days for d in days[r.region_id]) / len(days[r.region_id])
        assert r.survival == pytest.approx(longer, abs=1e-9)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_jobs_over_whole_tables(spark, root, data_set):
    folder = os.path.join(root, data_set)
    history = jobs.run_node_history(spark, folder)
    assert schema_of(history) == "customer_id bigint, region_id int, node_id int, start_date date, end_date date"
    customers = read_table(spark, folder, "bank_customer_nodes").select("customer_id").distinct().count()
    assert history.select("customer_id").distinct().count() == customers
    assert schema_of(jobs.run_node_peak(spark, folder)) == (
        "region_id int, node_id int, peak_customers bigint, peak_date date")
    assert schema_of(jobs.run_stay_survival(spark, folder)) == (
        "region_id int, region_name string, days int, at_risk bigint, ended bigint, survival double")
