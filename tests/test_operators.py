"""Domain-free operators on small made-up frames with ties and NULLs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators.asof import BEFORE, ON_OR_AFTER, nearest_to_anchor
from marketlens.operators.percentiles import discrete_percentiles, percent_rank_floor
from marketlens.operators.ranking import keep_extreme, top_k


def test_keep_extreme_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 2), ("a", 4, None),
                                ("b", 5, None), ("c", 6, 7)], "g string, id int, m int")
    top = sorted((r.g, r.id) for r in keep_extreme(df, "m", ["g"], largest=True).collect())
    low = sorted((r.g, r.id) for r in keep_extreme(df, "m", ["g"], largest=False).collect())
    assert top == [("a", 1), ("a", 2), ("c", 6)]
    assert low == [("a", 3), ("c", 6)]
    assert sorted(r.id for r in keep_extreme(df, "m").collect()) == [6]
    assert sorted(r.id for r in keep_extreme(df, "m", largest=False).collect()) == [3]


def test_top_k_orders_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 30), (3, 30), (4, 20)], "id int, v int")
    got = [r.id for r in top_k(df, 3, [F.col("v").desc(), F.col("id")]).collect()]
    assert got == [2, 3, 4]


def test_nearest_to_anchor_directions(spark):
    d = dt.date
    events = spark.createDataFrame([("x", d(2021, 1, 1), "a"), ("x", d(2021, 1, 5), "b"),
                                    ("x", d(2021, 1, 7), "c"), ("y", d(2021, 1, 9), "d")],
                                   "k string, day date, item string")
    anchors = spark.createDataFrame([("x", d(2021, 1, 5)), ("y", d(2021, 1, 1)),
                                     ("z", d(2021, 1, 1))], "k string, at date")
    before = {r.k: r.item for r in nearest_to_anchor(events, anchors, "k", "day", "at",
                                                     ["item"], BEFORE).collect()}
    after = {r.k: r.item for r in nearest_to_anchor(events, anchors, "k", "day", "at",
                                                    ["item"], ON_OR_AFTER).collect()}
    assert before == {"x": "a"}
    assert after == {"x": "b", "y": "d"}


def test_histogram_percentiles_with_ties(spark):
    values = [1, 2, 2, 2, 3, 9]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 4), ("h", None)],
                               "g string, v int")
    got = {r.g: (r.p50, r.p80, r.p100) for r in discrete_percentiles(
        df, ["g"], "v", {"p50": "0.5", "p80": "0.8", "p100": "1"}).collect()}
    assert got == {"g": (2, 3, 9), "h": (4, 4, 4)}
    floors = {r.g: r.floor for r in percent_rank_floor(df, ["g"], "v", "0.5").collect()}
    # g: values 3 and 9 have 4 and 5 smaller rows out of 6, percent rank 0.8 and 1.0.
    assert floors == {"g": 3}
