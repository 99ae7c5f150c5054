"""How sure a change in weekly sales is, and when the level of sales shifted."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_day_month_year
from marketlens.plans.mart import PIVOT
from marketlens.sources.tables import read_table

WEEKS_COMPARED = 12
RESAMPLES = 4000
INTERVAL = [0.025, 0.975]
# Sums kept in a task before they are passed on: one row of resamples (32 kB) for each region and side.
GROUPS_IN_TASK = 50
# Largest distance of the summed deviations that 95% of flat series stay within.
LEVEL_SHIFT = 1.358


# ---------------------------------------------------------------- growth interval

def _resampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per region and side: first as they are, then of every resample."""
    sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(RESAMPLES + 1, np.int64))

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(*key, total) for key, total in sums.items()], columns=["region", "is_after", "sums"])

    for batch in batches:
        for region, is_after, sales, n, seed in batch.itertuples(index=False):
            if len(sums) >= GROUPS_IN_TASK and (region, is_after) not in sums:
                yield rows()
                sums.clear()
            # n equal rows, each drawn from a Poisson distribution, are one draw with mean n.
            times = np.random.default_rng(seed % 2 ** 64).poisson(n, RESAMPLES)
            sums[region, is_after] += sales * np.concatenate(([n], times))
    if sums:
        yield rows()


def growth_interval(raw: DataFrame, pivot: dt.date = PIVOT, weeks: int = WEEKS_COMPARED) -> DataFrame:
    """Sales growth across ``pivot`` per region and overall (region NULL), with a 95% bootstrap interval.

    Every resample counts each row as often as a Poisson draw with mean 1 says.
    Draws depend on the rows' contents alone, so neither order nor partitioning
    changes the interval. Equal rows are counted first and drawn together; all
    resamples are summed in one pass. Rows of a region and side stand together, so
    a task holds few sums at a time and passes each on once, however many regions there are.
    """
    date, span = parse_day_month_year(F.col("week_date")), dt.timedelta(weeks=weeks)
    distinct = (raw.select("region", (date >= F.lit(pivot)).alias("is_after"), F.coalesce("sales", F.lit(0)).alias("sales"),
                           date.alias("date")).filter((F.col("date") >= F.lit(pivot - span)) & (F.col("date") < F.lit(pivot + span)))
                .groupBy("region", "is_after", "sales").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("seed", F.xxhash64("region", "is_after", "sales")))
    order = ["region", "is_after", "sales"]
    sums = distinct.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_resampled, "region string, is_after boolean, sums array<long>")
    each = sums.select(F.explode(F.array("region", F.lit(None))).alias("region"), "is_after",
                       F.posexplode("sums").alias("resample", "total"))

    def side(is_after: bool):
        return F.coalesce(F.sum(F.when(F.col("is_after") == is_after, F.col("total"))), F.lit(0))

    growth = (F.col("after") - F.col("before")) / F.nullif("before", F.lit(0)) * 100
    resamples = each.groupBy("region", "resample").agg(side(False).alias("before"), side(True).alias("after")).withColumn(
        "growth", growth)
    actual = F.col("resample") == 0
    found = resamples.groupBy("region").agg(
        *[F.max(F.when(actual, F.col(c))).alias(c) for c in ("before", "after")],
        F.max(F.when(actual, F.col("growth"))).alias("percent_growth"),
        F.percentile(F.when(~actual, F.col("growth")), F.array(*map(F.lit, INTERVAL))).alias("limits"))
    low, high = (F.when(F.col("before") != 0, F.get("limits", F.lit(i))) for i in (0, 1))
    return found.select("region", F.col("before").alias("total_sales_before"), F.col("after").alias("total_sales_after"),
                        "percent_growth", low.alias("growth_low"), high.alias("growth_high"))


# ---------------------------------------------------------------- shifts of level

def split_levels(values: list[int]) -> list[tuple[int, int]]:
    """Stretches (start, end) of a series between shifts of its level.

    A stretch is split where the sum of deviations from its mean is furthest from
    zero, if that is further than chance explains in a flat series; each part is
    tested again. Whole numbers keep ties exact.
    """
    open_parts, done = [(0, len(values))], []
    while open_parts:
        start, end = open_parts.pop()
        part, n = values[start:end], end - start
        total, reached = sum(part), 0
        apart = [abs(n * (reached := reached + value) - k * total) for k, value in enumerate(part[:-1], 1)]
        spread = n * sum(value * value for value in part) - total * total
        if spread > 0 and max(apart) > LEVEL_SHIFT * math.sqrt(n * spread):
            cut = start + apart.index(max(apart)) + 1
            open_parts += [(start, cut), (cut, end)]
        else:
            done.append((start, end))
    return sorted(done)


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week")
    sales, weeks = series["sales"].tolist(), series["week"].tolist()
    region, platform = series["region"].iloc[0], series["platform"].iloc[0]
    rows = [(region, platform, weeks[a], weeks[b - 1], b - a, sum(sales[a:b]) / (b - a)) for a, b in split_levels(sales)]
    return pd.DataFrame(rows, columns=["region", "platform", "first_week", "last_week", "weeks", "mean_sales"])


def sales_levels(raw: DataFrame) -> DataFrame:
    """Stretches of weeks with an even level of sales, per region and platform.

    Sales are summed per week before a series is gathered, so a series has one row per week.
    """
    weekly = (raw.groupBy("region", "platform", parse_day_month_year(F.col("week_date")).alias("week"))
              .agg(F.sum("sales").alias("sales")).filter("sales IS NOT NULL"))
    return weekly.groupBy("region", "platform").applyInPandas(
        _levels, "region string, platform string, first_week date, last_week date, weeks long, mean_sales double")


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mart_weekly_sales")


def run_growth_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth_interval(_sales(spark, base_dir))


def run_sales_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_levels(_sales(spark, base_dir))
