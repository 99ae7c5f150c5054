"""Buying habits of restaurant customers: runs of weekly visits, items bought one after another.

``diner_sales`` is reduced to customers and weeks, or customers and dates, before
anything is ordered, so the rows of a customer are bounded by the calendar.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

LEAST_SHARE_PERCENT = 10
ANY_LENGTH = 2 ** 31 - 1


def visit_streak(sales: DataFrame) -> DataFrame:
    """Each customer's longest run of consecutive weeks (Sunday to Saturday) with a visit, the earliest on a tie."""
    sunday = F.date_sub("order_date", F.dayofweek("order_date") - 1)
    weeks = sales.select("customer_id", sunday.alias("week")).distinct()
    # Within a run, the week moves on by seven days for each place in order.
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    runs = (weeks.withColumn("run", F.date_sub("week", 7 * place)).groupBy("customer_id", "run")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count(F.lit(1)).alias("weeks")))
    longest = F.min(F.struct((-F.col("weeks")).alias("order"), "first_week", "last_week", "weeks"))
    return runs.groupBy("customer_id").agg(longest.alias("run")).select(
        "customer_id", "run.first_week", "run.last_week", "run.weeks")


VISIT_STREAK_SQL = """
WITH weeks AS (SELECT DISTINCT customer_id, CAST(order_date - CAST(dayofweek(order_date) AS INTEGER) AS DATE) AS week FROM diner_sales),
placed AS (SELECT *, week - CAST(7 * row_number() OVER (PARTITION BY customer_id ORDER BY week) AS INTEGER) AS run FROM weeks),
runs AS (SELECT customer_id, MIN(week) AS first_week, MAX(week) AS last_week, COUNT(*) AS weeks FROM placed GROUP BY customer_id, run)
SELECT customer_id, first_week, last_week, weeks FROM runs
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY weeks DESC, first_week) = 1
"""


def item_sequences(sales: DataFrame, menu: DataFrame, least_percent: int = LEAST_SHARE_PERCENT) -> DataFrame:
    """Sequences of two or more menu items that enough customers buy on successive dates.

    A customer follows a sequence if each item was bought on a later date than
    the one before; other purchases may lie between. Returned are all sequences,
    of any length, that at least ``least_percent`` percent of all customers follow.
    """
    everyone = sales.agg(F.count_distinct("customer_id")).first()[0]
    visits = (sales.join(menu.select("product_id"), "product_id").groupBy("customer_id", "order_date")
              .agg(F.array_sort(F.collect_set("product_id")).alias("items")))
    in_order = F.array_sort(F.collect_list(F.struct("order_date", "items")))
    histories = visits.groupBy("customer_id").agg(F.transform(in_order, lambda visit: visit["items"]).alias("sequence"))
    least = max(1, math.ceil(everyone * least_percent / 100))
    # Half a customer less than the least number, so that rounding never excludes it.
    support = min(1.0, (least - 0.5) / max(1, histories.count()))
    found = PrefixSpan(minSupport=support, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(histories)
    one_by_one = (F.size("sequence") > 1) & F.forall("sequence", lambda items: F.size(items) == 1)
    return found.filter(one_by_one & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("items"), F.col("freq").alias("customers"), (F.col("freq") / everyone).alias("support"))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, f"diner_{name}")


def run_visit_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_streak(_table(spark, base_dir, "sales"))


def run_item_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_sequences(_table(spark, base_dir, "sales"), _table(spark, base_dir, "menu"))
