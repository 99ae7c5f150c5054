"""Restaurant spend and loyalty analytics.

Tables: ``diner_sales`` (one row per item bought; identical rows are real
repeat purchases and are never deduplicated), ``diner_menu`` (small lookup by
product_id) and ``diner_members`` (join dates; a customer may have several
rows, the earliest non-NULL date counts). Customer ids and product names are
used exactly as stored.

Scale notes: joins with the menu are left to Spark's size-checked broadcast.
The members table grows with the customer base, so queries that need join
dates first reduce sales to one row per (customer, date[, product]) with a
partial aggregation; the join with members then moves at most one row per
customer-day instead of every raw row of a busy customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.numeric import dollar_label
from marketlens.operators.asof import BEFORE, ON_OR_AFTER, nearest_to_anchor
from marketlens.operators.balance import every_month
from marketlens.operators.ranking import keep_extreme, sorted_set_text, top_k
from marketlens.sources.catalog import replace_tables
from marketlens.sources.tables import read_table

# Loyalty programme: points per dollar, the bonus item earning double, the
# length of the double-points week after joining, and the promotion cutoff.
POINTS_PER_DOLLAR = 10
BONUS_MULTIPLIER = 2
BONUS_PRODUCT = "sushi"
PROMO_DAYS = 7
PROMO_CUTOFF = dt.date(2021, 1, 31)


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, f"diner_{n}") for n in names]


def matched_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales rows whose product is on the menu, with name and price."""
    return sales.join(menu, "product_id")


def join_dates(members: DataFrame) -> DataFrame:
    """One row per member: the earliest non-NULL join date."""
    return (members.filter(F.col("join_date").isNotNull())
            .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def _units_per_day(sales: DataFrame) -> DataFrame:
    """Sales collapsed to (customer, date, product) with the number of rows."""
    return (sales.groupBy("customer_id", "order_date", "product_id")
            .agg(F.count(F.lit(1)).alias("units")))


def _is_bonus(name: Column) -> Column:
    return F.lower(name) == BONUS_PRODUCT


def _base_points(name: Column, price: Column) -> Column:
    rate = F.when(_is_bonus(name), POINTS_PER_DOLLAR * BONUS_MULTIPLIER).otherwise(
        POINTS_PER_DOLLAR)
    return price.cast("bigint") * rate


# ---------------------------------------------------------------- spend and visits

def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spend per customer as a dollar label."""
    return (matched_sales(sales, menu).groupBy("customer_id")
            .agg(dollar_label(F.sum("price")).alias("total_amount")))


TOTAL_SPEND_SQL = """
SELECT s.customer_id, '$ ' || CAST(SUM(m.price) AS VARCHAR) AS total_amount
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct visit dates per customer, whether or not the item is on the menu."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("num_days_visited"))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS num_days_visited
FROM diner_sales GROUP BY customer_id
"""


def first_visit_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought on each customer's first visit, sorted and comma-joined."""
    daily = (matched_sales(sales, menu).groupBy("customer_id", "order_date")
             .agg(F.array_sort(F.collect_set("product_name")).alias("items")))
    first = daily.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "items")).alias("first"))
    return first.select("customer_id", F.array_join("first.items", ",").alias("food_items"))


FIRST_VISIT_ITEMS_SQL = """
WITH m AS (SELECT s.customer_id, s.order_date, n.product_name
           FROM diner_sales s JOIN diner_menu n ON s.product_id = n.product_id),
f AS (SELECT customer_id, MIN(order_date) AS d FROM m GROUP BY customer_id)
SELECT m.customer_id, string_agg(DISTINCT m.product_name, ',' ORDER BY m.product_name) AS food_items
FROM m JOIN f ON m.customer_id = f.customer_id AND m.order_date = f.d
GROUP BY m.customer_id
"""


def most_ordered_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The single most ordered menu item; ties go to the smallest product id."""
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count"))
    named = counts.join(menu, "product_id")
    best = top_k(named, 1, [F.col("order_count").desc(), F.col("product_id").asc()])
    return best.select("product_name", "order_count")


MOST_ORDERED_ITEM_SQL = """
SELECT m.product_name, COUNT(*) AS order_count
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY m.product_id, m.product_name
ORDER BY order_count DESC, m.product_id LIMIT 1
"""


def _items_by_count(sales: DataFrame, menu: DataFrame, largest: bool) -> DataFrame:
    counts = (matched_sales(sales, menu)
              .groupBy("customer_id", "product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("times")))
    best = keep_extreme(counts, "times", ["customer_id"], largest=largest)
    return best.groupBy("customer_id").agg(sorted_set_text(F.col("product_name")).alias("fav_food"))


def least_ordered_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's least often ordered items among those they bought (ties kept)."""
    return _items_by_count(sales, menu, largest=False)


def most_ordered_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most often ordered items (ties kept)."""
    return _items_by_count(sales, menu, largest=True)


def _items_by_count_sql(pick: str) -> str:
    return f"""
WITH c AS (SELECT s.customer_id, s.product_id, m.product_name, COUNT(*) AS times
           FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
           GROUP BY 1, 2, 3),
b AS (SELECT customer_id, {pick}(times) AS best FROM c GROUP BY customer_id)
SELECT c.customer_id, string_agg(DISTINCT c.product_name, ',' ORDER BY c.product_name) AS fav_food
FROM c JOIN b ON c.customer_id = b.customer_id AND c.times = b.best
GROUP BY c.customer_id
"""


LEAST_ORDERED_ITEMS_SQL = _items_by_count_sql("MIN")
MOST_ORDERED_ITEMS_SQL = _items_by_count_sql("MAX")


# ---------------------------------------------------------------- membership

def _items_near_joining(sales: DataFrame, menu: DataFrame, members: DataFrame,
                        direction: str) -> DataFrame:
    daily = (matched_sales(sales, menu).groupBy("customer_id", "order_date")
             .agg(F.array_sort(F.collect_set("product_name")).alias("items")))
    nearest = nearest_to_anchor(daily, join_dates(members), "customer_id", "order_date",
                                "join_date", ["items"], direction)
    return nearest.select("customer_id", F.array_join("items", ",").alias("product_name"))


def items_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items each member bought on their last visit strictly before joining."""
    return _items_near_joining(sales, menu, members, BEFORE)


def items_on_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items each member bought on their first visit on or after joining."""
    return _items_near_joining(sales, menu, members, ON_OR_AFTER)


_JOIN_DATES_SQL = """
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members
           WHERE join_date IS NOT NULL GROUP BY customer_id),
m AS (SELECT s.customer_id, s.order_date, n.product_name, n.price, s.product_id
      FROM diner_sales s JOIN diner_menu n ON s.product_id = n.product_id)
"""


def _items_near_joining_sql(keep: str, pick: str) -> str:
    return _JOIN_DATES_SQL + f"""
, e AS (SELECT m.* FROM m JOIN j ON m.customer_id = j.customer_id WHERE m.order_date {keep} j.join_date),
d AS (SELECT customer_id, {pick}(order_date) AS d FROM e GROUP BY customer_id)
SELECT e.customer_id, string_agg(DISTINCT e.product_name, ',' ORDER BY e.product_name) AS product_name
FROM e JOIN d ON e.customer_id = d.customer_id AND e.order_date = d.d
GROUP BY e.customer_id
"""


ITEMS_BEFORE_JOINING_SQL = _items_near_joining_sql("<", "MAX")
ITEMS_ON_JOINING_SQL = _items_near_joining_sql(">=", "MIN")


def _member_units(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases as (customer, date, product, units) with join date and menu data."""
    return (_units_per_day(sales).join(join_dates(members), "customer_id")
            .join(menu, "product_id"))


def pre_member_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and dollars spent by each member before joining."""
    before = _member_units(sales, menu, members).filter(F.col("order_date") < F.col("join_date"))
    return (before.groupBy("customer_id")
            .agg(F.sum("units").alias("num_items"),
                 dollar_label(F.sum(F.col("price").cast("bigint") * F.col("units")))
                 .alias("total_price")))


PRE_MEMBER_SPEND_SQL = _JOIN_DATES_SQL + """
SELECT m.customer_id, COUNT(*) AS num_items, '$ ' || CAST(SUM(m.price) AS VARCHAR) AS total_price
FROM m JOIN j ON m.customer_id = j.customer_id
WHERE m.order_date < j.join_date GROUP BY m.customer_id
"""


def points(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Loyalty points per customer: 10 per dollar, double on the bonus item."""
    matched = matched_sales(sales, menu)
    earned = _base_points(F.col("product_name"), F.col("price"))
    return matched.groupBy("customer_id").agg(F.sum(earned).alias("points"))


POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN lower(m.product_name) = 'sushi' THEN 20 ELSE 10 END) AS BIGINT)
         AS points
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def _promo_points(units: DataFrame) -> Column:
    in_first_week = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), PROMO_DAYS - 1))
    promo = F.col("price").cast("bigint") * (POINTS_PER_DOLLAR * BONUS_MULTIPLIER)
    per_unit = F.when(in_first_week, promo).otherwise(
        _base_points(F.col("product_name"), F.col("price")))
    return F.coalesce(F.sum(per_unit * F.col("units")), F.lit(0))  # items without a price earn nothing


def promo_points_after_joining(sales: DataFrame, menu: DataFrame, members: DataFrame,
                               cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """Members' points from their join date up to, not including, ``cutoff``.

    Everything earns double in the first week after joining; afterwards only
    the bonus item does.
    """
    units = _member_units(sales, menu, members)
    window = (F.col("order_date") >= F.col("join_date")) & (F.col("order_date") < F.lit(cutoff))
    return (units.filter(window).groupBy("customer_id")
            .agg(_promo_points(units).alias("customer_points")))


def promo_points_through_cutoff(sales: DataFrame, menu: DataFrame, members: DataFrame,
                                cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """Members' points on all purchases up to and including ``cutoff``, with the
    first week after joining earning double on everything."""
    units = _member_units(sales, menu, members)
    return (units.filter(F.col("order_date") <= F.lit(cutoff)).groupBy("customer_id")
            .agg(_promo_points(units).alias("customer_points")))


def _promo_sql(keep: str) -> str:
    return _JOIN_DATES_SQL + f"""
SELECT m.customer_id,
       CAST(coalesce(SUM(CASE WHEN m.order_date BETWEEN j.join_date AND j.join_date + 6 THEN m.price * 20
                              WHEN lower(m.product_name) = 'sushi' THEN m.price * 20
                              ELSE m.price * 10 END), 0) AS BIGINT) AS customer_points
FROM m JOIN j ON m.customer_id = j.customer_id
WHERE {keep} GROUP BY m.customer_id
"""


PROMO_POINTS_AFTER_JOINING_SQL = _promo_sql(
    "m.order_date >= j.join_date AND m.order_date < DATE '2021-01-31'")
PROMO_POINTS_THROUGH_CUTOFF_SQL = _promo_sql("m.order_date <= DATE '2021-01-31'")


def _ranked_purchases(matched: DataFrame, dates: DataFrame, is_member: Column,
                      rank_members_only: bool) -> DataFrame:
    """Flag and rank purchases, ranking on distinct (customer, date) rows.

    ``dates`` holds one row per customer and visit date (with the join date);
    the dense rank of each date is computed there, where a customer has at
    most one row per day, and the raw rows pick it up with one equi-join on
    (customer, date). With ``rank_members_only`` only member dates are ranked.
    """
    flagged = dates.withColumn("member_day", is_member)
    keys = ["customer_id", "member_day"] if rank_members_only else ["customer_id"]
    by_date = Window.partitionBy(*keys).orderBy("order_date")
    ranked = flagged.select(
        "customer_id", "order_date", "member_day",
        F.when(F.col("member_day"), F.dense_rank().over(by_date).cast("bigint")).alias("ranking"))
    return (matched.join(ranked, ["customer_id", "order_date"])
            .select("customer_id", "order_date", "product_name", "price",
                    F.when(F.col("member_day"), "Y").otherwise("N").alias("is_member"),
                    "ranking"))


def member_purchases_ranked(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases flagged Y (on or after joining) or N, with the dense rank of
    the visit date among all of the member's visits shown on Y rows only."""
    matched = matched_sales(sales, menu)
    dates = (matched.select("customer_id", "order_date").distinct()
             .join(join_dates(members), "customer_id"))
    is_member = F.col("order_date") >= F.col("join_date")
    return _ranked_purchases(matched, dates, is_member, rank_members_only=False)


def purchases_ranked(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """All customers' purchases flagged Y or N, member purchases ranked by date from 1."""
    matched = matched_sales(sales, menu)
    dates = (matched.select("customer_id", "order_date").distinct()
             .join(join_dates(members), "customer_id", "left"))
    is_member = F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False))
    return _ranked_purchases(matched, dates, is_member, rank_members_only=True)


MEMBER_PURCHASES_RANKED_SQL = _JOIN_DATES_SQL + """
, r AS (SELECT m.customer_id, m.order_date, m.product_name, m.price,
               CASE WHEN m.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS is_member,
               DENSE_RANK() OVER (PARTITION BY m.customer_id ORDER BY m.order_date) AS rk
        FROM m JOIN j ON m.customer_id = j.customer_id)
SELECT customer_id, order_date, product_name, price, is_member,
       CASE WHEN is_member = 'Y' THEN rk END AS ranking
FROM r
"""

PURCHASES_RANKED_SQL = _JOIN_DATES_SQL + """
, f AS (SELECT m.customer_id, m.order_date, m.product_name, m.price,
               CASE WHEN j.join_date IS NOT NULL AND m.order_date >= j.join_date THEN 'Y' ELSE 'N' END
                 AS is_member
        FROM m LEFT JOIN j ON m.customer_id = j.customer_id)
SELECT customer_id, order_date, product_name, price, is_member,
       CASE WHEN is_member = 'Y' THEN DENSE_RANK() OVER (
         PARTITION BY customer_id, is_member ORDER BY order_date) END AS ranking
FROM f
"""


# ---------------------------------------------------------------- load

# Declared types of the diner namespace tables.
DINER_TABLES = {
    "sales": ("diner_sales", "customer_id string, order_date date, product_id int"),
    "menu": ("diner_menu", "product_id int, product_name string, price int"),
    "members": ("diner_members", "customer_id string, join_date date"),
}


def member_retention(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Of the members who joined in each month, how many visited in every later month.

    Months run from the cohort's own to the latest with a sale, without gaps.
    Visits before the join date do not count. Sales are reduced to one row per
    customer and month before they meet the join dates.
    """
    joined = (members.filter("customer_id IS NOT NULL AND join_date IS NOT NULL")
              .groupBy("customer_id").agg(F.min("join_date").alias("joined")))
    cohorts = joined.groupBy(month_start(F.col("joined")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("members"))
    latest = sales.agg(month_start(F.max("order_date"))).scalar()
    months = every_month(cohorts.filter(F.col("cohort_month") <= latest), "cohort_month", "cohort_month",
                         latest, "visit_month").join(cohorts, "cohort_month")
    visits = sales.groupBy("customer_id", month_start(F.col("order_date")).alias("visit_month")).agg(
        F.max("order_date").alias("last_visit"))
    active = (visits.join(joined, "customer_id").filter(F.col("last_visit") >= F.col("joined"))
              .groupBy(month_start(F.col("joined")).alias("cohort_month"), "visit_month")
              .agg(F.count(F.lit(1)).alias("active")))
    active_members = F.coalesce("active", F.lit(0))
    return months.join(active, ["cohort_month", "visit_month"], "left").select(
        "cohort_month", "visit_month", "members", active_members.alias("active_members"),
        (active_members / F.col("members")).alias("retention"))


def load(spark: SparkSession, base_dir: str, namespace: str = "diner",
         location: str | None = None) -> DataFrame:
    """Write the raw restaurant tables unchanged into typed tables of ``namespace``.

    Repeated rows are real purchases and are kept. Earlier copies are replaced,
    so a rerun never doubles rows.
    """
    frames = {name: (read_table(spark, base_dir, raw), ddl)
              for name, (raw, ddl) in DINER_TABLES.items()}
    return replace_tables(spark, namespace, frames, location)


LOAD_SQL = """
SELECT 'sales' AS table_name, COUNT(*) AS rows_written FROM diner_sales
UNION ALL SELECT 'menu', COUNT(*) FROM diner_menu
UNION ALL SELECT 'members', COUNT(*) FROM diner_members
"""


# ---------------------------------------------------------------- jobs

def run_total_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_spend(*_tables(spark, base_dir, "sales", "menu"))


def run_visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    (sales,) = _tables(spark, base_dir, "sales")
    return visit_days(sales)


def run_member_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_retention(*_tables(spark, base_dir, "sales", "members"))


def run_first_visit_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_visit_items(*_tables(spark, base_dir, "sales", "menu"))


def run_most_ordered_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_ordered_item(*_tables(spark, base_dir, "sales", "menu"))


def run_least_ordered_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_ordered_items(*_tables(spark, base_dir, "sales", "menu"))


def run_most_ordered_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_ordered_items(*_tables(spark, base_dir, "sales", "menu"))


def run_items_before_joining(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_before_joining(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_items_on_joining(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_on_joining(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_pre_member_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return pre_member_spend(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return points(*_tables(spark, base_dir, "sales", "menu"))


def run_promo_points_after_joining(spark: SparkSession, base_dir: str) -> DataFrame:
    return promo_points_after_joining(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_promo_points_through_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return promo_points_through_cutoff(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_member_purchases_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_purchases_ranked(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_purchases_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases_ranked(*_tables(spark, base_dir, "sales", "menu", "members"))


def run_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir)
