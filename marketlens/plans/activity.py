"""Activity in the bank ledger: customers per period, peaks of money moved, checked entries.

``bank_transactions`` is the largest table and one clearing customer may hold a
large share of it. Every job reduces it to customers and days before
anything is shuffled, or writes its rows without shuffling them by customer
unless the customer lookup outgrows a broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import normalised
from marketlens.llm.storage import joined_by_key
from marketlens.plans.bank import DEPOSIT, PURCHASE, WITHDRAWAL
from marketlens.sources.catalog import ensure_namespace, replace_table
from marketlens.sources.tables import read_table

WINDOW_DAYS = 7
TYPE, AMOUNT, CUSTOMER, SOUND = "type", "amount", "customer", "none"


# ---------------------------------------------------------------- active customers

def daily_record(ledger: DataFrame) -> DataFrame:
    """Customers with an entry on each date, as bitmaps of 32,768 neighbouring ids."""
    return ledger.groupBy("txn_date", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers"))


def active_between(record: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Exact number of different customers active from ``first`` to ``last``, from the daily record alone."""
    per_bucket = (record.filter(F.col("txn_date").between(F.lit(first), F.lit(last)))
                  .groupBy("bucket").agg(F.bitmap_or_agg("customers").alias("customers")))
    return per_bucket.agg(F.coalesce(F.sum(F.bitmap_count("customers")), F.lit(0)).alias("active_customers"))


def active_per_period(record: DataFrame) -> DataFrame:
    """Customers active in each day, month and quarter, from the daily record alone."""
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in (
        ("day", F.col("txn_date")), ("month", F.trunc("txn_date", "month")), ("quarter", F.trunc("txn_date", "quarter")))])
    per_bucket = (record.select("bucket", "customers", F.inline(periods))
                  .groupBy("period", "period_start", "bucket").agg(F.bitmap_or_agg("customers").alias("customers")))
    return per_bucket.groupBy("period", "period_start").agg(
        F.sum(F.bitmap_count("customers")).alias("active_customers"))


def publish_daily_record(ledger: DataFrame, namespace: str = "bank", name: str = "daily_customers") -> DataFrame:
    """Write the daily record as ``namespace.name``, replacing an earlier one, and read it back."""
    spark = ledger.sparkSession
    ensure_namespace(spark, namespace)
    return spark.table(replace_table(daily_record(ledger), namespace, name))


# ---------------------------------------------------------------- money moved

def seven_day_peak(ledger: DataFrame) -> DataFrame:
    """Most money each customer moved within seven days, and the earliest date on which such a span ends."""
    days = (ledger.filter("txn_amount IS NOT NULL").groupBy("customer_id", "txn_date")
            .agg(F.sum("txn_amount").alias("amount")))
    week = (Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))
            .rangeBetween(1 - WINDOW_DAYS, Window.currentRow))
    largest = F.min(F.struct((-F.col("total")).alias("order"), "txn_date"))
    return (days.withColumn("total", F.sum("amount").over(week)).groupBy("customer_id").agg(largest.alias("peak"))
            .select("customer_id", F.col("peak.txn_date").alias("window_end"), (-F.col("peak.order")).alias("total_amount")))


SEVEN_DAY_PEAK_SQL = """
WITH days AS (SELECT customer_id, txn_date, SUM(txn_amount) AS amount FROM bank_transactions
              WHERE txn_amount IS NOT NULL GROUP BY 1, 2),
sums AS (SELECT a.customer_id, a.txn_date, SUM(b.amount) AS total
         FROM days a JOIN days b ON a.customer_id = b.customer_id AND b.txn_date BETWEEN a.txn_date - 6 AND a.txn_date
         GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, txn_date) AS place FROM sums)
SELECT customer_id, txn_date AS window_end, CAST(total AS BIGINT) AS total_amount FROM ranked WHERE place = 1
"""


# ---------------------------------------------------------------- entry checks

def checked_entries(ledger: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ledger entries as written, with the list of their problems.

    ``type``: neither deposit, purchase nor withdrawal, spacing and case aside;
    ``amount``: NULL; ``customer``: without any node allocation. Entries of customers
    with very many are looked up where they stand, so no customer's entries meet in one task.
    """
    allocated = nodes.select("customer_id").distinct().withColumn("allocated", F.lit(True))
    customers = ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).join(allocated, "customer_id", "left")
    placed = joined_by_key(ledger, customers, "customer_id").unionByName(
        ledger.filter("customer_id IS NULL").withColumn("allocated", F.lit(None).cast("boolean")))
    known_type = F.coalesce(normalised(F.col("txn_type")).isin(DEPOSIT, PURCHASE, WITHDRAWAL), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(~known_type, TYPE), F.when(F.col("txn_amount").isNull(), AMOUNT), F.when(F.col("allocated").isNull(), CUSTOMER)))
    return placed.select(*ledger.columns, problems.alias("problems"))


def audit_ledger(ledger: DataFrame, nodes: DataFrame, namespace: str = "bank") -> DataFrame:
    """Split the ledger into sound entries and entries with problems, and report each problem's size.

    Writes ``clean_ledger`` (types trimmed and in lower case) and
    ``set_aside_entries`` (as written, with ``problems``), replacing earlier copies.
    The report is made from these tables; an entry with two problems counts
    under both, and every problem has a row.
    """
    spark = ledger.sparkSession
    ensure_namespace(spark, namespace)
    checked = checked_entries(ledger, nodes)
    sound = F.size("problems") == 0
    clean = spark.table(replace_table(checked.filter(sound).drop("problems").withColumn(
        "txn_type", normalised(F.col("txn_type"))), namespace, "clean_ledger"))
    set_aside = spark.table(replace_table(checked.filter(~sound), namespace, "set_aside_entries"))
    columns = ["customer_id", "txn_amount"]
    found = clean.select(F.lit(SOUND).alias("problem"), *columns).union(
        set_aside.select(F.explode("problems"), *columns))
    sizes = found.groupBy("problem").agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("customer_id").alias("customers"),
                                         F.sum("txn_amount").alias("total_amount"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, (TYPE, AMOUNT, CUSTOMER, SOUND)))).alias("problem"))
    return every.join(sizes, "problem", "left").fillna(0)


LEDGER_AUDIT_SQL = """
WITH checked AS (
  SELECT t.*, coalesce(lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal'), false) AS typed,
         customer_id IN (SELECT customer_id FROM bank_customer_nodes) AS allocated FROM bank_transactions t),
found AS (
  SELECT 'type' AS problem, * FROM checked WHERE NOT typed
  UNION ALL SELECT 'amount', * FROM checked WHERE txn_amount IS NULL
  UNION ALL SELECT 'customer', * FROM checked WHERE NOT allocated
  UNION ALL SELECT 'none', * FROM checked WHERE typed AND allocated AND txn_amount IS NOT NULL)
SELECT p.problem, COUNT(f.problem) AS entries, COUNT(DISTINCT f.customer_id) AS customers,
       CAST(coalesce(SUM(f.txn_amount), 0) AS BIGINT) AS total_amount
FROM (VALUES ('type'), ('amount'), ('customer'), ('none')) p(problem) LEFT JOIN found f ON f.problem = p.problem GROUP BY 1
"""

ACTIVE_CUSTOMERS_SQL = """
WITH days AS (SELECT DISTINCT customer_id, txn_date FROM bank_transactions)
SELECT period, period_start, COUNT(DISTINCT customer_id) AS active_customers FROM (
  SELECT 'day' AS period, txn_date AS period_start, customer_id FROM days
  UNION ALL SELECT 'month', CAST(date_trunc('month', txn_date) AS DATE), customer_id FROM days
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', txn_date) AS DATE), customer_id FROM days) GROUP BY 1, 2
"""


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bank_transactions")


def run_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_per_period(publish_daily_record(_ledger(spark, base_dir)))


def run_seven_day_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return seven_day_peak(_ledger(spark, base_dir))


def run_ledger_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_ledger(_ledger(spark, base_dir), read_table(spark, base_dir, "bank_customer_nodes"))
