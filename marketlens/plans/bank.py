"""Banking analytics: node allocation intervals and the account ledger.

Tables: ``bank_regions`` (small lookup), ``bank_customer_nodes`` (one row per
node allocation, the open end stored as 9999-12-31) and ``bank_transactions``
(one row per ledger entry; deposits add to the balance, everything else
subtracts). Transaction types are compared trimmed and ignoring case.

Scale notes: one clearing customer may hold a large share of the ledger, so
every per-customer result is aggregated per (customer, period) first; the
partial aggregation before the shuffle collapses a hot customer to one row per
period per task. Per-region statistics run over (region, days) histograms,
never over raw rows in a five-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.numeric import rounded_ratio, rounded_ratio_sql
from marketlens.functions.text import normalised
from marketlens.operators.balance import every_month, running_total
from marketlens.operators.percentiles import (
    approximate_percentiles, discrete_percentiles, percent_rank_floor)
from marketlens.sources.catalog import replace_tables
from marketlens.sources.tables import read_table

# End date that marks an allocation still open.
OPEN_END = dt.date(9999, 12, 31)
DEPOSIT, PURCHASE, WITHDRAWAL = "deposit", "purchase", "withdrawal"


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, f"bank_{n}") for n in names]


def signed_amount(txn_type: Column, amount: Column) -> Column:
    """Deposits add, every other type (NULL included) subtracts."""
    return F.when(normalised(txn_type) == DEPOSIT, amount).otherwise(-amount).cast("bigint")


def closed_allocations(nodes: DataFrame) -> DataFrame:
    """Allocations with a real end date, and their length in whole days."""
    end = F.col("end_date")
    return (nodes.filter(end.isNotNull() & (end != F.lit(OPEN_END)))
            .withColumn("days", F.datediff(end, F.col("start_date"))))


def _with_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach region_name; NULL or unknown regions drop out (inner join on a small lookup)."""
    return df.join(regions, "region_id")


# ---------------------------------------------------------------- nodes

def node_traffic(ledger: DataFrame, nodes: DataFrame) -> DataFrame:
    """Entries, customers and money per node that held the customer on the entry's date.

    Of several allocations covering a date, the latest start counts, then the
    lowest node and region. Entries without one belong to node NULL. The ledger
    is reduced to one row per customer and day before the join, so a busy
    customer does not multiply its entries with its allocations.
    """
    days = ledger.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("txn_amount").alias("amount"))
    spans = nodes.select(F.col("customer_id").alias("holder"), "region_id", "node_id", "start_date",
                         F.coalesce("end_date", F.lit(OPEN_END)).alias("end_date")).distinct()
    covering = ((F.col("customer_id") == F.col("holder"))
                & F.col("txn_date").between(F.col("start_date"), F.col("end_date")))
    # The least of these is the allocation that counts; NULL ids come last.
    preference = F.when(F.col("holder").isNotNull(), F.struct(
        F.datediff(F.col("txn_date"), F.col("start_date")), F.col("node_id").isNull(), "node_id",
        F.col("region_id").isNull(), "region_id"))
    held = (days.join(spans, covering, "left").groupBy("customer_id", "txn_date", "entries", "amount")
            .agg(F.min(preference).alias("held")))
    return (held.groupBy("held.region_id", "held.node_id")
            .agg(F.sum("entries").alias("entries"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("amount").alias("total_amount")))


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node ids over all allocations."""
    return nodes.agg(F.count_distinct("node_id").alias("node_count"))


UNIQUE_NODES_SQL = """
SELECT COUNT(DISTINCT node_id) AS node_count FROM bank_customer_nodes
"""


def nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Allocation rows with a node per region (allocations, not distinct nodes)."""
    counts = nodes.groupBy("region_id").agg(F.count("node_id").alias("node_count"))
    return _with_region_name(counts, regions).select("region_id", "region_name", "node_count")


NODES_PER_REGION_SQL = """
SELECT n.region_id, r.region_name, COUNT(n.node_id) AS node_count
FROM bank_customer_nodes n JOIN bank_regions r ON n.region_id = r.region_id
GROUP BY n.region_id, r.region_name
"""


def distinct_nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct node ids used in each region."""
    counts = nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("node_count"))
    return _with_region_name(counts, regions).select("region_id", "region_name", "node_count")


DISTINCT_NODES_PER_REGION_SQL = """
SELECT n.region_id, r.region_name, COUNT(DISTINCT n.node_id) AS node_count
FROM bank_customer_nodes n JOIN bank_regions r ON n.region_id = r.region_id
GROUP BY n.region_id, r.region_name
"""


def customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers allocated in each region."""
    counts = nodes.groupBy("region_id").agg(
        F.count_distinct("customer_id").alias("customer_count"))
    return _with_region_name(counts, regions).select("region_id", "region_name", "customer_count")


CUSTOMERS_PER_REGION_SQL = """
SELECT n.region_id, r.region_name, COUNT(DISTINCT n.customer_id) AS customer_count
FROM bank_customer_nodes n JOIN bank_regions r ON n.region_id = r.region_id
GROUP BY n.region_id, r.region_name
"""


def average_reallocation_days(nodes: DataFrame) -> DataFrame:
    """Mean length in days of closed allocations, rounded half up to 2 places."""
    closed = closed_allocations(nodes)
    return closed.agg(rounded_ratio(F.sum("days"), F.count("days")).alias("avg_num_days"))


AVERAGE_REALLOCATION_DAYS_SQL = f"""
SELECT {rounded_ratio_sql('s', 'n')} AS avg_num_days
FROM (SELECT SUM(end_date - start_date) AS s, COUNT(*) AS n FROM bank_customer_nodes
      WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31')
"""


# ---------------------------------------------------------------- percentiles

def _closed_days(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    return _with_region_name(closed_allocations(nodes).select("region_id", "days"), regions)


def upper_half_reallocations(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Every closed allocation whose percent rank by days in its region is above 0.5.

    The percent rank only grows with the days, so each region reduces to a
    floor value computed from its histogram; the raw rows are then kept by a
    join with that one-row-per-region table.
    """
    closed = _closed_days(nodes, regions)
    floors = percent_rank_floor(closed.select("region_id", "days"), ["region_id"], "days", "0.5")
    # At most one floor per row of the region lookup, so the broadcast is
    # bounded; a shuffle join on a handful of region ids would send each
    # region's allocations to a single task.
    return (closed.join(F.broadcast(floors), "region_id")
            .filter(F.col("days") >= F.col("floor"))
            .select("region_id", "region_name", F.col("days").alias("reallocation_days")))


_CLOSED_SQL = """
WITH closed AS (
  SELECT n.region_id, r.region_name, CAST(n.end_date - n.start_date AS INTEGER) AS days
  FROM bank_customer_nodes n JOIN bank_regions r ON n.region_id = r.region_id
  WHERE n.end_date IS NOT NULL AND n.end_date <> DATE '9999-12-31')
"""

UPPER_HALF_REALLOCATIONS_SQL = _CLOSED_SQL + """
SELECT region_id, region_name, days AS reallocation_days
FROM (SELECT *, percent_rank() OVER (PARTITION BY region_id ORDER BY days) AS pr FROM closed)
WHERE pr > 0.5
"""


def reallocation_percentile(nodes: DataFrame, regions: DataFrame, level: str) -> DataFrame:
    """Discrete percentile of closed-allocation days per region, as reallocation_days."""
    closed = _closed_days(nodes, regions)
    pct = discrete_percentiles(closed, ["region_id", "region_name"], "days",
                               {"reallocation_days": level})
    return pct.select("region_id", "region_name", "reallocation_days")


def _percentile_sql(columns: dict[str, int]) -> str:
    picks = ", ".join(
        f"CAST(MIN(days) FILTER (WHERE through * 100 >= {pct} * total) AS INTEGER) AS {name}"
        for name, pct in columns.items())
    return _CLOSED_SQL + f"""
, ranked AS (
  SELECT region_id, region_name, days,
         COUNT(*) OVER (PARTITION BY region_id ORDER BY days
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through,
         COUNT(*) OVER (PARTITION BY region_id) AS total
  FROM closed)
SELECT region_id, region_name, {picks} FROM ranked GROUP BY region_id, region_name
"""


REALLOCATION_P85_SQL = _percentile_sql({"reallocation_days": 85})
REALLOCATION_P95_SQL = _percentile_sql({"reallocation_days": 95})

REALLOCATION_LEVELS = {"p50": "0.5", "p80": "0.8", "p95": "0.95"}


def reallocation_percentiles(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Median, 80th and 95th discrete percentiles of closed-allocation days per region."""
    closed = _closed_days(nodes, regions)
    pct = discrete_percentiles(closed, ["region_id", "region_name"], "days", REALLOCATION_LEVELS)
    return pct.select("region_id", "region_name", "p50", "p80", "p95")


REALLOCATION_PERCENTILES_SQL = _percentile_sql({"p50": 50, "p80": 80, "p95": 95})


def approximate_reallocation_percentiles(nodes: DataFrame, regions: DataFrame,
                                         accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p50, p80 and p95 of closed-allocation days per region.

    For allocation tables too large to histogram cheaply; the rank error is at
    most 1/accuracy of a region's rows.
    """
    closed = _closed_days(nodes, regions)
    pct = approximate_percentiles(closed, ["region_id", "region_name"], "days",
                                  {k: float(v) for k, v in REALLOCATION_LEVELS.items()},
                                  accuracy)
    return pct.select("region_id", "region_name", "p50", "p80", "p95")


# ---------------------------------------------------------------- ledger

def txn_type_summary(ledger: DataFrame) -> DataFrame:
    """Entries and total amount per normalised transaction type."""
    return (ledger.groupBy(normalised(F.col("txn_type")).alias("txn_type"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("txn_amount").alias("total_amount")))


TXN_TYPE_SUMMARY_SQL = """
SELECT lower(trim(txn_type)) AS txn_type, COUNT(*) AS customer_count,
       CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM bank_transactions GROUP BY 1
"""


def _deposits(ledger: DataFrame) -> DataFrame:
    return ledger.filter(normalised(F.col("txn_type")) == DEPOSIT)


def deposit_summary(ledger: DataFrame) -> DataFrame:
    """Deposit count and amount per customer with a deposit."""
    return (_deposits(ledger).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("deposit_count"),
                 F.sum("txn_amount").alias("total_amount")))


DEPOSIT_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS deposit_count, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM bank_transactions WHERE lower(trim(txn_type)) = 'deposit' GROUP BY customer_id
"""


def average_deposits(ledger: DataFrame) -> DataFrame:
    """Mean per-customer deposit count and deposit amount over depositing customers."""
    per_customer = deposit_summary(ledger).withColumn(
        "total_amount", F.coalesce("total_amount", F.lit(0)))
    return per_customer.agg(F.avg("deposit_count").alias("avg_deposit_count"),
                            F.avg("total_amount").alias("avg_total_amount"))


AVERAGE_DEPOSITS_SQL = """
SELECT AVG(n) AS avg_deposit_count, AVG(a) AS avg_total_amount
FROM (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(txn_amount), 0) AS a
      FROM bank_transactions WHERE lower(trim(txn_type)) = 'deposit' GROUP BY customer_id)
"""


def _active_customers(ledger: DataFrame, period: Column) -> DataFrame:
    kind = normalised(F.col("txn_type"))
    groups = (ledger.groupBy("customer_id", period.alias("txn_month"))
              .agg(F.count_if(kind == DEPOSIT).alias("deposits"),
                   F.count_if(kind == PURCHASE).alias("purchases"),
                   F.count_if(kind == WITHDRAWAL).alias("withdrawals")))
    active = (F.col("deposits") > 1) & ((F.col("purchases") == 1) | (F.col("withdrawals") == 1))
    return (groups.filter(active).groupBy("txn_month")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def monthly_active_by_month_number(ledger: DataFrame) -> DataFrame:
    """Per month number 1-12 (years merged), customers with over one deposit and
    exactly one purchase or exactly one withdrawal that month."""
    return _active_customers(ledger, F.month("txn_date"))


def monthly_active(ledger: DataFrame) -> DataFrame:
    """As above, per calendar month (first day of the month)."""
    return _active_customers(ledger, month_start(F.col("txn_date")))


def _active_sql(period: str) -> str:
    return f"""
SELECT txn_month, COUNT(*) AS customer_count FROM (
  SELECT customer_id, {period} AS txn_month,
         COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'deposit') AS d,
         COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'purchase') AS p,
         COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'withdrawal') AS w
  FROM bank_transactions GROUP BY 1, 2)
WHERE d > 1 AND (p = 1 OR w = 1) GROUP BY txn_month
"""


MONTHLY_ACTIVE_BY_MONTH_NUMBER_SQL = _active_sql("CAST(month(txn_date) AS INTEGER)")
MONTHLY_ACTIVE_SQL = _active_sql("CAST(date_trunc('month', txn_date) AS DATE)")


def _monthly_net(ledger: DataFrame, period: Column) -> DataFrame:
    signed = signed_amount(F.col("txn_type"), F.col("txn_amount"))
    return (ledger.groupBy("customer_id", period.alias("month"))
            .agg(F.sum(signed).alias("net_txn_amount")))


def closing_balance_by_month_number(ledger: DataFrame) -> DataFrame:
    """Net amount per customer and month number (years merged) and its running total."""
    net = _monthly_net(ledger, F.month("txn_date"))
    return running_total(net, "customer_id", "month", "net_txn_amount", "closing_balance")


CLOSING_BALANCE_BY_MONTH_NUMBER_SQL = """
WITH m AS (
  SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS month,
         SUM(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END)
           AS net_txn_amount
  FROM bank_transactions GROUP BY 1, 2)
SELECT customer_id, month, CAST(net_txn_amount AS BIGINT) AS net_txn_amount,
       CAST(SUM(net_txn_amount) OVER (PARTITION BY customer_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_balance
FROM m
"""


def closing_balance(ledger: DataFrame) -> DataFrame:
    """Closing balance at the end of every calendar month, idle months included.

    Each customer gets every month from their first entry to the last month in
    the ledger (the whole ledger's, via a scalar subquery); idle months have a
    net amount of 0.
    """
    net = _monthly_net(ledger, month_start(F.col("txn_date")))
    firsts = net.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    last = ledger.agg(F.max(month_start(F.col("txn_date")))).scalar()
    months = every_month(firsts, "customer_id", "first_month", last, "month")
    filled = (months.join(net, ["customer_id", "month"], "left")
              .withColumn("net_txn_amount", F.coalesce("net_txn_amount", F.lit(0).cast("bigint"))))
    return running_total(filled, "customer_id", "month", "net_txn_amount", "closing_balance")


CLOSING_BALANCE_SQL = """
WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         SUM(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END) AS net
  FROM bank_transactions GROUP BY 1, 2),
last AS (SELECT MAX(month) AS last_month FROM m),
grid AS (
  SELECT f.customer_id, CAST(g.month AS DATE) AS month
  FROM (SELECT customer_id, MIN(month) AS first_month FROM m GROUP BY customer_id) f, last,
       LATERAL generate_series(f.first_month, last.last_month, INTERVAL 1 MONTH) AS g(month)),
filled AS (
  SELECT g.customer_id, g.month, COALESCE(m.net, 0) AS net
  FROM grid g LEFT JOIN m ON g.customer_id = m.customer_id AND g.month = m.month)
SELECT customer_id, month, CAST(net AS BIGINT) AS net_txn_amount,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_balance
FROM filled
"""


def balance_range(ledger: DataFrame) -> DataFrame:
    """Lowest, mean and highest month-end balance per customer, idle months included.

    Sizes the storage a customer needs under allocation schemes based on
    minimum, average or maximum balance.
    """
    balances = closing_balance(ledger)
    return (balances.groupBy("customer_id")
            .agg(F.min("closing_balance").alias("min_closing_balance"),
                 F.avg("closing_balance").alias("avg_closing_balance"),
                 F.max("closing_balance").alias("max_closing_balance")))


BALANCE_RANGE_SQL = f"""
WITH b AS ({CLOSING_BALANCE_SQL})
SELECT customer_id, MIN(closing_balance) AS min_closing_balance,
       AVG(closing_balance) AS avg_closing_balance, MAX(closing_balance) AS max_closing_balance
FROM b GROUP BY customer_id
"""


# ---------------------------------------------------------------- load

# Declared types of the bank namespace tables.
BANK_TABLES = {
    "regions": ("bank_regions", "region_id int, region_name string"),
    "customer_nodes": ("bank_customer_nodes",
                       "customer_id bigint, region_id int, node_id int, start_date date, "
                       "end_date date"),
    "customer_transactions": ("bank_transactions",
                              "customer_id bigint, txn_date date, txn_type string, "
                              "txn_amount int"),
}


def load(spark: SparkSession, base_dir: str, namespace: str = "bank",
         location: str | None = None) -> DataFrame:
    """Write the raw bank tables, as read, into typed tables of ``namespace``.

    Earlier copies are replaced, so a rerun gives identical tables. Returns
    table_name and rows_written read back from the written tables.
    """
    frames = {name: (read_table(spark, base_dir, raw), ddl)
              for name, (raw, ddl) in BANK_TABLES.items()}
    return replace_tables(spark, namespace, frames, location)


LOAD_SQL = """
SELECT 'regions' AS table_name, COUNT(*) AS rows_written FROM bank_regions
UNION ALL SELECT 'customer_nodes', COUNT(*) FROM bank_customer_nodes
UNION ALL SELECT 'customer_transactions', COUNT(*) FROM bank_transactions
"""


# ---------------------------------------------------------------- jobs

def run_unique_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    (nodes,) = _tables(spark, base_dir, "customer_nodes")
    return unique_nodes(nodes)


def run_nodes_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return nodes_per_region(*_tables(spark, base_dir, "customer_nodes", "regions"))


def run_distinct_nodes_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_nodes_per_region(*_tables(spark, base_dir, "customer_nodes", "regions"))


def run_customers_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_per_region(*_tables(spark, base_dir, "customer_nodes", "regions"))


def run_average_reallocation_days(spark: SparkSession, base_dir: str) -> DataFrame:
    (nodes,) = _tables(spark, base_dir, "customer_nodes")
    return average_reallocation_days(nodes)


def run_upper_half_reallocations(spark: SparkSession, base_dir: str) -> DataFrame:
    return upper_half_reallocations(*_tables(spark, base_dir, "customer_nodes", "regions"))


def run_reallocation_p85(spark: SparkSession, base_dir: str) -> DataFrame:
    return reallocation_percentile(*_tables(spark, base_dir, "customer_nodes", "regions"), "0.85")


def run_reallocation_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    return reallocation_percentile(*_tables(spark, base_dir, "customer_nodes", "regions"), "0.95")


def run_reallocation_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reallocation_percentiles(*_tables(spark, base_dir, "customer_nodes", "regions"))


def run_approximate_reallocation_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate_reallocation_percentiles(
        *_tables(spark, base_dir, "customer_nodes", "regions"))


def run_txn_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return txn_type_summary(ledger)


def run_deposit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return deposit_summary(ledger)


def run_average_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return average_deposits(ledger)


def run_node_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_traffic(*_tables(spark, base_dir, "transactions", "customer_nodes"))


def run_monthly_active_by_month_number(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return monthly_active_by_month_number(ledger)


def run_monthly_active(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return monthly_active(ledger)


def run_closing_balance_by_month_number(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return closing_balance_by_month_number(ledger)


def run_closing_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return closing_balance(ledger)


def run_balance_range(spark: SparkSession, base_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, base_dir, "transactions")
    return balance_range(ledger)


def run_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir)
