"""Banking analytics against their reference SQL, plus hand-checked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens.plans import bank
from tests.support import CHECKED_SETS, assert_matches_sql, rows_of, schema_of

CASES = {
    "unique_nodes": (bank.run_unique_nodes, bank.UNIQUE_NODES_SQL,
                     "node_count bigint"),
    "nodes_per_region": (bank.run_nodes_per_region, bank.NODES_PER_REGION_SQL,
                         "region_id int, region_name string, node_count bigint"),
    "distinct_nodes_per_region": (bank.run_distinct_nodes_per_region,
                                  bank.DISTINCT_NODES_PER_REGION_SQL,
                                  "region_id int, region_name string, node_count bigint"),
    "customers_per_region": (bank.run_customers_per_region, bank.CUSTOMERS_PER_REGION_SQL,
                             "region_id int, region_name string, customer_count bigint"),
    "average_reallocation_days": (bank.run_average_reallocation_days,
                                  bank.AVERAGE_REALLOCATION_DAYS_SQL, "avg_num_days double"),
    "upper_half_reallocations": (bank.run_upper_half_reallocations,
                                 bank.UPPER_HALF_REALLOCATIONS_SQL,
                                 "region_id int, region_name string, reallocation_days int"),
    "reallocation_p85": (bank.run_reallocation_p85, bank.REALLOCATION_P85_SQL,
                         "region_id int, region_name string, reallocation_days int"),
    "reallocation_p95": (bank.run_reallocation_p95, bank.REALLOCATION_P95_SQL,
                         "region_id int, region_name string, reallocation_days int"),
    "reallocation_percentiles": (bank.run_reallocation_percentiles,
                                 bank.REALLOCATION_PERCENTILES_SQL,
                                 "region_id int, region_name string, p50 int, p80 int, p95 int"),
    "txn_type_summary": (bank.run_txn_type_summary, bank.TXN_TYPE_SUMMARY_SQL,
                         "txn_type string, customer_count bigint, total_amount bigint"),
    "deposit_summary": (bank.run_deposit_summary, bank.DEPOSIT_SUMMARY_SQL,
                        "customer_id bigint, deposit_count bigint, total_amount bigint"),
    "average_deposits": (bank.run_average_deposits, bank.AVERAGE_DEPOSITS_SQL,
                         "avg_deposit_count double, avg_total_amount double"),
    "monthly_active_by_month_number": (bank.run_monthly_active_by_month_number,
                                       bank.MONTHLY_ACTIVE_BY_MONTH_NUMBER_SQL,
                                       "txn_month int, customer_count bigint"),
    "monthly_active": (bank.run_monthly_active, bank.MONTHLY_ACTIVE_SQL,
                       "txn_month date, customer_count bigint"),
    "closing_balance_by_month_number": (
        bank.run_closing_balance_by_month_number, bank.CLOSING_BALANCE_BY_MONTH_NUMBER_SQL,
        "customer_id bigint, month int, net_txn_amount bigint, closing_balance bigint"),
    "closing_balance": (bank.run_closing_balance, bank.CLOSING_BALANCE_SQL,
                        "customer_id bigint, month date, net_txn_amount bigint, "
                        "closing_balance bigint"),
    "balance_range": (bank.run_balance_range, bank.BALANCE_RANGE_SQL,
                      "customer_id bigint, min_closing_balance bigint, avg_closing_balance double, "
                      "max_closing_balance bigint"),
}


@pytest.mark.parametrize("data_set", CHECKED_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name, data_set):
    run, sql, schema = CASES[name]
    folder = os.path.join(root, data_set)
    df = run(spark, folder)
    assert schema_of(df) == schema
    assert_matches_sql(df, folder, sql)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, "
                                       "txn_amount int")


def test_closing_balance_fills_idle_months(spark):
    d = dt.date
    # Made-up ledger entries for the test.
    ledger = _ledger(spark, [
        (7, d(2021, 2, 10), "deposit", 150), (7, d(2021, 2, 20), "withdrawal", 40),
        (7, d(2021, 4, 3), "DEPOSIT", 75), (7, d(2021, 4, 9), None, 5), (7, d(2021, 4, 11), " purchase", 20),
        (8, d(2021, 5, 1), "deposit", None),
    ])
    got = {(r.customer_id, r.month.month): (r.net_txn_amount, r.closing_balance)
           for r in bank.closing_balance(ledger).collect()}
    assert got == {(7, 2): (110, 110), (7, 3): (0, 110), (7, 4): (50, 160), (7, 5): (0, 160), (8, 5): (0, 0)}


def test_percentile_levels_are_exact(spark):
    # 20 closed allocations of 1..20 days in one region: p95 is 19, p50 is 10.
    rows = [(i, 1, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 1) + dt.timedelta(days=i))
            for i in range(1, 21)]
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, "
                                        "start_date date, end_date date")
    regions = spark.createDataFrame([(1, "North")], "region_id int, region_name string")
    (row,) = rows_of(bank.reallocation_percentiles(nodes, regions))
    assert row == (1, "North", 10, 16, 19)
    upper = sorted(r[2] for r in rows_of(bank.upper_half_reallocations(nodes, regions)))
    assert upper == list(range(11, 21))


def test_load_replaces_tables(spark, root):
    folder = os.path.join(root, "sf0.001")
    first = dict(rows_of(bank.load(spark, folder, namespace="bank_load_check")))
    again = dict(rows_of(bank.load(spark, folder, namespace="bank_load_check")))
    assert first == again
    assert first["customer_transactions"] == spark.read.parquet(
        os.path.join(folder, "bank_transactions.parquet")).count()
    assert spark.table("bank_load_check.customer_nodes").schema.simpleString() == (
        "struct<customer_id:bigint,region_id:int,node_id:int,start_date:date,end_date:date>")


@pytest.mark.parametrize("data_set", CHECKED_SETS)
def test_approximate_percentiles_within_one_percent(spark, root, data_set):
    folder = os.path.join(root, data_set)
    approx = {r[0]: r[2:] for r in rows_of(bank.run_approximate_reallocation_percentiles(
        spark, folder))}
    closed = bank._closed_days(*bank._tables(spark, folder, "customer_nodes", "regions"))
    days: dict[int, list[int]] = {}
    for region_id, d in rows_of(closed.select("region_id", "days")):
        days.setdefault(region_id, []).append(d)
    assert set(approx) == set(days)
    for region_id, values in days.items():
        n = len(values)
        for q, v in zip((0.5, 0.8, 0.95), approx[region_id]):
            assert v in values
            below = sum(x < v for x in values)
            through = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and through >= q * n - 0.01 * n


def test_load_survives_a_forgotten_catalog_entry(spark, root):
    # A new session over the same warehouse knows no tables but finds their folders.
    folder = os.path.join(root, "sf0.001")
    bank.load(spark, folder, namespace="bank_reload_check").collect()
    spark.sql("DROP TABLE bank_reload_check.customer_nodes")
    again = dict(rows_of(bank.load(spark, folder, namespace="bank_reload_check")))
    assert again["customer_nodes"] == spark.read.parquet(
        os.path.join(folder, "bank_customer_nodes.parquet")).count()
