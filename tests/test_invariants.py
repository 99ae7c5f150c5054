"""Invariants: shares add up per parent, balances end at the signed total,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.plans import bank, diner, mart, retail
from marketlens.sources.tables import read_table
from tests.support import rows_of


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.01")


def _totals_by_parent(rows, parent_len):
    totals = defaultdict(float)
    counts = defaultdict(int)
    for row in rows:
        if row[-1] is not None:
            totals[row[:parent_len]] += row[-1]
            counts[row[:parent_len]] += 1
    return totals, counts


@pytest.mark.parametrize("job, parent_len", [
    (retail.run_product_share_of_segment, 1),
    (retail.run_segment_share_of_category, 1),
    (mart.run_platform_share_by_month, 2),
    (mart.run_demographic_share_by_year, 1),
])
def test_corrected_shares_add_to_100(spark, folder, job, parent_len):
    totals, counts = _totals_by_parent(rows_of(job(spark, folder)), parent_len)
    assert totals
    for parent, total in totals.items():
        assert abs(total - 100) <= 0.005 * counts[parent] + 1e-9, parent


def test_last_balance_is_signed_total(spark, folder):
    ledger = read_table(spark, folder, "bank_transactions")
    balances = bank.closing_balance(ledger)
    last = balances.groupBy("customer_id").agg(
        F.max_by("closing_balance", "month").alias("last_balance"))
    signed = ledger.groupBy("customer_id").agg(
        F.coalesce(F.sum(bank.signed_amount(F.col("txn_type"), F.col("txn_amount"))),
                   F.lit(0)).alias("total"))
    mismatched = last.join(signed, "customer_id").filter(F.col("last_balance") != F.col("total"))
    assert mismatched.count() == 0


def test_results_do_not_depend_on_partitioning(spark, folder):
    sales = read_table(spark, folder, "diner_sales")
    menu = read_table(spark, folder, "diner_menu")
    members = read_table(spark, folder, "diner_members")
    lines = read_table(spark, folder, "retail_sales")
    products = read_table(spark, folder, "retail_product_details")
    ledger = read_table(spark, folder, "bank_transactions")
    results = []
    for parts in (1, 13):
        results.append([
            sorted(rows_of(diner.member_purchases_ranked(sales.repartition(parts), menu,
                                                         members.repartition(parts))), key=repr),
            sorted(rows_of(retail.top_triple(lines.repartition(parts), products)), key=repr),
            sorted(rows_of(bank.closing_balance(ledger.repartition(parts))), key=repr),
        ])
    assert results[0] == results[1]
