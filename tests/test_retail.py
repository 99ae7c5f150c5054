"""Retail and basket analytics against their reference SQL, plus hand-checked cases."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest

from marketlens.operators.baskets import triple_support, weighted_line_triples
from marketlens.plans import retail
from tests.support import CHECKED_SETS, assert_matches_sql, rows_of, schema_of

CASES = {
    "total_quantity": (retail.run_total_quantity, retail.TOTAL_QUANTITY_SQL,
                       "Total_quantity_sold bigint"),
    "gross_revenue": (retail.run_gross_revenue, retail.GROSS_REVENUE_SQL,
                      "Total_revenue_before_discount bigint"),
    "total_discount": (retail.run_total_discount, retail.TOTAL_DISCOUNT_SQL,
                       "total_discount_for_all_products bigint"),
    "unique_transactions": (retail.run_unique_transactions, retail.UNIQUE_TRANSACTIONS_SQL,
                            "num_unique_transactions bigint"),
    "mean_distinct_product_id": (retail.run_mean_distinct_product_id,
                                 retail.MEAN_DISTINCT_PRODUCT_ID_SQL,
                                 "avg_unique_products_per_txn double"),
    "products_per_transaction": (retail.run_products_per_transaction,
                                 retail.PRODUCTS_PER_TRANSACTION_SQL,
                                 "avg_unique_products_per_txn double"),
    "line_discount_mean": (retail.run_line_discount_mean, retail.LINE_DISCOUNT_MEAN_SQL,
                           "average_discount_value double"),
    "transaction_discount_mean": (retail.run_transaction_discount_mean,
                                  retail.TRANSACTION_DISCOUNT_MEAN_SQL,
                                  "average_discount_value double"),
    "member_transaction_split": (retail.run_member_transaction_split,
                                 retail.MEMBER_TRANSACTION_SPLIT_SQL,
                                 "member boolean, percent_of_transactions double"),
    "member_line_revenue": (retail.run_member_line_revenue, retail.MEMBER_LINE_REVENUE_SQL,
                            "member boolean, average_revenue_before_discount double"),
    "top_products": (retail.run_top_products, retail.TOP_PRODUCTS_SQL,
                     "prod_id bigint, product_name string, revenue_before_discount bigint"),
    "segment_totals": (retail.run_segment_totals, retail.SEGMENT_TOTALS_SQL,
                       "segment_id bigint, segment_name string, total_quantity bigint, "
                       "total_revenue bigint, total_discount bigint"),
    "category_totals": (retail.run_category_totals, retail.CATEGORY_TOTALS_SQL,
                        "category_id bigint, category_name string, total_quantity bigint, "
                        "total_sales bigint, total_discount bigint"),
    "lowest_revenue_product_per_segment": (
        retail.run_lowest_revenue_product_per_segment,
        retail.LOWEST_REVENUE_PRODUCT_PER_SEGMENT_SQL,
        "segment_name string, product_name string, total_sales bigint"),
    "top_revenue_product_per_segment": (
        retail.run_top_revenue_product_per_segment, retail.TOP_REVENUE_PRODUCT_PER_SEGMENT_SQL,
        "segment_name string, product_name string, total_sales bigint"),
    "top_list_revenue_product_per_category": (
        retail.run_top_list_revenue_product_per_category,
        retail.TOP_LIST_REVENUE_PRODUCT_PER_CATEGORY_SQL,
        "category_name string, product_name string, total_sales bigint"),
    "product_list_share": (retail.run_product_list_share, retail.PRODUCT_LIST_SHARE_SQL,
                           "segment_name string, product_name string, "
                           "sales_percent_split double"),
    "segment_list_share": (retail.run_segment_list_share, retail.SEGMENT_LIST_SHARE_SQL,
                           "category_name string, segment_name string, percent_split double"),
    "category_list_share": (retail.run_category_list_share, retail.CATEGORY_LIST_SHARE_SQL,
                            "category_name string, percent_split double"),
    "product_share_of_segment": (retail.run_product_share_of_segment,
                                 retail.PRODUCT_SHARE_OF_SEGMENT_SQL,
                                 "segment_name string, product_name string, "
                                 "sales_percent_split double"),
    "segment_share_of_category": (retail.run_segment_share_of_category,
                                  retail.SEGMENT_SHARE_OF_CATEGORY_SQL,
                                  "category_name string, segment_name string, "
                                  "percent_split double"),
    "multi_unit_penetration": (retail.run_multi_unit_penetration,
                               retail.MULTI_UNIT_PENETRATION_SQL,
                               "prod_id bigint, product_name string, penetration double"),
    "penetration": (retail.run_penetration, retail.PENETRATION_SQL,
                    "prod_id bigint, product_name string, penetration double"),
    "triple_frequencies": (retail.run_triple_frequencies, retail.TRIPLE_FREQUENCIES_SQL,
                           "product_id_1 bigint, product_id_2 bigint, product_id_3 bigint, "
                           "frequency bigint"),
    "top_triple": (retail.run_top_triple, retail.TOP_TRIPLE_SQL,
                   "product1 string, product2 string, product3 string, frequency bigint"),
    "top_basket_triple": (retail.run_top_basket_triple, retail.TOP_BASKET_TRIPLE_SQL,
                          "product1 string, product2 string, product3 string, "
                          "frequency bigint"),
    "transaction_revenue": (retail.run_transaction_revenue, retail.TRANSACTION_REVENUE_SQL,
                            "member boolean, avg_revenue_before_discount double, "
                            "avg_revenue_after_discount double"),
    "monthly_summary": (retail.run_monthly_summary, retail.MONTHLY_SUMMARY_SQL,
                        "month date, transactions bigint, total_quantity bigint, revenue bigint, "
                        "total_discount bigint"),
}


@pytest.mark.parametrize("data_set", CHECKED_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name, data_set):
    run, sql, schema = CASES[name]
    folder = os.path.join(root, data_set)
    df = run(spark, folder)
    assert schema_of(df) == schema
    assert_matches_sql(df, folder, sql)


LINES = [  # made-up (basket, item, qty): repeats, a zero-quantity line, a two-item basket
    (1, 10, 1), (1, 20, 2), (1, 30, 1), (1, 40, 3),
    (2, 10, 2), (2, 20, 2), (2, 20, 2), (2, 30, 1),
    (3, 10, 1), (3, 20, 0), (3, 30, 5),
    (4, 20, 1), (4, 30, 1),
    (5, 40, 2), (5, 30, 1), (5, 10, 1), (5, 20, 1),
]


def test_triple_support_matches_brute_force(spark):
    lines = spark.createDataFrame(LINES, "basket bigint, item bigint, qty int")
    got = {(r[0], r[1], r[2]): r[3] for r in rows_of(
        triple_support(lines.filter("qty >= 1"), "basket", "item"))}
    sets: dict[int, set[int]] = {}
    for b, i, q in LINES:
        if q >= 1:
            sets.setdefault(b, set()).add(i)
    want = Counter(t for s in sets.values() for t in itertools.combinations(sorted(s), 3))
    assert got == dict(want)


def test_weighted_triples_match_brute_force(spark):
    lines = spark.createDataFrame(LINES, "basket bigint, item bigint, qty int")
    q = lines["qty"]
    got = {(r[0], r[1], r[2]): r[3] for r in rows_of(
        weighted_line_triples(lines, "basket", "item", q >= 1, q >= 2, q >= 1))}
    want: Counter = Counter()
    for b in {x[0] for x in LINES}:
        rows = [x for x in LINES if x[0] == b]
        for a, m, c in itertools.product(rows, repeat=3):
            if a[1] < m[1] < c[1] and a[2] >= 1 and m[2] >= 2 and c[2] >= 1:
                want[(a[1], m[1], c[1])] += 1
    assert got == dict(want)


def test_approximate_daily_transactions_within_bounds(spark, root):
    folder = os.path.join(root, "sf0.1")
    got = dict(rows_of(retail.run_approximate_daily_transactions(spark, folder)))
    from tests.support import sql_rows
    _, exact = sql_rows(folder, retail.EXACT_DAILY_TRANSACTIONS_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    close = sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[d] == n for d, n in exact.items() if n < 100)


def test_approximate_daily_transactions_on_busy_days(spark):
    # Made-up lines: 30 busy days of 2,000 to 8,000 transactions (two lines each)
    # and 10 quiet days of under 100 transactions.
    from pyspark.sql import functions as F
    busy = (spark.range(0, 30 * 8000 * 2, numPartitions=8)
            .select((F.col("id") / 2).cast("bigint").alias("txn_id"))
            .withColumn("day", (F.col("txn_id") % 30).cast("int"))
            .filter((F.col("txn_id") / 30).cast("int") < 2000 + F.col("day") * 200))
    quiet = (spark.range(0, 10 * 99, numPartitions=2)
             .select((F.col("id") + 10**9).alias("txn_id"),
                     (30 + F.col("id") % 10).cast("int").alias("day")))
    lines = busy.unionByName(quiet).select(
        "txn_id", F.lit(2101).cast("bigint").alias("prod_id"), F.lit(1).alias("qty"),
        F.lit(10).alias("price"), F.lit(0).alias("discount"), F.lit(True).alias("member"),
        F.timestamp_add("DAY", F.col("day"), F.lit("2021-01-01 09:00:00").cast("timestamp_ntz"))
        .alias("start_txn_time"))
    got = dict(rows_of(retail.approximate_daily_transactions(lines)))
    exact = dict(rows_of(lines.groupBy(F.to_date("start_txn_time"))
                         .agg(F.count_distinct("txn_id"))))
    assert set(got) == set(exact) and len(exact) == 40
    close = sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[d] == n for d, n in exact.items() if n < 100)
    assert any(got[d] != n for d, n in exact.items() if n >= 2000)
