"""Weekly sales analytics against their reference SQL, plus hand-checked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens.plans import mart
from tests.support import CHECKED_SETS, assert_matches_sql, rows_of, schema_of

CLEAN_SCHEMA = ("original_date string, week_date string, week_number int, month_number int, "
                "calendar_year int, region string, platform string, segment string, "
                "customer_type string, transactions bigint, sales bigint, age_band string, "
                "demographic string, avg_transaction double")

CASES = {
    "clean_weekly_sales": (mart.run_clean_weekly_sales, mart.CLEAN_WEEKLY_SALES_SQL,
                           CLEAN_SCHEMA),
    "day_of_week": (mart.run_day_of_week, mart.DAY_OF_WEEK_SQL, "day_of_week int"),
    "week_numbers_with_match": (mart.run_week_numbers_with_match,
                                mart.WEEK_NUMBERS_WITH_MATCH_SQL, "week_number int"),
    "missing_weeks": (mart.run_missing_weeks, mart.MISSING_WEEKS_SQL, "week_number int"),
    "yearly_transactions": (mart.run_yearly_transactions, mart.YEARLY_TRANSACTIONS_SQL,
                            "year int, total_transactions bigint"),
    "region_month_sales": (mart.run_region_month_sales, mart.REGION_MONTH_SALES_SQL,
                           "region string, month_name string, total_sales bigint"),
    "platform_transactions": (mart.run_platform_transactions, mart.PLATFORM_TRANSACTIONS_SQL,
                              "platform string, transaction_count bigint"),
    "platform_share_of_all_sales": (mart.run_platform_share_of_all_sales,
                                    mart.PLATFORM_SHARE_OF_ALL_SALES_SQL,
                                    "month_name string, platform string, sales_percent double"),
    "platform_share_by_month": (mart.run_platform_share_by_month,
                                mart.PLATFORM_SHARE_BY_MONTH_SQL,
                                "calendar_year int, month_name string, platform string, "
                                "sales_percent double"),
    "demographic_share_by_year": (mart.run_demographic_share_by_year,
                                  mart.DEMOGRAPHIC_SHARE_BY_YEAR_SQL,
                                  "calendar_year int, demographic string, sales_percent double"),
    "top_retail_segment": (mart.run_top_retail_segment, mart.TOP_RETAIL_SEGMENT_SQL,
                           "age_band string, demographic string"),
    "sales_per_transaction": (mart.run_sales_per_transaction, mart.SALES_PER_TRANSACTION_SQL,
                              "calendar_year int, platform string, "
                              "average_transaction_size double"),
    "paired_demographic_share": (mart.run_paired_demographic_share,
                                 mart.PAIRED_DEMOGRAPHIC_SHARE_SQL,
                                 "calendar_year int, demographic string, sales_percent double"),
    "paired_lowest_retail_segment": (mart.run_paired_lowest_retail_segment,
                                     mart.PAIRED_LOWEST_RETAIL_SEGMENT_SQL,
                                     "age_band string, demographic string"),
    "paired_mean_transactions": (mart.run_paired_mean_transactions,
                                 mart.PAIRED_MEAN_TRANSACTIONS_SQL,
                                 "calendar_year int, platform string, "
                                 "average_transaction_size double"),
    "paired_before_after": (mart.run_paired_before_after, mart.PAIRED_BEFORE_AFTER_SQL,
                            "total_sales_after bigint, total_sales_before bigint"),
    "paired_period_comparison": (mart.run_paired_period_comparison,
                                 mart.PAIRED_PERIOD_COMPARISON_SQL,
                                 "year string, total_sales bigint, difference_percent double"),
    "before_after_4_weeks": (mart.run_before_after_4_weeks, mart.BEFORE_AFTER_4_WEEKS_SQL,
                             "total_sales_after bigint, total_sales_before bigint"),
    "before_after_growth": (mart.run_before_after_growth, mart.BEFORE_AFTER_GROWTH_SQL,
                            "total_sales_after bigint, total_sales_before bigint, "
                            "percent_growth double"),
    "period_comparison": (mart.run_period_comparison, mart.PERIOD_COMPARISON_SQL,
                          "year string, total_sales bigint, difference_percent double"),
}


@pytest.mark.parametrize("data_set", CHECKED_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name, data_set):
    run, sql, schema = CASES[name]
    folder = os.path.join(root, data_set)
    df = run(spark, folder)
    assert schema_of(df) == schema
    assert_matches_sql(df, folder, sql)


SCHEMA = ("week_date string, region string, platform string, segment string, "
          "customer_type string, transactions bigint, sales bigint")


def test_segment_and_calendar_decoding(spark):
    # Made-up weekly rows covering every segment spelling.
    raw = spark.createDataFrame([
        ("6/7/20", "X", "Retail", "C1", "New", 10, 105),
        ("06/07/20", "X", "Retail", "F3", "New", 3, 10),
        ("1/1/20", "X", "Online", "null", "Guest", 0, 0),
        ("5/1/20", "X", "Online", "", "Guest", 2, None),
        ("5/1/20", "X", "Online", None, "Guest", 2, 1),
        ("5/1/20", "X", "Online", "C7", "Guest", 2, 5),
        ("5/1/20", "X", "Online", "Z0", "Guest", 8, 1),
    ], SCHEMA)
    rows = rows_of(mart.clean_weekly_sales(raw).select(
        "week_date", "week_number", "age_band", "demographic", "avg_transaction"))
    assert rows == [
        ("2020-07-06", 27, "Young Adults", "Couples", 10.5),
        ("2020-07-06", 27, "Retirees", "Families", 3.33),
        ("2020-01-01", 0, "Unknown", "Unknown", None),
        ("2020-01-05", 1, "Unknown", "Unknown", None),
        ("2020-01-05", 1, None, None, 0.5),
        ("2020-01-05", 1, None, "Couples", 2.5),
        ("2020-01-05", 1, "Unknown", None, 0.13),
    ]


def test_pairing_rewrite_matches_explicit_pairs(spark):
    # Two spellings of one week must not pair with each other.
    raw = spark.createDataFrame([
        ("6/7/20", "X", "Retail", "C1", "New", 10, 100),
        ("6/7/20", "Y", "Online", "F2", "New", 4, 40),
        ("06/07/20", "X", "Retail", "C1", "New", 7, 70),
        ("1/6/20", "X", "Retail", "F1", "New", 1, None),
        ("1/6/20", "X", "Retail", "F1", "New", 2, 5),
    ], SCHEMA)
    (row,) = rows_of(mart.paired_before_after(raw))
    # 6/7/20: 140 sales x 2 clean rows; 06/07/20: 70 x 1; 1/6/20: 5 x 2.
    assert row == (280 + 70, 10)
    period = dict((r[0], r[1]) for r in rows_of(mart.paired_period_comparison(raw)))
    assert period["12 weeks after 2020-06-15"] == 350
    assert period["12 weeks before 2020-06-15"] == 10
    assert period["2018"] is None


def test_growth_windows(spark):
    pivot = mart.PIVOT
    rows = [(f"{d.day}/{d.month}/{d.year % 100}", "X", "Retail", "C1", "New", 1, 10)
            for d in (pivot - dt.timedelta(days=84), pivot - dt.timedelta(days=7), pivot,
                      pivot + dt.timedelta(days=77), pivot + dt.timedelta(days=84))]
    raw = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(mart.before_after_growth(raw)) == [(20, 20, 0.0)]
    assert rows_of(mart.before_after_weeks(raw, 4)) == [(10, 10)]
