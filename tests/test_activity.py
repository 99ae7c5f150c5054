"""Ledger activity against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import activity
from marketlens.sources.tables import SCHEMAS, read_table
from tests.support import CHECKED_SETS, assert_matches_sql, schema_of

CASES = {
    "active_customers": (activity.run_active_customers, activity.ACTIVE_CUSTOMERS_SQL,
                         "period string, period_start date, active_customers bigint"),
    "seven_day_peak": (activity.run_seven_day_peak, activity.SEVEN_DAY_PEAK_SQL,
                       "customer_id bigint, window_end date, total_amount bigint"),
    "ledger_audit": (activity.run_ledger_audit, activity.LEDGER_AUDIT_SQL,
                     "problem string, entries bigint, customers bigint, total_amount bigint"),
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
    return spark.createDataFrame(rows, SCHEMAS["bank_transactions"])


def test_any_span_is_answered_from_the_daily_record(spark, root):
    ledger = read_table(spark, os.path.join(root, "sf0.01"), "bank_transactions")
    record = activity.publish_daily_record(ledger)
    for first, last in ((dt.date(2020, 2, 29), dt.date(2020, 3, 3)), (dt.date(2020, 1, 1), dt.date(2021, 12, 31)),
                        (dt.date(2031, 1, 1), dt.date(2031, 1, 2))):
        want = ledger.filter(ledger.txn_date.between(first, last)).select("customer_id").distinct().count()
        assert activity.active_between(record, first, last).first()[0] == want


def test_ids_of_any_size_are_counted_exactly(spark):
    day = dt.date(2020, 5, 1)
    # Made-up ids on both sides of the borders between bitmaps.
    ids = [-40_000, -1, 0, 1, 2, 32_768, 32_769, 2 ** 40, 2 ** 40 + 1, 1, 0]
    record = activity.daily_record(_ledger(spark, [(i, day, None, None) for i in ids]))
    assert activity.active_between(record, day, day).first()[0] == 9


def test_peak_takes_the_earliest_of_equal_spans(spark):
    d = dt.date
    # Made-up entries: 30 within seven days twice, and 25 on days eight apart.
    rows = [(1, d(2020, 1, 1), "deposit", 10), (1, d(2020, 1, 7), "purchase", 20), (1, d(2020, 1, 8), None, 10),
            (1, d(2020, 2, 1), "deposit", 30), (1, d(2020, 2, 2), "deposit", None), (2, d(2020, 1, 1), "x", 5),
            (2, d(2020, 1, 9), "x", 25), (3, d(2020, 1, 1), "deposit", None)]
    assert {tuple(r) for r in activity.seven_day_peak(_ledger(spark, rows)).collect()} == {
        (1, d(2020, 1, 7), 30), (2, d(2020, 1, 9), 25)}


def test_audit_splits_every_entry_once(spark, root):
    folder = os.path.join(root, "odd")
    activity.run_ledger_audit(spark, folder).collect()
    clean, aside = spark.table("bank.clean_ledger"), spark.table("bank.set_aside_entries")
    assert clean.count() + aside.count() == read_table(spark, folder, "bank_transactions").count()
    assert {r.txn_type for r in clean.select("txn_type").distinct().collect()} <= {"deposit", "purchase", "withdrawal"}
    assert aside.filter("size(problems) = 0").count() == 0


def test_entries_of_one_customer_do_not_meet_in_one_task(spark):
    day = dt.date(2020, 1, 1)
    # Made-up ledger in which one customer and entries without a customer hold most rows.
    rows = [(1, day, "deposit", 1)] * 2000 + [(None, day, "deposit", 1)] * 500 + [(i, day, "deposit", 1) for i in range(2, 60)]
    nodes = spark.createDataFrame([(i, 1, 1, day, day) for i in range(50)], SCHEMAS["bank_customer_nodes"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        checked = activity.checked_entries(_ledger(spark, rows).repartition(4), nodes)
        found = checked.select("customer_id", "problems", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(found) == len(rows)
    assert all(r.problems == ([] if r.customer_id and r.customer_id < 50 else ["customer"]) for r in found)
    for customer in (1, None):
        assert len({r.task for r in found if r.customer_id == customer}) == 4
