"""Results stay exact when one key holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from marketlens.plans import bank, retail
from tests.support import rows_of


def _skewed_ledger(spark):
    # Made-up ledger: customer 1 holds a third of the rows.
    rnd = random.Random(7)
    kinds = ["deposit", "Purchase ", "withdrawal", None]
    rows = []
    for i in range(3000):
        customer = 1 if i % 3 == 0 else rnd.randint(2, 60)
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
        amount = None if i % 97 == 0 else rnd.randint(0, 500)
        rows.append((customer, day, rnd.choice(kinds), amount))
    df = spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, "
                                     "txn_amount int").repartition(8)
    return df, rows


def test_closing_balance_with_hot_customer(spark):
    df, rows = _skewed_ledger(spark)
    net = defaultdict(int)
    for customer, day, kind, amount in rows:
        if amount is not None:
            sign = 1 if kind is not None and kind.strip().lower() == "deposit" else -1
            net[(customer, day.replace(day=1))] += sign * amount
        else:
            net[(customer, day.replace(day=1))] += 0
    last = max(m for _, m in net)
    want = {}
    for customer in {c for c, _ in net}:
        month = min(m for c, m in net if c == customer)
        balance = 0
        while month <= last:
            balance += net.get((customer, month), 0)
            want[(customer, month)] = balance
            month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    got = {(r[0], r[1]): r[3] for r in bank.closing_balance(df).collect()}
    assert got == want


def test_basket_support_with_hot_transaction(spark):
    # Made-up sales lines: transaction 1 repeats its lines many times.
    lines = [(1, p, 1, 10, 0, True, dt.datetime(2021, 1, 1)) for p in (1, 2, 3, 4)] * 500
    lines += [(t, p, 1, 10, 0, False, dt.datetime(2021, 1, 2)) for t in range(2, 40)
              for p in (1, 2, 3)]
    sales = spark.createDataFrame(lines, "txn_id bigint, prod_id bigint, qty int, price int, "
                                         "discount int, member boolean, "
                                         "start_txn_time timestamp_ntz").repartition(8)
    products = spark.createDataFrame(
        [(p, f"item {p}", 10, 1, "s", 1, "c") for p in (1, 2, 3, 4)],
        "product_id bigint, product_name string, price int, segment_id bigint, "
        "segment_name string, category_id bigint, category_name string")
    got = {tuple(r[:3]): r[3] for r in rows_of(retail.triple_frequencies(sales, products))}
    assert got == {(1, 2, 3): 39, (1, 2, 4): 1, (1, 3, 4): 1, (2, 3, 4): 1}
