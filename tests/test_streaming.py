"""Streaming jobs: results equal the batch answer, late rows count, restarts
neither repeat nor lose rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import pizza
from marketlens.sources.tables import read_table
from marketlens.streaming import deliveries, product_revenue
from tests.support import assert_matches_sql, rows_of


def _arrive_in_chunks(spark, folder, name, target, chunks):
    """Write the rows of raw table ``name`` in file order as ``chunks`` files, each
    a separate arrival; the last chunk holds the table's late rows."""
    rows = read_table(spark, folder, name).coalesce(1).withColumn(
        "_pos", F.monotonically_increasing_id())
    total = rows.count()
    edges = [total * i // chunks for i in range(chunks + 1)]
    paths = []
    for i in range(chunks):
        part = rows.filter((F.col("_pos") >= edges[i]) & (F.col("_pos") < edges[i + 1]))
        path = f"{target}/arrival_{i}"
        part.drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, source):
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture
def small_root(root):
    return os.path.join(root, "sf0.001")


def test_clean_deliveries_stream_survives_restart(spark, small_root, tmp_path):
    paths = _arrive_in_chunks(spark, small_root, "pizza_runner_orders", f"{tmp_path}/in", 3)
    source, out, ckpt = f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    _stage(spark, paths[:1], source)
    deliveries.start_clean_deliveries(spark, source, out, ckpt).awaitTermination()
    _stage(spark, paths[1:], source)
    for _ in range(2):
        deliveries.start_clean_deliveries(spark, source, out, ckpt).awaitTermination()
    got = sorted(rows_of(spark.read.parquet(out)), key=repr)
    want = sorted(rows_of(pizza.clean_runner_orders(
        read_table(spark, small_root, "pizza_runner_orders"))), key=repr)
    assert got == want


def test_product_revenue_stream_counts_late_lines(spark, small_root, tmp_path):
    paths = _arrive_in_chunks(spark, small_root, "retail_sales", f"{tmp_path}/in", 3)
    source, state = f"{tmp_path}/source", f"{tmp_path}/state"
    _stage(spark, paths[:2], source)
    product_revenue.start_product_revenue_stream(spark, source, state).awaitTermination()
    _stage(spark, paths[2:], source)
    product_revenue.start_product_revenue_stream(spark, source, state).awaitTermination()
    got = sorted(rows_of(product_revenue.daily_product_revenue(spark, state)), key=repr)
    raw = read_table(spark, small_root, "retail_sales")
    want = sorted(rows_of(product_revenue.daily_revenue(raw)), key=repr)
    assert got == want
