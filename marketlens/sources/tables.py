"""Declared schemas of the raw tables and a typed Parquet reader.

Each raw table is one Parquet dataset named ``<table>.parquet`` under a base
directory. Reading with a declared schema skips footer-based schema merging
(which touches every file of a large dataset) and pins the types the
analyses rely on. Column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Restaurant loyalty
    "diner_menu": T.StructType([
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]),
    "diner_members": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]),
    "diner_sales": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.IntegerType()),
    ]),
    # Delivery
    "pizza_customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "pizza_runner_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "pizza_recipes": T.StructType([
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "pizza_toppings": T.StructType([
        T.StructField("topping_id", T.IntegerType()),
        T.StructField("topping_name", T.StringType()),
    ]),
    # Banking
    "bank_regions": T.StructType([
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
    ]),
    "bank_customer_nodes": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "bank_transactions": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_amount", T.IntegerType()),
    ]),
    # Weekly sales
    "mart_weekly_sales": T.StructType([
        T.StructField("week_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("sales", T.LongType()),
    ]),
    # Retail
    "retail_product_details": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("segment_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "retail_sales": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("prod_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("discount", T.IntegerType()),
        T.StructField("member", T.BooleanType()),
        T.StructField("start_txn_time", T.TimestampNTZType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
