"""Daily units and paid revenue per product kept current from a stream of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.session import fresh_folder
from marketlens.streaming.sources import BACKLOG_FILES_PER_BATCH, stream_table, table_glob
from marketlens.streaming.totals import start_totals_table

TABLE = "retail_sales"


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Units and paid revenue per product and day, of a table or a stream of lines.

    A late line counts toward the day of its own transaction time.
    """
    return (lines.groupBy("prod_id", F.to_date("start_txn_time").alias("sales_day"))
            .agg(F.sum("qty").cast("bigint").alias("total_quantity"),
                 F.sum(F.col("qty").cast("bigint") * F.col("price")).alias("revenue")))


def start_product_revenue_stream(spark: SparkSession, source: str, state: str,
                                 max_files_per_trigger: int | None = BACKLOG_FILES_PER_BATCH,
                                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream sale-line files from ``source`` and keep the daily table under ``state`` current."""
    stream = stream_table(spark, source, TABLE, max_files_per_trigger)
    return start_totals_table(daily_revenue(stream), lambda totals: totals, f"{state}/daily", f"{state}/checkpoint",
                              available_now, processing_time)


def daily_product_revenue(spark: SparkSession, state: str) -> DataFrame:
    """Units and revenue per product and day, as of the last micro-batch."""
    return spark.read.parquet(f"{state}/daily")


DAILY_PRODUCT_REVENUE_SQL = """
SELECT prod_id, CAST(start_txn_time AS DATE) AS sales_day, CAST(SUM(qty) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(qty AS BIGINT) * price) AS BIGINT) AS revenue
FROM retail_sales GROUP BY 1, 2
"""


def run_stream_daily_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all sale lines of ``base_dir`` into a fresh state folder and return the totals."""
    state = fresh_folder(spark, "daily_product_revenue")
    start_product_revenue_stream(spark, table_glob(base_dir, TABLE), state).awaitTermination()
    return daily_product_revenue(spark, state)
