"""Runner deliveries cleaned continuously into an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.pizza import RUNNER_ORDER_COLUMNS, clean_runner_orders
from marketlens.session import fresh_folder
from marketlens.streaming.sources import BACKLOG_FILES_PER_BATCH, stream_table, table_glob

TABLE = "pizza_runner_orders"


def start_clean_deliveries(spark: SparkSession, source: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = BACKLOG_FILES_PER_BATCH,
                           available_now: bool = True) -> StreamingQuery:
    """Clean delivery files arriving at ``source`` and append them to Parquet ``output``.

    The file sink commits each batch's files in its own log, and readers of
    ``output`` see only committed files, so a restart neither repeats nor
    loses rows.
    """
    cleaned = clean_runner_orders(stream_table(spark, source, TABLE, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)


def run_stream_clean_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all deliveries of ``base_dir`` through cleaning into a fresh table."""
    folder = fresh_folder(spark, "clean_deliveries")
    output = f"{folder}/table"
    start_clean_deliveries(spark, table_glob(base_dir, TABLE), output,
                           f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(output).select(*RUNNER_ORDER_COLUMNS)
