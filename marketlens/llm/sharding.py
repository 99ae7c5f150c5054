"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import persisted

ROW_OVERHEAD = 16


def _running_place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds each row's global byte offset and row number; a partition arrives in order."""
    nbytes = nrows = 0
    for batch in batches:
        ends = batch["size"].cumsum()
        batch["start"] = batch["bytes_before"] + nbytes + ends - batch["size"]
        batch["row"] = batch["rows_before"] + nrows + range(len(batch))
        nbytes += int(batch["size"].sum())
        nrows += len(batch)
        yield batch[["doc_id", "size", "text_crc32", "total", "start", "row"]]


def shard_by_bytes(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Assign every document to one of ``n_shards`` contiguous shards of near-equal bytes.

    Documents are laid end to end in the order of their text's hash, so the
    order is shuffled with respect to ids and equal texts lie together. A
    document's size is its UTF-8 length plus 16. Each sorted partition adds up
    its own sizes, the totals of the partitions before it give its place in the
    whole, and the line is cut at equal targets: a document belongs to the
    shard that holds its middle. A shard is off its target by at most one
    document at either end.

    Returns doc_id, size, text_crc32, shard and slot (place in the shard, from
    0 without gaps). A NULL text has no bytes and the checksum of empty text;
    NULL ids and repeated rows are kept and placed like any other; an empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    ordered = persisted(
        docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("order_key"))
        .repartitionByRange("order_key", "doc_id").sortWithinPartitions("order_key", "doc_id"))
    placed = ordered.withColumn("part", F.spark_partition_id())
    # One row per partition, so the window without keys and the broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    places = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    laid = placed.join(F.broadcast(places), "part").mapInPandas(
        _running_place, f"doc_id {id_type}, size long, text_crc32 long, total long, start long, row long")
    middle = (F.col("start") + F.col("size") / 2) / F.col("total")
    sharded = laid.withColumn("shard", F.least(F.floor(middle * n_shards), F.lit(n_shards - 1)).cast("int"))
    firsts = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return sharded.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, with the rule they follow."""
    shards = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
