"""Lineage cuts and size-checked broadcasts shared by the corpus operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_folder

# Rows of a lookup that may be sent to every executor: a few hundred bytes each.
BROADCAST_ROWS = 50_000
# Narrow rows that one task handles in well under a second; fewer tasks than the least leave cores idle.
ROWS_PER_TASK, LEAST_TASKS = 100_000, 24


def _checkpoint_folder_set(spark: SparkSession) -> None:
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")


def persisted(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there.

    The folder is the session's ``spark.checkpoint.dir``; where neither it nor
    the context names one, a folder inside the warehouse is used, which the
    executors share as well. A lost executor costs no recomputation.
    """
    _checkpoint_folder_set(df.sparkSession)
    return df.checkpoint()


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df`` of about so many narrow rows, without more tasks and files than they are worth."""
    return df.coalesce(max(LEAST_TASKS, math.ceil(rows / ROWS_PER_TASK)))


def rewritten(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints and read again."""
    spark = df.sparkSession
    _checkpoint_folder_set(spark)
    folder = fresh_folder(spark, "corpus")
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def least_hashed(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the least hash of ``key``, in that order.

    Rows are counted first, and only those under a threshold that leaves slightly
    more than ``most`` are sorted, so tasks send no more than that in all.
    """
    share = (1.1 * most + 100) / max(1, rows.count())
    if share < 1:
        rows = rows.filter(F.xxhash64(key) < int((2 * share - 1) * 2 ** 63))
    return rows.orderBy(F.xxhash64(key), key).limit(most)


def small_side(lookup: DataFrame) -> DataFrame:
    """``lookup`` marked for broadcast if it has few rows, else as it is (a shuffled join)."""
    few = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(lookup) if few else lookup


def rows_of_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Wide ``rows`` whose ``key`` is among the distinct ``ids``, without moving most of the others.

    Many ids are first marked in bitmaps of 16 bits an id, which every executor gets. Only
    rows at a marked place, one in 16 of the others at most, are then shuffled for the join.
    """
    n = ids.count()
    if n > BROADCAST_ROWS:
        place = F.pmod(F.xxhash64(key), F.lit(16 * n)) + 1
        bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
        marks = ids.select(bucket.alias("marked_bucket"), bit.alias("bit")).groupBy("marked_bucket").agg(
            F.bitmap_construct_agg("bit").alias("marks"))
        byte = F.conv(F.hex(F.substr("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        rows = rows.join(F.broadcast(marks), (bucket == F.col("marked_bucket")) & (
            F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
    return rows.join(small_side(ids), key)


def joined_by_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join with ``lookup``, which has each key once and in ``n`` how many of ``rows`` hold it.

    Keys that more than one in 50,000 of the joined rows hold are looked up where the rows
    are; there are fewer than 50,000 of these, whatever the data. All other keys are
    shuffled, and none of them fills a task.
    """
    lookup = persisted(lookup)
    total = lookup.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * BROADCAST_ROWS > total
    often, rest = F.broadcast(lookup.filter(common).drop("n")), lookup.filter(~common).drop("n")
    return rows.join(often, key).unionByName(
        rows.join(often.select(key), key, "left_anti").join(rest, key))
