"""Best rows with ties kept, and ordered top-k.

``keep_extreme`` is meant for already-aggregated frames whose partitions are
small (products of a segment, items of a customer). A rank-one filter lets
Spark insert a partial ``WindowGroupLimit`` before the shuffle, so each task
forwards only its local leaders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_extreme(df: DataFrame, measure: str, partition_by: Sequence[str] = (),
                 largest: bool = True) -> DataFrame:
    """Rows whose ``measure`` equals the largest (or smallest) of their partition.

    Ties are all kept and NULL measures never win. Without ``partition_by``
    the extreme is taken over the whole frame through a scalar subquery, so
    no single task receives all rows.
    """
    col = F.col(measure)
    present = df.filter(col.isNotNull())
    if not partition_by:
        best = present.agg(F.max(col) if largest else F.min(col)).scalar()
        return present.filter(col == best)
    order = col.desc_nulls_last() if largest else col.asc_nulls_last()
    window = Window.partitionBy(*partition_by).orderBy(order)
    return (present.withColumn("_rank", F.rank().over(window))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def sorted_set_text(col: Column, separator: str = ",") -> Column:
    """Aggregate: distinct non-NULL values sorted by code point, joined by ``separator``.

    Spark compares strings by their UTF-8 bytes, which orders them by code point.
    """
    return F.array_join(F.array_sort(F.collect_set(col)), separator)
