"""Shares of a total, as exact rounded percents or ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import rounded_ratio


def share_of(part: Column, whole: Column, places: int = 2, percent: bool = True) -> Column:
    """``part / whole`` (times 100 when ``percent``), rounded half away from zero."""
    return rounded_ratio(part, whole, places, scale=100 if percent else 1)


def share_within(df: DataFrame, measure: str, within: Sequence[str], out: str,
                 places: int = 2) -> DataFrame:
    """Add ``out``: each row's percent of the ``measure`` total of its ``within`` group.

    Meant for aggregated frames (one row per child group), so the window over a
    parent group holds only its child rows. NULL when the parent total is 0.
    """
    parent = F.sum(measure).over(Window.partitionBy(*within))
    return df.withColumn(out, share_of(F.col(measure), parent, places))
