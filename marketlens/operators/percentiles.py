"""Exact and approximate percentiles computed over value histograms.

A ranking window over raw rows sends every row of a group to one task, and
groups here are few (regions). Instead the rows are first counted per
(group, value) with partial aggregation; cumulative counts are then taken over
that histogram, whose size is bounded by the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Per (group, value): ``rows`` with that value, ``below`` rows with a smaller
    value, ``through`` rows with a value at most this one, and ``total`` rows of
    the group. NULL values are left out.
    """
    hist = (df.filter(F.col(value).isNotNull())
            .groupBy(*group_by, value)
            .agg(F.count(F.lit(1)).alias("rows")))
    ordered = Window.partitionBy(*group_by).orderBy(value)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_by)
    return (hist.withColumn("through", F.sum("rows").over(upto))
            .withColumn("below", F.col("through") - F.col("rows"))
            .withColumn("total", F.sum("rows").over(whole)))


def _fraction(level: float | str | Fraction) -> Fraction:
    return Fraction(str(level)) if not isinstance(level, Fraction) else level


def discrete_percentiles(df: DataFrame, group_by: Sequence[str], value: str,
                         levels: Mapping[str, float | str | Fraction]) -> DataFrame:
    """Discrete percentiles per group, one output column per named level.

    The percentile at level q is the smallest observed value v such that at
    least q of the group's rows are <= v. The comparison is done in integers
    (``through * den >= num * total``), so 0.95 of 20 rows is exactly 19.
    """
    hist = cumulative_histogram(df, group_by, value)
    picks = []
    for name, level in levels.items():
        q = _fraction(level)
        reached = F.col("through") * q.denominator >= F.col("total") * q.numerator
        picks.append(F.min(F.when(reached, F.col(value))).alias(name))
    return hist.groupBy(*group_by).agg(*picks)


def percent_rank_floor(df: DataFrame, group_by: Sequence[str], value: str,
                       above: float | str | Fraction) -> DataFrame:
    """Per group, the smallest value whose percent rank is strictly above ``above``.

    Percent rank is ``(rank - 1) / (rows - 1)`` with ties sharing the lowest
    rank, and 0 for a single-row group. It never decreases with the value, so
    the rows above the level are exactly those at or over this floor. Groups
    with no such row are absent.
    """
    q = _fraction(above)
    hist = cumulative_histogram(df, group_by, value)
    over = (F.col("total") > 1) & (
        F.col("below") * q.denominator > (F.col("total") - 1) * q.numerator)
    return (hist.filter(over)
            .groupBy(*group_by)
            .agg(F.min(value).alias("floor")))


def approximate_percentiles(df: DataFrame, group_by: Sequence[str], value: str,
                            levels: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from mergeable quantile sketches.

    Rank error is at most ``1 / accuracy`` of the group's rows; each task
    builds a sketch and only sketches cross the shuffle. Values are observed
    values of the column.
    """
    names = list(levels)
    sketch = F.percentile_approx(value, [float(levels[n]) for n in names], accuracy)
    agg = (df.filter(F.col(value).isNotNull())
           .groupBy(*group_by)
           .agg(sketch.alias("_q")))
    return agg.select(*group_by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
