"""Co-occurrence of three items in a basket (market-basket analysis).

Enumerating triples per raw basket repeats the same work for every basket
with the same contents. Baskets are therefore first reduced to their sorted
item list (with per-item multiplicities where they matter), identical lists
are counted once, and the triples of each distinct list are emitted with that
count as a weight. Items per basket are bounded by the product catalogue, so
a list has at most C(items, 3) triples however many lines its basket has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _picks(kinds: DataFrame, keep_a: Column | None = None, keep_b: Column | None = None,
           keep_c: Column | None = None) -> DataFrame:
    """Every pick (a, b, c) from each sorted ``items`` array, a before b before c.

    Built from chained ``posexplode`` generators, which run in generated code;
    each position can be pruned by its own condition before the next one is
    expanded. Returns ``baskets``, ``a``, ``b``, ``c``.
    """
    items, size = F.col("items"), F.size("items")
    first = kinds.select("baskets", "items", F.posexplode(items).alias("i", "a"))
    if keep_a is not None:
        first = first.filter(keep_a)
    later = F.slice(items, F.col("i") + 2, size)
    second = first.select("baskets", "items", "i", "a", F.posexplode(later).alias("j", "b"))
    if keep_b is not None:
        second = second.filter(keep_b)
    last = F.slice(items, F.col("i") + F.col("j") + 3, size)
    third = second.select("baskets", "a", "b", F.explode(last).alias("c"))
    if keep_c is not None:
        third = third.filter(keep_c)
    return third


def triple_support(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Number of baskets containing each item triple ``item_1 < item_2 < item_3``.

    ``lines`` holds (basket, item) rows; repeats within a basket count once.
    Returns item_1, item_2, item_3, frequency.
    """
    baskets = (lines.groupBy(basket)
               .agg(F.array_sort(F.collect_set(item)).alias("items")))
    kinds = (baskets.filter(F.size("items") >= 3)
             .groupBy("items").agg(F.count(F.lit(1)).alias("baskets")))
    return (_picks(kinds)
            .groupBy(F.col("a").alias("item_1"), F.col("b").alias("item_2"),
                     F.col("c").alias("item_3"))
            .agg(F.sum("baskets").alias("frequency")))


def weighted_line_triples(lines: DataFrame, basket: str, item: str, first_min: Column,
                          middle_min: Column, last_min: Column) -> DataFrame:
    """Count picks of three lines a, b, c of one basket with items a < b < c.

    Each of the three positions only accepts lines meeting its own condition
    (``first_min``, ``middle_min``, ``last_min`` are boolean columns over a
    line). Repeated lines are separate choices, so a triple contributes the
    product of the qualifying line counts of its three items.
    Returns item_1, item_2, item_3, frequency.
    """
    per_item = (lines.groupBy(basket, item)
                .agg(F.count_if(first_min).alias("n_first"),
                     F.count_if(middle_min).alias("n_middle"),
                     F.count_if(last_min).alias("n_last")))
    baskets = (per_item.groupBy(basket)
               .agg(F.array_sort(F.collect_list(
                   F.struct(F.col(item).alias("item"), "n_first", "n_middle", "n_last")))
                   .alias("items")))
    kinds = (baskets.filter(F.size("items") >= 3)
             .groupBy("items").agg(F.count(F.lit(1)).alias("baskets")))
    picks = _picks(kinds, F.col("a.n_first") > 0, F.col("b.n_middle") > 0,
                   F.col("c.n_last") > 0)
    weight = (F.col("baskets") * F.col("a.n_first") * F.col("b.n_middle")
              * F.col("c.n_last"))
    return (picks.groupBy(F.col("a.item").alias("item_1"), F.col("b.item").alias("item_2"),
                          F.col("c.item").alias("item_3"))
            .agg(F.sum(weight).alias("frequency")))
