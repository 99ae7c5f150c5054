"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import in_few_tasks, persisted

# Links of 16 bytes that one task connects within a second.
FEW_LINKS = 200_000


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For every edge (a, b), both ends and the least node next to or equal to ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def _connected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node and the least node reachable from it, of few links."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            above[high] = low
    if above:
        yield pd.DataFrame({"node": list(above), "component": [root(node) for node in above]})


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the least node reachable.

    Alternates two steps that hang the neighbours of a node under its least
    neighbour until nothing changes, which takes a logarithmic number of rounds
    for chains as well. A node with many links is only reduced to a minimum,
    never gathered. Links with NULL ends are ignored. Each round is a plan of its
    own that the driver keeps, so up to 200,000 links are connected in one task instead.
    """
    edges = persisted(links.select("a", "b").filter("a <> b").distinct())
    n = edges.count()
    if n <= FEW_LINKS:
        return edges.coalesce(1).mapInPandas(_connected, "node long, component long")
    edges, before = in_few_tasks(edges, n), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = in_few_tasks(_least_neighbour(both).filter("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct(), n)
        small = _least_neighbour(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        hung = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        edges = persisted(in_few_tasks(hung.select("col.*").filter("a <> b").distinct(), n))
        # A star forest maps to itself; equal counts and sums of hashes mean that nothing moved.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
