"""Near-duplicate embeddings through inverted lists with product-quantised residuals."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.storage import least_hashed, persisted, small_side

LEAST_COSINE = 0.98
TRAINING_ROWS = 20_000
MOST_LISTS, VECTORS_PER_LIST = 1_000, 4_000
SUBSPACES, CODES, ROUNDS = 8, 32, 8
BLOCK = 1_500
PAIRS_AT_ONCE = 100_000
ROWS_AT_ONCE = 1_000
# Share of the directions between training vectors that the probes cover.
COVERED = 0.999
SLACK = 1e-6


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of x and of y."""
    return np.maximum((x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[at:at + ROWS_AT_ONCE], centres).argmin(1)
                           for at in range(0, len(x), ROWS_AT_ONCE)])


def _centres(x: np.ndarray, n: int) -> np.ndarray:
    """k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(n, len(x))).astype(int)].copy()
    for _ in range(ROUNDS):
        nearest = _nearest(x, centres)
        for i in range(len(centres)):
            if (nearest == i).any():
                centres[i] = x[nearest == i].mean(0)
    return centres


@dataclass(frozen=True)
class QuantisedIndex:
    """Centres of the inverted lists, and codebooks for parts of what remains after them."""

    lists: np.ndarray
    codebooks: list[np.ndarray]
    radius: float
    reach: float = 1.0

    def _parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.codebooks), axis=1)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and length of the coding error of each vector."""
        home = _nearest(x, self.lists)
        rest = x - self.lists[home]
        codes = [_distances(part, book).argmin(1) for part, book in zip(self._parts(rest), self.codebooks)]
        coded = np.concatenate([book[code] for book, code in zip(self.codebooks, codes)], axis=1)
        return home, np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(rest - coded, axis=1)

    def probes(self, x: np.ndarray, reach: float = 1.0) -> np.ndarray:
        """Which lists can hold a vector within the radius of each row; none is missed with a ``reach`` of 1.

        A vector in list c' is no nearer to the row's own centre c than to c',
        so the row's squared distances to the two differ by at most twice the
        radius times the distance between the centres. They differ that much only if the
        step from row to vector points from centre to centre; ``reach`` is the
        largest cosine between the two that is covered.
        """
        squares = _distances(x, self.lists)
        home = squares.argmin(1)
        between = np.sqrt(_distances(self.lists, self.lists))[home]
        return squares - squares.min(1, keepdims=True) <= 2 * reach * self.radius * between + SLACK

    def may_be_near(self, x: np.ndarray, number: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Pairs (row of x, coded vector of a list) whose table distance allows the radius.

        The table gives the distance to the coded vector, which is off the true
        one by the coding error at most.
        """
        squares = np.zeros((len(x), len(codes)))
        for i, (part, book) in enumerate(zip(self._parts(x - self.lists[number]), self.codebooks)):
            squares += _distances(part, book)[:, codes[:, i]]
        return squares <= (self.radius + errors + SLACK) ** 2


def fit_index(sample: np.ndarray, n_lists: int, least_cosine: float = LEAST_COSINE) -> QuantisedIndex:
    """Learn lists and codebooks from unit vectors."""
    lists = _centres(sample, n_lists)
    home = _nearest(sample, lists)
    rest = sample - lists[home]
    parts = np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)
    return QuantisedIndex(lists, [_centres(part, CODES) for part in parts], math.sqrt(2 - 2 * least_cosine),
                          _covering_reach(sample, lists, home))


def _covering_reach(sample: np.ndarray, lists: np.ndarray, home: np.ndarray) -> float:
    """Cosine that nearly all steps between vectors of one list stay under, seen along the lines between centres."""
    order = np.argsort(home, kind="stable")
    same = np.flatnonzero(home[order][1:] == home[order][:-1])
    same = same[np.linspace(0, len(same) - 1, min(ROWS_AT_ONCE, len(same))).astype(int)]
    if len(lists) < 2 or not len(same):
        return 1.0
    steps = sample[order[same + 1]] - sample[order[same]]
    steps /= np.maximum(np.linalg.norm(steps, axis=1, keepdims=True), SLACK)
    own = home[order[same]]
    along = steps @ lists.T - (steps * lists[own]).sum(1)[:, None]
    between = np.sqrt(_distances(lists, lists))[own]
    return float(np.quantile(np.abs(along[between > SLACK] / between[between > SLACK]), COVERED))


def _fitted(x: np.ndarray, width: int) -> np.ndarray:
    """Vectors cut, or filled up with zeros, to the width of the index; no distance grows by it."""
    return np.pad(x[:, :width], ((0, 0), (0, max(0, width - x.shape[1]))))


def _fitted_units(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors of any lengths, fitted to the index."""
    lengths, x = vectors.map(len).to_numpy(), np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        x[rows] = _fitted(_units(vectors.iloc[rows]), width)
    return x


def _units(batch: pd.Series) -> np.ndarray:
    x = np.stack(batch).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _group_roots(rows: np.ndarray, columns: np.ndarray, row_ids: np.ndarray,
                 column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least id reachable inside one block for both sides of its links."""
    left, right = row_ids.copy(), column_ids.copy()
    while True:
        before = left.sum(), right.sum()
        np.minimum.at(right, columns, left[rows])
        np.minimum.at(left, rows, right[columns])
        if before == (left.sum(), right.sum()):
            return left, right


def _links(nodes: DataFrame, index: QuantisedIndex, least_cosine: float, reach: float) -> DataFrame:
    """(node, links, root): linked vectors per node in parts to add up, and links that keep groups connected."""

    width = index.lists.shape[1]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                home, codes, errors = index.place(_fitted_units(batch["vector"], width))
                yield batch.assign(list=home, codes=[c.tobytes() for c in codes], error=errors)

    def probing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                row, number = np.nonzero(index.probes(_fitted_units(part["vector"], width), reach))
                yield part.iloc[row].assign(list=number)

    members = nodes.mapInPandas(placed, "label long, length int, node long, copies long, vector array<double>, "
                                        "list int, codes binary, error double")
    queries = nodes.select("label", "length", "node", "vector").mapInPandas(
        probing, "label long, length int, node long, vector array<double>, list int")
    group = ["label", "length", "list"]
    # Lists are cut in blocks, so no task gets a whole crowded list.
    member_blocks = small_side(persisted(members.groupBy(*group).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("member_blocks"))))
    query_blocks = small_side(persisted(queries.groupBy(*group).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))))

    def dealt(rows: DataFrame, own: str, others: str) -> DataFrame:
        return (rows.join(member_blocks, group).join(query_blocks, group)
                .withColumn(own[:-1], F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
                .withColumn(others[:-1], F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .drop("member_blocks", "query_blocks"))

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asking):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        x, y = _units(asking["vector"]), _units(own["vector"])
        codes = np.frombuffer(b"".join(own["codes"]), np.uint8).reshape(len(own), -1)
        rows, columns = np.nonzero(index.may_be_near(_fitted(x, width), own["list"].iloc[0], codes, own["error"].to_numpy()))
        linked = np.zeros(len(rows), bool)
        for at in range(0, len(rows), PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            linked[part] = np.einsum("ij,ij->i", x[rows[part]], y[columns[part]]) >= least_cosine
        ids, own_ids = asking["node"].to_numpy(), own["node"].to_numpy()
        linked &= ids[rows] != own_ids[columns]
        rows, columns = rows[linked], columns[linked]
        links = np.bincount(rows, own["copies"].to_numpy()[columns], len(x)).astype("int64")
        left, right = _group_roots(rows, columns, ids, own_ids)
        found = pd.DataFrame({"node": np.concatenate((ids, own_ids)), "root": np.concatenate((left, right)),
                              "links": np.concatenate((links, np.zeros(len(own), "int64")))})
        return found.loc[(found["links"] > 0) | (found["node"] != found["root"]), ["node", "links", "root"]]

    keys = [*group, "member_block", "query_block"]
    return dealt(members, "member_blocks", "query_blocks").groupBy(*keys).cogroup(
        dealt(queries, "query_blocks", "member_blocks").groupBy(*keys)).applyInPandas(
        compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, exact: bool = False) -> DataFrame:
    """Links between vectors of equal label and length with cosine of at least ``least_cosine``.

    ``vectors`` has vec_id, embedding (array of numbers) and label. Equal vectors
    are searched once. The index is learnt from at most 20,000 of them and holds
    all; every vector looks into the lists likely to hold a neighbour, table
    distances leave out what cannot be one, and the rest is compared exactly in
    double precision. The lists are those that 99.9% of the steps between training vectors
    need; with ``exact`` they are all that can hold a neighbour, and no link is missed.

    Returns vec_id, n_links (other vectors linked directly), component_id (least
    vec_id reachable, itself included) and kept (vec_id = component_id). Vectors
    that are NULL, zero or hold NULL or non-finite
    numbers, and those without label, are linked with nothing. Repeated rows
    count as vectors of their own; other columns are not read.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    rows = persisted(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                    F.col("label").cast("long").alias("label"), numbers.alias("vector")))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~bad
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("sound", sound).withColumn("address", F.when(sound, F.sha2(
        F.concat_ws(" ", F.col("label").cast("string"), F.col("vector").cast("array<string>")), 256)))
    nodes = persisted(rows.filter("sound").groupBy("address").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")))
    n = nodes.count()
    if n == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    sample = least_hashed(nodes, "address", TRAINING_ROWS).select("vector").toPandas()["vector"]
    usual = int(sample.map(len).mode()[0])
    index = fit_index(_fitted_units(sample, usual), min(MOST_LISTS, math.ceil(n / VECTORS_PER_LIST)), least_cosine)
    found = persisted(_links(nodes.select(
        "label", F.size("vector").alias("length"), "node", "copies", "vector"), index, least_cosine,
        1.0 if exact else index.reach))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (nodes.select("address", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
               .select("address", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "node").alias("component")))
    return rows.join(grouped, "address", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
