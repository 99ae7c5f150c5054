"""Quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import least_hashed, persisted
from marketlens.llm.words import text_words

TRAINING_ROWS = 20_000
TREES, DEPTH, BUCKETS = 80, 4, 64
LEARNING_RATE, RIDGE, LEAST_IN_LEAF = 0.15, 1.0, 5
TEXTS_AT_ONCE = 256

# Kinds of bytes whose share of a text is a statistic.
BYTE_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\r\v\f",
              "newline": b"\n", "stop": b".", "comma": b",", "exclamation": b"!?", "symbol": b"#*$%&<>",
              "bar": b"|", "other_mark": b"\"'()-/:;=@[]_{}~+^`\\", "not_ascii": bytes(range(128, 256))}
_KIND_OF = np.stack([np.isin(np.arange(256), np.frombuffer(kind, np.uint8)) for kind in BYTE_KINDS.values()])


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of statistics per text: size, shares of kinds of bytes, word length and repetition."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    words, bounds = text_words(texts)
    rows = np.zeros((len(texts), len(BYTE_KINDS) + 6))
    for i, data in enumerate(encoded):
        own = words[bounds[i]:bounds[i + 1]]
        if not len(own):
            continue
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        shares = _KIND_OF @ counts / len(data)
        pairs = np.unique(own[:-1] + np.uint64(3) * own[1:])
        rows[i] = [*shares, np.log1p(len(own)), len(data) / len(own), len(np.unique(own)) / len(own),
                   (own[1:] == own[:-1]).mean() if len(own) > 1 else 0.0,
                   len(pairs) / max(1, len(own) - 1), np.log1p(data.count(b"\n"))]
    return rows


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as arrays: node k has the children 2k + 1 and 2k + 2."""

    base: float
    features: np.ndarray  # tree, inner node
    thresholds: np.ndarray  # tree, inner node; larger values go right
    leaves: np.ndarray  # tree, leaf

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 per row; all rows go down a tree together."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees to the logistic loss on histograms of bucketed statistics, level by level."""
    n, width = rows.shape
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2 ** DEPTH - 1
    features = np.zeros((TREES, inner), np.int64)
    thresholds = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    if n == 0:
        return BoostedTrees(base, features, thresholds, leaves)
    cuts = np.quantile(rows, np.linspace(0, 1, BUCKETS + 1)[1:-1], axis=0, method="lower")  # bucket, feature
    buckets = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], axis=1)
    total, every = np.full(n, base), np.arange(n)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * width + np.arange(width)) * BUCKETS + buckets).ravel()
            sums = [np.bincount(cell, np.repeat(w, width), count * width * BUCKETS)
                    .reshape(count, width, BUCKETS).cumsum(axis=2) for w in (gradient, curvature, np.ones(n))]
            (g, h, m), (all_g, all_h, all_m) = sums, [s[:, :, -1:] for s in sums]
            gain = g ** 2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g ** 2 / (all_h + RIDGE)
            gain[(m < LEAST_IN_LEAF) | (all_m - m < LEAST_IN_LEAF)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            feature, bucket = best // BUCKETS, np.minimum(best % BUCKETS, BUCKETS - 2)
            features[tree, first:first + count] = feature
            thresholds[tree, first:first + count] = np.where(split, cuts[bucket, feature], np.inf)
            node = 2 * node + 1 + (rows[every, features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        leaves[tree] = LEARNING_RATE * np.bincount(leaf, gradient, inner + 1) / (
            np.bincount(leaf, curvature, inner + 1) + RIDGE)
        total += leaves[tree, leaf]
    return BoostedTrees(base, features, thresholds, leaves)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Chance that a document is of good quality: doc_id, score.

    Trees learn from ``labels`` (doc_id, quality 0 or 1) of at most
    ``training_rows`` documents, those with the least hash of their id among the
    rows where ``usable`` holds. They see statistics of whole texts only, which
    are computed once per document. NULL and empty texts have all statistics 0
    and get a score like any other; without labels every score is 0.5; repeated
    rows are kept. Other columns of ``docs`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part["doc_id"], "row": list(text_statistics(part["text"].tolist()))})

    measured = persisted(docs.select("doc_id", "text").mapInPandas(measure, f"doc_id {id_type}, row array<double>"))
    usable_labels = labels.filter("quality IN (0, 1)").filter(usable).select("doc_id", "quality")
    labelled = least_hashed(measured.join(usable_labels, "doc_id"), "doc_id", training_rows).select(
        "row", "quality").toPandas()
    width = len(BYTE_KINDS) + 6
    rows = np.stack(labelled["row"]) if len(labelled) else np.zeros((0, width))
    trees = fit_trees(rows, labelled["quality"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch["row"]) if len(batch) else np.zeros((0, width))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": trees.probabilities(rows)})

    return measured.mapInPandas(score, f"doc_id {id_type}, score double")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids, by checksum, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
