"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import least_hashed
from marketlens.llm.words import text_words

TRAINING_ROWS = 12_000
TERMS, FACTORS = 512, 8
BEGINNINGS = (4, 6)
# Below this chi-squared value a term may go with the label by chance, given how many terms there are.
LEAST_ASSOCIATION = 20.0
STEPS, RATE, LINEAR_DECAY, FACTOR_DECAY = 600, 0.1, 1e-6, 1e-4
TEXTS_AT_ONCE = 256


def _terms(texts: list[str | None]) -> list[np.ndarray]:
    """Distinct hashed terms of each text: its words without marks, in lower case, and their beginnings.

    Beginnings let inflected and compound forms count that were never learnt from.
    """
    bare = [None if text is None else text.translate(_MARKS) for text in texts]
    kinds = [text_words(bare)] + [text_words(bare, length) for length in BEGINNINGS]
    bounds = kinds[0][1]
    return [np.unique(np.concatenate([hashes[a:b] for hashes, _ in kinds])) for a, b in zip(bounds[:-1], bounds[1:])]


_MARKS = str.maketrans({mark: " " for mark in ".,;:!?\"()[]{}<>|#*$%&+=/\\~^_`"})


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of terms and, through the product of their factors, of pairs of terms."""

    terms: np.ndarray  # sorted hashes
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def presence(self, texts: list[np.ndarray]) -> np.ndarray:
        """Which of the model's terms each text has, as a 0/1 matrix."""
        found = np.zeros((len(texts), len(self.terms)))
        for row, own in zip(found, texts):
            if len(self.terms) and len(own):
                at = np.minimum(np.searchsorted(self.terms, own), len(self.terms) - 1)
                row[at[self.terms[at] == own]] = 1
        return found

    def margins(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - x @ self.factors ** 2).sum(axis=1) / 2
        return self.bias + x @ self.linear + pairs

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.presence(texts)), -50, 50)))


def telling_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose presence goes most with the label, by the chi-squared statistic."""
    every = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
    terms, place, n = np.unique(every, return_inverse=True, return_counts=True)
    toxic = np.bincount(place, np.repeat(labels, [len(own) for own in texts]), len(terms))
    share = labels.mean() if len(labels) else 0.0
    score = (toxic - n * share) ** 2 / np.maximum(n * share * (1 - share) * (1 - n / (len(labels) + 1)), 1e-9)
    best = np.argsort(-score, kind="stable")[:TERMS]
    return np.sort(terms[best[score[best] >= LEAST_ASSOCIATION]])


def fit_machine(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit to the logistic loss with full-batch Adam; the start is fixed, so refits agree."""
    terms = telling_terms(texts, labels)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    weights = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)),
               np.random.default_rng(7).normal(0, 0.01, (len(terms), FACTORS))]
    if not len(labels) or not len(terms):
        return FactorizationMachine(terms, float(weights[0][0]), weights[1], weights[2])
    x = FactorizationMachine(terms, 0.0, weights[1], weights[2]).presence(texts).astype(np.float32)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        bias, linear, factors = weights
        sums = x @ factors.astype(np.float32)
        margin = bias[0] + x @ linear.astype(np.float32) + (
            (sums ** 2).sum(axis=1) - x @ (factors ** 2).sum(axis=1).astype(np.float32)) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels).astype(np.float32) / len(labels)
        seen = error @ x
        slopes = [np.array([error.sum()]), seen + LINEAR_DECAY * linear,
                  x.T @ (error[:, None] * sums) - seen[:, None] * factors + FACTOR_DECAY * factors]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
            weights[i] = weights[i] - RATE * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(weights[0][0]), weights[1], weights[2])


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column,
                    training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Chance that a document is toxic: doc_id, score.

    A factorization machine learns from ``labels`` (doc_id, toxic 0 or 1) of at
    most ``training_rows`` documents, those with the least hash of their id among
    the rows where ``usable`` holds. Beside the weight of every term it learns
    weights for pairs of terms, so an insult can count for more next to a
    mention of a group. Every word of a text is looked at. NULL and empty texts
    have no terms and get the model's base score; without labels every score is
    0.5; repeated rows are kept. Other columns of ``docs`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chosen = least_hashed(labels.filter("toxic IN (0, 1)").filter(usable).select("doc_id", "toxic"), "doc_id", training_rows)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": [t.tobytes() for t in _terms(batch["text"].tolist())]})

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most training_rows rows
              .select("text", "toxic").mapInPandas(learn, "toxic int, terms binary").toPandas())
    sample = sample.sort_values(["terms", "toxic"], ignore_index=True)  # the same order in every run
    machine = fit_machine([np.frombuffer(t, np.uint64) for t in sample["terms"]], sample["toxic"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "score": machine.probabilities(_terms(part["text"].tolist()))})

    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, score double")


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids, by checksum, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
