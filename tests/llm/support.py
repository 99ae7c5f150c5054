"""Small document tables with the odd rows that every corpus operation must stand."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, node string, hash string"


def documents(spark: SparkSession, texts: list[tuple], partitions: int = 3) -> DataFrame:
    """Rows (doc_id, text[, lang, source]) with extra columns named like working columns."""
    rows = [(*row, *("en", "web")[len(row) - 2:]) for row in texts]
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 7, "x", None) for i, t, lang, source in rows],
                                 SCHEMA).repartition(partitions)


def prose(seed: int, words: int) -> str:
    """Invented words in sentences."""
    pick = random.Random(seed)
    parts = ["ba", "do", "ki", "lu", "me", "no", "ra", "se", "ti", "vu"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(2, 4))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(5, 30_000)), (6, "same text here"),
       (7, "same text here"), (7, "same text here"), (None, "no id"), (None, None),
       (8, "naïve café\x0bßtraße 東京"), (9, "a\n\n\nb", None, None)]
