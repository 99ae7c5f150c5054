"""Grouping spelling variants: rare words one letter away from a much more frequent one."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import persisted
from marketlens.llm.words import groups_of_size

LEAST_LETTERS, LEAST_COUNT = 6, 5
TIMES_AS_FREQUENT = 5
# In one of so many pairs of document and word the word loses a letter, so that any corpus holds known misspellings.
MISSPELT = 199
# Letters from A to z and from U+00C0 to U+00FF.
LONG_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
CHARS_AT_ONCE = 8_000_000
WORDS_AT_ONCE = 4096
FAR = 2


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in groups_of_size(batch["text"].str.len().to_numpy(), CHARS_AT_ONCE):
            counts: Counter[str] = Counter()
            for doc_id, text in zip(batch["doc_id"].iloc[part], batch["text"].iloc[part]):
                start = zlib.crc32(f"{doc_id}:".encode())
                # bytes.lower changes A-Z only.
                for run, n in Counter(LONG_RUN.findall(text.encode("utf-8", "replace").lower().decode())).items():
                    code = zlib.crc32(run.encode(), start)
                    if code % MISSPELT == 0 and doc_id is not None:
                        at = code % len(run)
                        run = run[:at] + run[at + 1:]
                    counts[run] += n
            if counts:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): words of six letters or more that occur five times or more.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    lower-cased. A small fixed share of them, chosen by document and word, loses a letter.
    NULL texts have no words; in documents without an id no word loses a letter.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").filter("text IS NOT NULL")
    counted = texts.mapInPandas(_counted, "word string, n long").filter(F.length("word") >= LEAST_LETTERS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves it shares with any word one edit away.

    Of two such words with ``least`` letters in the shorter, either the first
    half is the same or, read backwards, the last.
    """
    size, rows = F.length("word"), []
    for least in (size, size - 1):
        half = F.floor(least / 2).cast("int")
        for mark, text, shared in (("<", F.col("word"), half), (">", F.reverse("word"), least - half)):
            rows.append(F.struct(
                F.concat(F.lit(mark), least, F.lit(":"), text.substr(F.lit(1), shared)).alias("half"),
                text.substr(shared + 1, size).alias("rest"), least.alias("least"), "word", "n"))
    return words.select(F.inline(F.array(*rows)))


def _letters(rests: list[str]) -> np.ndarray:
    """Code points from column 1 on, with 0 before and after."""
    width = max(map(len, rests))
    table = np.zeros((len(rests), width + 4), np.uint32)
    padded = "".join(rest.ljust(width, "\0") for rest in rests)
    table[:, 1:width + 1] = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, width)
    return table


def one_edit_apart(rests: list[str]) -> list[tuple[int, int]]:
    """Pairs (i, j), i < j, of places in a sorted list whose strings differ by one edit at most.

    The list is scanned once against all of its strings. For each letter of the string
    at hand, the three middle cells of an edit matrix's row are computed for every string still
    within one edit. Rows of the letters shared with the string before are kept;
    where none was left within them, the string is skipped.
    """
    table = _letters(rests)
    sizes = np.array([len(rest) for rest in rests])
    shared = np.argmin(np.concatenate((table[1:, 1:] == table[:-1, 1:], np.zeros((len(rests) - 1, 1), bool)), 1), 1)
    found = []
    for block in range(0, len(rests), WORDS_AT_ONCE):
        others = np.arange(block, min(block + WORDS_AT_ONCE, len(rests)))
        # Row 0: an empty string against none, none and one letter.
        rows = [(others, np.full(len(others), FAR), np.zeros(len(others), int), np.ones(len(others), int))]
        for i in range(min(len(rests), others[-1])):
            size = sizes[i]
            if i:
                depth = min(shared[i - 1], size)
                if len(rows) <= depth:  # no string was within one edit of the shared letters
                    continue
                del rows[depth + 1:]
            while len(rows) <= size:
                at = len(rows)
                live, below, same, above = rows[-1]
                letter = table[i, at]
                lower = np.minimum(below + (table[live, at - 1] != letter), same + 1)
                middle = np.minimum(np.minimum(same + (table[live, at] != letter), above + 1), lower + 1)
                upper = np.minimum(above + (table[live, at + 1] != letter), middle + 1)
                near = np.minimum(np.minimum(lower, middle), upper) < FAR
                if not near.any():
                    break
                rows.append((live[near], lower[near], middle[near], upper[near]))
            else:
                live, *cells = rows[size]
                longer = sizes[live] - size
                within = (np.choose(np.clip(longer + 1, 0, 2), cells) < FAR) & (np.abs(longer) < FAR) & (live > i)
                found += [(i, j) for j in live[within].tolist()]
    return found


def _near_in_group(group: pd.DataFrame) -> Iterator[tuple[str, str, int]]:
    words, counts = group["word"].tolist(), group["n"].tolist()
    least, backwards = int(group["least"].iloc[0]), group["half"].iloc[0][0] == ">"
    for i, j in one_edit_apart(group["rest"].tolist()):
        a, b = words[i], words[j]
        # Two longer words meet under another number of letters; equal first halves have met already.
        if min(len(a), len(b)) == least and not (backwards and a[:least // 2] == b[:least // 2]):
            yield a, b, counts[j]
            yield b, a, counts[i]


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words within every group of rows with the same half; rows come sorted."""
    waiting: list[pd.DataFrame] = []

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        half = rows["half"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(half[1:] != half[:-1]) + 1, [len(rows)]))
        found = [pair for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for pair in _near_in_group(rows.iloc[a:b])]
        if found:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    for batch in batches:
        if not len(batch):
            continue
        if waiting and batch["half"].iloc[-1] != waiting[0]["half"].iloc[0]:
            batch, waiting = pd.concat([*waiting, batch], ignore_index=True), []
        last = (batch["half"] == batch["half"].iloc[-1]).to_numpy()
        yield from pairs(batch[~last])
        waiting.append(batch[last])
    if waiting:
        yield from pairs(pd.concat(waiting, ignore_index=True))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n), both ways round, for all words that differ by exactly one
    inserted, deleted or replaced letter."""
    return _halves(words).repartition("half").sortWithinPartitions("half", "rest").mapInPandas(
        _near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that follow from each word with a form.

    Each step doubles the reach; counts grow fivefold from form to form, so chains are short.
    """
    roots = persisted(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = persisted(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.filter("moved").isEmpty():
            return roots
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual form of every word that looks like a misspelling of another.

    A word's form is its most frequent near word (ties: the first in code-point
    order), if that is at least five times as frequent. Returns word, form, root (the
    last form reached from the word, or the word), n, n_near (near words) and form_n.
    See ``vocabulary`` for the words. Other columns than doc_id and text are not read.
    """
    words = persisted(vocabulary(docs))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= TIMES_AS_FREQUENT * F.col("n")
    found = persisted(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")))
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents with the forms they are variants of."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
