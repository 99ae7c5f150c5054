"""Removing passages that an earlier document holds, by exact counts of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import groups_of_size, mix, text_words

WINDOW = 13
# A window belongs to the smallest hash of its runs of four words, its minimiser.
ANCHOR = 4
# Bytes kept of a window's hash; together with its 32-bit minimiser it has 80 bits.
PRINT_BYTES = 6
_BASE = 0x9E3779B97F4A7C15
CHARS_AT_ONCE = 6_000_000
STRETCHES = pa.schema([("anchor", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int32()),
                       ("windows", pa.int32()), ("prints", pa.binary())])
SPANS = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])


def _joined(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of longer runs: each run of ``left`` followed by the one of ``right`` that starts ``apart`` words on."""
    n = max(len(right) - apart, 0)
    return left[:n] * np.uint64(pow(_BASE, apart, 1 << 64)) + right[apart:apart + n]


def _window_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run of 13 words, its hash and its minimiser."""
    two = _joined(words, words, 1)
    four = _joined(two, two, 2)
    twelve = _joined(_joined(four, four, 4), four, 8)
    windows = mix(_joined(twelve, words, WINDOW - 1))
    least, reach, places = mix(four), 1, WINDOW - ANCHOR + 1
    while reach < places:
        step = min(reach, places - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return windows, least[:len(windows)]


def _first_holder(prints: np.ndarray, anchors: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least document with the same window, and whether the place is the first of its window.

    Documents must ascend within each anchor, so that a stable sort leaves them in order.
    """
    order = np.lexsort((prints, anchors))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(prints[order]) != 0) | (np.diff(anchors[order]) != 0)
    holder, first = np.empty_like(docs), np.empty(len(docs), bool)
    holder[order] = docs[order][new][np.cumsum(new) - 1]
    first[order] = new
    return holder, first


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows start that differ from the one before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive windows with one minimiser, packed into a row.

    A window that a smaller document of the same group of texts holds is settled
    here: such stretches have no prints. So a passage that very many documents
    share is sent once for each group of texts, not once for each document.
    """
    for batch in batches:
        rows = batch.to_pandas().sort_values("doc_id", kind="stable")
        for part in groups_of_size(rows["text"].str.len().to_numpy(), CHARS_AT_ONCE):
            words, bounds = text_words(rows["text"].iloc[part].tolist(), keep_case=True)
            count = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
            if not count.any():
                continue
            text = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            windows, least = (hashes[bounds[text] + place] for hashes in _window_hashes(words))
            docs = rows["doc_id"].iloc[part].to_numpy()[text]
            settled = _first_holder(windows, np.zeros(len(windows), np.int8), docs)[0] < docs
            anchors = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
            # Settled stretches are spread by their document.
            anchors[settled] = mix(docs[settled].astype(np.uint64)).astype(np.uint32).view(np.int32)
            starts = _changes(text, anchors, settled)
            sizes = np.diff(starts, append=len(text))
            prints = windows[~settled].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
            offsets = np.cumsum([0, *np.where(settled[starts], 0, sizes * PRINT_BYTES)]).astype(np.int32)
            yield pa.record_batch([
                pa.array(anchors[starts]), pa.array(docs[starts]), pa.array(place[starts].astype(np.int32)),
                pa.array(sizes.astype(np.int32)), pa.Array.from_buffers(pa.binary(), len(starts), [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(prints))])], schema=STRETCHES)


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word spans covered by windows that a smaller document holds.

    Rows come sorted by minimiser and document. Between batches only the distinct
    windows of the last minimiser are remembered.
    """
    held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
    for batch in batches:
        if not len(batch):
            continue
        anchor, doc, first, count = (batch.column(i).to_numpy() for i in range(4))
        data = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
        sent = np.array(pa.compute.binary_length(batch.column(4))) > 0
        prints = np.zeros((len(data), 8), np.uint8)
        prints[:, :PRINT_BYTES] = data
        row = np.repeat(np.arange(len(batch)), count)
        place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        asked = sent[row]
        n = len(held[0])
        anchors, docs, windows = (np.concatenate(both) for both in zip(
            held, (anchor[row][asked], doc[row][asked], prints.view("<u8").ravel())))
        holder, new = _first_holder(windows, anchors, docs)
        last = new & (anchors == anchor[-1])
        held = [anchors[last], docs[last], windows[last]]
        repeated = np.ones(len(row), bool)
        repeated[asked] = (holder < docs)[n:]
        starts = _changes(row, repeated)
        ends = np.append(starts[1:], len(row))[repeated[starts]] - 1
        starts = starts[repeated[starts]]
        yield pa.record_batch([pa.array(doc[row[starts]]), pa.array(place[starts].astype(np.int32)),
                               pa.array((place[ends] + WINDOW).astype(np.int32))], schema=SPANS)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, first, end): spans of words that stand in a document with a smaller doc_id too.

    A span is one or more windows of 13 consecutive words, end exclusive; spans of a
    document may overlap. Words stand between ASCII white space and are compared
    unchanged. Consecutive windows that share a minimiser travel as one row to its
    partition, where sorting finds the first document of every window. Rows
    without doc_id or text, and texts of fewer than 13 words, have no spans; rows
    repeated with their doc_id do not count as an earlier document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    packed = texts.mapInArrow(_stretches, "anchor int, doc_id long, first int, windows int, prints binary")
    return packed.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        _repeated_spans, "doc_id long, first int, end int")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text or "").encode("utf-8", "replace").split()
            kept = words
            if spans is not None:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [span["first"] for span in spans], 1)
                np.add.at(depth, [span["end"] for span in spans], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            texts.append(b" ".join(kept).decode("utf-8"))
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": texts})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier document holds.

    Returns doc_id, n_words, n_removed and text (the words kept, one space
    apart), one row per row of ``docs``. NULL texts have no words. Windows are judged on the input,
    so the result does not depend on the order of removal. See ``repeated_spans``.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(spans, "doc_id", "left").mapInPandas(
        _cut, "doc_id long, n_words long, n_removed long, text string")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document before and after the removal, with a digest of the words kept."""
    cut = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
