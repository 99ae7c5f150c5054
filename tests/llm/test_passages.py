"""Removal of repeated passages against counts of all windows in plain Python."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from marketlens.llm import passages
from tests.llm.support import ODD, documents, prose


def _expected(texts, width=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in texts}
    holder = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            holder.setdefault(tuple(words[i][at:at + width]), i)
    kept = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - width + 1) if holder[tuple(own[at:at + width])] < i for k in range(width)}
        kept[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return kept


def _result(docs):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeated_passages(docs).collect()}


def _shared_passages():
    pick = random.Random(13)
    shared = [prose(900 + k, n) for k, n in enumerate([12, 13, 14, 30, 80])]
    texts = []
    for i in range(240):
        parts = [prose(i, pick.randint(0, 30)), pick.choice(shared), prose(i + 5000, pick.randint(0, 30))]
        texts.append((i, pick.choice([" ", "\n", "\t "]).join(parts)))
    return texts + [(300, texts[7][1]), (301, texts[7][1].upper()), (302, "la " * 60), (303, "la " * 25 + "end")]


def test_repeated_passages_match_counts_of_all_windows(spark):
    texts = _shared_passages()
    assert _result(documents(spark, texts, partitions=7)) == _expected(texts)


def test_result_does_not_depend_on_how_texts_are_grouped(spark):
    texts = _shared_passages()
    one_partition = _result(documents(spark, texts, partitions=1))
    assert one_partition == _result(documents(spark, texts[::-1], partitions=40)) == _expected(texts)


def test_windows_are_remembered_between_batches():
    """One minimiser with many rows, in batches of one row."""
    texts = [(i, prose(1, 40)) for i in range(5)]

    rows = [pa.record_batch({"doc_id": pa.array([i]), "text": pa.array([t])}) for i, t in texts]
    sent = pa.Table.from_batches(passages._stretches(iter(rows))).sort_by([("anchor", "ascending"), ("doc_id", "ascending")])
    found = pa.Table.from_batches(passages._repeated_spans(iter(sent.to_batches(max_chunksize=1)))).to_pylist()
    covered = {i: {k for s in found if s["doc_id"] == i for k in range(s["first"], s["end"])} for i in range(5)}
    assert covered == {0: set()} | {i: set(range(40)) for i in range(1, 5)}


def test_odd_rows(spark):
    rows = passages.without_repeated_passages(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r.n_removed == 0 for r in rows)
    assert {r.doc_id: r.text for r in rows}[9] == "a b"
    assert passages.without_repeated_passages(documents(spark, ODD).limit(0)).count() == 0
    long = [(1, prose(5, 30_000)), (1, prose(5, 30_000)), (2, prose(5, 30_000)), (None, prose(5, 30_000))]
    removed = sorted((r.doc_id or 0, r.n_removed) for r in passages.without_repeated_passages(documents(spark, long)).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 30_000)]
