"""Sharding, mixing and packing against their definitions."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing, packing, sharding
from tests.llm.support import ODD, documents, prose


def test_shards_are_contiguous_balanced_and_gapless(spark):
    docs = documents(spark, [(i, prose(i % 60, 5 + i % 40)) for i in range(400)])
    rows = sharding.shard_by_bytes(docs, n_shards=7).collect()
    assert len(rows) == 400
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_shards_of_odd_rows(spark):
    rows = sharding.shard_by_bytes(documents(spark, ODD), n_shards=3).collect()
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in ODD)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    assert sharding.shard_by_bytes(documents(spark, ODD).limit(0)).count() == 0


def _targets(sizes, weights=(5, 2, 1), cap=3):
    """Share by weight, cut at the caps and share the excess again until nothing is over."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > cap * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: cap * sizes[s] for s in over}


def test_mixture_meets_targets(spark):
    texts = [(i, prose(i, 10 + i % 50), "en", [None, "a", "b", "c", "tiny"][i % 97 % 5 if i % 97 else 4])
             for i in range(900)]
    texts = [t for t in texts if t[3] != "tiny" or t[0] % 10 == 0] + [(1000, None, "en", "empty")]
    rows = mixing.mixture(documents(spark, texts)).collect()
    source = {i: s for i, _, _, s in texts}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r["size"] * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 3
    expected = _targets({s: sizes[s] for s in set(source.values())})
    for s in expected:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - expected[s]) <= 60
    again = {r.doc_id: r.copies for r in mixing.mixture(documents(spark, texts, partitions=5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_mixed_documents_repeat_rows_unchanged(spark):
    docs = documents(spark, ODD)
    copies = Counter()
    for r in mixing.mixture(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_no_document_is_taken_more_often_than_allowed(spark):
    """The small source is taken three times over; its documents without words are no exception."""
    texts = [(i, prose(i, 40), "en", "b") for i in range(60)] + [(100 + i, "one two" * (i % 2), "en", "a") for i in range(40)]
    copies = {r.doc_id: r.copies for r in mixing.mixture(documents(spark, texts)).collect()}
    assert {copies[100 + i] for i in range(40)} == {3}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    texts = ODD[:8] + ODD[10:] + [(100 + i, prose(i, 1 + i * 7 % 300) + ("...", ", 'tis!", ".")[i % 3]) for i in range(200)]
    texts += [(900, "İ. ΑΣ, don't <|endoftext|> <|ENDOFTEXT|> x.\x1cy é, ... , . 12ab.3!")]
    rows = packing.pack_documents(documents(spark, texts), tokenizer, context=256).collect()
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in texts}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == r.piece * 256 and r.length == len(own)
        assert r.ids_crc32 == zlib.crc32(array("I", own).tobytes())
        assert r.ids == own
        pieces[r.doc_id].append(r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = Counter(i for i, *_ in texts)
    assert {i: sum(n) for i, n in pieces.items()} == {i: len(ids[i]) * copies[i] for i in ids}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(sum(n) for n in pieces.values())
    assert len(sequences) <= -(-total // 256) * 1.02 + 1


def test_encoder_keeps_no_more_words_than_its_cache_holds(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    whole, encoder = Tokenizer.from_file(tokenizer), packing.WordEncoder(tokenizer)
    for start in range(0, 1000, 40):
        texts = [f"same words, then word{start + i} and {start + i}." for i in range(40)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert array("I", ids).tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) <= 100


def test_plan_of_many_equal_lengths_stays_small():
    plan = packing.plan_sequences({3000: 10 ** 9, 1000: 2 * 10 ** 9, 96: 5 * 10 ** 8, 1: 7})
    assert len(plan) < 20
    placed = Counter()
    for length, _, ranks, *_ in plan:
        placed[length] += ranks
    assert placed == {3000: 10 ** 9, 1000: 2 * 10 ** 9, 96: 5 * 10 ** 8, 1: 7}


def test_word_counts(spark):
    counts = documents(spark, [row for row in ODD if row[0]]).select("doc_id", mixing.word_count(F.col("text")))
    assert dict(map(tuple, counts.collect())) == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in ODD if i}
