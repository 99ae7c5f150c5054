"""Token alignment against a comparison of all tokens byte by byte."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import alignment
from tests.llm.support import ODD, documents, prose

WHOLE, *FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
                 for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
AWKWARD = [
    "It's  the   dog's\n\n  bone, isn't it?\t ", " leading", "trailing ", "tabs\tand\r\nreturns;\r\n end", "é ﬁ Ａ naïve",
    "no break　spaces  thin\n mixed", "low ▁ bar", "<|endoftext|> <s> <0x41> </s>", "\x00\x1c a\x1cb \x1f c\x85\x85 d",
    "東京 タワー 2024年", "emoji 👩‍👩‍👧 mix👍🏽 ", "\n", " ", "   ", "\n\n a", "a \n", "x" * 300, "1234567 89.5% (a)(b)", "﻿bom"]


def _spans(ids, parts):
    at, out = 0, []
    for i, part in zip(ids, parts):
        out.append((i, at, at + len(part)))
        at += len(part)
    return out


def _expected(text):
    """Tokens of the whole text at once, aligned by looking at every pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(WHOLE), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    encoded = byte_level.encode(" " + (text or ""), add_special_tokens=False)
    of_b = pieces.encode(text or "")
    b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
         for i in of_b]
    if not text or b"".join(b) != (" " + text).encode():
        return 0, 0, 0, 0, "", Counter()
    a, b = _spans(encoded.ids, encoded.tokens), _spans(of_b, b)
    links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = []
    for low, high in zip([0, *ends], ends):
        groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)))
    return len(a), len(b), len(ends), sum(links.values()), ";".join(groups), links


@pytest.mark.parametrize("chars", [alignment.CHARS_AT_ONCE, 40])
def test_alignment_matches_byte_by_byte_comparison(spark, monkeypatch, chars):
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", chars)
    texts = list(enumerate([*AWKWARD, None, "", *(prose(i, i * 7) for i in range(6)), prose(2, 14)]))
    rows = alignment.aligned_tokens(documents(spark, texts), *FILES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        links = Counter({(pair >> 32, pair & 0xFFFFFFFF): n for pair, n in zip(r.pairs, r.times)})
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, links) == _expected(texts[r.doc_id][1]), texts[r.doc_id]


@pytest.mark.parametrize("lookup", [alignment.LOOKUP_PAIRS, 100])
def test_pair_counts_over_all_documents(spark, monkeypatch, lookup):
    monkeypatch.setattr(alignment, "LOOKUP_PAIRS", lookup)
    texts = [(i, prose(i % 25, i % 40)) for i in range(60)] + [(60, None)]
    aligned = alignment.aligned_tokens(documents(spark, texts), *FILES).withColumn("row", F.monotonically_increasing_id())
    got = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.with_pair_counts(aligned).collect()}
    links = {i: _expected(t)[-1] for i, t in texts}
    total = sum(links.values(), Counter())
    highest = Counter()
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    assert got == {i: (sum(n for p, n in own.items() if total[p] == highest[p[1]]), sum(n * total[p] for p, n in own.items()))
                   for i, own in links.items()}


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD)
    rows = alignment.aligned_tokens(docs, *FILES).collect()
    assert len(rows) == len(ODD)
    assert all((r.n_a > 0) == (r.n_b > 0) == (r.n_links > 0) for r in rows)
    assert alignment.aligned_tokens(docs.limit(0), *FILES).count() == 0
