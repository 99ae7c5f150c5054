"""Spelling variants against comparisons of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from marketlens.llm import spelling
from tests.llm.support import ODD, documents


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _made_up_words(seed, n, letters="abcdéÿ", sizes=(6, 9)):
    pick = random.Random(seed)
    words = {"".join(pick.choices(letters, k=pick.randint(*sizes))) for _ in range(n)}
    for word in sorted(words)[::3]:
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1:]}
    return sorted(words)


@pytest.mark.parametrize("block", [spelling.WORDS_AT_ONCE, 7])
def test_scan_of_a_sorted_list_finds_all_pairs(monkeypatch, block):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", block)
    for seed in range(6):
        words = sorted({"", *_made_up_words(seed, 60, "abc", (1, 6))})
        expected = {(i, j) for j, b in enumerate(words) for i, a in enumerate(words[:j]) if _one_edit(a, b)}
        found = spelling.one_edit_apart(words)
        assert len(found) == len(set(found)) and set(found) == expected


def _expected(texts):
    counts = Counter()
    for doc_id, text, *_ in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if code % 199 == 0:
                run = run[:code % len(run)] + run[code % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(11)
    words = _made_up_words(99, 60, "abc", (6, 7))
    weights = [pick.choice([1, 7, 50]) for _ in words]
    texts = [(i, " ".join(w.title() if pick.random() < 0.2 else w for w in pick.choices(words, weights, k=120)) + "É1") for i in range(150)]
    got = spelling.spelling_variants(documents(spark, texts)).collect()
    expected = _expected(texts)
    assert sum(form is not None and root != form for _, form, root, *_ in expected) > 3
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_odd_rows(spark):
    rows = spelling.spelling_variants(documents(spark, ODD)).collect()
    with_id = [row for row in ODD if row[0] is not None]
    assert {tuple(r) for r in rows} == _expected(with_id)
    assert spelling.spelling_variants(documents(spark, ODD).limit(0)).count() == 0
