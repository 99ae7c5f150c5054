"""Near-duplicates and scores against brute force and held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import components, embeddings, quality_classifier, storage, toxicity
from tests.llm.support import ODD, documents, prose


def _roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(201, 200), (200, 200), (300, 300)]
    random.Random(3).shuffle(links)
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == _roots(nodes, [x for x in links if x[0] != x[1]])
    assert len(found) == len(nodes)


def test_components_of_many_links_are_found_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW_LINKS", 0)
    test_components_of_chains_stars_and_pairs(spark)


def test_few_links_take_few_jobs(spark):
    """Every job leaves its plan with the driver."""
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    spark.sparkContext.setJobGroup("few links", "")
    try:
        assert components.components(links).count() == 61
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) <= 8


def _shingles(text):
    words = (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_rows_of_many_ids_are_found_without_moving_the_others(spark, monkeypatch):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 10)
    moved = []
    rows = spark.range(-5000, 5000).select("id", F.lit("text").alias("text"))
    join = type(rows).join

    def counted(self, other, on=None, how=None):
        if isinstance(on, str):
            moved.append(self.count())
        return join(self, other, on, how)

    monkeypatch.setattr(type(rows), "join", counted)
    found = storage.rows_of_ids(rows, spark.range(-300, 300, 3), "id").collect()
    assert sorted(r.id for r in found) == list(range(-300, 300, 3))
    assert 200 <= moved[0] <= 1200


def _hash_sets(spark, sets, unread=()):
    """Rows as the search for near-duplicates keeps them; reading the whole sets of ``unread`` nodes fails."""
    rows = []
    for node, own in sets.items():
        own = np.array(sorted(own), np.uint64)
        rows.append((node, None if node in unread else own.tobytes(), (own >> np.uint64(48)).astype(np.uint16).tobytes()))
    return spark.createDataFrame(rows, "node long, hashes binary, beginnings binary")


def _hashes(n, bits):
    pick = random.Random(bits)
    return [pick.getrandbits(bits) for _ in range(n)]


def test_vectors_match_brute_force(spark):
    random_numbers = np.random.default_rng(4)
    base = random_numbers.normal(size=(40, 16))
    near = np.repeat(base, 5, axis=0) + random_numbers.normal(scale=0.1, size=(200, 16))
    vectors = [(i, [float(v) for v in x], i % 3) for i, x in enumerate(np.concatenate((near, near[:30], near[:10] * 4)))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1),
           (904, vectors[0][1], None), (905, [1.0], 1), (906, [float("inf")] * 16, 0)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1))
    rows = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    unit = {i: np.array(x) / np.linalg.norm(x) for i, x, _ in vectors}
    label = {i: k for i, _, k in vectors}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    degree = Counter(n for pair in linked for n in pair)
    roots = _roots(unit, linked)
    assert {i: (rows[i].n_links, rows[i].component_id) for i in unit} == {i: (degree[i], roots[i]) for i in unit}
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i, *_ in odd)
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_of_any_length_are_linked(spark):
    numbers = np.random.default_rng(6)
    rows = [(i, [float(x) for x in numbers.normal(size=8)], 1) for i in range(40)]
    for length in (3, 20):  # most have eight numbers
        for copy in range(2):
            vector = numbers.normal(size=length)
            first = len(rows)
            rows += [(first + i, [float(x) for x in vector * (1 + i)], 1) for i in range(2)]
    rows += [(len(rows), rows[0][1] + [0.0], 1)]  # equal but for its length
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i] for i in range(40, 49)] == [(1, 40), (1, 40), (1, 42), (1, 42), (1, 44), (1, 44), (1, 46), (1, 46), (0, 48)]


def test_usual_probes_find_nearly_all_links():
    numbers = np.random.default_rng(7)
    x = numbers.normal(size=(6000, 64))
    step = numbers.normal(size=x.shape)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = x + 0.19 * step / np.linalg.norm(step, axis=1, keepdims=True)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    linked = (x * y).sum(1) >= 0.98
    index = embeddings.fit_index(x[::3], 60)
    usual, exact = index.probes(x, index.reach), index.probes(x)
    home = index.place(y)[0]
    assert linked.mean() > 0.9 and usual[np.arange(6000), home][linked].mean() >= 0.99
    assert exact[np.arange(6000), home][linked].all() and usual.sum() < 0.6 * exact.sum()


def test_index_probes_and_tables_miss_nothing():
    numbers = np.random.default_rng(5)
    x = numbers.normal(size=(600, 24))
    x[300:] = x[:300] + numbers.normal(scale=0.03, size=(300, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = embeddings.fit_index(x[::2], 12)
    home, codes, errors = index.place(x)
    probed = index.probes(x)
    for a, b in np.argwhere(x @ x.T >= 0.98):
        assert probed[a, home[b]]
        assert index.may_be_near(x[a:a + 1], home[b], codes[b:b + 1], errors[b:b + 1])[0, 0]


def test_quality_scores_on_held_out_rows(spark):
    texts = [(i, prose(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80).split())) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(documents(spark, texts + ODD[:4]), labels, F.col("doc_id") % 5 != 0)
    rows = scores.collect()
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if r.doc_id % 5 == 0 and r.doc_id > 9)
    none = quality_classifier.quality_scores(documents(spark, ODD), labels.limit(0), F.lit(True))
    assert {round(r.score, 6) for r in none.collect()} == {0.5} and none.count() == len(ODD)


def test_toxicity_scores_on_held_out_rows(spark):
    insults = ["grumbol", "snarf", "zwick"]  # made up for the test

    def text(i):
        words = prose(i, 60).split()
        return " ".join(words[:20] + ([insults[i % 3]] if i % 4 == 0 else []) + words[20:])

    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    docs = documents(spark, [(i, text(i)) for i in range(800)] + [(900, None), (901, "")])
    rows = toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == 802 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 800]
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in held_out)
    none = toxicity.toxicity_scores(documents(spark, ODD), labels.limit(0), F.lit(True))
    assert {r.score for r in none.collect()} == {0.5}


def test_terms_that_are_toxic_only_together(spark):
    """An insult and a group mention, both made up, are harmless apart; the scores learn it from texts."""
    def has(i):
        return i % 3 == 0, i % 10 < 4

    def text(i):
        insult, mention = has(i)
        words = prose(i, 60).split()
        return " ".join([*words[:20], *["snarfig"] * insult, *words[20:40], *["Borogovians,"] * mention, *words[40:]])

    labels = spark.createDataFrame([(i, int(all(has(i)))) for i in range(1500)], "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(documents(spark, [(i, text(i)) for i in range(1500)]), labels, F.col("doc_id") % 7 != 0)
    held_out = [r for r in scores.collect() if r.doc_id % 7 == 0]
    assert sum((r.score >= 0.5) == all(has(r.doc_id)) for r in held_out) >= 0.98 * len(held_out)


def test_sample_takes_the_least_hashes(spark):
    rows = spark.range(30_000).selectExpr("id % 29000 AS doc_id")
    for most in (10, 900, 40_000):
        want = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
        assert storage.least_hashed(rows, "doc_id", most).collect() == want


def test_machine_learns_pairs_of_terms(monkeypatch):
    """Either of two terms alone is harmless; together they are not, which no sum of weights tells."""
    numbers = np.random.default_rng(2)
    has = numbers.integers(0, 2, (2000, 2))
    texts = [np.unique(np.array([10, *([20] if a else []), *([30] if b else [30 + 9])], np.uint64)) for a, b in has]
    labels = (has[:, 0] == has[:, 1]).astype(float)
    monkeypatch.setattr(toxicity, "telling_terms", lambda *_: np.array([20, 30, 39], np.uint64))
    machine = toxicity.fit_machine(texts, labels)
    assert (np.round(machine.probabilities(texts)) == labels).mean() > 0.99
