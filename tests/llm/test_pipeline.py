"""The whole pipeline over a small invented table."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import ODD, documents, prose


def test_pipeline_of_odd_rows_without_extra_columns(spark, tmp_path):
    notice = "all rights to this text are reserved by its authors"
    texts = ODD + [(100 + i, f"{prose(i, 80)}\n{notice}") for i in range(40)]
    near = prose(0, 80).split()
    near[40] = "changed"
    texts += [(200, " ".join(near)), (201, prose(3, 80))]  # a near and an exact copy
    folder = str(tmp_path)
    documents(spark, texts).select("doc_id", "text", "lang", "source").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    long_enough = {i for i, t, *_ in texts if len((t or "").split()) >= 50}
    assert set(seen["quality rules"]) == long_enough
    assert [i for i, t in seen["line dedup"].items() if notice in t] == [100]
    assert set(seen["near-duplicates"]) == long_enough - {200, 201}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0).keys() == seen["source mixing"].keys()
    assert all(len(r.ids) == r.length for r in packed) and {r.ids[-1] for r in packed if r.length < 4096} == {1}


def test_pipeline_of_an_empty_table(spark, tmp_path):
    documents(spark, ODD).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
