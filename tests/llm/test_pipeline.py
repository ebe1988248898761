"""The pipeline on made-up documents with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    docs = read("documents")
    passage = read("benchmark").where("length(text) > 200").first().text
    clean = " ".join(f"plain{i}" for i in range(80))
    # Made up: a clean text, its near and exact copies, a leaked passage, and rows with nulls.
    rows = [(9001, clean), (9002, clean + " more"), (9003, clean), (9004, "before " + passage),
            (None, "no id"), (9005, None), (9005, None)]
    more = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], docs.schema)
    kept = docs.unionAll(more)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == docs.columns, name
    left = [r.doc_id for r in kept.where("doc_id is null or doc_id > 9000").collect()]
    assert sorted(left, key=str) == [9002, 9005, None]
    assert corpus_pipeline.run(spark, tables).count() > 100


def test_near_copies_from_four_fifths_on_are_dropped(spark, make_docs):
    # Made up: texts of 96 shingles, and longer ones that share them all.
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    docs = make_docs((1, words("a", 100)), (2, words("a", 121)),  # 96 of 117: 0.82
                     (3, words("b", 100)), (4, words("b", 126)))  # 96 of 122: 0.79
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
