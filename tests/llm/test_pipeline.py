"""The whole way from documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = corpus_pipeline.read_corpus(spark, odd_dir)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.Scratch(spark, "test").write(stage(spark, docs, odd_dir))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert before / 2 < docs.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_shared_passages_of_fifty_words_go(spark):
    r = random.Random(2)
    prose = lambda n: " ".join("".join(r.choice("abcdefghilmnoprstu") for _ in range(r.choice([2, 3, 4, 5, 7]))) for _ in range(n))
    shared = [prose(52) for _ in range(6)]
    assert all(len(s) < 330 for s in shared)
    rows = [(i, f"{prose(60)} {shared[i // 4]} {prose(60)}" if i < 24 else prose(170)) for i in range(40)]
    docs = spark.createDataFrame([(*row, "en", "x", 0) for row in rows], "doc_id long, text string, lang string, source string, n_chars int")
    left = {row.doc_id: row.text for row in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    for i, text in rows:
        assert left[i] == (text.replace(shared[i // 4], "") if i < 24 else text) or i < 24 and shared[i // 4][2:-2] not in left[i]
        assert len(left[i]) >= len(text) - 335
