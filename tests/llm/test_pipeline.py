"""The whole corpus pipeline on a small table made for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from cohortflow.llm import bpe


def test_pipeline_on_odd_rows(spark, sf001, scratch_dir):
    draw = random.Random(2)
    good = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    words = [word for r in good.where("lang = 'en' and quality = 1").orderBy("doc_id").limit(20).collect() for word in r.text.split()]

    def prose(n):
        return " ".join(draw.choices(words, k=n))
    shared, text = prose(70), prose(200)
    rows = [(i, prose(120), "en", "web", 1) for i in range(20)]
    rows += [(20, text, "en", "web", 1), (21, f"{text} end", "en", None, 1), (22, f"{prose(100)}\n{shared}", "en", "web", 1),
             (23, f"{prose(100)}\n{shared}\n{prose(60)}", None, "web", None), (24, None, None, None, None), (25, "", "en", "web", 0),
             (26, "#$ % & " * 100, "en", "web", 1), (27, "too short", "en", "web", 1)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == set(range(24))
    assert shared in kept["line dedup"][22].text
    assert shared not in kept["line dedup"][23].text
    assert kept["line dedup"][23].n_chars == len(kept["line dedup"][23].text)
    assert set(kept["near copies"]) >= set(range(21)) | {22, 23}
    vocabulary = bpe.load_vocabulary()
    encoded = corpus_pipeline.run(spark, scratch_dir).collect()
    assert encoded
    for row in encoded:
        assert row.doc_id in kept["near copies"]
        assert b"".join(vocabulary.tokens[i] for i in row.token_ids).decode() == row.text
