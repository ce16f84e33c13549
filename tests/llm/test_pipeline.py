"""The corpus pipeline on a few rows that the test builds."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer's folder")
def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(70, 30)
    texts = [prose(k, 90) for k in range(40)]
    texts += [texts[0], texts[0] + " ", texts[1][:-8] + "changed", f"{prose(71, 50)} {item}", "4711 !", None]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)] + [(5, texts[5], "en", "s", len(texts[5]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        if k < 4:
            assert spark.read.parquet(f"{tmp_path}/{k}").columns == docs.columns
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    everything = sorted(r[0] for r in rows)
    assert left[0] == [k for k in everything if k not in (44, 45)]
    assert left[1] == [*range(1, 40), 41, 42, 43]
    assert left[2] == [*range(1, 40), 41, 43]
    assert left[3] == [*range(1, 40), 41]
    assert sorted(set(left[4])) == left[3]


def test_rows_without_or_with_a_shared_id(spark, tmp_path):
    item = prose(70, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, other, near = prose(1, 90), prose(2, 90), prose(3, 90)
    known = [(100 + k, prose(100 + k, 60)) for k in range(30)]

    def left(stage, rows):
        docs = spark.createDataFrame([(k, t, "en") for k, t in known + rows], "doc_id long, text string, lang string")
        kept = [(r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()]
        assert set(known) <= set(kept)
        return {r for r in kept if r not in known}

    assert left(corpus_pipeline.known_language, [(None, "4711 !"), (None, clean), (7, "4711 !"), (7, other)]) == {(None, clean), (7, other)}
    assert left(corpus_pipeline.without_benchmarks, [(None, f"{clean} {item}"), (None, clean), (7, f"{other} {item}"), (7, other)]) == {(None, clean), (7, other)}
    rows = [(None, near), (None, near[:-8] + "changed"), (8, near[:-9] + " another"), (7, clean), (7, other), (6, other[:-8] + "changed")]
    assert left(corpus_pipeline.distinct_documents, rows) == {rows[2], rows[3], rows[5]}


def test_documents_without_languages_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, prose(1, 30), None), (2, "4711 !", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1, 2}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer's folder")
def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, found_id long, component_id long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
