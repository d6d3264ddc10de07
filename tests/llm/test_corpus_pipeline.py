"""The corpus pipeline on the smallest tables: every stage keeps columns and does its part."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from halfstar.llm import mixing, sentencepiece


def test_stages_hand_on_documents(spark, data_root, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns or name == "encoding"
        counts.append(docs.count())
    given, clean, distinct, *rest = counts
    assert given >= clean > distinct > 0.5 * given
    assert rest == [distinct] * 3
    assert docs.where("not restored").count() == 0
    assert corpus_pipeline.run(spark, folder).count() == distinct


def test_the_mix_survives_files_of_unlike_size(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    monkeypatch.setattr(sentencepiece, "read_pieces", lambda path: None)
    monkeypatch.setattr(sentencepiece, "encode_texts", lambda docs, pieces: docs.select("doc_id"))
    rows = [(i, "x" * (20_000 if i % 7 else 90_000), "hot" if i % 5 else "rare") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = [r["doc_id"] for r in mixing.in_mixed_order(mixing.mix_sources(docs)).select("doc_id").collect()]
    # The later a file, the larger it is, so that a scan takes the last one first.
    stored = corpus_pipeline.mix_sources(spark, docs, "").collect()
    for first, end in [(0, 20), (20, 90), (90, 300)]:
        spark.createDataFrame(stored[first:end], docs.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r["doc_id"] for r in encoded.collect()] == wanted
    encoded.repartition(3, "doc_id").write.parquet(f"{tmp_path}/encoded")
    again = spark.read.parquet(f"{tmp_path}/encoded").orderBy("position").collect()
    assert [r["doc_id"] for r in again] == wanted
