"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
        if number == 1:
            assert 0 < docs.count() < before
            assert docs.count() == docs.select("text").distinct().count()
    assert docs.count() > 0
