"""The corpus pipeline, stage by stage, on tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from eventlens.llm.storage import stored


def test_every_stage_works_on_what_the_one_before_kept(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        assert docs.columns == columns
        docs = stored(stage(spark, docs, odd), "stage")
        assert 0 < docs.count() <= 2 * before, name
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_stages_accept_no_documents(spark, odd):
    none = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd).count() == 0
