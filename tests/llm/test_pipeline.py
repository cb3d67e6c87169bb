"""The corpus pipeline from end to end, and which labels the scores may learn from."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freightlens.llm import decontamination, near_dedup, toxicity
from freightlens.sources.tables import read_table


def test_the_mix_holds_good_distinct_documents_without_benchmark_items(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    mix = corpus_pipeline.run(spark, sf0001).persist()
    assert mix.columns == [*docs.columns, "copy"]
    kept = mix.drop("copy").distinct()
    assert 0 < kept.count() < docs.count() and kept.join(docs, docs.columns, "left_anti").count() == 0
    assert near_dedup.near_duplicate_classes(kept).where("not stays").count() == 0
    assert decontamination.find_passages(kept, read_table(spark, sf0001, "benchmark")).count() == 0
    assert mix.groupBy("doc_id").agg(F.max("copy").alias("n"), F.count("*").alias("rows")).where("n != rows or n > 3").count() == 0


@pytest.mark.parametrize("scores, parts, held_back", [(toxicity.toxic_documents, 3, 1)])
def test_held_out_documents_follow_from_their_ids(spark, sf0001, scores, parts, held_back):
    rows = scores(spark, sf0001).select("doc_id", "held_out").collect()
    assert len(rows) == read_table(spark, sf0001, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == held_back) for r in rows)


def test_pipeline_stages_pass_documents_on(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == docs.columns, name
