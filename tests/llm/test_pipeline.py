"""The corpus pipeline over a small corpus with one planted case for every stage."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, sentence


@pytest.fixture()
def folder(spark, tmp_path):
    """Twelve clean documents, then a copy, a near copy, a leak, an insult, and empty texts (all made up)."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    clean = [sentence(rng, 1000) for _ in range(12)]
    item = sentence(rng, 15)
    texts = [*clean, clean[0], clean[1] + " end", f"{sentence(rng, 50)} {item} {sentence(rng, 50)}", "you idiot moron", None, ""]
    documents(spark, texts).withColumn("source.url", F.lit("x")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(2, 0), (3, None)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_removes_its_own_case(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema == docs.schema
        gone.append({r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in left.select("doc_id").collect()})
        docs = left
    assert gone == [{15}, {0, 16}, {13}, {14}]


def test_run_packs_all_that_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {*range(1, 13), 17}


def test_run_on_an_empty_corpus(spark, folder, tmp_path):
    empty = str(tmp_path / "empty")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
