from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cardpulse.llm.staging import stage
from cardpulse.session import run_dir
from tests.conftest import scale_dir
from tests.llm.texts import ODD, prose, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_columns_and_only_remove_rows(spark, folder):
    folder = scale_dir(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = stage(apply(spark, docs, folder), "test-stage")
        assert kept.schema == docs.schema
        assert 0 < kept.count() < docs.count() or name == "benchmark passages"
        assert kept.exceptAll(docs).count() == 0
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {x.doc_id for x in pieces.select("doc_id").distinct().collect()} == {x.doc_id for x in docs.select("doc_id").collect()}


def test_what_each_stage_drops(spark):
    r = random.Random(4)
    item, base = prose(r, 30), prose(r, 200)
    texts = [base, base.replace(" ", "\n"), f"{base} end", f"{item} {prose(r, 60)}", "x### " * 3 + "y$$$ z%%% a&&& " * 30, *ODD, *(f"{w}$$$ " * 30 for w in prose(r, 12).split()),
             *(prose(r, 80) for _ in range(40))]
    folder = run_dir(spark, "test-tables")
    docs = table(spark, texts)
    docs.union(docs.where("doc_id = 0")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {x.doc_id for x in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert {0, *range(len(texts) - 40, len(texts))} <= kept
    assert not {1, 2, 3, 4, *range(len(texts) - 52, len(texts) - 40)} & kept


def test_contaminated_documents_without_an_id_go(spark):
    r = random.Random(5)
    item, folder = prose(r, 30), run_dir(spark, "test-tables")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = table(spark, [prose(r, 60), item])
    docs = stage(docs.selectExpr("nullif(doc_id, 1L) AS doc_id", *docs.columns[1:]), "test-documents")
    assert [x.doc_id for x in corpus_pipeline.clean_of_benchmarks(spark, docs, folder).collect()] == [0]
