"""Stages of the corpus pipeline that drop documents, on small made-up texts."""

import pytest

import corpus_pipeline
from feeledger.llm import text as text_functions

SCHEMA = "doc_id long, text string, kept string, node string"
PASSAGE = " ".join(f"p{i}" for i in range(12))
LONG = " ".join(f"w{i}" for i in range(40))
ROWS = [
    (5, LONG, "a", None),
    (7, LONG + " w40", "b", None),
    (7, LONG + " w40", "b", None),
    (8, f"before {PASSAGE} after", "c", "x"),
    (9, None, None, None),
    (10, "", None, None),
    (None, LONG, "d", None),
    (None, None, None, None),
    (None, f"other {PASSAGE} end", "e", None),
]


@pytest.fixture(params=[1_000_000, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(text_functions, "BROADCAST_IDS", request.param)


def ids(table):
    return sorted((r["doc_id"] for r in table.collect()), key=lambda i: (i is None, i))


def test_one_document_of_each_group_stays(spark, either_join):
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(ROWS, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "kept", "node"]
    assert ids(kept) == [5, 8, 9, 10, None, None]
    assert LONG not in [r["text"] for r in kept.where("doc_id IS NULL").collect()]


def test_documents_with_benchmark_passages_go(spark, either_join, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
    assert ids(kept) == [5, 7, 7, 9, 10, None, None]
    assert {r["text"] for r in kept.where("doc_id IS NULL").collect()} == {LONG, None}
