"""Texts rearranged for filling in their middle, against a plain version that works on characters."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feeledger.llm import infilling, queries
from sample_texts import TEXTS


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, long runs without a place to cut, and markers in and across chunks."""
    rng = random.Random(2)
    passage = "".join(rng.choices("aeiou äß中𝄞\n", k=5_000))
    made = [passage[rng.randrange(2_000) :] + "".join(rng.choices("xyz é", k=rng.randrange(3_000))) for _ in range(60)]
    return [*TEXTS, *made, "中" * 30_000, "a" * 3_000_000 + passage, passage + "<M>" + passage, "<P", "S>", "<S<M>x", "<<P", "x<"]


def test_equals_cutting_by_characters(spark, texts, tmp_path):
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, output string").repartition(3)
    found = infilling.fill_in_middle(docs).withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.infilling_texts(spark, str(tmp_path)).collect():
        text, output = texts[r["doc_id"]] or "", expected(r["doc_id"], texts[r["doc_id"]])[-1]
        assert (r["restored_sha256"], r["output_sha256"]) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (text, output))


def test_chunks_follow_the_content():
    rng = random.Random(4)
    shared = "".join(rng.choices("abc déf ", k=20_000)).encode()
    one, other = (list(infilling.chunks(start + shared)) for start in (b"", b"something else before it"))
    assert b"".join(one) == shared
    assert len(set(one) & set(other)) > 0.9 * len(one)
    assert all(c.decode() for c in one)


@pytest.mark.parametrize("cut", range(1, 5))
def test_markers_are_found_wherever_a_chunk_ends(monkeypatch, cut):
    monkeypatch.setattr(infilling, "chunks", lambda text: [text[i : i + cut] for i in range(0, len(text), cut)])
    for before in range(4):
        assert infilling.Chunks().look_through(b"x" * before + b"<S>" + b"yy")[2]
        assert not infilling.Chunks().look_through(b"x" * before + b"<S <M P>" + b"yy")[2]


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "some text"), (None, "some text"), (7, "one"), (7, "one")]
    found = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and len(set(found)) == 2
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
