"""Finding passages of a benchmark in documents, as a prefix-filtered containment join.

Every window of consecutive item words must occur whole.  So a document that holds one also holds its
rarest word, at the same distance from the window's start.  Only the places of those rarest words are
looked at, and there the whole window is compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.text import blocks, plain_words
from feeledger.storage import materialize

#: Rows of the benchmark's side that are broadcast at once: at most some 20 MB of windows of ten words.
#: A larger benchmark takes one pass over the documents for each such block.
BLOCK_ROWS = 50_000


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``window``: every run of ``size`` words, or all words of a shorter item."""
    words = benchmark.where(F.col("item_id").isNotNull()).select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.expr(f"slice(words, at, {size})").alias("window")).distinct()


def _anchored(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct window with an ``id``, its rarest word over all documents and where that stands."""
    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct())
    each = docs.select(F.explode(plain_words(F.col("text"))).alias("word"))
    counts = reduce(DataFrame.unionByName, [each.join(F.broadcast(b), "word").groupBy("word").agg(F.count("*").alias("uses")) for b in blocks(vocabulary, "word", 4 * BLOCK_ROWS)])
    distinct = windows.select("window").distinct()
    placed = distinct.select("window", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place")).alias("rarest")
    return placed.groupBy("window").agg(rarest).where("rarest.uses > 0").select("window", "rarest.word", "rarest.place", F.monotonically_increasing_id().alias("id"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Where documents hold benchmark items: a word counts as hit if it lies in any occurrence of a window.

    Returns for each ``doc_id``: ``n_words``, ``n_hit``, ``n_items`` and ``item_ids`` (the items with
    occurring windows, as strings in ascending order).  NULL texts have no words.  Rows that share a doc_id,
    or lack one, are taken as one document.  Benchmark rows without an item_id are left out, and rows that
    repeat one add their windows to it.  Other columns are ignored.
    """
    windows = materialize(_windows(benchmark, size))
    anchors = materialize(_anchored(windows, docs))
    words = docs.select(F.col("doc_id"), plain_words(F.col("text")).alias("words")).withColumn("n", F.size("words"))
    # The row after the last word stands for the document itself.
    lengths = words.select("doc_id", F.col("n").alias("n_words"), F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"), F.lit(None).cast("long").alias("id"))
    each = words.where("n > 0").select("doc_id", "words", "n", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    same = (start >= 0) & (start + F.size("window") <= F.col("n")) & (F.expr("slice(words, greatest(at - place, 0) + 1, size(window))") == F.col("window"))
    found = [
        each.join(F.broadcast(b), "word").where(same).select("doc_id", F.lit(0).alias("n_words"), start.alias("start"), (start + F.size("window")).alias("end"), "id")
        for b in blocks(anchors, "word", BLOCK_ROWS)
    ]
    found = materialize(reduce(DataFrame.unionByName, found))

    # Each occurrence adds the words that none before it has reached.
    spans = found.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    reached = F.max("end").over(Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    hits = spans.select("doc_id", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0)))).alias("hit"))
    items = found.select("doc_id", "id").distinct().join(anchors.select("id", "window"), "id").join(windows, "window").select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()

    none, no_item = F.lit(0), F.lit(None).cast("string")
    rows = (
        lengths.select("doc_id", "n_words", none.alias("hit"), no_item.alias("item"))
        .unionByName(hits.select("doc_id", none.alias("n_words"), "hit", no_item.alias("item")))
        .unionByName(items.select("doc_id", none.alias("n_words"), none.alias("hit"), "item"))
    )
    return rows.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum("hit").cast("long").alias("n_hit"),
        F.count("item").alias("n_items"),
        F.array_sort(F.collect_list("item")).alias("item_ids"),
    )
