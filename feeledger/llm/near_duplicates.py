"""Near-duplicate documents by MinHash with tensored tables, confirmed on whole shingle sets.

A document has two small collections of MinHash groups.  Every pair of a group from the first and one
from the second is the key of a table, so ``GROUPS * GROUPS`` tables cost only ``2 * GROUPS`` groups of
hashes.  Documents that share a key are candidates.

Texts with equal shingle sets are one node from the start.  Within a key, nodes are compared with a few
hubs instead of each other, so a large group of copies costs a number of comparisons in proportion to
its size.  Nodes that a key still holds in different components then go through a prefix filter, which
finds every similar pair among them: no link is lost to the hubs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.batches import slices
from feeledger.llm.components import components
from feeledger.llm.shingles import mix, shingle_sets
from feeledger.llm.text import light
from feeledger.storage import materialize

#: Groups in each of the two collections, and MinHash values in a group.  Of two documents with a
#: similarity of 0.8, one in 3,000 pairs shares no key; of those with 0.9, fewer than one in a million.
GROUPS = 12
ROWS = 3

SIGNATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, first array<bigint>, second array<bigint>"

_TEXT_BYTES = 1 << 20


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's number of distinct shingles, a 128-bit id of the set, and the two MinHash collections."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(11).integers(0, 1 << 63, (2 * GROUPS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in slices(batches, limit=_TEXT_BYTES):
            hashes, sizes = shingle_sets(batch.column("text").to_pylist(), shingle_words)
            full = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[full]
            columns = np.zeros((2 + 2 * GROUPS, len(sizes)), np.uint64)
            if len(starts):
                columns[0, full] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
                columns[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                for g in range(2 * GROUPS):
                    key = np.full(len(starts), g, np.uint64)
                    for factor in factors[g]:
                        key = mix(key + np.minimum.reduceat(hashes * factor, starts))
                    columns[2 + g, full] = key
            signed = columns.view(np.int64)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(part.T).ravel()), GROUPS).cast(pa.list_(pa.int64())) for part in (signed[2 : 2 + GROUPS], signed[2 + GROUPS :])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(signed[0]), pa.array(signed[1]), *lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "first", "second"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SIGNATURES)


def _sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle hashes of the given nodes, ascending as unsigned values: ``node`` and ``shingles``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_TEXT_BYTES):
            hashes, sizes = shingle_sets(batch.column("text").to_pylist(), shingle_words)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(light(nodes), F.col("doc_id") == F.col("node"), "left_semi")
    return texts.mapInArrow(run, "node bigint, shingles array<bigint>").groupBy("node").agg(F.first("shingles").alias("shingles"))


def _across(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes with different roots that can be similar enough: ``a`` and ``b``.

    Two such sets share one of their rarest shingles at least, if each shows as many of them as the other
    may lack, and one more.  Texts that only have a common passage in common do not meet this way.
    """
    each = materialize(sets.join(nodes, "node")).select("node", "n", "root", F.explode("shingles").alias("shingle"))
    # The rarest come first: shingles of one node alone, which only need counting, then the others by their uses.
    uses = each.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("root").alias("low"), F.max("root").alias("high")).where("uses > 1")
    own = Window.partitionBy("node")
    shown = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    prefix = (
        each.join(uses, "shingle")
        .withColumn("place", F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("uses", "shingle")))
        .where((F.col("place") <= shown) & (F.col("low") < F.col("high")))
        .select("shingle", "place", "node", "n", "root")
    )
    prefix = materialize(prefix)
    x, y = prefix.alias("x"), prefix.alias("y")
    # Shingles that similar sets of these sizes have in common; the first of them comes this early in both.
    common = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent))
    fits = (F.col("x.place") <= F.col("x.n") - common + 1) & (F.col("y.place") <= F.col("y.n") - common + 1)
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & fits)
    return met.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) of ``pairs`` whose whole sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64)
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int(np.count_nonzero(y[place] == x))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows whose shingle sets overlap by ``percent`` of their union or more, directly or in steps.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable, its
    own included) and ``kept`` (whether it is that one).  A NULL text or one without words has no shingles
    and is linked with nothing.  A doc_id stands for one text; rows that repeat one are returned each.
    Rows without a doc_id are kept, and other columns are ignored.
    """
    signed = materialize(signatures(docs, shingle_words))
    nodes = materialize(
        signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").cast("int").alias("n"), F.first("first").alias("first"), F.first("second").alias("second"))
    )
    # Both groups of a shared key are shared themselves.  Few are, so most keys need not be formed.
    groups = nodes.select("node", F.posexplode(F.concat("first", "second")).alias("i", "x"))
    met = groups.groupBy("x").agg(F.count("*").alias("members")).where("members > 1").select("x")
    by_side = [F.collect_list(F.when(side, F.col("x"))).alias(name) for name, side in (("first", F.col("i") < GROUPS), ("second", F.col("i") >= GROUPS))]
    tables = groups.join(met, "x").groupBy("node").agg(*by_side).select("node", F.explode("first").alias("x"), "second").select("node", "x", F.explode("second").alias("y"))
    keyed = materialize(tables.select(F.xxhash64("x", "y").alias("key"), "node"))
    # Keys of more than one node, which are few; counts are taken before the shuffle.
    repeated = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(keyed.join(repeated, "key").join(nodes.select("node", "n"), "node"))
    # One hub is any node, the other the one that meets the most over all its keys: the likeliest origin of a group of copies.
    weights = materialize(shared.groupBy("node").agg(F.sum("members").alias("weight")))
    sets = materialize(_sets(docs, weights.select("node"), shingle_words))
    hubs = (
        shared.select("key", "node", "n")
        .join(weights, "node")
        .groupBy("key")
        .agg(F.min(F.struct(F.xxhash64("node").alias("rank"), "node", "n")).alias("any_hub"), F.max(F.struct("weight", "node", "n")).alias("central"))
    )
    both = F.explode(F.array(F.struct("any_hub.node", "any_hub.n"), F.struct("central.node", "central.n"))).alias("hub")
    alike = 100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")
    pairs = (
        shared.select("key", "node", "n")
        .join(hubs, "key")
        .select("node", "n", both)
        .where((F.col("node") != F.col("hub.node")) & alike)
        .select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b"))
        .distinct()
    )
    pairs = materialize(pairs)
    links = materialize(_confirm(pairs, sets, percent))
    roots = materialize(components(links))

    # What the hubs could not settle: nodes that share a key with another component.
    members = shared.select("key", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    unsettled = materialize(members.join(mixed, "key").select("node", "n", "root").distinct())
    across = materialize(_across(unsettled, sets, percent).join(pairs, ["a", "b"], "left_anti"))
    more = materialize(_confirm(across, sets, percent))
    known = roots.toDF("a", "b")
    roots = components(known.unionByName(more)).withColumnRenamed("root", "component_id")

    grouped = nodes.select("set_a", "set_b", "node").join(roots, "node", "left").select("set_a", "set_b", F.coalesce("component_id", "node").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
