"""Merkle trees over tables: one digest for all rows, and a proof for each.

The rows of a tree lie in superblocks of a fixed number of leaves.  On the way up, each superblock is reduced
to one node, and so are superblocks of nodes, until every tree has one root.  On the way down, the nodes of a
superblock are grouped with the nodes outside it that their proofs need, which its parent has worked out:
one pass builds the inside of the block again, joins the proofs and folds every row up to the root.  No
task ever sees more than a superblock and a path.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.text import light
from feeledger.storage import materialize

#: Levels of a superblock, which has two to this power leaves.
LEVELS = 12

#: ``name`` and ``presented`` matter for leaves only.
_NODE = "tree bigint, place bigint, size bigint, digest string, presented string, name string"
_COLUMNS = ["tree", "place", "size", "digest", "presented", "name"]
_SIDES = {0: ">", 1: "<"}


def digest_of(columns: Iterable[str | Column]) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and itself, or ``-`` for NULL."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _build(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """All levels of a superblock, from its nodes to the one that stands for it in a tree with ``size`` nodes beside each other."""
    rows = [nodes]
    for _ in range(min(levels, (size - 1).bit_length())):
        below = rows[-1]
        rows.append([_hash("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return rows


def _path(rows: list[list[str]], place: int) -> list[str]:
    """The sibling of a node on each level, marked with the side it stands on; empty where it has none."""
    found = []
    for row in rows[:-1]:
        other = place ^ 1
        found.append(_SIDES[place & 1] + row[other] if other < len(row) else "")
        place >>= 1
    return found


def fold(node: str, path: Iterable[str]) -> str:
    """The root that a node and its path lead to."""
    for other in path:
        node = _hash(other[1:] + node if other[:1] == "<" else node + other[1:])
    return node


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` within its ``tree``, in ascending order with NULL first, and the tree's ``size``.

    Rows are dealt out by range and counted where they lie, so no tree has to fit into one task.
    """
    order = ["tree", *order, "_row"]
    ranged = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.spark_partition_id()))
    # One row for each range, and one more for each tree that begins within a range.
    runs = ranged.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(own).alias("size"))
    return ranged.join(runs, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def _superblock(levels: int) -> Column:
    return F.shiftright("place", levels).alias("place")


def _reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock of nodes."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree, place, size = (int(block[c].iloc[0]) for c in ("tree", "place", "size"))
        (top,) = _build(block["digest"].tolist(), size, levels)[-1]
        return pd.DataFrame([(tree, place >> levels, (size - 1 >> levels) + 1, top, top, None)], columns=block.columns)

    return nodes.select(*_COLUMNS).groupBy("tree", _superblock(levels)).applyInPandas(run, _NODE)


def _up(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes after each round of superblocks, from the given ones to one node for each tree."""
    found = [nodes, materialize(_reduced(nodes, levels))]
    while (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        found.append(materialize(_reduced(found[-1], levels)))
    return found


def _proved(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Each node's ``proof`` up to the root, and the ``folded_root`` that its ``presented`` digest leads to.

    outer: the proof of each superblock's own node, which goes on from where those of its members end.
    """

    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").reset_index(drop=True)
        rows = _build(block["digest"].tolist(), int(block["size"].iloc[0]), levels)
        rest = list(above["proof"].iloc[0])
        proofs = [_path(rows, i) + rest for i in range(len(block))]
        return block.assign(proof=proofs, folded_root=[fold(x, proof) for x, proof in zip(block["presented"], proofs, strict=True)])

    inside = nodes.select(*_COLUMNS).groupBy("tree", _superblock(levels))
    outside = outer.select("tree", "place", "proof").groupBy("tree", "place")
    return inside.cogroup(outside).applyInPandas(run, f"{_NODE}, proof array<string>, folded_root string")


def _down(rounds: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """Proofs of the lowest nodes, from those of the highest."""
    for nodes in reversed(rounds[:-1]):
        top = _proved(nodes, top, levels)
    return top


def merkle_manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Hash all rows into a tree for each ``tree`` value, and those trees' roots into one root.

    rows: ``doc_id``, ``tree`` (a string; the trees ascend by it, NULL first), ``leaf`` (the row's digest) and
    ``presented`` (a digest to be checked against the manifest).  The leaves of a tree ascend by doc_id, NULL
    first, and then by leaf.  Two neighbours at a time make a node, and so does one that is left alone.

    Returns for each row ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` (the siblings on the way to the
    root, each after ``<`` or ``>`` for the side it stands on, and an empty text where there is none) and
    ``folded_root``, which ``presented`` and the proof lead to.  Rows that repeat a doc_id have a leaf each.  Other
    columns are ignored, and an empty table gives an empty one.
    """
    zero = F.lit(0).cast("long")
    # Trees are numbered by their order, which is also the place of their roots in the tree above.
    names = materialize(_placed(rows.select(zero.alias("tree"), F.col("tree").alias("label")).distinct(), ["label"]))
    number = names.select("label", F.col("place").alias("tree"))
    labelled = rows.select("doc_id", F.col("tree").alias("name"), F.col("leaf").alias("digest"), "presented")
    leaves = labelled.join(light(number), F.col("name").eqNullSafe(F.col("label"))).drop("name", "label")
    # Ids go on as text: a column of integers with NULL would lose digits on its way through pandas.
    own = _up(materialize(_placed(leaves, ["doc_id", "digest"]).withColumn("name", F.col("doc_id").cast("string"))), levels)

    subroots = own[-1].select("tree", F.col("digest").alias("subroot"))
    root_of_each = names.join(subroots.withColumnRenamed("tree", "place"), "place")
    digest = F.col("subroot")
    shared = _up(materialize(root_of_each.select("tree", "place", "size", digest.alias("digest"), digest.alias("presented"), F.col("label").alias("name"))), levels)
    root = shared[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("root"))
    above = _down(shared, root, levels).join(root.select("tree", "root"), "tree").select(F.col("place").alias("tree"), zero.alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    above = materialize(above)
    return _down(own, above, levels).join(light(above.select("tree", "subroot", "root")), "tree").select(
        F.col("name").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root"
    )
