"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits, each the majority among the hashes of a text's shingles.  Documents are linked
if their fingerprints differ in a few bits.  Distinct fingerprints are laid out in tiles by how many bits are
set in each quarter.  Two tiles whose counts differ by more than the radius in all hold no link and never
meet.  All others are compared whole, by exclusive-or and bit counts over arrays: no link is missed.

The work grows with the square of the number of distinct fingerprints, but only about one pair of tiles in
fifteen has to be compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.batches import slices
from feeledger.llm.components import components
from feeledger.storage import materialize

#: Fingerprints in a tile, about.
TILE = 1024
#: Bits of a fingerprint that are counted together, and the room a count takes in the name of a cell.
_QUARTER, _DIGIT = 16, 5

_PIECE, _SHINGLES, _PAIRS = 1 << 20, 1 << 15, 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, a bounded number at a time."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + _PIECE)
        stop = space.start() if space else len(text)
        yield text[start:stop].lower().split()
        start = stop


def _hashes(words: list[bytes], size: int, seed: int) -> Iterator[np.ndarray]:
    """64-bit hashes of all runs of ``size`` words, joined by single spaces, in blocks."""
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1 :]
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), _SHINGLES):
        places = zip(starts[k : k + _SHINGLES].tolist(), ends[k : k + _SHINGLES].tolist(), strict=True)
        yield np.array([digest(joined[a:b], seed) for a, b in places], np.uint64)


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """The fingerprint of a text: a bit is set if over half of all shingles, repeats included, have it set.

    Words are separated by ASCII white space, and A-Z count as lower case.  Fewer words than a shingle has
    are one shingle together; without words the fingerprint is zero.
    """
    n, ones, kept = 0, np.zeros(64, np.int64), []
    for words in _word_pieces(text):
        kept += words
        if len(kept) >= shingle_words:
            for found in _hashes(kept, shingle_words, seed):
                n += len(found)
                ones += np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            kept = kept[len(kept) - shingle_words + 1 :]
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(kept), seed) if kept else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Each row's ``doc_id`` and ``fingerprint`` (a 64-bit integer); NULL texts count as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([simhash(t or b"", shingle_words, seed) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Few links that join the same rows and columns as all links in ``near``.

    Every linked row and column is named with the smallest row that it reaches.
    """
    none = near.shape[0]
    rows = np.where(near.any(1), np.arange(none), none)
    while True:
        columns = np.where(near, rows[:, None], none).min(0)
        reached = np.minimum(rows, np.where(near, columns, none).min(1))
        if (reached == rows).all():
            return np.flatnonzero(rows < none), rows[rows < none], np.flatnonzero(columns < none), columns[columns < none]
        rows = reached


def _compare(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from ``a`` and ``b`` that differ in ``radius`` bits at most, or fewer that connect the same."""
    step = max(1, _PAIRS // len(b))
    for k in range(0, len(a), step):
        part = a[k : k + step]
        near = np.bitwise_count(part[:, None] ^ b) <= radius
        if np.count_nonzero(near) <= len(part) + len(b):
            rows, columns = np.nonzero(near)
            yield part[rows], b[columns]
        else:
            rows, row_roots, columns, column_roots = _spanning(near)
            yield np.concatenate([part[rows], b[columns]]), part[np.concatenate([row_roots, column_roots])]


def _ahead(radius: int) -> list[int]:
    """How far the names of two cells lie apart if they can hold a link, the later one seen from the earlier."""
    reach = range(-radius, radius + 1)
    steps = (s for s in product(reach, repeat=64 // _QUARTER) if sum(map(abs, s)) <= radius)
    return sorted(d for d in (sum(x << _DIGIT * i for i, x in enumerate(s)) for s in steps) if d >= 0)


def links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values within ``radius`` bits of each other."""
    value = F.col("fingerprint")
    cell = sum(F.shiftleft(F.bit_count(F.shiftrightunsigned(value, _QUARTER * i).bitwiseAND(F.lit((1 << _QUARTER) - 1))).cast("long"), _DIGIT * i) for i in range(64 // _QUARTER))
    celled = materialize(fingerprints.select("fingerprint", cell.alias("cell")))
    # At most 17 ** 4 cells, whatever the number of fingerprints.
    sizes = F.broadcast(materialize(celled.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))))
    tile = F.struct("cell", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"))
    tiles = materialize(celled.join(sizes, "cell").groupBy(tile.alias("tile")).agg(F.collect_list("fingerprint").alias("members")))

    names = tiles.select("tile")
    ahead = names.select(F.col("tile").alias("a"), F.explode(F.array(*map(F.lit, _ahead(radius)))).alias("ahead"))
    met = ahead.join(names.select(F.col("tile").alias("b")), F.col("a.cell") + F.col("ahead") == F.col("b.cell")).where("ahead > 0 OR a.part <= b.part")
    both = (
        met.select("a", "b")
        .join(tiles.select(F.col("tile").alias("a"), F.col("members").alias("of_a")), "a")
        .join(tiles.select(F.col("tile").alias("b"), F.col("members").alias("of_b")), "b")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = batch.column("of_a"), batch.column("of_b")
            for k in range(batch.num_rows):
                a, b = (c[k].values.to_numpy().view(np.uint64) for c in (one, other))
                for x, y in _compare(a, b, radius):
                    kept = x != y
                    if kept.any():
                        yield pa.RecordBatch.from_arrays([pa.array(v[kept].view(np.int64)) for v in (x, y)], names=["a", "b"])

    return both.select("of_a", "of_b").mapInArrow(run, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """Group the rows whose fingerprints differ in ``radius`` bits at most, directly or in steps.

    Returns for each row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id reachable, its own included.  NULL, empty and blank texts all have the fingerprint zero and are
    linked like any other.  Rows that share a doc_id are returned each.  A row without one belongs to its
    group but never names it; a group without any id has none.  Other columns are ignored, and an empty table
    gives an empty one.
    """
    found = materialize(simhashes(docs, shingle_words, seed))
    nodes = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(materialize(links(nodes, radius)))
    rooted = materialize(nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
