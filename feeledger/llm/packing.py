"""Packing documents into training sequences of near-equal length.

Documents are cut into pieces.  Pieces as long as a sequence fill one; the others are dealt out by
multiway differencing: every piece starts as a partial partition over all windows, and the two with
the largest differences are merged again and again, the fullest windows of one onto the emptiest of
the other.  If a window comes out too full, the windows become one more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feeledger.llm.batches import slices
from feeledger.llm.tokens import encoder, read_vocabulary

#: Windows that are balanced together, and ids left free in each so that small differences fit.
WINDOWS = 128
SLACK = 3

#: How full many windows can be on average.
FILLED = 0.988

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each size after multiway differencing into ``windows`` near-equal sums."""
    if windows == 1 or not sizes:
        return np.zeros(len(sizes), np.int64)
    nodes: list[tuple] = []
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        nodes.append((sums, None, None, None))
        heap.append((-size, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        sums = nodes[a][0] + nodes[b][0][::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        nodes.append((sums, a, b, order))
        heapq.heappush(heap, (-int(sums[0]), len(nodes) - 1))
    # Downwards from the whole partition: which window does each place of a part stand for?
    places: dict[int, np.ndarray] = {len(nodes) - 1: np.arange(windows)}
    out = np.zeros(len(sizes), np.int64)
    for k in range(len(nodes) - 1, -1, -1):
        _, a, b, order = nodes[k]
        place = places.pop(k)
        if order is None:
            out[k] = place[0]
            continue
        back = np.empty(windows, np.int64)
        back[order] = place
        places[a], places[b] = back, back[::-1]
    return out


def pack_pieces(sizes: list[int], capacity: int) -> np.ndarray:
    """Windows for all pieces, as few as differencing can fill without passing ``capacity``."""
    total = sum(sizes)
    # Differencing leaves sums about a hundredth apart, so many windows need some room from the start.
    windows = max(1, -(-total // capacity), int(total / (FILLED * capacity)))
    while True:
        found = balance(sizes, windows)
        if np.bincount(found, sizes, windows).max(initial=0) <= capacity:
            return found
        windows += 1


def pack(docs: DataFrame, tokenizer_path: str, separator_id: int, capacity: int = 1024, piece: int = 256) -> DataFrame:
    """Encode ``text`` of every row, end it with ``separator_id`` and pack all ids into sequences.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document before it), ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Every id lies in exactly one piece, and a sequence has no gaps.  Documents shorter than
    ``piece`` are never cut unless a batch of windows ends.  A NULL or empty text is the separator
    alone; repeated rows are packed each; other columns are ignored.  Sequences are made within a
    task, without a shuffle; only its last ones can be less than full.
    """
    if not 0 < piece <= capacity:
        raise ValueError("piece must be between 1 and capacity")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    end = np.array([separator_id], "<u4").tobytes()
    enough = WINDOWS * (capacity - SLACK)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(vocabulary.value).encode
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def deal() -> None:
            nonlocal sequence
            windows = pack_pieces([len(p[2]) // 4 for p in waiting], capacity)
            used = np.zeros(int(windows.max()) + 1, np.int64)
            names = np.cumsum(np.bincount(windows) > 0) - 1
            for p, w in zip(waiting, windows.tolist(), strict=True):
                rows.append((*p, sequence + int(names[w]), int(used[w])))
                used[w] += len(p[2]) // 4
            sequence += int(names[-1]) + 1

        def out() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(batch.column("text").to_pylist()), strict=True):
                ids += end
                n = len(ids) // 4
                whole = n - n % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, ids[4 * start : 4 * (start + capacity)], n, sequence, 0))
                    sequence += 1
                for start in range(whole, n, piece):
                    cut = ids[4 * start : 4 * (start + piece)]
                    waiting.append((doc_id, start, cut, n))
                    held += len(cut) // 4
                    if held >= enough:
                        deal()
                        waiting.clear()
                        held = 0
            if rows:
                yield out()
                rows.clear()
        if waiting:
            deal()
            yield out()

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)
