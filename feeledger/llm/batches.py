"""Arrow batches cut to a bounded size, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes at most, or a single longer value.

    The Python objects made from a slice stay small however long the texts of a batch are.
    """
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string() if pa.types.is_string(batch.column(column).type) else batch.column(column).type)
        offsets = memoryview(lengths.buffers()[1]).cast("q") if pa.types.is_large_string(lengths.type) else None
        if offsets is None:
            yield batch
            continue
        first, begin = lengths.offset, 0
        for row in range(1, batch.num_rows + 1):
            if row == batch.num_rows or offsets[first + row + 1] - offsets[first + begin] > limit:
                yield batch.slice(begin, row - begin)
                begin = row
