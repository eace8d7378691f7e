"""Texts rearranged for training a model to fill in the middle.

A text is cut at two drawn code points into prefix, middle and suffix.  UTF-8 has no index of its code
points, so a rolling hash cuts the bytes into chunks where their content says so.  What is needed of a chunk
(how many code points it has, whether it holds a marker, its outer bytes) is remembered by its content, so
that passages which many documents share are looked through once.  Adding up the chunks' counts leads to
the chunk of a cut, and only that one is decoded.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

#: A chunk ends on average after so many bytes and after so many at the latest.
CHUNK, LONGEST = 512, 1 << 14
#: Bytes of chunks that a task remembers before it starts anew.
REMEMBERED = 16 << 20

_BLOCK, _WINDOW = 1 << 20, 32
_BYTES = np.random.default_rng(3).integers(0, 1 << 32, 256, np.uint32)

RESULT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Summary(NamedTuple):
    """What a chunk adds to its text."""

    chars: int
    marked: bool
    head: bytes
    tail: bytes


def _ends(text: bytes) -> Iterator[int]:
    """Where the last bytes hash to a small value and a code point ends, in ascending order; the text's end comes last."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data), _BLOCK):
        before = min(start, _WINDOW - 1)
        block = data[start - before : start + _BLOCK]
        rolling = _BYTES[block]
        for width in (1, 2, 4, 8, 16):
            rolling[width:] += rolling[:-width] << np.uint32(width)
        last = np.flatnonzero(rolling[before:] < (1 << 32) // CHUNK) + start + 1
        last = last[last < len(data)]
        yield from last[data[last] & 0xC0 != 0x80].tolist()
    yield len(text)


def chunks(text: bytes) -> Iterator[bytes]:
    """Cut UTF-8 text by its content, never within a code point."""
    start = 0
    for end in _ends(text):
        while end - start > LONGEST:
            stop = start + LONGEST
            while text[stop] & 0xC0 == 0x80:
                stop -= 1
            yield text[start:stop]
            start = stop
        if end > start:
            yield text[start:end]
            start = end


class Chunks:
    """Summaries of chunks seen before, found by their whole content."""

    def __init__(self) -> None:
        self.known: dict[bytes, Summary] = {}
        self.bytes = 0

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = Summary(len(chunk.decode()), any(m in chunk for m in _MARKERS), chunk[:2], chunk[-2:])
            if self.bytes > REMEMBERED:
                self.known, self.bytes = {}, 0
            self.known[chunk] = found
            self.bytes += len(chunk)
        return found

    def look_through(self, text: bytes) -> tuple[list[bytes], list[int], bool]:
        """The chunks of a text, the code points up to the end of each, and whether the text holds a marker."""
        parts = list(chunks(text))
        counts, marked, tail = [], False, b""
        for part in parts:
            found = self.summary(part)
            counts.append(found.chars)
            marked = marked or found.marked or any(m in tail + found.head for m in _MARKERS)
            tail = (tail + found.tail)[-2:]
        return parts, list(accumulate(counts)), marked


def _byte_of(place: int, parts: list[bytes], ends: list[int], offsets: list[int]) -> int:
    """The byte at which code point number ``place`` begins."""
    if not place:
        return 0
    k = bisect_left(ends, place)
    within = place - (ends[k - 1] if k else 0)
    return offsets[k] + len(parts[k].decode()[:within].encode())


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange each row's text: ``doc_id``, ``n`` code points, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    The form is 'psm' (marked prefix, suffix, middle), 'spm' (the suffix comes first) or 'plain' (the text as
    it is, without cuts), in the given shares.  Cuts and form are drawn from a hash of seed and doc_id, so rows
    that share a doc_id share their draws, and a row without one draws by an empty id.  A text that is NULL or
    empty or holds a marker stays plain.  An empty table gives an empty one; other columns are ignored.  Texts
    of any length are handled whole, one at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Chunks()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                text = text or b""
                parts, ends, marked = seen.look_through(text)
                n = ends[-1] if ends else 0
                name = "" if doc_id is None else doc_id
                one, other, plain, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
                if not n or marked or plain % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, text))
                    continue
                first, last = sorted((one % (n + 1), other % (n + 1)))
                offsets = [0, *accumulate(map(len, parts))]
                a, b = (_byte_of(place, parts, ends, offsets) for place in (first, last))
                prefix, middle, suffix = PREFIX.encode() + text[:a], MIDDLE.encode() + text[a:b], SUFFIX.encode() + text[b:]
                if order % 100 < suffix_first_percent:
                    rows.append((n, "spm", first, last - first, suffix + prefix + middle))
                else:
                    rows.append((n, "psm", first, last - first, prefix + suffix + middle))
            n, form, first, middle, output = zip(*rows, strict=True)
            columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(first, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, RESULT)


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` has rearranged."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
