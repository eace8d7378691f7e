"""A corpus as token ids: blocks of concatenated ids with Elias-Fano document boundaries.

A token file is a Parquet dataset.  Each row is a block: the ids of consecutive documents in one
binary value, and where each document ends as an Elias-Fano sequence.  Of each end, the low bits are
stored plainly and the high bits in unary in a bit vector, about two bits plus the low bits a
document.  The position of every 64th set bit is kept, so that one boundary is found without reading
the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.llm.batches import slices
from feeledger.llm.tokens import encoder, read_vocabulary

BLOCK_TOKENS = 1 << 20
SELECT_EVERY = 64

BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, n_tokens bigint, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


class Boundaries:
    """Ascending integers in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if int(values[-1]) >= n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(
            n,
            low_bits,
            np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SELECT_EVERY].astype("<u8").tobytes(),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        packed = np.frombuffer(self.low, np.uint8)[begin // 8 : -(-end // 8)]
        bits = np.unpackbits(packed, bitorder="little")[begin % 8 : begin % 8 + end - begin]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """One value, read from the nearest sampled bit on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(np.frombuffer(self.samples, "<u8")[i // SELECT_EVERY])
        left, at, size = i % SELECT_EVERY, start // 8, 64
        skip = start % 8
        while True:
            bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[at : at + size], bitorder="little")
            bits[:skip] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > left:
                one = at * 8 + int(ones[left])
                return (one - i << self.low_bits) | int(self._low(i, i + 1)[0])
            left, at, skip = left - len(ones), at + size, 0

    def all(self) -> np.ndarray:
        if not self.count:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.count) << self.low_bits) | self._low(0, self.count)


def _block(part: int, number: int, doc_ids: list[int | None], texts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    width = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
    ends = Boundaries.of(np.cumsum([len(t) // 4 for t in texts]))
    return {
        "part": part,
        "block": number,
        "doc_ids": doc_ids,
        "n_tokens": len(ids),
        "id_bytes": width,
        "ids": ids.astype(f"<u{width}").tobytes(),
        "low_bits": ends.low_bits,
        "low": ends.low,
        "high": ends.high,
        "samples": ends.samples,
    }


BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary())]
    + [("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]
)


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``text`` of every row and write the ids to ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a NULL or empty text is that id alone.  Rows that share a
    doc_id are kept one after another, rows without one come first.  Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(vocabulary.value).encode
        part, number, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= block_tokens:
                    yield pa.RecordBatch.from_pylist([_block(part, number, doc_ids, texts)], BLOCK_ARROW)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_block(part, number, doc_ids, texts)], BLOCK_ARROW)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (ids before it in the file) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each written part, however many documents there are.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                ends = Boundaries(len(b["doc_ids"]), b["low_bits"], b["low"], b["high"], b["samples"]).all()
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(begins + b["start"], pa.int64()),
                        pa.array([ids[x:y].tobytes() for x, y in zip(begins, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.join(F.broadcast(starts), ["part", "block"]).mapInArrow(decode, "doc_id bigint, start bigint, ids binary")
