"""Content fingerprints of release files.

Two files carry the same price content when, for every (code, modifier)
group, their sequences of standard values in row order are equal.  Order
between different codes does not matter; order within a code does, and
repeated rows count.

The digest is computed in parallel: each row is hashed together with its rank
inside its (code, modifier) group, the row hashes are summed as exact decimals
per file, and the sums and row count are hashed once more.  Summation makes
the result independent of partitioning and of the order rows are read in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard values that make up a record's content (year, dates and
# descriptions are excluded).
CONTENT_COLUMNS = [
    "procedure_code",
    "mdcr_carrier_id",
    "mdcr_fee_schd_id",
    "pcd_modifier",
    "fee_schd_price",
    "pos_fee_schd_price",
    "fee_schd_type_code",
]
# The row hash is summed in four 60-bit slices (15 hex digits each), and each of them in two halves that fit a long.
SLICES = 4
HALF = 30
# Rows of one file and code are ranked together up to this row; later rows are ranked by as many at a time.
RANK_ROWS = 1 << 20


def _rank_in_code(records: DataFrame, unit: str) -> DataFrame:
    """``records`` with ``_k``, the position of each row among those of its (code, modifier) in its ``unit``.

    Rows of earlier stretches of ``RANK_ROWS`` rows are counted only for the files that have more than one.
    """
    group = [unit, "procedure_code", "pcd_modifier", "_stretch"]
    placed = records.withColumn("_stretch", F.floor(F.col("row_ord") / F.lit(RANK_ROWS)))
    long_units = records.where(F.col("row_ord") >= RANK_ROWS).select(unit).distinct()
    counts = placed.join(F.broadcast(long_units), unit, "left_semi").groupBy(*group).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group[:-1]).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*group, F.sum("_n").over(earlier).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*group).orderBy("row_ord")) - 1
    ranked = placed.repartition(*group).withColumn("_own", own).join(before, group, "left")
    return ranked.withColumn("_k", (F.coalesce("_before", F.lit(0)) + F.col("_own")).cast("long"))


def _summed(hashes: DataFrame, unit: str) -> DataFrame:
    """Rows with a 32-byte hash ``h`` to partial sums by ``unit`` and ``file_code``: ``n`` rows, and halves ``s0``, ``s1`` and so on."""
    halves = [f"s{i}" for i in range(2 * SLICES)]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed = batch.column("h").cast(pa.binary(32))
            w = np.frombuffer(fixed.buffers()[1], ">u8", 4 * len(fixed), 32 * fixed.offset).reshape(-1, 4).astype("u8").T
            slices = [w[0] >> 4, (w[0] & 0xF) << 56 | w[1] >> 8, (w[1] & 0xFF) << 52 | w[2] >> 12, (w[2] & 0xFFF) << 48 | w[3] >> 16]
            parts = [pa.array(half.astype("i8")) for s in slices for half in (s >> HALF, s & ((1 << HALF) - 1))]
            rows = pa.table([batch.column(unit), batch.column("file_code"), pa.array(np.ones(len(fixed), "i8")), *parts], [unit, "file_code", "n", *halves])
            sums = rows.group_by([unit, "file_code"]).aggregate([(c, "sum") for c in ("n", *halves)])
            yield from sums.select([unit, "file_code", *(f"{c}_sum" for c in ("n", *halves))]).rename_columns(rows.column_names).to_batches()

    kind = hashes.schema[unit].dataType.simpleString()
    return hashes.mapInArrow(add_up, f"`{unit}` {kind}, file_code string, n bigint, " + ", ".join(f"{c} bigint" for c in halves))


def content_hash(records: DataFrame, unit: str = "path") -> DataFrame:
    """``unit, file_code, n_records, content_hash`` for every unit with records."""
    ranked = _rank_in_code(records.select(unit, "file_code", "row_ord", *CONTENT_COLUMNS), unit)
    values = F.array(*[F.col(c).cast("string") for c in CONTENT_COLUMNS], F.col("_k").cast("string"))
    hashes = ranked.select(unit, "file_code", F.unhex(F.sha2(F.to_json(values), 256)).alias("h"))
    total = lambda i: F.sum(f"s{2 * i}").cast("decimal(20,0)") * F.lit(1 << HALF).cast("decimal(10,0)") + F.sum(f"s{2 * i + 1}")
    sums = _summed(hashes, unit).groupBy(unit, "file_code").agg(F.sum("n").alias("n_records"), *[total(i).cast("decimal(38,0)").alias(f"_t{i}") for i in range(SLICES)])
    digest = F.sha2(F.concat_ws(":", F.col("n_records").cast("string"), *[F.col(f"_t{i}").cast("string") for i in range(SLICES)]), 256)
    return sums.select(unit, "file_code", "n_records", digest.alias("content_hash"))


def release_order(units: DataFrame, years: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units with ``year``, ``quarter`` and ``order`` (a sortable struct).

    Release order: release year, quarter (NULL first), file_code, landed_at,
    path.  ``units`` needs ``path, file_code, source_file, landed_at``.
    """
    q = catalog.select("file_code", "source_file", "quarter")
    y = years.select("file_code", "source_file", F.col("year"))
    j = units.join(y, ["file_code", "source_file"], "left").join(q, ["file_code", "source_file"], "left")
    return j.withColumn(
        "order",
        F.struct(
            F.col("year").alias("year"),
            F.col("quarter").alias("quarter"),
            F.col("file_code").alias("file_code"),
            F.col("landed_at").alias("landed_at"),
            F.col("path").alias("path"),
        ),
    )


def duplicate_files(ordered: DataFrame, hashes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose content an earlier file or a processed ledger row already had.

    ``ordered`` comes from ``release_order``; ``hashes`` from ``content_hash``.
    Returns ``path, file_code, duplicate_of, duplicate_path``.
    """
    h = ordered.join(hashes.select("path", "content_hash"), "path")
    first = h.groupBy("content_hash").agg(
        F.min_by(F.struct("path", "file_code"), F.col("order")).alias("first")
    )
    seen = (
        ledger.where(F.col("status") == "processed")
        .select("content_hash")
        .distinct()
        .withColumn("_in_ledger", F.lit(True))
    )
    j = h.join(first, "content_hash").join(seen, "content_hash", "left")
    in_ledger = F.col("_in_ledger").isNotNull()
    later = F.col("first.path") != F.col("path")
    return j.where(in_ledger | later).select(
        "path",
        "file_code",
        F.when(in_ledger, F.lit("ledger")).otherwise(F.col("first.file_code")).alias("duplicate_of"),
        F.when(in_ledger, F.lit(None).cast("string")).otherwise(F.col("first.path")).alias("duplicate_path"),
    )
