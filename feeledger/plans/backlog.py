"""The check job: load every pending landed release, in order, into the store.

A *unit* is one landed file (a text file's path, or an archive's chosen data
file).  Units are applied in release order; a unit whose content fingerprint
was already seen (earlier in the run, or as a processed ledger row) is a
duplicate and is not applied.  The result must equal applying units one by
one, but everything happens in two shuffles:

1. rows are summarised per (unit, KEY, chunk) (see ``feeledger.operators.merge``);
2. the chunk summaries and the stored row of each KEY meet in one group per
   KEY and are folded in unit order.  The fold emits every unit's outcome for
   the key and the final state.

The stored table only takes part for the years the run touches; other years
pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.operators import catalog as cat
from feeledger.operators.archives import ArchiveSet
from feeledger.operators.hashing import content_hash, release_order
from feeledger.operators.layout import RANK_BUCKET, Layout, ParsedLines, files_of, line_buckets, number_lines
from feeledger.operators.merge import (
    CHUNK_ROWS,
    PAYLOAD_TYPE,
    SUMMARY_TYPE,
    _single,
    apply_summary,
    combine,
    payload,
    summarize_chunks,
)
from feeledger.operators.records import ReleaseParse
from feeledger.schema import KEY, KEYED_COLUMNS, LEDGER_COLUMNS, PAYLOAD, PRICING_COLUMNS
from feeledger.sources.tables import Landed
from feeledger.storage import materialize

SETTLED = ("processed", "unavailable")


# --------------------------------------------------------------------------
# The ordered fold
# --------------------------------------------------------------------------

def _close(acc: Column) -> Column:
    """Apply the current unit's summary to the state; record its outcome."""
    r = apply_summary(acc["e"], acc["st"], acc["cur"])
    changed = r["change"].isNotNull()
    result = F.struct(
        acc["cur_seq"].alias("seq"),
        r["change"].alias("change"),
        F.when(acc["e"], acc["st"]["fee_schd_price"]).alias("old_price"),
        r["winner"].alias("winner"),
        r["unchanged"].alias("unchanged"),
        r["n"].alias("n"),
    )
    return F.struct(
        (acc["e"] | changed).alias("e"),
        F.when(changed, r["winner"]).otherwise(acc["st"]).alias("st"),
        F.concat(acc["out"], F.array(result)).alias("out"),
    )


def _step(acc: Column, x: Column) -> Column:
    is_store = x["is_store"]
    has_cur = acc["cur"].isNotNull()
    closing = ~is_store & has_cur & (x["seq"] != acc["cur_seq"])
    c = _close(acc)
    same_unit = ~is_store & has_cur & (x["seq"] == acc["cur_seq"])
    return F.struct(
        F.when(is_store, F.lit(True)).when(closing, c["e"]).otherwise(acc["e"]).alias("e"),
        F.when(is_store, x["s"]["l"]).when(closing, c["st"]).otherwise(acc["st"]).alias("st"),
        F.when(closing, c["out"]).otherwise(acc["out"]).alias("out"),
        F.when(is_store, acc["cur_seq"]).otherwise(x["seq"]).alias("cur_seq"),
        F.when(is_store, acc["cur"]).when(same_unit, combine(acc["cur"], x["s"])).otherwise(x["s"]).alias("cur"),
    )


def _finish(acc: Column) -> Column:
    c = _close(acc)
    has_cur = acc["cur"].isNotNull()
    return F.struct(
        F.when(has_cur, c["e"]).otherwise(acc["e"]).alias("e"),
        F.when(has_cur, c["st"]).otherwise(acc["st"]).alias("st"),
        F.when(has_cur, c["out"]).otherwise(acc["out"]).alias("out"),
    )


def apply_in_order(
    records: DataFrame, store: DataFrame, chunk_rows: int = CHUNK_ROWS, keep_fold: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Apply units to the store in ``seq`` order, per KEY.

    ``records``: ``seq, KEY, row_ord, PAYLOAD`` of the units to apply.
    Returns ``(final, results)``: the pricing table after the last unit, and
    one row per (seq, KEY) with ``change, old_price, winner, unchanged, n``.
    With ``keep_fold`` the per-key fold is checkpointed once, so that both
    outputs read it instead of each repeating the two shuffles.
    """
    years = records.select("procedure_fee_year").distinct()
    touched = store.join(years, "procedure_fee_year", "left_semi")
    untouched = store.join(years, "procedure_fee_year", "left_anti").select(*PRICING_COLUMNS)

    chunk_items = summarize_chunks(records, [*KEY, "seq"], chunk_rows=chunk_rows).select(
        *KEY, F.struct("seq", "chunk", F.lit(False).alias("is_store"), "s").alias("item")
    )
    store_items = touched.select(
        *KEY,
        F.struct(
            F.lit(-1).cast("long").alias("seq"),
            F.lit(0).cast("long").alias("chunk"),
            F.lit(True).alias("is_store"),
            _single(payload()).alias("s"),
        ).alias("item"),
    )
    grouped = chunk_items.unionByName(store_items).groupBy(*KEY).agg(
        F.array_sort(F.collect_list("item")).alias("items")
    )
    init = F.struct(
        F.lit(False).alias("e"),
        F.lit(None).cast(PAYLOAD_TYPE).alias("st"),
        F.array().cast(
            f"array<struct<seq:bigint,change:string,old_price:decimal(18,4),winner:{PAYLOAD_TYPE},unchanged:bigint,n:bigint>>"
        ).alias("out"),
        F.lit(None).cast("bigint").alias("cur_seq"),
        F.lit(None).cast(SUMMARY_TYPE).alias("cur"),
    )
    folded = grouped.select(*KEY, F.aggregate("items", init, _step, _finish).alias("f"))
    if keep_fold:
        folded = materialize(folded)
    final = folded.where(F.col("f.e")).select(*KEY, *[F.col(f"f.st.{c}").alias(c) for c in PAYLOAD])
    results = folded.select(*KEY, F.explode("f.out").alias("r")).select(
        F.col("r.seq").alias("seq"),
        *KEY,
        F.col("r.change").alias("change"),
        F.col("r.old_price").alias("old_price"),
        F.col("r.winner").alias("winner"),
        F.col("r.unchanged").alias("unchanged"),
        F.col("r.n").alias("n"),
    )
    return untouched.unionByName(final.select(*PRICING_COLUMNS)), results


def unit_counts(results: DataFrame) -> DataFrame:
    """Per applied unit: keys inserted, keys updated, rows unchanged, rows in total."""
    return results.groupBy("seq").agg(
        F.count_if(F.col("change") == "NEW").cast("bigint").alias("new"),
        F.count_if(F.col("change") == "UPDATED").cast("bigint").alias("updated"),
        F.sum("unchanged").cast("bigint").alias("unchanged"),
        F.sum("n").cast("bigint").alias("total"),
    )


def change_rows(results: DataFrame, units: DataFrame, run_ts: str) -> DataFrame:
    """Change-log rows of applied units (``units``: seq, file_code, source_file)."""
    # One row per file, so it is sent to the results; their rows are not moved.
    return results.where(F.col("change").isNotNull()).join(F.broadcast(units), "seq").select(
        "file_code",
        "source_file",
        "procedure_code",
        "pcd_modifier",
        "mdcr_carrier_id",
        "mdcr_fee_schd_id",
        "procedure_fee_year",
        F.col("change").alias("change_type"),
        "old_price",
        F.col("winner.fee_schd_price").alias("new_price"),
        F.lit(run_ts).cast("timestamp").alias("changed_at"),
    )


def empty_pricing(spark: SparkSession) -> DataFrame:
    """An empty pricing table, the start of a load from scratch."""
    from feeledger.schema import PRICING_SCHEMA

    return spark.createDataFrame([], PRICING_SCHEMA)


# --------------------------------------------------------------------------
# Units of one landed folder
# --------------------------------------------------------------------------

@dataclass
class Releases:
    """All parse results of the landed tables, text files and archives alike."""

    landed: Landed
    site_root: str = cat.DEFAULT_SITE_ROOT

    @cached_property
    def catalog(self) -> DataFrame:
        return materialize(cat.refresh_catalog(self.landed.listing_pages, self.site_root))

    @cached_property
    def text(self) -> ReleaseParse:
        lines = self.landed.release_lines
        buckets = materialize(line_buckets(lines))
        return ReleaseParse(ParsedLines(number_lines(lines, buckets), Layout(self.landed.column_aliases), lines, files_of(buckets)), self.catalog)

    @cached_property
    def archive_set(self) -> ArchiveSet:
        return ArchiveSet(self.landed.release_archives)

    @cached_property
    def archive(self) -> ReleaseParse:
        lines = self.archive_set.lines.select("file_code", "source_file", "path", "landed_at", "row_ord", "line")
        # An archive is unpacked by one task; its lines are parsed by many.
        spread = lines.repartition("path", F.floor(F.col("row_ord") / RANK_BUCKET))
        return ReleaseParse(ParsedLines(materialize(spread), Layout(self.landed.column_aliases)), self.catalog)

    @cached_property
    def records(self) -> DataFrame:
        """Standard records of every unit (text and archive) that does not fail."""
        return self.text.records.unionByName(self.archive.records)

    @cached_property
    def union(self) -> DataFrame:
        """Standard records before key completion, for fingerprints."""
        return self.text.union.unionByName(self.archive.union)

    @cached_property
    def years(self) -> DataFrame:
        # Where a text file and an archive of one release give different years, the text file counts.
        ranked = self.text.years.withColumn("rank", F.lit(0)).unionByName(self.archive.years.withColumn("rank", F.lit(1)))
        known = F.when(F.col("year").isNotNull(), F.col("rank"))
        return ranked.groupBy("file_code", "source_file").agg(F.min_by("year", known).alias("year"))

    @cached_property
    def errors(self) -> DataFrame:
        """Failing units: ``file_code, source_file, unit, unit_id, path, error``."""
        text = self.text.errors.select(
            "file_code", "source_file", F.lit("path").alias("unit"), F.col("path").alias("unit_id"), "path", "error"
        )
        arch = self.archive_set.archive_errors().join(
            self.archive_set.info.select("archive_id", "file_code", "source_file"), "archive_id"
        ).select(
            "file_code",
            "source_file",
            F.lit("archive").alias("unit"),
            F.col("archive_id").cast("string").alias("unit_id"),
            F.lit(None).cast("string").alias("path"),
            "error",
        )
        chosen = self.archive.units.select("path", F.substring_index("path", ":", 1).cast("long").alias("archive_id"))
        arch_text = self.archive.errors.join(chosen, "path").select(
            "file_code",
            "source_file",
            F.lit("archive").alias("unit"),
            F.col("archive_id").cast("string").alias("unit_id"),
            "path",
            "error",
        )
        # A chosen member that is empty or cannot be decompressed gives no line at all.
        silent = (
            self.archive_set.chosen.select("archive_id", "file_code", "source_file")
            .join(chosen.select("archive_id"), "archive_id", "left_anti")
            .join(self.archive_set.archive_errors().select("archive_id"), "archive_id", "left_anti")
            .select(
                "file_code",
                "source_file",
                F.lit("archive").alias("unit"),
                F.col("archive_id").cast("string").alias("unit_id"),
                F.lit(None).cast("string").alias("path"),
                F.lit("empty").alias("error"),
            )
        )
        return text.unionByName(arch).unionByName(arch_text).unionByName(silent)

    @cached_property
    def units(self) -> DataFrame:
        """Every parsed unit: ``path, file_code, source_file, landed_at`` plus order."""
        u = self.text.units.unionByName(self.archive.units)
        return release_order(u, self.years, self.catalog)

    @cached_property
    def hashes(self) -> DataFrame:
        return content_hash(self.union)


@dataclass
class Backlog:
    """One backlog run over the landed tables, starting from the stored table."""

    releases: Releases
    run_ts: str = "2026-12-31 00:00:00"
    pending_only: bool = True
    until: str | None = None
    order_by_landing: bool = False
    ledger_duplicates: bool = True

    @property
    def landed(self) -> Landed:
        return self.releases.landed

    @cached_property
    def settled_codes(self) -> DataFrame:
        return self.landed.ledger.where(F.col("status").isin(*SETTLED)).select("file_code").distinct()

    @cached_property
    def candidate_units(self) -> DataFrame:
        """Units of this run with their sequence number, fingerprint and duplicate flag."""
        u = self.releases.units.join(self.releases.errors.where(F.col("path").isNotNull()).select("path"), "path", "left_anti")
        if self.pending_only:
            u = u.join(self.settled_codes, "file_code", "left_anti")
        if self.until is not None:
            u = u.where(F.col("landed_at") <= F.lit(self.until).cast("timestamp"))
        order = [F.col("landed_at"), F.col("order")] if self.order_by_landing else [F.col("order")]
        u = u.join(self.releases.hashes.select("path", "content_hash", "n_records"), "path")
        # One row per unit; a global order over the (small) unit table.
        seq = F.row_number().over(Window.orderBy(*order)) - 1
        u = u.withColumn("seq", seq.cast("bigint"))
        first_seq = F.min("seq").over(Window.partitionBy("content_hash"))
        seen = (
            self.landed.ledger.where(F.col("status") == "processed")
            .select("content_hash")
            .distinct()
            .withColumn("_in_ledger", F.lit(True))
        )
        if not self.ledger_duplicates:
            seen = seen.where(F.lit(False))
        u = u.join(seen, "content_hash", "left")
        dup = F.col("_in_ledger").isNotNull() | (first_seq != F.col("seq"))
        return materialize(u.withColumn("duplicate", dup).drop("_in_ledger"))

    @cached_property
    def applied_units(self) -> DataFrame:
        return self.candidate_units.where(~F.col("duplicate")).select("path", "seq")

    @cached_property
    def merged(self) -> tuple[DataFrame, DataFrame]:
        rows = self.releases.records.join(F.broadcast(self.applied_units), "path").select(
            "seq", *KEY, "row_ord", *PAYLOAD
        )
        store = self.landed.pricing_store.select(*PRICING_COLUMNS)
        return apply_in_order(rows, store, keep_fold=True)

    @property
    def final(self) -> DataFrame:
        return self.merged[0]

    @property
    def results(self) -> DataFrame:
        return self.merged[1]

    @cached_property
    def unit_counts(self) -> DataFrame:
        return unit_counts(self.results)

    def change_log(self) -> DataFrame:
        units = self.candidate_units.select("seq", "file_code", "source_file")
        return change_rows(self.results, units, self.run_ts)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per unit of the run: status, counts, error and processing order."""
        u = self.candidate_units
        applied = u.join(self.unit_counts, "seq", "left").select(
            "file_code",
            "source_file",
            "path",
            "order",
            F.when(F.col("duplicate"), "duplicate_skipped").otherwise("processed").alias("status"),
            *[F.when(~F.col("duplicate"), F.coalesce(F.col(c), F.lit(0).cast("bigint"))).alias(c) for c in ("new", "updated", "unchanged", "total")],
            F.lit(None).cast("string").alias("error"),
            "n_records",
            "content_hash",
            "year",
            "quarter",
        )
        err = self.releases.errors
        if self.pending_only:
            err = err.join(self.settled_codes, "file_code", "left_anti")
        err_rows = err.join(self.releases.years, ["file_code", "source_file"], "left").join(
            self.releases.catalog.select("file_code", "source_file", "quarter"), ["file_code", "source_file"], "left"
        ).select(
            "file_code",
            "source_file",
            F.coalesce(F.col("path"), F.col("unit_id")).alias("path"),
            F.struct(
                F.col("year"), F.col("quarter"), F.col("file_code"), F.lit(None).cast("timestamp").alias("landed_at"), F.coalesce(F.col("path"), F.col("unit_id")).alias("path")
            ).alias("order"),
            F.lit("error").alias("status"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("new", "updated", "unchanged", "total")],
            "error",
            F.lit(None).cast("bigint").alias("n_records"),
            F.lit(None).cast("string").alias("content_hash"),
            "year",
            "quarter",
        )
        out = applied.unionByName(err_rows)
        if self.pending_only:
            out = out.unionByName(self.unavailable_rows(out))
        return materialize(out)

    def unavailable_rows(self, landed_outcomes: DataFrame) -> DataFrame:
        """Pending catalog releases with no landed unit whose fetches say unavailable."""
        pending = cat.pending_releases(self.releases.catalog, self.landed.ledger)
        fetch = cat.fetch_outcomes(self.landed.detail_pages, self.landed.downloads, self.releases.site_root)
        landed_codes = self.releases.units.select("file_code", "source_file").unionByName(
            self.releases.errors.select("file_code", "source_file")
        ).distinct()
        rows = (
            pending.join(landed_codes, ["file_code", "source_file"], "left_anti")
            .join(fetch.where(F.col("outcome") == "unavailable"), ["file_code", "source_file"])
        )
        return rows.select(
            "file_code",
            "source_file",
            F.lit(None).cast("string").alias("path"),
            F.struct(
                F.col("calendar_year").alias("year"), F.col("quarter"), F.col("file_code"), F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("path")
            ).alias("order"),
            F.lit("unavailable").alias("status"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("new", "updated", "unchanged", "total")],
            F.lit(None).cast("string").alias("error"),
            F.lit(0).cast("bigint").alias("n_records"),
            F.lit("").alias("content_hash"),
            F.col("calendar_year").alias("year"),
            "quarter",
        )

    def ledger_after(self) -> DataFrame:
        """The ledger after recording this run's handled outcomes."""
        handled = self.outcomes.where(F.col("status") != "error")
        last = handled.groupBy("file_code").agg(
            F.max_by(
                F.struct("source_file", "year", "quarter", "n_records", "content_hash", "status"), F.col("order")
            ).alias("o")
        )
        catalog = self.releases.catalog.select("file_code", "source_file", F.col("description").alias("cat_description"))
        new_rows = last.select(
            "file_code",
            F.col("o.source_file").alias("source_file"),
            F.col("o.year").cast("int").alias("calendar_year"),
            F.col("o.quarter").alias("quarter"),
            F.col("o.n_records").cast("int").alias("record_count"),
            F.col("o.content_hash").alias("content_hash"),
            F.lit(self.run_ts).cast("timestamp").alias("processed_at"),
            F.col("o.status").alias("status"),
        ).join(catalog, ["file_code", "source_file"], "left")
        old = self.landed.ledger.select(*LEDGER_COLUMNS)
        j = old.alias("o").join(new_rows.alias("n"), "file_code", "full_outer")
        has_old = F.col("o.status").isNotNull()
        has_new = F.col("n.status").isNotNull()

        def pick(c: str) -> Column:
            return F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))

        def keep(c: str, newc: str) -> Column:
            return F.when(has_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{newc}"))

        return j.select(
            "file_code",
            keep("source_file", "source_file").alias("source_file"),
            keep("calendar_year", "calendar_year").cast("int").alias("calendar_year"),
            keep("quarter", "quarter").alias("quarter"),
            keep("description", "cat_description").alias("description"),
            pick("record_count").cast("int").alias("record_count"),
            pick("content_hash").alias("content_hash"),
            pick("processed_at").alias("processed_at"),
            pick("status").alias("status"),
        )


def narrowed(landed: Landed, keep: Callable[[DataFrame], DataFrame]) -> Landed:
    """Landed tables whose lines and archives are filtered where they are read, before any parsing."""
    out = copy(landed)
    out.release_lines, out.release_archives = keep(landed.release_lines), keep(landed.release_archives)
    return out


def backlog(landed: Landed, **kw) -> Backlog:
    """A run over the landed tables; units it would not load are never parsed."""
    run = Backlog(Releases(landed), **kw)
    if run.pending_only:
        landed = narrowed(landed, lambda units: units.join(run.settled_codes, "file_code", "left_anti"))
    if run.until is not None:
        landed = narrowed(landed, lambda units: units.where(F.col("landed_at") <= F.lit(run.until).cast("timestamp")))
    return replace(run, releases=Releases(landed))


def records_with_seq(records: DataFrame, units: DataFrame) -> DataFrame:
    """Attach each unit's sequence number to its records."""
    return records.join(units.select("path", "seq"), "path").select("seq", *KEYED_COLUMNS)
