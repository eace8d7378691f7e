"""Runnable jobs over a folder of landed tables.

Every function takes ``(spark, folder)`` (plus optional parameters) and
returns a DataFrame.  They are thin compositions of the operators in
``feeledger.operators`` and the run plans in ``feeledger.plans``.
"""

from __future__ import annotations

from copy import copy
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.text import clean_date, clean_price
from feeledger.operators import catalog as cat
from feeledger.operators import merge as mg
from feeledger.operators import reports as rp
from feeledger.operators.hashing import duplicate_files
from feeledger.plans import checks, history, requests, sinks
from feeledger.plans.backlog import Backlog, Releases, backlog, empty_pricing, narrowed
from feeledger.plans.store import Store
from feeledger.sources.tables import Landed
from feeledger.storage import materialize, run_folder

# Timestamp stamped on change rows and ledger rows when none is given.
DEFAULT_RUN_TS = "2027-01-01 00:00:00"


def _releases(spark: SparkSession, folder: str) -> Releases:
    return Releases(Landed(spark, folder))


# --------------------------------------------------------------------------
# Layout of landed text files
# --------------------------------------------------------------------------

def sniff_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed text file's delimiter, from its first lines."""
    return _releases(spark, folder).text.lines.delimiters.select("path", "file_code", "delimiter")


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed text file split into ordered rows of cells."""
    return _releases(spark, folder).text.lines.rows.select("file_code", "source_file", "path", "row_ord", "cells")


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized header cells of each file that has a header row."""
    return _releases(spark, folder).text.lines.names.select("path", "header_row", "names")


def detect_header(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header row and where its data starts."""
    return _releases(spark, folder).text.lines.headers.select("path", "source_file", "header_row", "data_start")


def bind_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header position of each layout field per file."""
    return _releases(spark, folder).text.lines.header_bindings.select("path", "field", "position")


def positional_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Final field bindings: header matches, or configured positions."""
    return _releases(spark, folder).text.lines.bindings.select("path", "field", "position", "origin")


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows with their stripped field values, minus blank and codeless rows."""
    return _releases(spark, folder).text.lines.valid.select("file_code", "source_file", "path", "row_ord", "values")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined data rows with the reason they do not load cleanly."""
    return _releases(spark, folder).text.rejected()


def layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: delimiter, header, binding origin and row counts."""
    return rp.layout_profile(_releases(spark, folder).text)


# --------------------------------------------------------------------------
# Cell cleaning and typed records
# --------------------------------------------------------------------------

def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed price text as a decimal amount or NULL."""
    valid = _releases(spark, folder).text.lines.valid
    fields = ["price", "non_facility_price", "facility_price"]
    raw = valid.select(F.explode(F.map_filter("values", lambda k, v: k.isin(*fields))).alias("k", "raw"))
    return raw.select("raw").distinct().select("raw", clean_price(F.col("raw")).alias("price"))


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed lab date text as ISO date text."""
    valid = _releases(spark, folder).text.lines.valid.where(F.col("source_file") == "CLFS")
    fields = ["effective_date", "termination_date"]
    raw = valid.select(F.explode(F.map_filter("values", lambda k, v: k.isin(*fields))).alias("k", "raw"))
    return raw.select("raw").distinct().select("raw", clean_date(F.col("raw")).alias("iso"))


def release_year(spark: SparkSession, folder: str) -> DataFrame:
    """The single pricing year of each landed release."""
    return _releases(spark, folder).text.years


def clfs_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lab records."""
    return _releases(spark, folder).text.clfs


def mpfs_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed physician records."""
    return _releases(spark, folder).text.mpfs


def standardize_clfs(spark: SparkSession, folder: str) -> DataFrame:
    """Lab records in standard columns."""
    from feeledger.operators.records import standardize_clfs as std

    return std(_releases(spark, folder).text.clfs)


def standardize_mpfs(spark: SparkSession, folder: str) -> DataFrame:
    """Physician records in standard columns."""
    from feeledger.operators.records import standardize_mpfs as std

    return std(_releases(spark, folder).text.mpfs)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both schedules' standard records in one table."""
    return _releases(spark, folder).text.union


def complete_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Standard records with 'NA' fill-in and the release year."""
    return _releases(spark, folder).text.records


def standard_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed standard records of every landed text file that does not fail."""
    return _releases(spark, folder).text.records


def release_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files and archives that fail as a whole, with the error type."""
    return _releases(spark, folder).errors.select("file_code", "source_file", "unit", "unit_id", "error")


# --------------------------------------------------------------------------
# Archives
# --------------------------------------------------------------------------

def clean_member_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive member name cleaned and judged."""
    return _releases(spark, folder).archive_set.member_paths()


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted members of readable, safe archives."""
    return _releases(spark, folder).archive_set.members.select(
        "archive_id", "file_code", "source_file", "member", "size", "is_zip"
    )


def non_qp_members(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate data members of physician archives, preferring non-QP content."""
    return _releases(spark, folder).archive_set.non_qp_members.select(
        "archive_id", "file_code", "container", "member", "size"
    )


def pick_data_file(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen data member of each archive."""
    return _releases(spark, folder).archive_set.chosen.select(
        "archive_id", "file_code", "source_file", "container", "member", "size", "is_doc"
    )


def land_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive's chosen data file as ordered text lines."""
    return _releases(spark, folder).archive_set.lines.select(
        "archive_id", "file_code", "source_file", "path", "row_ord", "line"
    )


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed standard records of releases landed as archives."""
    return _releases(spark, folder).archive.records


# --------------------------------------------------------------------------
# Listings, links and fetches
# --------------------------------------------------------------------------

def clfs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Lab release rows of every fetched lab listing page."""
    return cat.clfs_catalog(Landed(spark, folder).listing_pages)


def mpfs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Physician release rows of every fetched physician listing page."""
    return cat.mpfs_catalog(Landed(spark, folder).listing_pages)


def first_listing_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """First listing row of each physician code per page, with its count."""
    return cat.first_listing_per_code(Landed(spark, folder).listing_pages)


def listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned description, quarter and year of raw lab listing cells."""
    return cat.listing_fields(Landed(spark, folder).listing_pages)


def resolve_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every link target on listing and detail pages, made absolute."""
    d = Landed(spark, folder)
    return cat.resolve_urls(d.listing_pages, d.detail_pages)


def pricing_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each lab listing code is a price release."""
    return cat.pricing_releases(Landed(spark, folder).listing_pages)


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One current catalog row per source and code; fails a source with no rows."""
    pages = Landed(spark, folder).listing_pages
    catalog = _releases(spark, folder).catalog
    failed = cat.failed_sources(pages, catalog)
    if failed:
        raise cat.CatalogError(f"no usable listing rows for source(s): {', '.join(failed)}")
    target = run_folder(spark, "catalog")
    catalog.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def pending_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog releases not yet settled in the ledger."""
    d = Landed(spark, folder)
    return cat.pending_releases(_releases(spark, folder).catalog, d.ledger)


def resolve_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Each sync request matched to its catalog release, or 'not_found'."""
    d = Landed(spark, folder)
    return cat.resolve_releases(d.sync_requests, _releases(spark, folder).catalog)


def archive_links(spark: SparkSession, folder: str) -> DataFrame:
    """The archive link of each successful detail page, flagged when gated."""
    return cat.archive_links(Landed(spark, folder).detail_pages)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each release's fetch outcome: ok, unavailable or error."""
    d = Landed(spark, folder)
    return cat.fetch_outcomes(d.detail_pages, d.downloads)


def stated_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Record count stated in lab listings against records actually parsed."""
    r = _releases(spark, folder)
    return rp.stated_count_check(r.catalog, r.text.records, r.text.units)


# --------------------------------------------------------------------------
# Merging against the stored table
# --------------------------------------------------------------------------

def _merged_files(spark: SparkSession, folder: str):
    r = _releases(spark, folder)
    records = r.text.records
    merged = mg.merge_each(records, Landed(spark, folder).pricing_store)
    return r, records, merged


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming record labelled NEW, UPDATED or UNCHANGED."""
    r = _releases(spark, folder)
    return mg.classify_changes(r.text.records, Landed(spark, folder).pricing_store)


def collapse_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One winning row per file and key."""
    r, _, merged = _merged_files(spark, folder)
    return mg.collapse_duplicates(merged, r.text.units)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New, updated, unchanged and total counts per file."""
    r, _, merged = _merged_files(spark, folder)
    return mg.merge_counts(merged, r.text.units)


def upsert_pricing(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The pricing table after applying one file (default: the largest)."""
    r, records, merged = _merged_files(spark, folder)
    if path is None:
        largest = records.groupBy("path").count().orderBy(F.desc("count"), "path").limit(1).collect()
        path = largest[0]["path"] if largest else ""
    return mg.upsert_one(Landed(spark, folder).pricing_store, merged, path)


def content_hash(spark: SparkSession, folder: str) -> DataFrame:
    """A content fingerprint per landed text file."""
    return _releases(spark, folder).hashes.select("path", "file_code", "n_records", "content_hash")


def duplicate_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content was already seen."""
    r = _releases(spark, folder)
    ordered = r.text.units
    from feeledger.operators.hashing import release_order

    ordered = release_order(ordered, r.text.years, r.catalog)
    return duplicate_files(ordered, r.hashes, Landed(spark, folder).ledger)


# --------------------------------------------------------------------------
# Backlog runs
# --------------------------------------------------------------------------

def _backlog(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> Backlog:
    return backlog(Landed(spark, folder), run_ts=run_ts)


def open_store(landed: Landed, out_root: str) -> tuple[Landed, Store]:
    """The loader's tables in ``out_root``, and the landed tables with those in place of the stored ones.

    In a new folder they start from the landed ``pricing_store`` and ``ledger``.
    """
    store = Store(landed.spark, out_root, landed.pricing_store, landed.ledger)
    landed = copy(landed)
    landed.pricing_store, landed.ledger = store.pricing, store.ledger
    return landed, store


def run_backlog(landed: Landed, out_root: str, run_ts: str = DEFAULT_RUN_TS) -> Store:
    """Run a whole check and record it under ``out_root``; the next one there continues from its tables."""
    landed, store = open_store(landed, out_root)
    run = backlog(landed, run_ts=run_ts)
    if not run.outcomes.isEmpty():
        store.record(run.final, run.change_log(), run.outcomes, run.ledger_after())
    return store


def _recorded(spark: SparkSession, folder: str, run_ts: str) -> Store:
    return run_backlog(Landed(spark, folder), run_folder(spark, "backlog"), run_ts)


def sync_backlog(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The stored table after loading every pending landed release in order."""
    return _recorded(spark, folder, run_ts).pricing


def pricing_sink(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rows per year of the written table and which years the run rewrote."""
    store = _recorded(spark, folder, run_ts)
    return sinks.year_counts(store.pricing, store.changes.select("procedure_fee_year").distinct())


def change_log(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The written log of every key a backlog run inserted or changed, per applied release."""
    return _recorded(spark, folder, run_ts).changes


def upsert_ledger(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The written release ledger after a backlog run."""
    return _recorded(spark, folder, run_ts).ledger


def run_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How many releases a backlog run handled and which."""
    return rp.run_digest(_backlog(spark, folder).outcomes)


def release_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per-release notices of a backlog run."""
    return rp.release_notices(_backlog(spark, folder).outcomes)


def top_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest relative main-price changes of a backlog run."""
    return rp.top_price_changes(_backlog(spark, folder).change_log(), 100)


def pricing_as_of(spark: SparkSession, folder: str, until: str = "2025-07-01 00:00:00") -> DataFrame:
    """The pricing table after every unit landed by ``until``, in landing order."""
    b = backlog(Landed(spark, folder), pending_only=False, until=until, order_by_landing=True, ledger_duplicates=False)
    return b.final


def sync_release(spark: SparkSession, folder: str, file_code: str = "PFNAT25Z") -> DataFrame:
    """Load one named release into the stored tables and report its outcome."""
    code = file_code.upper()
    landed, store = open_store(narrowed(Landed(spark, folder), lambda units: units.where(F.col("file_code") == code)), run_folder(spark, "release"))
    releases = Releases(landed)
    outcomes = requests.serve(releases, store, requests.by_name(releases, code), DEFAULT_RUN_TS)
    return requests.reported(outcomes).drop("request_id")


def serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load each release that users asked for, in turn, and report what came of every request."""
    landed = Landed(spark, folder)
    asked = cat.resolve_releases(landed.sync_requests, _releases(spark, folder).catalog).drop("error")
    queue = materialize(asked.select("request_id", "file_code", "source_file").join(landed.sync_requests.select("request_id", "requested_at"), "request_id"))
    wanted = queue.select("file_code", "source_file").distinct()
    landed, store = open_store(narrowed(landed, lambda units: units.join(wanted, ["file_code", "source_file"], "left_semi")), run_folder(spark, "requests"))
    return requests.reported(requests.serve(Releases(landed), store, queue, DEFAULT_RUN_TS)).drop("source_file")


def replay_checks(spark: SparkSession, folder: str, start: datetime = datetime(2023, 1, 4, tzinfo=UTC), days: int = 3) -> DataFrame:
    """What each regular check did, had the table been built from nothing by one every few days."""
    landed = Landed(spark, folder)
    store = Store(spark, run_folder(spark, "checks"), empty_pricing(spark), landed.ledger.where(F.lit(False)))
    checks.run_checks(Releases(landed), store, start, timedelta(days=days), DEFAULT_RUN_TS)
    return checks.check_summary(store)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price each key has held, from when to when, and the release that set it."""
    return history.price_history(history.in_order(_releases(spark, folder), by_landing=True))


def order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that came out differently because releases landed out of order."""
    return history.order_conflicts(_releases(spark, folder))


def withdrawn_lab_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Lab prices still stored although the year's newest lab release no longer lists them."""
    return history.withdrawn_lab_prices(Backlog(_releases(spark, folder)))


def ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Releases whose landed content changed after the ledger recorded them."""
    return history.ledger_drift(Landed(spark, folder))


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between successive landed versions of one release."""
    r = _releases(spark, folder)
    return rp.release_diff(r.records, r.units)


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Physician records whose blank carrier and locality collide with lab keys."""
    r = _releases(spark, folder)
    return rp.key_collisions(r.records, Landed(spark, folder).pricing_store)


def late_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Landed units that arrived after a unit later in release order."""
    d = Landed(spark, folder)
    return rp.late_releases(d.release_lines, d.release_archives)


# --------------------------------------------------------------------------
# Reports over the stored table and the ledger
# --------------------------------------------------------------------------

def year_snapshot(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Key and payload of one year's stored rows."""
    return rp.year_snapshot(Landed(spark, folder).pricing_store, year)


def price_lookup(spark: SparkSession, folder: str, code: str | None = None, year: int | None = None) -> DataFrame:
    """National and local stored prices of one procedure code."""
    store = Landed(spark, folder).pricing_store
    if code is None:
        code = rp.busiest_code(store)
    return rp.price_lookup(store, code, year)


def total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the stored pricing table."""
    return rp.total_rows(Landed(spark, folder).pricing_store)


def rows_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per year."""
    return rp.rows_by_year(Landed(spark, folder).pricing_store)


def totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Processed releases and their record counts per source."""
    return rp.totals_by_source(Landed(spark, folder).ledger)


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row, oldest first."""
    return rp.ledger_history(Landed(spark, folder).ledger)


def locality_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of stored physician prices across carriers and localities."""
    return rp.locality_price_spread(Landed(spark, folder).pricing_store)


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each stored price."""
    return rp.price_trend(Landed(spark, folder).pricing_store)


def release_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each release was first listed and first landed, and the gap between."""
    landed = Landed(spark, folder)
    return cat.release_timeline(landed.listing_pages, landed.release_lines, landed.release_archives)


def carrier_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers and localities covered per stored year, and which were dropped."""
    return rp.carrier_coverage(Landed(spark, folder).pricing_store)


def approx_codes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct procedure codes per source and year."""
    return rp.approx_codes_by_year(Landed(spark, folder).pricing_store)


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of stored main prices per year."""
    return rp.price_quantiles(Landed(spark, folder).pricing_store)
