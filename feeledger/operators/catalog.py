"""Release catalogs, download links and fetch outcomes from landed pages.

Listing pages name the releases of each source; detail pages link to each
release's archive; the download log says what each fetch returned.  The HTML
is tokenized by ``feeledger.sources.html``; everything here is column logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.text import first_year, quarter_of, strip
from feeledger.functions.urls import DEFAULT_SITE_ROOT, resolve_url
from feeledger.schema import CATALOG_COLUMNS
from feeledger.sources.html import anchors, table_rows

# Lab listing codes that are price releases: containing this marker ...
CLFS_PRICING_MARKER = "CLAB"
# ... or starting with this change-request prefix.
CLFS_CHANGE_PREFIX = "CR"
# Physician catalog rows carry this templated description.
MPFS_DESCRIPTION = "PFS National Payment Amount File (%s)"
# Archive links: a license-gated link, and a plain link to a ZIP.
GATED_LINK = r"(?i)/license/ama\?file=.*\.zip"
ZIP_LINK = r"(?i)\.zip($|\?)"


def _texts(cell: Column, sep: str) -> Column:
    return F.array_join(cell["texts"], sep)


def _td_cells(cells: Column) -> Column:
    return F.filter(cells, lambda c: c["tag"] == "td")


class CatalogError(RuntimeError):
    """A source's listing pages hold no usable release row."""


def lab_listing_rows(listing_pages: DataFrame) -> DataFrame:
    """Rows of each lab page's listing table that have enough cells.

    The listing table is the first table whose first row has a cell whose
    text mentions "calendar year"; that cell's index is the year column.
    Returns ``page_id, listing_pos, tds, year_idx, href, link_texts`` for rows
    with more ``td`` cells than the year index.
    """
    pages = listing_pages.where(F.col("source_file") == "CLFS")
    rows = table_rows(pages).select(
        "page_id",
        F.posexplode("table_ids").alias("k", "table_id"),
        "row_in_table",
        "cells",
        "href",
        "link_texts",
    ).select(
        "page_id",
        "table_id",
        F.col("row_in_table")[F.col("k")].alias("listing_pos"),
        "cells",
        "href",
        "link_texts",
    )
    flags = F.transform(
        F.col("cells"), lambda c: F.lower(_texts(c, "")).contains("calendar year")
    )
    headers = (
        rows.where(F.col("listing_pos") == 0)
        .select("page_id", "table_id", (F.array_position(flags, True) - 1).cast("int").alias("year_idx"))
        .where(F.col("year_idx") >= 0)
        .groupBy("page_id")
        .agg(F.min_by(F.struct("table_id", "year_idx"), F.col("table_id")).alias("t"))
        .select("page_id", "t.table_id", "t.year_idx")
    )
    return (
        rows.join(headers, ["page_id", "table_id"])
        .withColumn("tds", _td_cells(F.col("cells")))
        .where(F.size("tds") > F.col("year_idx"))
        .select("page_id", "listing_pos", "tds", "year_idx", "href", "link_texts")
    )


def lab_release_rows(listing_pages: DataFrame) -> DataFrame:
    """Lab listing rows with a link and a year, before the code filter.

    Adds ``code`` (link text upper-cased), ``description_raw`` and ``year_raw``.
    """
    rows = lab_listing_rows(listing_pages)
    year_raw = _texts(F.get(F.col("tds"), F.col("year_idx")), "")
    description_raw = F.coalesce(_texts(F.get(F.col("tds"), F.lit(1)), " "), F.lit(""))
    return rows.select(
        "page_id",
        "listing_pos",
        F.upper(F.array_join("link_texts", "")).alias("code"),
        description_raw.alias("description_raw"),
        year_raw.alias("year_raw"),
        "href",
    ).where(F.col("href").isNotNull() & year_raw.rlike("(19|20)[0-9]{2}"))


def clean_description(raw: Column) -> Column:
    """Drop a leading "Description" label and surrounding white space."""
    return strip(F.regexp_replace(raw, r"(?i)^description\s*", ""))


def listing_fields(listing_pages: DataFrame) -> DataFrame:
    """Distinct raw description and year texts with their cleaned values."""
    raw = lab_release_rows(listing_pages).select("description_raw", "year_raw").distinct()
    description = clean_description(F.col("description_raw"))
    return raw.select(
        "description_raw",
        "year_raw",
        description.alias("description"),
        quarter_of(description).alias("quarter"),
        first_year(F.col("year_raw"), standalone=False).alias("clfs_year"),
        first_year(F.col("year_raw"), standalone=True).alias("mpfs_year"),
    )


def is_pricing_code(code: Column) -> Column:
    u = F.upper(code)
    return u.contains(CLFS_PRICING_MARKER) | F.startswith(u, F.lit(CLFS_CHANGE_PREFIX))


def pricing_releases(listing_pages: DataFrame) -> DataFrame:
    """Each distinct lab listing code and whether it is a price release."""
    codes = lab_release_rows(listing_pages).select(F.col("code").alias("file_code")).distinct()
    return codes.select("file_code", is_pricing_code(F.col("file_code")).alias("is_pricing"))


def clfs_catalog(listing_pages: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """Lab release rows of every fetched lab listing page."""
    rows = lab_release_rows(listing_pages).where(is_pricing_code(F.col("code")))
    description = clean_description(F.col("description_raw"))
    return rows.select(
        "page_id",
        F.col("listing_pos").cast("int").alias("listing_pos"),
        F.col("code").alias("file_code"),
        description.alias("description"),
        first_year(F.col("year_raw"), standalone=False).alias("calendar_year"),
        quarter_of(description).alias("quarter"),
        resolve_url(F.col("href"), site_root).alias("detail_url"),
    )


def physician_listing_rows(listing_pages: DataFrame) -> DataFrame:
    """Every physician listing row with a cell and a link, codes not yet deduplicated."""
    pages = listing_pages.where(F.col("source_file") == "MPFS")
    rows = table_rows(pages).withColumn("tds", _td_cells(F.col("cells")))
    code = F.upper(
        strip(F.regexp_replace(F.array_join("link_texts", " "), r"(?i)\.zip$", ""))
    )
    row_text = F.array_join(F.transform("tds", lambda c: _texts(c, " ")), " ")
    return rows.where((F.size("tds") > 0) & F.col("href").isNotNull()).select(
        "page_id",
        F.col("tr_pos").cast("int").alias("listing_pos"),
        code.alias("file_code"),
        row_text.alias("row_text"),
        "href",
    ).where(F.col("file_code") != "")


def first_listing_per_code(listing_pages: DataFrame) -> DataFrame:
    """Per physician page and code: the first row's position and the count."""
    return (
        physician_listing_rows(listing_pages)
        .groupBy("page_id", "file_code")
        .agg(
            F.min("listing_pos").alias("listing_pos"),
            F.count(F.lit(1)).cast("int").alias("occurrences"),
        )
    )


def mpfs_catalog(listing_pages: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """Physician release rows: the first row of each code on each page."""
    rows = physician_listing_rows(listing_pages)
    first = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("page_id", "file_code").orderBy("listing_pos"))
    ).where(F.col("_rn") == 1)
    return first.select(
        "page_id",
        "listing_pos",
        "file_code",
        F.format_string(MPFS_DESCRIPTION, F.col("file_code")).alias("description"),
        first_year(F.col("row_text"), standalone=True).alias("calendar_year"),
        F.lit(None).cast("string").alias("quarter"),
        resolve_url(F.col("href"), site_root).alias("detail_url"),
    )


def refresh_catalog(listing_pages: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """One current catalog row per (source_file, file_code).

    The row comes from the most recently fetched page listing the code (latest
    ``fetched_at``, then highest ``page_id``) and, within it, the lowest
    ``listing_pos``.
    """
    pages = listing_pages.select("page_id", "source_file", "fetched_at")
    rows = (
        clfs_catalog(listing_pages, site_root)
        .withColumn("source_file", F.lit("CLFS"))
        .unionByName(mpfs_catalog(listing_pages, site_root).withColumn("source_file", F.lit("MPFS")))
        .join(pages.drop("source_file"), "page_id")
    )
    return latest_catalog_rows(rows)


def release_timeline(
    listing_pages: DataFrame,
    release_lines: DataFrame,
    release_archives: DataFrame,
    site_root: str = DEFAULT_SITE_ROOT,
) -> DataFrame:
    """Per (source_file, file_code): when the release was first listed and first landed.

    ``first_listed`` is the earliest fetch of a listing page naming the code,
    ``first_landed`` the earliest landing of its text lines or archive, and
    ``gap_hours`` the time between them (negative when the file landed before
    any fetched page listed it).  ``state`` is 'landed', 'listed_only' or
    'unlisted'.  Both sides are reduced to one row per release (partial
    aggregation before the shuffle) before the outer join.
    """
    listed = (
        clfs_catalog(listing_pages, site_root)
        .withColumn("source_file", F.lit("CLFS"))
        .unionByName(mpfs_catalog(listing_pages, site_root).withColumn("source_file", F.lit("MPFS")))
        .select("source_file", "file_code", "page_id")
        .join(listing_pages.select("page_id", "fetched_at"), "page_id")
        .groupBy("source_file", "file_code")
        .agg(
            F.min("fetched_at").alias("first_listed"),
            F.countDistinct("page_id").cast("bigint").alias("n_listings"),
        )
    )
    landed = (
        release_lines.select("source_file", "file_code", "landed_at")
        .unionByName(release_archives.select("source_file", "file_code", "landed_at"))
        .groupBy("source_file", "file_code")
        .agg(F.min("landed_at").alias("first_landed"))
    )
    j = listed.join(landed, ["source_file", "file_code"], "full_outer")
    gap = (F.col("first_landed").cast("double") - F.col("first_listed").cast("double")) / F.lit(3600.0)
    state = (
        F.when(F.col("first_landed").isNull(), "listed_only")
        .when(F.col("first_listed").isNull(), "unlisted")
        .otherwise("landed")
    )
    return j.select(
        "source_file",
        "file_code",
        "first_listed",
        "first_landed",
        F.coalesce("n_listings", F.lit(0).cast("bigint")).alias("n_listings"),
        gap.alias("gap_hours"),
        state.alias("state"),
    )


def latest_catalog_rows(rows: DataFrame, keep_page: bool = False) -> DataFrame:
    """Keep one row per (source_file, file_code) by fetch recency, then position."""
    order = F.struct(
        F.col("fetched_at"), F.col("page_id"), (-F.col("listing_pos")).alias("neg_pos")
    )
    fields = CATALOG_COLUMNS[2:] + ["page_id"]
    best = rows.groupBy("source_file", "file_code").agg(
        F.max_by(F.struct(*fields), order).alias("r")
    )
    out = ["source_file", "file_code", *[f"r.{c}" for c in fields]]
    if not keep_page:
        out = out[:-1]
    return best.select(*out)


def failed_sources(listing_pages: DataFrame, catalog: DataFrame) -> list[str]:
    """Sources that have listing pages but no usable catalog row (a tiny result)."""
    fetched = {r[0] for r in listing_pages.select("source_file").distinct().collect()}
    usable = {r[0] for r in catalog.select("source_file").distinct().collect()}
    return sorted(fetched - usable)


def pending_releases(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog rows whose code is not settled (processed or unavailable) in the ledger."""
    settled = ledger.where(F.col("status").isin("processed", "unavailable")).select("file_code")
    return catalog.join(settled, "file_code", "left_anti").select(*CATALOG_COLUMNS)


def resolve_releases(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sync request matched to its catalog row (upper-cased, not trimmed)."""
    req = requests.select(
        "request_id", "source_file", F.upper("requested_code").alias("file_code")
    )
    cat = catalog.select(
        "source_file",
        "file_code",
        F.col("detail_url"),
        F.col("calendar_year"),
        F.col("quarter"),
        F.lit(True).alias("_hit"),
    )
    j = req.join(cat, ["source_file", "file_code"], "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        "request_id",
        "source_file",
        F.when(hit, F.col("file_code")).alias("file_code"),
        "detail_url",
        "calendar_year",
        "quarter",
        F.when(~hit, F.lit("not_found")).alias("error"),
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct anchor hrefs of a set of pages."""
    return anchors(pages).where(F.col("href").isNotNull()).select("href").distinct()


def resolve_urls(listing_pages: DataFrame, detail_pages: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """Every distinct href on listing and detail pages, resolved against the root."""
    pages = listing_pages.select("page_id", "html").unionByName(
        detail_pages.where(F.col("html").isNotNull()).select("page_id", "html")
    )
    return page_links(pages).select("href", resolve_url(F.col("href"), site_root).alias("url"))


def archive_links(detail_pages: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """The archive link of every successful detail page, flagged when gated.

    Lab pages prefer the first license-gated ZIP link over the first plain
    one; physician pages take the first plain ZIP link.
    """
    ok = detail_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    a = anchors(ok).where(F.col("href").isNotNull()).join(
        ok.select("page_id", "file_code", "source_file"), "page_id"
    )
    gated = (F.col("source_file") == "CLFS") & F.col("href").rlike(GATED_LINK)
    tier = F.when(gated, F.lit(0)).when(F.col("href").rlike(ZIP_LINK), F.lit(1))
    best = (
        a.withColumn("tier", tier)
        .where(F.col("tier").isNotNull())
        .groupBy("page_id")
        .agg(F.min_by("href", F.struct("tier", "anchor_pos")).alias("href"))
    )
    zip_url = resolve_url(F.col("href"), site_root)
    is_gated = (
        F.when(F.col("source_file") == "CLFS", zip_url.contains("/license/ama") | zip_url.contains("license.asp"))
        .otherwise(zip_url.contains("apps/ama/license.asp"))
    )
    return ok.select("page_id", "file_code", "source_file").join(best, "page_id", "left").select(
        "page_id",
        "file_code",
        "source_file",
        zip_url.alias("zip_url"),
        F.coalesce(is_gated, F.lit(False)).alias("gated"),
    )


def fetch_outcomes(detail_pages: DataFrame, downloads: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """Label each release's landed fetches ``ok``, ``unavailable`` or ``error``."""
    keys = ["file_code", "source_file"]
    is_zip = F.coalesce(F.lower("content_type").contains("zip"), F.lit(False)) | F.coalesce(
        F.substring("body_head", 1, 2) == F.lit(b"PK"), F.lit(False)
    )
    last_direct = (
        downloads.where(F.col("stage") == "direct")
        .groupBy(*keys)
        .agg(
            F.max_by(
                F.struct(F.col("http_status"), is_zip.alias("is_zip")),
                F.struct("fetched_at", "download_id"),
            ).alias("d")
        )
    )
    last_detail = detail_pages.groupBy(*keys).agg(
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("detail_status")
    )
    links = archive_links(detail_pages, site_root).join(
        detail_pages.select("page_id", "fetched_at"), "page_id"
    )
    last_ok_detail = links.groupBy(*keys).agg(
        F.max_by("zip_url", F.struct("fetched_at", "page_id")).alias("ok_zip_url"),
        F.lit(True).alias("has_ok_detail"),
    )
    units = detail_pages.select(*keys).unionByName(downloads.select(*keys)).distinct()
    j = units.join(last_direct, keys, "left").join(last_detail, keys, "left").join(last_ok_detail, keys, "left")
    no_link = F.coalesce(F.col("has_ok_detail"), F.lit(False)) & F.col("ok_zip_url").isNull()
    ok = (F.col("d.http_status") == 200) & F.col("d.is_zip")
    clfs_unavailable = (F.col("d.http_status") == 404) | (
        F.startswith(F.col("file_code"), F.lit(CLFS_CHANGE_PREFIX)) & no_link
    )
    mpfs_unavailable = (F.col("detail_status") == 404) | no_link
    unavailable = F.when(F.col("source_file") == "CLFS", clfs_unavailable).otherwise(mpfs_unavailable)
    return j.select(
        *keys,
        F.when(F.coalesce(ok, F.lit(False)), "ok")
        .when(F.coalesce(unavailable, F.lit(False)), "unavailable")
        .otherwise("error")
        .alias("outcome"),
    )

