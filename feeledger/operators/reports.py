"""Reports over the stored table, the ledger and backlog runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.operators.merge import payload
from feeledger.operators.records import RECORD
from feeledger.schema import KEY, PRICING_COLUMNS

NATIONAL = "NA"


# --------------------------------------------------------------------------
# Stored table
# --------------------------------------------------------------------------

def year_snapshot(store: DataFrame, year: int) -> DataFrame:
    """Key and payload of the stored rows of one year (partition-pruned)."""
    return store.where(F.col("procedure_fee_year") == F.lit(year)).select(*PRICING_COLUMNS)


def busiest_code(store: DataFrame) -> str:
    """The code with the most stored rows (ties to the smallest code)."""
    row = (
        store.groupBy("procedure_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "procedure_code")
        .limit(1)
        .collect()
    )
    return row[0]["procedure_code"] if row else ""


def price_lookup(store: DataFrame, code: str, year: int | None = None) -> DataFrame:
    """National and local stored prices of one code (optionally one year)."""
    rows = store.where(F.col("procedure_code") == F.lit(code))
    if year is not None:
        rows = rows.where(F.col("procedure_fee_year") == F.lit(year))
    national = (F.col("mdcr_carrier_id") == NATIONAL) & (F.col("mdcr_fee_schd_id") == NATIONAL)
    kind = F.when(national, "national").when(F.col("mdcr_carrier_id") != NATIONAL, "local")
    return rows.select(*PRICING_COLUMNS, kind.alias("kind")).where(F.col("kind").isNotNull())


def total_rows(store: DataFrame) -> DataFrame:
    return store.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))


def rows_by_year(store: DataFrame) -> DataFrame:
    return (
        store.groupBy(F.col("procedure_fee_year").cast("int").alias("calendar_year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .orderBy("calendar_year")
    )


def locality_price_spread(store: DataFrame) -> DataFrame:
    """Per physician code, modifier and year: row count and price range."""
    return (
        store.where(F.col("mdcr_carrier_id") != NATIONAL)
        .groupBy("procedure_code", "pcd_modifier", "procedure_fee_year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count("fee_schd_price").cast("bigint").alias("n_priced"),
            F.min("fee_schd_price").alias("min_price"),
            F.max("fee_schd_price").alias("max_price"),
            F.avg(F.col("fee_schd_price").cast("double")).alias("avg_price"),
        )
    )


def price_trend(store: DataFrame) -> DataFrame:
    """Each stored price beside the same key's price one year earlier."""
    line = ["procedure_code", "mdcr_carrier_id", "mdcr_fee_schd_id", "pcd_modifier"]
    prev = store.select(
        *line,
        (F.col("procedure_fee_year") + 1).alias("procedure_fee_year"),
        F.col("fee_schd_price").alias("prev_price"),
    )
    j = store.join(prev, [*line, "procedure_fee_year"], "left")
    change = (F.col("fee_schd_price") - F.col("prev_price")).cast("decimal(18,4)")
    pct = F.when(
        change.isNotNull() & (F.col("prev_price") != 0),
        change.cast("double") / F.col("prev_price").cast("double"),
    )
    return j.select(*KEY, "fee_schd_price", "prev_price", change.alias("change"), pct.alias("pct"))


def carrier_coverage(store: DataFrame) -> DataFrame:
    """Per year, which physician carriers and localities the stored prices cover.

    One row per (year, carrier, locality) present in a stored year or in the
    year before it: rows and distinct codes now, rows a year earlier, and
    ``status`` 'new', 'kept' or 'dropped'.  Only years that hold physician
    rows are reported, so no row is invented after the last stored year.
    The table is read once: each aggregated pair counts for its own year and,
    shifted, for the next one, so the later shuffles see one row per pair and
    year whatever the size of the table.
    """
    pair = ["mdcr_carrier_id", "mdcr_fee_schd_id"]
    pairs = (
        store.where(F.col("mdcr_carrier_id") != NATIONAL)
        .groupBy("procedure_fee_year", *pair)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.countDistinct("procedure_code").cast("bigint").alias("n_codes"),
        )
    )
    none = F.lit(None).cast("bigint")
    sides = F.array(
        F.struct(F.col("procedure_fee_year").alias("y"), F.col("n_rows").alias("n"), F.col("n_codes").alias("c"), none.alias("p")),
        F.struct((F.col("procedure_fee_year") + 1).alias("y"), none.alias("n"), none.alias("c"), F.col("n_rows").alias("p")),
    )
    both = (
        pairs.select(*pair, F.explode(sides).alias("s"))
        .groupBy(F.col("s.y").alias("procedure_fee_year"), *pair)
        .agg(F.max("s.n").alias("n_rows"), F.max("s.c").alias("n_codes"), F.max("s.p").alias("prev_rows"))
    )
    # A year is reported when any pair has rows in it; one partition per year
    # holds at most that year's carrier and locality pairs.
    stored_year = F.max(F.col("n_rows").isNotNull()).over(Window.partitionBy("procedure_fee_year"))
    status = (
        F.when(F.col("prev_rows").isNull(), "new").when(F.col("n_rows").isNull(), "dropped").otherwise("kept")
    )
    return both.withColumn("_stored", stored_year).where("_stored").select(
        F.col("procedure_fee_year").cast("int").alias("procedure_fee_year"),
        *pair,
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        F.coalesce("n_codes", F.lit(0).cast("bigint")).alias("n_codes"),
        F.coalesce("prev_rows", F.lit(0).cast("bigint")).alias("prev_rows"),
        status.alias("status"),
    )


def source_of_row() -> F.Column:
    national = (F.col("mdcr_carrier_id") == NATIONAL) & (F.col("mdcr_fee_schd_id") == NATIONAL)
    return F.when(national, "CLFS").otherwise("MPFS")


def approx_codes_by_year(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct codes per source and year (HyperLogLog++)."""
    return store.groupBy(source_of_row().alias("source_file"), "procedure_fee_year").agg(
        F.approx_count_distinct("procedure_code", rsd).cast("double").alias("distinct_codes")
    )


def price_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of main prices per year."""
    q = F.percentile_approx(F.col("fee_schd_price").cast("double"), [0.5, 0.9], accuracy)
    return (
        store.where(F.col("fee_schd_price").isNotNull())
        .groupBy("procedure_fee_year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("procedure_fee_year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# --------------------------------------------------------------------------
# Ledger
# --------------------------------------------------------------------------

def totals_by_source(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("status") == "processed")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("file_count"),
            F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("total_records"),
        )
    )


def ledger_history(ledger: DataFrame) -> DataFrame:
    return ledger.select("file_code", "source_file", "record_count", "processed_at", "status").orderBy(
        "processed_at", "file_code"
    )


# --------------------------------------------------------------------------
# Backlog runs
# --------------------------------------------------------------------------

def run_digest(outcomes: DataFrame) -> DataFrame:
    """Count and ordered codes of the releases a run handled (errors excluded)."""
    handled = outcomes.where(F.col("status") != "error")
    agg = handled.agg(
        F.count(F.lit(1)).cast("int").alias("n_handled"),
        F.array_sort(F.collect_list(F.struct("order", "file_code"))).alias("items"),
    )
    codes = F.array_join(F.transform("items", lambda x: x["file_code"]), ", ")
    message = F.when(
        F.col("n_handled") == 0, F.lit("Check complete: no new releases were found.")
    ).otherwise(F.format_string("Check complete: %d release(s) handled: %s.", F.col("n_handled"), codes))
    return agg.select("n_handled", codes.alias("codes"), message.alias("message"))


def release_notices(outcomes: DataFrame) -> DataFrame:
    """One notice per non-unavailable outcome, with subject and body text.

    A release with several landed files has an outcome, and so a notice, for each.
    """
    o = outcomes.where(F.col("status") != "unavailable")
    kind = F.when(F.col("status") == "processed", "new_data").when(
        F.col("status") == "duplicate_skipped", "duplicate"
    ).otherwise("error")
    counts = ["new", "updated", "unchanged", "total"]
    subject = (
        F.when(kind == "new_data", F.format_string("New fee schedule data loaded: %s", F.col("file_code")))
        .when(kind == "duplicate", F.format_string("No update needed: %s", F.col("file_code")))
        .otherwise(F.format_string("Fee schedule load failed: %s", F.col("file_code")))
    )
    body = (
        F.when(
            kind == "new_data",
            F.format_string(
                "Release %s was loaded: %d new, %d updated, %d unchanged, %d records in total.",
                F.col("file_code"), *[F.col(c) for c in counts],
            ),
        )
        .when(kind == "duplicate", F.format_string("Release %s has the same content as one already loaded; nothing changed.", F.col("file_code")))
        .otherwise(F.format_string("Release %s could not be loaded: %s.", F.col("file_code"), F.col("error")))
    )
    return o.select(
        "file_code",
        kind.alias("kind"),
        *[F.when(kind == "new_data", F.col(c)).alias(c) for c in counts],
        F.when(kind == "error", F.col("error")).alias("error"),
        subject.alias("subject"),
        body.alias("body"),
    )


def top_price_changes(changes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest relative main-price changes of a run (a top-k report)."""
    rel = (F.col("new_price").cast("double") - F.col("old_price").cast("double")) / F.col("old_price").cast("double")
    c = changes.where(
        (F.col("change_type") == "UPDATED") & (F.col("old_price") > 0) & F.col("new_price").isNotNull()
    ).withColumn("rel_change", rel)
    order = [F.desc(F.abs("rel_change")), F.col("file_code"), *[F.col(x) for x in KEY]]
    top = c.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "file_code",
        *KEY,
        "old_price",
        "new_price",
        "rel_change",
    )


def release_diff(records: DataFrame, units: DataFrame) -> DataFrame:
    """Keys added, removed or changed between successive paths of one release.

    A file without records failed as a whole and is no version: its neighbours are compared with each other.
    """
    units = units.join(records.select("path").distinct(), "path", "left_semi")
    per_code = Window.partitionBy("file_code").orderBy("landed_at", "path")
    pairs = (
        units.select("file_code", "path", "landed_at")
        .withColumn("prev_path", F.lag("path").over(per_code))
        .where(F.col("prev_path").isNotNull())
        .select("file_code", "path", "prev_path")
    )
    values = records.groupBy("path", *KEY).agg(F.max_by(payload(), F.col("row_ord")).alias("v"))
    cur = values.join(pairs, "path").select("file_code", "path", "prev_path", *KEY, F.col("v").alias("new_v"))
    prev = values.join(
        pairs.withColumnRenamed("path", "_cur").withColumnRenamed("prev_path", "path"), "path"
    ).select("file_code", F.col("_cur").alias("path"), F.col("path").alias("prev_path"), *KEY, F.col("v").alias("old_v"))
    j = cur.join(prev, ["file_code", "path", "prev_path", *KEY], "full_outer")
    status = (
        F.when(F.col("old_v").isNull(), "added")
        .when(F.col("new_v").isNull(), "removed")
        .when(~F.col("old_v").eqNullSafe(F.col("new_v")), "changed")
    )
    return j.select(
        "file_code",
        "path",
        "prev_path",
        *KEY,
        status.alias("status"),
        F.col("old_v.fee_schd_price").alias("old_price"),
        F.col("new_v.fee_schd_price").alias("new_price"),
    ).where(F.col("status").isNotNull())


def key_collisions(records: DataFrame, store: DataFrame) -> DataFrame:
    """Physician records with 'NA'/'NA' keys that equal a lab or stored key."""
    national = (F.col("mdcr_carrier_id") == NATIONAL) & (F.col("mdcr_fee_schd_id") == NATIONAL)
    mpfs = records.where((F.col("source_file") == "MPFS") & national)
    # Only 'NA'/'NA' keys can collide; the filter reaches the stored table's scan.
    in_store = store.where(national).select(*KEY).distinct().withColumn("_s", F.lit(True))
    in_release = (
        records.where((F.col("source_file") == "CLFS") & national).select(*KEY).distinct().withColumn("_r", F.lit(True))
    )
    j = mpfs.join(in_store, KEY, "left").join(in_release, KEY, "left")
    found = (
        F.when(F.col("_s").isNotNull() & F.col("_r").isNotNull(), "both")
        .when(F.col("_s").isNotNull(), "store")
        .when(F.col("_r").isNotNull(), "release")
    )
    return j.select("path", "row_ord", "file_code", *KEY, found.alias("found_in")).where(
        F.col("found_in").isNotNull()
    )


def late_releases(release_lines: DataFrame, release_archives: DataFrame) -> DataFrame:
    """Units that landed after a unit that comes later in (year, file_code) order.

    Per source, a unit's count is the number of strictly earlier landings with a higher rank in
    (year, file_code) order.  A higher rank first differs in a binary digit that is 1 there and 0 here,
    so it is counted as running sums of that digit over the ranks that agree before it.  That takes a
    few rows per unit, however many units landed before.
    """
    digits = F.regexp_extract(F.col("file_code"), "([0-9]{2})", 1)
    year = F.when(digits != "", F.lit(2000) + digits.cast("int"))
    units = (
        release_lines.groupBy("path", "file_code", "source_file")
        .agg(F.max("landed_at").alias("landed_at"))
        .select("source_file", "file_code", F.col("path").alias("unit_id"), "landed_at")
        .unionByName(
            release_archives.select(
                "source_file", "file_code", F.col("archive_id").cast("string").alias("unit_id"), "landed_at"
            )
        )
        .withColumn("year", year)
        .where(F.col("year").isNotNull())
    )
    ranked = units.withColumn(
        "r", F.dense_rank().over(Window.partitionBy("source_file").orderBy("year", "file_code"))
    ).withColumn("t", F.unix_micros("landed_at"))
    digit = ranked.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(30)))).select(
        "source_file", "file_code", "unit_id", "landed_at", "t", "k",
        F.expr("shiftright(r, k + 1)").alias("before"),
        F.expr("shiftright(r, k) & 1").alias("digit"),
    )
    earlier = Window.partitionBy("source_file", "k", "before").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    higher = digit.withColumn("higher", F.coalesce(F.sum("digit").over(earlier), F.lit(0))).where(F.col("digit") == 0)
    return (
        higher.groupBy("source_file", "file_code", "unit_id", "landed_at")
        .agg(F.sum("higher").cast("bigint").alias("overtaken_by"))
        .where(F.col("overtaken_by") > 0)
    )


def stated_count_check(catalog: DataFrame, records: DataFrame, units: DataFrame) -> DataFrame:
    """Stated lab record counts against records parsed from the latest path."""
    stated = F.regexp_extract(F.col("description"), r"(?i)has ([0-9][0-9,]*) records", 1)
    listed = catalog.where((F.col("source_file") == "CLFS") & (stated != "")).select(
        "file_code", F.regexp_replace(stated, ",", "").cast("bigint").alias("stated")
    )
    with_records = units.join(records.select("path").distinct(), "path", "left_semi").where(
        F.col("source_file") == "CLFS"
    )
    latest = with_records.groupBy("file_code").agg(
        F.max_by("path", F.struct("landed_at", "path")).alias("path")
    )
    parsed = (
        records.select("path")
        .join(latest, "path")
        .groupBy("file_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("parsed"))
    )
    return listed.join(parsed, "file_code").select(
        "file_code", "stated", "parsed", (F.col("stated") == F.col("parsed")).alias("matches")
    )


def layout_profile(parse) -> DataFrame:
    """Per landed file: delimiter, header, binding origin and row counts."""
    lines = parse.lines
    origin = lines.bindings.groupBy("path").agg(
        F.first("origin").alias("origin"), F.count(F.lit(1)).cast("int").alias("bound_fields")
    )
    is_record = F.col("issue").isin(*RECORD)
    counts = parse.table.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("data_rows"), F.count_if(is_record).cast("bigint").alias("valid_rows"))
    j = (
        lines.per_file.join(origin, "path", "left")
        .join(counts, "path", "left")
    )
    no_header = F.col("header_row").isNull()
    return j.select(
        "file_code",
        "source_file",
        "path",
        "delimiter",
        "header_row",
        "data_start",
        F.coalesce(F.col("origin"), F.when(no_header, F.lit("fallback")).otherwise(F.lit("header"))).alias("origin"),
        F.coalesce(F.col("bound_fields"), F.lit(0)).alias("bound_fields"),
        "lines",
        F.coalesce(F.col("data_rows"), F.lit(0).cast("bigint")).alias("data_rows"),
        F.coalesce(F.col("valid_rows"), F.lit(0).cast("bigint")).alias("valid_rows"),
    )



# --------------------------------------------------------------------------
# Reference SQL for the store and ledger reports, over tables registered
# under their landed names; tests compare the jobs above with these.
# --------------------------------------------------------------------------

TOTAL_ROWS_SQL = "SELECT count(*) AS total_rows FROM pricing_store"

ROWS_BY_YEAR_SQL = """
SELECT CAST(procedure_fee_year AS INTEGER) AS calendar_year, count(*) AS n
FROM pricing_store GROUP BY 1 ORDER BY 1
"""

TOTALS_BY_SOURCE_SQL = """
SELECT source_file, count(*) AS file_count, coalesce(sum(record_count), 0) AS total_records
FROM ledger WHERE status = 'processed' GROUP BY source_file
"""

LEDGER_HISTORY_SQL = """
SELECT file_code, source_file, record_count, processed_at, status
FROM ledger ORDER BY processed_at, file_code
"""

YEAR_SNAPSHOT_SQL = """
SELECT procedure_code, mdcr_carrier_id, mdcr_fee_schd_id, pcd_modifier, procedure_fee_year,
       fee_schd_price, pos_fee_schd_price, fee_schd_type_code
FROM pricing_store WHERE procedure_fee_year = 2025
"""

LOCALITY_PRICE_SPREAD_SQL = """
SELECT procedure_code, pcd_modifier, procedure_fee_year,
       count(*) AS n_rows, count(fee_schd_price) AS n_priced,
       min(fee_schd_price) AS min_price, max(fee_schd_price) AS max_price,
       avg(CAST(fee_schd_price AS DOUBLE)) AS avg_price
FROM pricing_store WHERE mdcr_carrier_id <> 'NA'
GROUP BY procedure_code, pcd_modifier, procedure_fee_year
"""

PRICE_TREND_SQL = """
SELECT c.procedure_code, c.mdcr_carrier_id, c.mdcr_fee_schd_id, c.pcd_modifier, c.procedure_fee_year,
       c.fee_schd_price, p.fee_schd_price AS prev_price,
       c.fee_schd_price - p.fee_schd_price AS change,
       CASE WHEN p.fee_schd_price <> 0
            THEN CAST(c.fee_schd_price - p.fee_schd_price AS DOUBLE) / CAST(p.fee_schd_price AS DOUBLE)
       END AS pct
FROM pricing_store c
LEFT JOIN pricing_store p
  ON p.procedure_code = c.procedure_code AND p.mdcr_carrier_id = c.mdcr_carrier_id
 AND p.mdcr_fee_schd_id = c.mdcr_fee_schd_id AND p.pcd_modifier = c.pcd_modifier
 AND p.procedure_fee_year = c.procedure_fee_year - 1
"""

PRICE_LOOKUP_SQL = """
WITH busiest AS (
  SELECT procedure_code FROM pricing_store GROUP BY procedure_code
  ORDER BY count(*) DESC, procedure_code LIMIT 1
)
SELECT s.*, CASE WHEN mdcr_carrier_id = 'NA' AND mdcr_fee_schd_id = 'NA' THEN 'national' ELSE 'local' END AS kind
FROM pricing_store s JOIN busiest USING (procedure_code)
WHERE (mdcr_carrier_id = 'NA' AND mdcr_fee_schd_id = 'NA') OR mdcr_carrier_id <> 'NA'
"""

CARRIER_COVERAGE_SQL = """
WITH pairs AS (
  SELECT procedure_fee_year, mdcr_carrier_id, mdcr_fee_schd_id,
         count(*) AS n_rows, count(DISTINCT procedure_code) AS n_codes
  FROM pricing_store WHERE mdcr_carrier_id <> 'NA'
  GROUP BY procedure_fee_year, mdcr_carrier_id, mdcr_fee_schd_id
),
earlier AS (
  SELECT procedure_fee_year + 1 AS procedure_fee_year, mdcr_carrier_id, mdcr_fee_schd_id, n_rows AS prev_rows
  FROM pairs
  WHERE procedure_fee_year + 1 IN (SELECT procedure_fee_year FROM pairs)
)
SELECT CAST(coalesce(c.procedure_fee_year, e.procedure_fee_year) AS INTEGER) AS procedure_fee_year,
       coalesce(c.mdcr_carrier_id, e.mdcr_carrier_id) AS mdcr_carrier_id,
       coalesce(c.mdcr_fee_schd_id, e.mdcr_fee_schd_id) AS mdcr_fee_schd_id,
       coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_codes, 0) AS n_codes, coalesce(e.prev_rows, 0) AS prev_rows,
       CASE WHEN e.prev_rows IS NULL THEN 'new' WHEN c.n_rows IS NULL THEN 'dropped' ELSE 'kept' END AS status
FROM pairs c
FULL OUTER JOIN earlier e
  ON c.procedure_fee_year = e.procedure_fee_year AND c.mdcr_carrier_id = e.mdcr_carrier_id
 AND c.mdcr_fee_schd_id = e.mdcr_fee_schd_id
"""
