"""Typed and standard pricing records from valid rows.

Lab (CLFS) rows carry one national price per code; physician (MPFS) rows carry
a price per carrier and locality.  Both are mapped to the stored table's
columns; the release's single pricing year completes the key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import clean_date, clean_price, is_blank, year_from_code
from feeledger.operators.layout import ParsedLines, data_rows, field, text_at, valid_rows
from feeledger.schema import CODE_FIELD, KEYED_COLUMNS, MAIN_PRICE_FIELD, PRICE_SQL, STANDARD_COLUMNS
from feeledger.storage import materialize, run_folder

NATIONAL = "NA"
#: Issues of rows that are records all the same.
RECORD = ("none", "bad_price")


def clfs_records(valid: DataFrame) -> DataFrame:
    """Typed lab records, one per valid CLFS row."""
    return valid.where(F.col("source_file") == "CLFS").select(
        "file_code",
        "path",
        "row_ord",
        F.upper(field("hcpcs_code")).alias("hcpcs_code"),
        F.upper(field("modifier")).alias("modifier"),
        field("description").alias("description"),
        clean_date(field("effective_date")).alias("effective_date"),
        clean_date(field("termination_date")).alias("termination_date"),
        field("indicator").alias("indicator"),
        clean_price(field("price")).alias("price"),
    )


def mpfs_records(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed physician records, one per valid MPFS row.

    A blank carrier or locality is NULL; a row's year is its year cell when
    that is all digits, else the release's listing year; a zero facility price
    means "no facility price" and is NULL.
    """
    listed = catalog.where(F.col("source_file") == "MPFS").select(
        "file_code", F.col("calendar_year").alias("_listing_year")
    )
    year_cell = field("year")
    facility = clean_price(field("facility_price"))
    return (
        valid.where(F.col("source_file") == "MPFS")
        .join(listed, "file_code", "left")
        .select(
            "file_code",
            "path",
            "row_ord",
            F.upper(field("hcpcs_code")).alias("hcpcs_code"),
            F.nullif(field("carrier_id"), F.lit("")).alias("carrier_id"),
            F.nullif(field("locality"), F.lit("")).alias("locality"),
            F.upper(field("modifier")).alias("modifier"),
            F.when(year_cell.rlike("^[0-9]+$"), year_cell.try_cast("int"))
            .otherwise(F.col("_listing_year"))
            .alias("year"),
            clean_price(field("non_facility_price")).alias("non_facility_price"),
            F.when(facility != F.lit(0).cast(PRICE_SQL), facility).alias("facility_price"),
            field("status_code").alias("status_code"),
            field("description").alias("description"),
        )
    )


def standardize_clfs(clfs: DataFrame) -> DataFrame:
    """Lab records in standard columns: 'NA' carrier and locality, no facility price."""
    return clfs.select(
        "file_code",
        "path",
        "row_ord",
        F.col("hcpcs_code").alias("procedure_code"),
        F.lit(NATIONAL).alias("mdcr_carrier_id"),
        F.lit(NATIONAL).alias("mdcr_fee_schd_id"),
        F.col("modifier").alias("pcd_modifier"),
        F.col("price").alias("fee_schd_price"),
        F.lit(None).cast(PRICE_SQL).alias("pos_fee_schd_price"),
        F.col("indicator").alias("fee_schd_type_code"),
    )


def standardize_mpfs(mpfs: DataFrame) -> DataFrame:
    """Physician records in standard columns; the row's own year is dropped."""
    return mpfs.select(
        "file_code",
        "path",
        "row_ord",
        F.col("hcpcs_code").alias("procedure_code"),
        F.col("carrier_id").alias("mdcr_carrier_id"),
        F.col("locality").alias("mdcr_fee_schd_id"),
        F.col("modifier").alias("pcd_modifier"),
        F.col("non_facility_price").alias("fee_schd_price"),
        F.col("facility_price").alias("pos_fee_schd_price"),
        F.col("status_code").alias("fee_schd_type_code"),
    )


def union_sources(clfs_std: DataFrame, mpfs_std: DataFrame) -> DataFrame:
    """Both schedules in one table, told apart only by the 'NA' sentinel."""
    return (
        clfs_std.withColumn("source_file", F.lit("CLFS"))
        .unionByName(mpfs_std.withColumn("source_file", F.lit("MPFS")))
        .select(*STANDARD_COLUMNS)
    )


def listed_years(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """The landed releases, one row each, with their ``listing_year``."""
    listed = catalog.select("file_code", "source_file", F.col("calendar_year").alias("listing_year"))
    return files.select("file_code", "source_file").distinct().join(listed, ["file_code", "source_file"], "left")


def release_year(listed: DataFrame, mpfs: DataFrame) -> DataFrame:
    """The one pricing year of each landed release: ``file_code, source_file, year, error``.

    Lab: the listing year, else 2000 plus the code's two leading digits.
    Physician: the listing year, else the first record's year, else 2000 plus
    the first two consecutive digits of the code.  ``mpfs`` needs the records of unlisted releases only.
    """
    first_record = mpfs.groupBy("file_code").agg(
        F.min_by("year", F.struct("path", "row_ord")).alias("first_year")
    ).withColumn("source_file", F.lit("MPFS"))
    j = listed.join(first_record, ["file_code", "source_file"], "left")
    year = F.when(
        F.col("source_file") == "CLFS",
        F.coalesce(F.col("listing_year"), year_from_code(F.col("file_code"), anywhere=False)),
    ).otherwise(
        F.coalesce(
            F.col("listing_year"), F.col("first_year"), year_from_code(F.col("file_code"), anywhere=True)
        )
    )
    return j.select(
        "file_code",
        "source_file",
        year.cast("int").alias("year"),
        F.when(year.isNull(), F.lit("no_year")).alias("error"),
    )


def standard_rows(data: DataFrame) -> DataFrame:
    """Data rows of both sources in standard columns with their release's ``year``, each with what is wrong with it.

    ``issue`` is 'blank' or 'empty_code' for rows that are no records, 'bad_price' for records whose main price
    cannot be read, and 'none' for all others.  ``raw`` is the row's text where there is an issue.
    """
    lab = F.col("source_file") == "CLFS"
    either = lambda clfs, mpfs: text_at(F.when(lab, F.col("at")[clfs]).otherwise(F.col("at")[mpfs]))
    place = lambda name: F.when(lab, F.lit(NATIONAL)).otherwise(F.nullif(field(name), F.lit("")))
    texts = {
        "code": field(CODE_FIELD),
        "main_text": either(MAIN_PRICE_FIELD["CLFS"], MAIN_PRICE_FIELD["MPFS"]),
        "facility_text": field("facility_price"),
    }
    prices = {"main": clean_price(F.col("main_text")), "facility": clean_price(F.col("facility_text"))}
    # A row with a code is not blank.
    issue = (
        F.when(F.col("code") == "", F.when(F.exists("cells", lambda c: ~is_blank(c)), "empty_code").otherwise("blank"))
        .when((F.col("main_text") != "") & F.col("main").isNull(), "bad_price")
        .otherwise("none")
    )
    values = {
        "procedure_code": F.upper("code"),
        "mdcr_carrier_id": place("carrier_id"),
        "mdcr_fee_schd_id": place("locality"),
        "pcd_modifier": F.upper(field("modifier")),
        "fee_schd_price": F.col("main"),
        "pos_fee_schd_price": F.when(~lab & (F.col("facility") != F.lit(0).cast(PRICE_SQL)), F.col("facility")),
        "fee_schd_type_code": either("indicator", "status_code"),
    }
    return data.withColumns(texts).withColumns(prices).withColumn("issue", issue).select(
        *[values.get(c, F.col(c)).alias(c) for c in STANDARD_COLUMNS],
        "issue",
        F.when(F.col("issue") != "none", F.expr("array_join(cells, delimiter)")).alias("raw"),
        "year",
    )


def complete_keys(rows: DataFrame) -> DataFrame:
    """Standard rows with their release's ``year``: blank carrier and locality become 'NA'; without a year there is no key."""
    filled = {
        c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(NATIONAL)).alias(c)
        for c in ("mdcr_carrier_id", "mdcr_fee_schd_id")
    }
    keyed = rows.where(F.col("year").isNotNull()).withColumn("procedure_fee_year", F.col("year"))
    return keyed.select(*[filled.get(c, F.col(c)) for c in KEYED_COLUMNS])


@dataclass
class ReleaseParse:
    """Every parse stage for one set of numbered lines.

    ``catalog`` supplies listing years; ``lines`` holds the files' layouts.  The lines are read by one pass, which
    writes ``table``: all data rows in standard columns, partitioned by issue and year.  Records, rejected rows,
    fingerprints and failing files are read from there.
    """

    lines: ParsedLines
    catalog: DataFrame

    @property
    def clfs(self) -> DataFrame:
        return clfs_records(self.lines.valid)

    @property
    def mpfs(self) -> DataFrame:
        return mpfs_records(self.lines.valid, self.catalog)

    @cached_property
    def years(self) -> DataFrame:
        """The year of each release.  Only physician releases that no page lists are read for it."""
        lines = self.lines
        listed = materialize(listed_years(lines.files, self.catalog))
        unlisted = listed.where("source_file = 'MPFS' AND listing_year IS NULL").select("file_code", "source_file")
        # Their lines keep the numbers they landed with, which order them as well.
        after_header = F.coalesce(F.col("header_line") + 1, F.lit(-(1 << 63)))
        layouts = lines.per_file.join(unlisted, ["file_code", "source_file"], "left_semi").withColumn("data_start", after_header)
        first = mpfs_records(valid_rows(data_rows(lines.lines.withColumn("row_ord", F.col("line_no")), layouts, lines.few)), self.catalog)
        return materialize(release_year(listed, first))

    @cached_property
    def table(self) -> DataFrame:
        lines = self.lines
        layouts = lines.per_file.join(self.years.drop("error"), ["file_code", "source_file"])
        rows = standard_rows(data_rows(lines.numbered, layouts, lines.few))
        target = run_folder(rows.sparkSession, "records")
        rows.write.partitionBy("issue", "year").parquet(target)
        return rows.sparkSession.read.schema(rows.schema).parquet(target)

    @property
    def union(self) -> DataFrame:
        """Records of both schedules in standard columns, before their keys are completed."""
        return self.table.where(F.col("issue").isin(*RECORD)).select(*STANDARD_COLUMNS)

    @property
    def records(self) -> DataFrame:
        """Keyed standard records.  A file that fails as a whole has none."""
        return complete_keys(self.table.where(F.col("issue").isin(*RECORD)))

    @cached_property
    def errors(self) -> DataFrame:
        """Files that fail as a whole: ``path, file_code, source_file, error``.

        'empty' when no line has non-blank text, else 'no_valid_rows' when no row is valid, else 'no_year' when the
        release has no year.
        """
        kept = self.union.select("path").distinct()
        files = self.lines.files.join(self.years.select("file_code", "source_file", "year"), ["file_code", "source_file"], "left")
        bare = materialize(files.join(kept, "path", "left_anti"))
        text = self.lines.lines.join(bare.select("path"), "path", "left_semi").where(~is_blank(F.col("line"))).select("path", F.lit(True).alias("has_text")).distinct()
        failed = bare.join(text, "path", "left").withColumn("error", F.when(F.col("has_text"), "no_valid_rows").otherwise("empty"))
        undated = files.where("year IS NULL").join(kept, "path", "left_semi").withColumn("error", F.lit("no_year"))
        return materialize(failed.unionByName(undated, allowMissingColumns=True).select("path", "file_code", "source_file", "error"))

    @property
    def units(self) -> DataFrame:
        """One row per file: ``path, file_code, source_file, landed_at``."""
        return self.lines.files.select("path", "file_code", "source_file", "landed_at")

    def rejected(self) -> DataFrame:
        """Data rows that do not become records, and kept rows with bad prices."""
        return self.table.where("issue <> 'none'").select("file_code", "path", "row_ord", F.col("issue").alias("reason"), "raw")
