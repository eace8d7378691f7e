"""Choosing the data file inside each landed archive.

Archives hold the data file among documentation decoys, summaries, nested
price-variant packages (non-QP and QP) and odd member paths.  The member
listing comes from ``feeledger.sources.archives``; the rules below pick, per
archive, the one member to parse, or a reason why the archive fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import strip
from feeledger.sources.archives import list_entries, list_nested, member_lines
from feeledger.storage import materialize

# Member extensions worth unpacking, and those that hold data.
WANTED_EXTENSIONS = (".csv", ".txt", ".zip")
DATA_EXTENSIONS = (".csv", ".txt")
# Documentation members, matched on the base name.
DOC_NAME = r"(?i)layout|readme|instructions|record[_ ]?spec|ddl"
# Price-variant packaging: the standard (non-QP) package as a nested ZIP name
# or folder, and QP content as a ZIP stem token or folder.
NON_QP_NAME = r"(?i)non[-_ ]?qp"
NON_QP_FOLDER = r"(?i)(^|/)non[-_ ]?qp/"
QP_STEM = r"(?i)(^|[-_ ])qp([-_ ]|$)"
QP_FOLDER = r"(?i)(^|/)qp/"


def clean_name(raw: Column) -> Column:
    """Backslashes to '/', empty and '.' segments dropped, segments stripped."""
    segs = F.filter(F.split(F.replace(raw, F.lit("\\"), F.lit("/")), "/"), lambda s: ~s.isin("", "."))
    return F.array_join(F.transform(segs, strip), "/")


def _ends_with_any(c: Column, exts) -> Column:
    low = F.lower(c)
    out = F.lit(False)
    for e in exts:
        out = out | low.endswith(e)
    return out


def _climbs_above_root(clean: Column) -> Column:
    depth = F.aggregate(
        F.split(clean, "/"),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
        lambda acc, s: F.struct(
            (acc["d"] + F.when(s == "..", -1).otherwise(1)).alias("d"),
            F.least(acc["m"], acc["d"] + F.when(s == "..", -1).otherwise(1)).alias("m"),
        ),
    )
    return depth["m"] < 0


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def classify_entries(entries: DataFrame) -> DataFrame:
    """Adds ``clean``, ``wanted`` and ``verdict`` ('ok', 'unsafe', 'skipped')."""
    clean = clean_name(F.col("raw_name"))
    wanted = (~F.col("raw_name").endswith("/")) & (~F.col("is_dir")) & (clean != "") & _ends_with_any(
        clean, WANTED_EXTENSIONS
    )
    verdict = (
        F.when(~wanted, "skipped").when(_climbs_above_root(clean), "unsafe").otherwise("ok")
    )
    return entries.withColumn("clean", clean).withColumn("wanted", wanted).withColumn("verdict", verdict)


@dataclass
class ArchiveSet:
    """Per-archive member decisions for a table of landed archives.

    ``archives`` has ``archive_id, file_code, source_file, landed_at, content``.
    """

    archives: DataFrame

    @cached_property
    def info(self) -> DataFrame:
        return self.archives.select("archive_id", "file_code", "source_file", "landed_at")

    @cached_property
    def listing(self) -> DataFrame:
        return materialize(list_entries(self.archives))

    @cached_property
    def entries(self) -> DataFrame:
        return classify_entries(self.listing.where(F.col("readable")))

    @cached_property
    def unreadable(self) -> DataFrame:
        return self.listing.where(~F.col("readable")).select("archive_id").distinct()

    def member_paths(self) -> DataFrame:
        """Every entry of every readable archive with its cleaned name and verdict."""
        return self.entries.join(self.info.select("archive_id", "file_code"), "archive_id").select(
            "archive_id",
            "file_code",
            "raw_name",
            "clean",
            "wanted",
            "verdict",
        )

    @cached_property
    def unsafe(self) -> DataFrame:
        return self.entries.where(F.col("verdict") == "unsafe").select("archive_id").distinct()

    @cached_property
    def members(self) -> DataFrame:
        """Wanted members of readable, safe archives."""
        return (
            self.entries.where(F.col("verdict") == "ok")
            .join(self.unsafe, "archive_id", "left_anti")
            .join(self.info.select("archive_id", "file_code", "source_file"), "archive_id")
            .select(
                "archive_id",
                "file_code",
                "source_file",
                F.col("clean").alias("member"),
                F.col("raw_name"),
                F.col("size").cast("bigint").alias("size"),
                _ends_with_any(F.col("clean"), (".zip",)).alias("is_zip"),
            )
        )

    @cached_property
    def _mpfs_members(self) -> DataFrame:
        return self.members.where(F.col("source_file") == "MPFS")

    @cached_property
    def _nested_choice(self) -> DataFrame:
        nested = self._mpfs_members.where(F.col("is_zip") & base_name(F.col("member")).rlike(NON_QP_NAME))
        return nested.groupBy("archive_id").agg(
            F.min_by(
                F.struct(F.col("member").alias("container"), F.col("raw_name")),
                F.struct((-F.col("size")).alias("neg_size"), F.col("member")),
            ).alias("c")
        ).select("archive_id", "c.container", "c.raw_name")

    @cached_property
    def _flags(self) -> DataFrame:
        m = self._mpfs_members
        data = _ends_with_any(F.col("member"), DATA_EXTENSIONS)
        stem = F.regexp_replace(base_name(F.col("member")), r"(?i)\.zip$", "")
        qp = (F.col("is_zip") & stem.rlike(QP_STEM)) | F.col("member").rlike(QP_FOLDER)
        return m.groupBy("archive_id").agg(
            F.bool_or(data & F.col("member").rlike(NON_QP_FOLDER)).alias("has_non_qp_folder"),
            F.bool_or(qp).alias("has_qp"),
        )

    @cached_property
    def non_qp_members(self) -> DataFrame:
        """Candidate data members of physician archives, preferring non-QP content."""
        data = _ends_with_any(F.col("member"), DATA_EXTENSIONS)
        nested_entries = classify_entries(
            list_nested(self.archives, self._nested_choice).where(F.col("readable"))
        ).where((F.col("verdict") == "ok") & _ends_with_any(F.col("clean"), DATA_EXTENSIONS))
        pool1 = nested_entries.join(
            self._nested_choice.select("archive_id", F.col("raw_name").alias("container_raw")), "archive_id"
        ).select(
            "archive_id",
            "container",
            "container_raw",
            F.col("clean").alias("member"),
            "raw_name",
            F.col("size").cast("bigint").alias("size"),
        )
        rest = self._mpfs_members.join(self._nested_choice.select("archive_id"), "archive_id", "left_anti").join(
            self._flags, "archive_id"
        )
        pool2 = rest.where(F.col("has_non_qp_folder") & data & F.col("member").rlike(NON_QP_FOLDER))
        pool4 = rest.where(~F.col("has_non_qp_folder") & ~F.col("has_qp") & data)
        top = pool2.unionByName(pool4).select(
            "archive_id",
            F.lit("").alias("container"),
            F.lit("").alias("container_raw"),
            "member",
            "raw_name",
            "size",
        )
        return pool1.unionByName(top).join(self.info.select("archive_id", "file_code"), "archive_id")

    @cached_property
    def qp_only(self) -> DataFrame:
        return (
            self._flags.join(self._nested_choice.select("archive_id"), "archive_id", "left_anti")
            .where(~F.col("has_non_qp_folder") & F.col("has_qp"))
            .select("archive_id")
        )

    @cached_property
    def pool(self) -> DataFrame:
        clfs = self.members.where(
            (F.col("source_file") == "CLFS") & _ends_with_any(F.col("member"), DATA_EXTENSIONS)
        ).select(
            "archive_id",
            "file_code",
            F.lit("").alias("container"),
            F.lit("").alias("container_raw"),
            "member",
            "raw_name",
            "size",
        )
        return clfs.unionByName(self.non_qp_members.select(*clfs.columns))

    @cached_property
    def chosen(self) -> DataFrame:
        """One data member per archive: largest non-documentation, else largest."""
        return materialize(self._choose())

    def _choose(self) -> DataFrame:
        is_doc = base_name(F.col("member")).rlike(DOC_NAME)
        best = self.pool.withColumn("is_doc", is_doc).groupBy("archive_id").agg(
            F.min_by(
                F.struct("container", "container_raw", "member", "raw_name", "size", "is_doc"),
                F.struct("is_doc", (-F.col("size")).alias("neg_size"), "container", "member"),
            ).alias("c")
        )
        return best.join(self.info.select("archive_id", "file_code", "source_file"), "archive_id").select(
            "archive_id",
            "file_code",
            "source_file",
            "c.container",
            "c.container_raw",
            "c.member",
            "c.raw_name",
            "c.size",
            "c.is_doc",
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Chosen members as numbered lines, keyed by ``archive_id:container/member``."""
        decoded = member_lines(self.archives, self.chosen)
        return decoded.join(
            self.chosen.select("archive_id", "container", "raw_name", "member"), ["archive_id", "container", "raw_name"]
        ).join(self.info, "archive_id").select(
            "archive_id",
            "file_code",
            "source_file",
            F.concat(F.col("archive_id").cast("string"), F.lit(":"), F.col("container"), F.lit("/"), F.col("member")).alias("path"),
            "landed_at",
            F.col("row_ord").cast("bigint").alias("row_ord"),
            "line",
        )

    def archive_errors(self) -> DataFrame:
        """Archive-level failures before parsing: ``archive_id, error``."""
        no_member = self.info.select("archive_id").join(self.chosen.select("archive_id"), "archive_id", "left_anti")
        ranked = (
            self.unreadable.withColumn("rank", F.lit(1)).withColumn("error", F.lit("unreadable"))
            .unionByName(self.unsafe.withColumn("rank", F.lit(2)).withColumn("error", F.lit("unsafe_path")))
            .unionByName(self.qp_only.withColumn("rank", F.lit(3)).withColumn("error", F.lit("qp_only")))
            .unionByName(no_member.withColumn("rank", F.lit(4)).withColumn("error", F.lit("no_data_member")))
        )
        return ranked.groupBy("archive_id").agg(F.min_by("error", "rank").alias("error"))
