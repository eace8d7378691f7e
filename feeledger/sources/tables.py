"""Readers for the landed tables.

Each landed table is one Parquet dataset in a folder; callers pass the folder.
Reading goes through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "column_aliases",
    "listing_pages",
    "detail_pages",
    "downloads",
    "release_archives",
    "release_lines",
    "recorded_lines",
    "pricing_store",
    "ledger",
    "sync_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Landed:
    """Lazy access to the landed tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def column_aliases(self) -> DataFrame:
        return self.table("column_aliases")

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @cached_property
    def detail_pages(self) -> DataFrame:
        return self.table("detail_pages")

    @cached_property
    def downloads(self) -> DataFrame:
        return self.table("downloads")

    @cached_property
    def release_archives(self) -> DataFrame:
        return self.table("release_archives")

    @cached_property
    def release_lines(self) -> DataFrame:
        return self.table("release_lines")

    @cached_property
    def recorded_lines(self) -> DataFrame:
        return self.table("recorded_lines")

    @cached_property
    def pricing_store(self) -> DataFrame:
        return self.table("pricing_store")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("ledger")

    @cached_property
    def sync_requests(self) -> DataFrame:
        return self.table("sync_requests")
