"""Building landed tables in memory for tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feeledger.sources.tables import LANDED_TABLES, Landed


def schema_of(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).schema


def frame(spark: SparkSession, data_dir: str, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema_of(spark, data_dir, name))


def landed(spark: SparkSession, data_dir: str, **tables: list[tuple] | DataFrame) -> Landed:
    """A ``Landed`` whose tables are the given rows; others are empty.

    The alias vocabulary is the real one unless given.
    """
    out = Landed(spark, os.path.join(data_dir, "sf0.001"))
    for name in LANDED_TABLES:
        if name == "column_aliases" and name not in tables:
            continue
        value = tables.get(name, [])
        if not isinstance(value, DataFrame):
            value = frame(spark, data_dir, name, value)
        setattr(out, name, value)
    return out
