"""Neighbours in a global order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.storage import materialize


def successors(ids: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with the next larger one as ``next``; the largest gets the smallest.

    Values are dealt out by range.  Within a range the next one is a window's; between ranges it is the
    first of the next, from a table of one row for each range.
    """
    ranged = materialize(ids.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(column).withColumn("range", F.spark_partition_id()))
    firsts = ranged.groupBy("range").agg(F.min(column).alias("first"))
    every = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(every), F.min("first").over(every)).alias("after"))
    within = F.lead(column).over(Window.partitionBy("range").orderBy(column))
    return ranged.withColumn("within", within).join(after, "range").select(column, F.coalesce("within", "after").alias("next"))
