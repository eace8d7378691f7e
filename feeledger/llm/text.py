"""Column expressions on text that several operators share."""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    return F.when(text.rlike("[A-Z]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)


def plain_words(text: Column) -> Column:
    """Runs of digits, lower-cased letters and all characters beyond ASCII; none for NULL."""
    found = F.split(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(found, ""), F.array().cast("array<string>"))


#: Up to so many ids (some 20 MB) are sent to every executor.
BROADCAST_IDS = 1_000_000


def light(ids: DataFrame) -> DataFrame:
    """Mark a table of ids for broadcast if it is small, so that a join with texts need not move the texts.

    ``ids`` is counted here and read again by the join, so it should be a stored result.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def blocks(table: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """Cut ``table`` by a hash of ``key`` into blocks of about ``rows`` rows, small enough to broadcast."""
    n = max(1, ceil(table.count() / rows))
    return [table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) if n > 1 else table for i in range(n)]
