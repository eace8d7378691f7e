"""ZIP archives stored as binary column values.

Landed archives arrive as ``content BINARY`` (from a table, or from
``spark.read.format("binaryFile")`` over a landing folder).  Spark cannot look
inside a ZIP, so the standard library ``zipfile`` runs inside
``mapInPandas`` on the executors.  Three small readers are exposed: list the
entries, list the entries of one nested ZIP, and decode one member into
numbered text lines.  Nothing is extracted to disk; every selection rule lives
in ``feeledger.operators.archives`` as Spark expressions.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from typing import IO, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_SCHEMA = (
    "archive_id long, container string, raw_name string, size long, is_dir boolean, readable boolean"
)
LINE_SCHEMA = "archive_id long, container string, raw_name string, row_ord long, line string"

_BOM = "﻿"


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    if not content:
        return None
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        z.infolist()
        return z
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


def _nested(z: zipfile.ZipFile, name: str) -> zipfile.ZipFile | None:
    try:
        return _open(z.read(name))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError, KeyError, NotImplementedError, RuntimeError):
        return None


def _entry_rows(archive_id, container, z):
    if z is None:
        return [(archive_id, container, None, None, None, False)]
    return [
        (archive_id, container, i.filename, int(i.file_size), i.is_dir(), True) for i in z.infolist()
    ]


def _list_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_id", "container", "raw_name", "size", "is_dir", "readable"]
    for pdf in batches:
        out = []
        for aid, content in zip(pdf["archive_id"], pdf["content"]):
            out.extend(_entry_rows(aid, "", _open(content)))
        yield pd.DataFrame(out, columns=cols)


def _list_nested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_id", "container", "raw_name", "size", "is_dir", "readable"]
    for pdf in batches:
        out = []
        for aid, content, container, raw in zip(pdf["archive_id"], pdf["content"], pdf["container"], pdf["raw_name"]):
            outer = _open(content)
            inner = _nested(outer, raw) if outer is not None else None
            out.extend(_entry_rows(aid, container, inner))
        yield pd.DataFrame(out, columns=cols)


# Most tasks that archives are dealt out to for unpacking.
DECODE_TASKS = 1024
# Lines per pandas batch handed back to Spark when decoding a member.
LINE_BATCH = 1 << 16

_MEMBER_ERRORS = (
    zipfile.BadZipFile, OSError, ValueError, EOFError, KeyError, NotImplementedError, RuntimeError, zlib.error
)


def _member_ok(z: zipfile.ZipFile, name: str) -> bool:
    """True when the member decompresses to the end with a good checksum.

    The member is read through in blocks and nothing is kept, so a member that
    fails part-way yields no lines at all rather than a truncated file.
    """
    try:
        with z.open(name) as f:
            while f.read(1 << 20):
                pass
        return True
    except _MEMBER_ERRORS:
        return False


def iter_lines(stream: IO[bytes]) -> Iterator[str]:
    """UTF-8 text (invalid bytes replaced, BOM dropped) split at CRLF, LF or CR.

    Decodes incrementally, so memory does not grow with the member's size.
    """
    text = io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline=None)
    first = True
    for line in text:
        ended = line.endswith("\n")
        if ended:
            line = line[:-1]
        if first:
            first = False
            if line.startswith(_BOM):
                line = line[1:]
                if not line and not ended:
                    return
        yield line


def _line_frame(aid, container, raw, start: int, lines: list[str]) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame(
        {
            "archive_id": [aid] * n,
            "container": [container] * n,
            "raw_name": [raw] * n,
            "row_ord": range(start, start + n),
            "line": lines,
        },
        columns=["archive_id", "container", "raw_name", "row_ord", "line"],
    )


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for aid, content, container, container_raw, raw in zip(
            pdf["archive_id"], pdf["content"], pdf["container"], pdf["container_raw"], pdf["raw_name"]
        ):
            z = _open(content)
            if z is not None and container_raw:
                z = _nested(z, container_raw)
            if z is None or not _member_ok(z, raw):
                continue
            start, buf = 0, []
            with z.open(raw) as f:
                for line in iter_lines(f):
                    buf.append(line)
                    if len(buf) == LINE_BATCH:
                        yield _line_frame(aid, container, raw, start, buf)
                        start, buf = start + len(buf), []
            if buf:
                yield _line_frame(aid, container, raw, start, buf)


def read_landed_archives(spark, folder: str) -> DataFrame:
    """Landed ``*.zip`` files of a folder as ``path, content`` via ``binaryFile``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content", F.col("modificationTime").alias("landed_at"))
    )


def list_entries(archives: DataFrame) -> DataFrame:
    """Every entry of every archive; an unreadable archive gives one row with ``readable`` false."""
    return archives.select("archive_id", "content").mapInPandas(_list_entries, ENTRY_SCHEMA)


def _dealt_out(archives: DataFrame, chosen: DataFrame) -> DataFrame:
    """Archives with what is chosen in them, each in a task of its own as far as ``DECODE_TASKS`` allows.

    A few files can hold all archives, and their packed bytes say little about the work of unpacking them.
    """
    tasks = min(max(archives.select("archive_id").count(), 1), DECODE_TASKS)
    return archives.select("archive_id", "content").join(chosen, "archive_id").repartition(tasks)


def list_nested(archives: DataFrame, choices: DataFrame) -> DataFrame:
    """Entries of one nested ZIP per archive (``choices``: archive_id, container, raw_name)."""
    return _dealt_out(archives, choices.select("archive_id", "container", "raw_name")).mapInPandas(_list_nested, ENTRY_SCHEMA)


def member_lines(archives: DataFrame, chosen: DataFrame) -> DataFrame:
    """Decode one member per archive into numbered lines.

    ``chosen`` holds ``archive_id, container, container_raw, raw_name`` where
    ``container_raw`` is the nested ZIP's raw name ('' for top-level members).
    """
    return _dealt_out(archives, chosen.select("archive_id", "container", "container_raw", "raw_name")).mapInPandas(_member_lines, LINE_SCHEMA)
