"""Archive member rules on ZIPs built in the test (contents are made up)."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from feeledger.operators.archives import ArchiveSet
from feeledger.plans import backlog
from feeledger.sources.archives import member_lines
from helpers import frame, landed

T = dt.datetime(2025, 1, 1)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _set(spark, data_dir, archives):
    rows = [(i, code, src, T, content) for i, (code, src, content) in enumerate(archives)]
    return ArchiveSet(frame(spark, data_dir, "release_archives", rows))


def test_member_choice_and_failures(spark, data_dir):
    inner_non_qp = _zip({"PFREV26C/PPRRVU26C.txt": b"HCPCS,PRICE\n1,2\n"})
    inner_qp = _zip({"PFREV26C/PPRRVU26C.txt": b"HCPCS,PRICE\n1,3\n" * 50})
    archives = [
        ("PFREV26C", "MPFS", _zip({"PFREV26C_nonQP.zip": inner_non_qp, "PFREV26C_QP.zip": inner_qp})),
        ("25CLABQ1", "CLFS", _zip({"data.csv": b"a" * 10, "readme.txt": b"b" * 1000, "DIR \\x.pdf": b"c"})),
        ("25CLABQ2", "CLFS", _zip({"readme.txt": b"b" * 10})),
        ("25CLABQ3", "CLFS", _zip({"../a.csv": b"x", "ok.csv": b"y"})),
        ("25CLABQ4", "CLFS", _zip({"../a.pdf": b"x", "DIR \\a.csv": b"y", "middle_ddl.csv": b"z" * 99})),
        ("PFQP", "MPFS", _zip({"QP/a.txt": b"x" * 100})),
        ("PFFOLD", "MPFS", _zip({"non-QP/a.txt": b"x", "QP/a.txt": b"y" * 100})),
        ("BAD", "CLFS", b"PK\x03\x04 truncated"),
        ("EMPTY", "CLFS", b""),
        ("DOCS", "CLFS", _zip({"notes.pdf": b"x"})),
    ]
    s = _set(spark, data_dir, archives)
    chosen = {r["file_code"]: (r["container"], r["member"], r["is_doc"]) for r in s.chosen.collect()}
    assert chosen["PFREV26C"] == ("PFREV26C_nonQP.zip", "PFREV26C/PPRRVU26C.txt", False)
    assert chosen["25CLABQ1"] == ("", "data.csv", False)  # small data beats a large readme
    assert chosen["25CLABQ2"] == ("", "readme.txt", True)  # a lone readme is chosen
    assert chosen["25CLABQ4"] == ("", "DIR/a.csv", False)  # "ddl" marks documentation
    assert chosen["PFFOLD"] == ("", "non-QP/a.txt", False)
    errors = {r["archive_id"]: r["error"] for r in s.archive_errors().collect()}
    by_code = {code: errors.get(i) for i, (code, _, _) in enumerate(archives)}
    assert by_code["25CLABQ3"] == "unsafe_path"
    assert by_code["25CLABQ4"] is None  # ../a.pdf is only skipped
    assert by_code["PFQP"] == "qp_only"
    assert by_code["BAD"] == "unreadable"
    assert by_code["EMPTY"] == "unreadable"
    assert by_code["DOCS"] == "no_data_member"
    paths = {(r["file_code"], r["raw_name"]): (r["clean"], r["verdict"]) for r in s.member_paths().collect()}
    assert paths[("25CLABQ1", "DIR \\x.pdf")] == ("DIR/x.pdf", "skipped")
    assert paths[("25CLABQ3", "../a.csv")] == ("../a.csv", "unsafe")


def test_lines_of_chosen_member(spark, data_dir):
    body = "﻿HCPCS,PRICE\r\n80053,1\rcaf\xe9\n".encode("utf-8") + b"\xff\n"
    s = _set(spark, data_dir, [("25CLABQ1", "CLFS", _zip({"d.csv": body}))])
    lines = [r["line"] for r in s.lines.orderBy("row_ord").collect()]
    assert lines == ["HCPCS,PRICE", "80053,1", "café", "�"]
    assert s.lines.first()["path"] == "0:/d.csv"


def test_archives_of_one_file_are_unpacked_by_a_task_each(spark, data_dir):
    s = _set(spark, data_dir, [(f"25CLABQ{i}", "CLFS", _zip({"d.csv": b"HCPCS,PRICE\n80053,1\n"})) for i in range(6)])
    s.archives = s.archives.coalesce(1)
    tasks = member_lines(s.archives, s.chosen).select("archive_id", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == tasks.select("task").distinct().count() == 6


def test_lines_of_one_archive_are_parsed_by_many_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(backlog, "RANK_BUCKET", 10)
    body = "HCPCS,Price\n" + "".join(f"{80000 + i},1\n" for i in range(500))
    tables = landed(spark, data_dir, release_archives=[(1, "25CLABQ1", "CLFS", T, _zip({"d.csv": body.encode()}))])
    # So few lines would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = backlog.Releases(tables).archive.lines.numbered
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert lines.count() == 501
    assert lines.select(F.spark_partition_id()).distinct().count() > 1


def test_member_text_splits_like_universal_newlines():
    from feeledger.sources.archives import iter_lines

    def lines(data: bytes) -> list[str]:
        return list(iter_lines(io.BufferedReader(io.BytesIO(data), buffer_size=1)))

    assert lines(b"") == []
    assert lines("﻿".encode()) == []
    assert lines("﻿\n".encode()) == [""]
    assert lines("﻿a,b\r\nc\rd\n\ne".encode()) == ["a,b", "c", "d", "", "e"]
    assert lines(b"caf\xc3\xa9\r\n\xff\n") == ["café", "�"]
    assert lines(b"x\x0by\x85z\n") == ["x\x0by�z"]
