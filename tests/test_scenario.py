"""The five-release scenario: three lab quarters, a republished copy and one physician file."""

import datetime as dt

from pyspark.sql import functions as F

from feeledger.plans.backlog import Backlog, Releases
from helpers import landed

CLFS_HEADER = "HCPCS Code,Modifier,Description,Effective Date,Termination Date,Indicator,Price"
MPFS_HEADER = (
    "HCPCS Code,Carrier Number,Locality,Modifier,Year,Non Facility Fee Schedule Amount,"
    "Facility Fee Schedule Amount,Status Code,Description"
)

Q1 = [("80053", "14.24", "N"), ("81001", "3.51", "N"), ("85025", "9.15", "N"), ("83036", "12.88", "N"),
      ("82043", "8.02", "N"), ("86592", "5.13", "N")]
Q2 = [("80053", "14.24", "N"), ("81001", "3.51", "N"), ("85025", "9.15", "N"), ("83036", "13.10", "N"),
      ("82043", "8.02", "N"), ("86592", "5.13", "D"), ("87086", "10.45", "N")]
Q3 = [("80053", "14.24", "N"), ("81001", "3.51", "N"), ("85025", "9.15", "N"), ("83036", "13.10", "N"),
      ("82043", "8.02", "N"), ("87086", "10.90", "N"), ("84443", "18.20", "N")]
PF = [("99213", "", "92.34", "61.12"), ("99214", "", "128.50", "88.20"), ("71046", "26", "14.75", "9.10")]


def _lines(code, source, landed_at, body):
    path = f"landing/{source.lower()}/{code}.csv"
    return [(code, source, path, i, line, landed_at) for i, line in enumerate(body)]


def _scenario(spark, data_dir):
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for n, (code, recs) in enumerate([("25CLABQ1", Q1), ("25CLABQ2", Q2), ("25CLABQ3", Q3), ("25CLABQ3V2", Q3)]):
        body = [CLFS_HEADER] + [f"{c},,Test {c},01/01/2025,,{ind},{p}" for c, p, ind in recs]
        rows += _lines(code, "CLFS", t0 + dt.timedelta(days=n), body)
    body = [MPFS_HEADER] + [f"{c},10112,00,{m},2026,{nf},{f},A,Visit" for c, m, nf, f in PF]
    rows += _lines("PFTEST26C", "MPFS", t0 + dt.timedelta(days=9), body)
    return Backlog(Releases(landed(spark, data_dir, release_lines=rows)), run_ts="2025-06-01 00:00:00")


def test_five_release_scenario(spark, data_dir):
    b = _scenario(spark, data_dir)
    out = {r["file_code"]: r for r in b.outcomes.collect()}
    assert out["25CLABQ1"]["status"] == "processed"
    assert (out["25CLABQ1"]["new"], out["25CLABQ1"]["updated"], out["25CLABQ1"]["unchanged"], out["25CLABQ1"]["total"]) == (6, 0, 0, 6)
    assert (out["25CLABQ2"]["new"], out["25CLABQ2"]["updated"], out["25CLABQ2"]["unchanged"], out["25CLABQ2"]["total"]) == (1, 2, 4, 7)
    assert (out["25CLABQ3"]["new"], out["25CLABQ3"]["updated"], out["25CLABQ3"]["unchanged"], out["25CLABQ3"]["total"]) == (1, 1, 5, 7)
    assert out["25CLABQ3V2"]["status"] == "duplicate_skipped"
    assert out["25CLABQ3V2"]["new"] is None
    assert (out["PFTEST26C"]["new"], out["PFTEST26C"]["total"]) == (3, 3)

    final = b.final
    assert final.count() == 11
    by_year = {r["procedure_fee_year"]: r["count"] for r in final.groupBy("procedure_fee_year").count().collect()}
    assert by_year == {2025: 8, 2026: 3}
    # no deletes: 86592 is absent from the third quarter but stays, with type code D
    row = final.where(F.col("procedure_code") == "86592").collect()[0]
    assert (str(row["fee_schd_price"]), row["fee_schd_type_code"]) == ("5.1300", "D")

    log = b.change_log()
    assert log.count() == 14
    updated = {
        (r["procedure_code"], str(r["old_price"]), str(r["new_price"]))
        for r in log.where(F.col("change_type") == "UPDATED").collect()
    }
    assert updated == {("83036", "12.8800", "13.1000"), ("86592", "5.1300", "5.1300"), ("87086", "10.4500", "10.9000")}

    ledger = {r["file_code"]: r["status"] for r in b.ledger_after().collect()}
    assert ledger["25CLABQ3V2"] == "duplicate_skipped"
    assert ledger["PFTEST26C"] == "processed"
