"""The main rule of each catalog, merge and report job, on small tables made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from feeledger.operators import catalog as cat
from feeledger.operators import merge as mg
from feeledger.operators import reports as rp
from feeledger.operators.hashing import duplicate_files, release_order
from feeledger.plans.backlog import Releases
from helpers import landed

START = dt.datetime(2025, 1, 1)
HEADER = "HCPCS Code,Modifier,Description,Effective Date,Termination Date,Indicator,Price"
CATALOG = "source_file string, file_code string, description string, calendar_year int, quarter string, detail_url string, fetched_at timestamp, listing_pos int"


def lines(code, day, prices, path):
    body = [HEADER, *(f"{c},,Test,01/01/2025,,N,{p}" for c, p in prices)]
    return [(code, "CLFS", path, i, line, START + dt.timedelta(days=day)) for i, line in enumerate(body)]


def stored(code, price, year=2025):
    return (code, "NA", "NA", "", year, Decimal(price), None, "N")


@pytest.fixture(scope="module")
def releases(spark, data_dir):
    rows = (
        lines("25CLABQ1", 1, [("80053", "10.00"), ("81001", "2.00"), ("", "1.00"), ("82043", "x")], "q1.csv")
        + lines("25CLABQ1", 9, [("80053", "12.00"), ("83036", "7.00")], "q1-again.csv")
        + lines("25CLABQ2", 2, [("81001", "2.00"), ("80053", "10.00"), ("82043", "")], "q2.csv")
    )
    rows.append(("25CLABQ1", "CLFS", "q1.csv", 9, ",,,,,,", START + dt.timedelta(days=1)))
    return Releases(landed(spark, data_dir, release_lines=rows, pricing_store=[stored("80053", "9.0000"), stored("99999", "1.0000")]))


def test_rows_that_are_no_records_are_set_aside_with_their_text(releases):
    found = releases.text.rejected().collect()
    assert sorted((r["path"], r["row_ord"], r["reason"], r["raw"]) for r in found) == [
        ("q1.csv", 3, "empty_code", ",,Test,01/01/2025,,N,1.00"),
        ("q1.csv", 4, "bad_price", "82043,,Test,01/01/2025,,N,x"),
        ("q1.csv", 5, "blank", ",,,,,,"),
    ]
    # Records and rejected rows are read from one written table.
    assert set(releases.text.rejected().inputFiles()) == set(releases.text.table.inputFiles())
    assert sorted(r["row_ord"] for r in releases.text.records.where("path = 'q1.csv'").collect()) == [1, 2, 4]


def test_equal_content_is_a_duplicate_of_the_first_release_or_of_the_ledger(spark, releases):
    ordered = release_order(releases.text.units, releases.text.years, releases.catalog)
    ledger = spark.createDataFrame([], "status string, content_hash string")
    # An unreadable price and an empty one are the same record, and the order of different codes does not count.
    assert [tuple(r) for r in duplicate_files(ordered, releases.hashes, ledger).collect()] == [("q2.csv", "25CLABQ2", "25CLABQ1", "q1.csv")]
    seen = releases.hashes.where("path = 'q1.csv'").selectExpr("'processed' AS status", "content_hash")
    assert sorted(tuple(r) for r in duplicate_files(ordered, releases.hashes, seen).collect()) == [("q1.csv", "25CLABQ1", "ledger", None), ("q2.csv", "25CLABQ2", "ledger", None)]


def test_one_file_inserts_and_overwrites_but_never_deletes(releases):
    store = releases.landed.pricing_store
    after = mg.upsert_one(store, mg.merge_each(releases.text.records, store), "q1-again.csv")
    assert {r["procedure_code"]: str(r["fee_schd_price"]) for r in after.collect()} == {"80053": "12.0000", "83036": "7.0000", "99999": "1.0000"}


def test_versions_of_a_release_are_compared_in_landing_order(releases):
    found = {r["procedure_code"]: r for r in rp.release_diff(releases.records, releases.units).collect()}
    assert set(found) == {"80053", "81001", "82043", "83036"}
    assert {r["file_code"] for r in found.values()} == {"25CLABQ1"}


def test_requests_match_the_catalog_exactly_but_for_case(spark):
    catalog = spark.createDataFrame([("CLFS", "25CLABQ1", "d", 2025, "Q1", "u", START, 1), ("MPFS", "PFA", "d", 2025, None, "v", START, 1)], CATALOG)
    asked = [(1, "CLFS", "25clabq1"), (2, "CLFS", " 25CLABQ1"), (3, "CLFS", "PFA"), (4, "MPFS", "PFA")]
    found = cat.resolve_releases(spark.createDataFrame(asked, "request_id long, source_file string, requested_code string"), catalog)
    assert sorted((r["request_id"], r["file_code"], r["error"]) for r in found.collect()) == [(1, "25CLABQ1", None), (2, None, "not_found"), (3, None, "not_found"), (4, "PFA", None)]


def test_skipped_duplicates_stay_pending(spark):
    codes = ["A", "B", "C", "D"]
    catalog = spark.createDataFrame([("CLFS", c, "d", 2025, "Q1", "u", START, 1) for c in codes], CATALOG)
    ledger = spark.createDataFrame([("A", "processed"), ("B", "unavailable"), ("C", "duplicate_skipped")], "file_code string, status string")
    assert sorted(r["file_code"] for r in cat.pending_releases(catalog, ledger).collect()) == ["C", "D"]


def test_the_digest_lists_handled_releases_in_order(spark):
    schema = "file_code string, status string, order struct<year:int,file_code:string>"
    rows = [("B", "processed", (2024, "B")), ("A", "duplicate_skipped", (2025, "A")), ("C", "error", (2023, "C")), ("D", "unavailable", (2022, "D"))]
    found = rp.run_digest(spark.createDataFrame(rows, schema)).first()
    assert (found["n_handled"], found["codes"]) == (3, "D, B, A")
    nothing = rp.run_digest(spark.createDataFrame([], schema)).first()
    assert (nothing["n_handled"], nothing["codes"]) == (0, "") and nothing["message"] != found["message"]
