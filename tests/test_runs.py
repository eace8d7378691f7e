"""Runs that change nothing or start from nothing, and units that fail or land late."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

from feeledger import jobs
from feeledger.operators.reports import late_releases, release_notices
from feeledger.plans.backlog import Releases
from helpers import landed

ROW = ("80053", "NA", "NA", "", 2025, Decimal("10.5000"), None, "N")
YEARS = "procedure_fee_year int"


def test_an_archive_with_an_empty_data_file_is_an_error(spark, data_dir):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("data.csv", "")
    tables = landed(spark, data_dir, release_archives=[(1, "25CLABQ1", "CLFS", datetime(2025, 1, 1), content.getvalue())])
    found = Releases(tables).errors.select("unit", "unit_id", "error").collect()
    assert [tuple(r) for r in found] == [("archive", "1", "empty")]


def test_each_outcome_has_a_notice(spark):
    schema = "file_code string, status string, new long, updated long, unchanged long, total long, error string"
    rows = [("A", "processed", 1, 0, 0, 1, None), ("A", "error", None, None, None, None, "empty"), ("B", "unavailable", None, None, None, None, None)]
    found = release_notices(spark.createDataFrame(rows, schema))
    assert sorted((r["file_code"], r["kind"]) for r in found.collect()) == [("A", "error"), ("A", "new_data")]


def test_late_releases_match_a_count_over_all_pairs(spark):
    rng = random.Random(3)
    start = datetime(2025, 1, 1)
    units = [(i, f"{rng.randint(20, 26)}CLABQ{rng.randint(1, 4)}", "CLFS", start + timedelta(days=rng.randint(0, 30))) for i in range(60)]
    archives = spark.createDataFrame(units, "archive_id long, file_code string, source_file string, landed_at timestamp")
    lines = spark.createDataFrame([], "path string, file_code string, source_file string, landed_at timestamp")
    expected = {}
    for i, code, _, t in units:
        n = sum(u < t and other > code for _, other, _, u in units)
        if n:
            expected[str(i)] = n
    assert {r["unit_id"]: r["overtaken_by"] for r in late_releases(lines, archives).collect()} == expected


def test_a_named_release_gives_one_row(spark, data_dir):
    assert jobs.sync_release(spark, f"{data_dir}/sf0.001").count() == 1
