"""Store and ledger reports against their reference SQL, run in DuckDB."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from feeledger import jobs
from feeledger.operators import reports

CASES = {
    "total_rows": (jobs.total_rows, reports.TOTAL_ROWS_SQL),
    "rows_by_year": (jobs.rows_by_year, reports.ROWS_BY_YEAR_SQL),
    "totals_by_source": (jobs.totals_by_source, reports.TOTALS_BY_SOURCE_SQL),
    "ledger_history": (jobs.ledger_history, reports.LEDGER_HISTORY_SQL),
    "year_snapshot": (jobs.year_snapshot, reports.YEAR_SNAPSHOT_SQL),
    "locality_price_spread": (jobs.locality_price_spread, reports.LOCALITY_PRICE_SPREAD_SQL),
    "price_trend": (jobs.price_trend, reports.PRICE_TREND_SQL),
    "price_lookup": (jobs.price_lookup, reports.PRICE_LOOKUP_SQL),
    "carrier_coverage": (jobs.carrier_coverage, reports.CARRIER_COVERAGE_SQL),
}


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, name, sf):
    folder = os.path.join(data_dir, sf)
    job, sql = CASES[name]
    got = _rows(job(spark, folder).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("pricing_store", "ledger"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    assert got == expected
