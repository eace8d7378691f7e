"""Carrier and locality coverage per stored year, on small built stores."""

from decimal import Decimal

from feeledger.operators import reports
from helpers import frame

P = Decimal("10.0000")


def test_new_kept_dropped_and_gap_years(spark, data_dir):
    rows = [
        # 2023: two localities of carrier 01 and one lab row (not physician).
        ("A1", "01", "10", "", 2023, P, P, "X"),
        ("A2", "01", "10", "26", 2023, P, P, "X"),
        ("A1", "01", "20", "", 2023, P, P, "X"),
        ("L1", "NA", "NA", "", 2023, P, None, None),
        # 2024: locality 20 gone, carrier 02 appears; the same code twice with two modifiers.
        ("A1", "01", "10", "", 2024, P, P, "X"),
        ("A1", "01", "10", "26", 2024, None, None, None),
        ("A1", "02", "99", "", 2024, P, P, "X"),
        # 2026: no 2025 rows, so everything is new and nothing is dropped into 2025 or 2027.
        ("A1", "02", "99", "", 2026, P, P, "X"),
    ]
    store = frame(spark, data_dir, "pricing_store", rows)
    got = sorted(tuple(r) for r in reports.carrier_coverage(store).collect())
    assert got == [
        (2023, "01", "10", 2, 2, 0, "new"),
        (2023, "01", "20", 1, 1, 0, "new"),
        (2024, "01", "10", 2, 1, 2, "kept"),
        (2024, "01", "20", 0, 0, 1, "dropped"),
        (2024, "02", "99", 1, 1, 0, "new"),
        (2026, "02", "99", 1, 1, 0, "new"),
    ]


def test_empty_store(spark, data_dir):
    store = frame(spark, data_dir, "pricing_store", [])
    assert reports.carrier_coverage(store).count() == 0
