"""First listing and first landing of each release, on pages and files built in the test (made up)."""

import datetime as dt

from feeledger.operators import catalog as cat
from helpers import frame

T0 = dt.datetime(2025, 1, 1)

LAB = (
    "<table><tr><td>Release</td><td>Notes</td><td>Calendar Year</td></tr>"
    '<tr><td><a href="/lab/25clabq1">25CLABQ1</a></td><td>Q1 prices</td><td>2025</td></tr>'
    '<tr><td><a href="/lab/25clabq2">25CLABQ2</a></td><td>Q2 prices</td><td>2025</td></tr></table>'
)

PHYS = """<html><body><table>
<tr><td><a href="/files/pfrev25a">PFREV25A</a></td><td>CY 2025 release</td></tr>
</table></body></html>"""


def _hours(h):
    return T0 + dt.timedelta(hours=h)


def test_timeline_states_and_gaps(spark, data_dir):
    pages = frame(
        spark,
        data_dir,
        "listing_pages",
        [
            (1, "CLFS", "https://x.test/lab", _hours(10), LAB),
            (2, "CLFS", "https://x.test/lab", _hours(0), LAB),
            (3, "MPFS", "https://x.test/pf", _hours(5), PHYS),
        ],
    )
    lines = frame(
        spark,
        data_dir,
        "release_lines",
        [
            # Two copies of one line and a later second file of the same release.
            ("25CLABQ1", "CLFS", "a.csv", 1, "x", _hours(30)),
            ("25CLABQ1", "CLFS", "a.csv", 1, "x", _hours(30)),
            ("25CLABQ1", "CLFS", "b.csv", 1, "x", _hours(50)),
            # Landed although no fetched page lists it.
            ("24CLABQ4", "CLFS", "c.csv", 1, "x", _hours(3)),
        ],
    )
    archives = frame(
        spark,
        data_dir,
        "release_archives",
        [(7, "PFREV25A", "MPFS", _hours(2), b"PK")],
    )
    got = {
        (r["source_file"], r["file_code"]): (r["n_listings"], r["gap_hours"], r["state"])
        for r in cat.release_timeline(pages, lines, archives).collect()
    }
    assert got == {
        ("CLFS", "25CLABQ1"): (2, 30.0, "landed"),
        ("CLFS", "25CLABQ2"): (2, None, "listed_only"),
        ("CLFS", "24CLABQ4"): (0, None, "unlisted"),
        ("MPFS", "PFREV25A"): (1, -3.0, "landed"),
    }
