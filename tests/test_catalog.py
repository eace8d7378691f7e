"""Listing and detail page rules on HTML built in the test (pages are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from feeledger.functions.urls import resolve_url
from feeledger.operators import catalog as cat
from helpers import frame

T = dt.datetime(2025, 1, 1)

LAB_ROWS = [
    ("<b>Release</b>", "Notes", "Calendar Year"),
    ('<a href="/lab/28clabq4">28CLABQ4</a>', "<i>Description</i> Winter prices, Q4; has 57 records", "<i>Calendar Year</i>2028"),
    ('<a href="lab/28clabq3">28clabq3</a>', "Autumn prices, Q3", "2028"),
    ('<a href="/notes/7">NEWS</a>', "Office closed", "2028"),
    ('<a href="/lab/cr0001">CR0001</a>', "Draft", "Pending"),
    ("To follow", "Nothing to fetch yet", "2027"),
]
LAB_PAGE = "<table><tr><td>Search</td></tr></table><table>{}</table>".format(
    "".join("<tr>{}</tr>".format("".join(f"<td>{cell}</td>" for cell in row)) for row in LAB_ROWS)
)

PHYS_PAGE = """<html><body><table>
<tr><td><a href="//cdn.example.test/pfrev26a.zip">PFREV26A.zip</a></td><td>CY 2026 release</td></tr>
<tr><td><a href="/files/pfrev26a">PFREV26A</a></td><td>again 2025</td></tr>
<tr><td><a href="https://other.test/x">PFALL25</a></td><td>n/a</td></tr>
<tr><th><a href="/h">HEADER</a></th></tr>
</table></body></html>"""


def _pages(spark, data_dir):
    return frame(
        spark,
        data_dir,
        "listing_pages",
        [(1, "CLFS", "https://x.test/lab", T, LAB_PAGE), (2, "MPFS", "https://x.test/pf", T, PHYS_PAGE)],
    )


def test_lab_catalog(spark, data_dir):
    rows = cat.clfs_catalog(_pages(spark, data_dir)).orderBy("listing_pos").collect()
    got = [(r["file_code"], r["calendar_year"], r["quarter"], r["detail_url"], r["listing_pos"]) for r in rows]
    assert got == [
        ("28CLABQ4", 2028, "Q4", "https://fees.example-agency.test/lab/28clabq4", 1),
        ("28CLABQ3", 2028, "Q3", "https://fees.example-agency.test/lab/28clabq3", 2),
    ]
    assert rows[0]["description"].startswith("Winter prices")
    pricing = {r["file_code"]: r["is_pricing"] for r in cat.pricing_releases(_pages(spark, data_dir)).collect()}
    assert pricing == {"28CLABQ4": True, "28CLABQ3": True, "NEWS": False}


def test_physician_catalog(spark, data_dir):
    rows = cat.mpfs_catalog(_pages(spark, data_dir)).orderBy("listing_pos").collect()
    got = [(r["file_code"], r["calendar_year"], r["detail_url"]) for r in rows]
    assert got == [
        ("PFREV26A", 2026, "https://cdn.example.test/pfrev26a.zip"),
        ("PFALL25", None, "https://other.test/x"),
    ]
    first = {r["file_code"]: (r["listing_pos"], r["occurrences"]) for r in cat.first_listing_per_code(_pages(spark, data_dir)).collect()}
    assert first["PFREV26A"] == (0, 2)


def test_resolve_url(spark):
    cases = {
        "/a/b.zip": "https://fees.example-agency.test/a/b.zip",
        "a/./b/../c.zip?x=1#f": "https://fees.example-agency.test/a/c.zip?x=1#f",
        "//host/x": "https://host/x",
        "http://h/x": "http://h/x",
        "/../a": "https://fees.example-agency.test/a",
        "": "https://fees.example-agency.test",
    }
    df = spark.createDataFrame([(k,) for k in cases], "href string")
    got = {r["href"]: r["url"] for r in df.select("href", resolve_url(F.col("href")).alias("url")).collect()}
    assert got == cases


def test_fetch_outcomes(spark, data_dir):
    detail = frame(spark, data_dir, "detail_pages", [
        (1, "26CLABQ1", "CLFS", "u", T, 200, '<a href="/license/ama?file=/f/26clabq1.zip">x</a><a href="/f/26clabq1.zip">y</a>'),
        (2, "CR5362", "CLFS", "u", T, 200, '<a href="/f/readme.pdf">x</a>'),
        (3, "PFREV26A", "MPFS", "u", T, 404, None),
        (4, "PFREV26B", "MPFS", "u", T, 200, '<a href="/f/pfrev26b.zip?dl=1">x</a>'),
    ])
    downloads = frame(spark, data_dir, "downloads", [
        (1, "26CLABQ1", "CLFS", "direct", "u", 200, "application/octet-stream", b"PK\x03\x04", 10, T),
        (2, "PFREV26B", "MPFS", "direct", "u", 200, "text/html", b"<html>", 10, T),
    ])
    out = {r["file_code"]: r["outcome"] for r in cat.fetch_outcomes(detail, downloads).collect()}
    assert out == {"26CLABQ1": "ok", "CR5362": "unavailable", "PFREV26A": "unavailable", "PFREV26B": "error"}
    links = {r["file_code"]: (r["zip_url"], r["gated"]) for r in cat.archive_links(detail).collect()}
    assert links["26CLABQ1"] == ("https://fees.example-agency.test/license/ama?file=/f/26clabq1.zip", True)
    assert links["CR5362"] == (None, False)
