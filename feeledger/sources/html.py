"""HTML pages to table rows and anchors.

Fetched listing and detail pages are stored as raw HTML strings.  Spark has no
HTML reader (``xpath`` needs well-formed XML), so each page is tokenized once
on the executors with the standard library parser inside ``mapInPandas``.  The
parser only exposes structure (rows, cells, text nodes, anchors); every rule
about which row is a release and what its fields are is a Spark expression in
``feeledger.operators.catalog``.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

ROW_SCHEMA = (
    "page_id long, table_ids array<int>, row_in_table array<int>, tr_pos int, "
    "cells array<struct<tag:string,texts:array<string>>>, "
    "href string, link_texts array<string>"
)
ANCHOR_SCHEMA = "page_id long, anchor_pos int, href string, texts array<string>"


class _Tree(HTMLParser):
    """Collects table rows, cells and anchors in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[int] = []
        self.table_rows: dict[int, int] = {}
        self.n_tables = 0
        self.trs: list[dict] = []
        self.open_trs: list[dict] = []
        self.open_cells: list[dict] = []
        self.anchors: list[dict] = []
        self.open_anchors: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(self.n_tables)
            self.table_rows[self.n_tables] = 0
            self.n_tables += 1
        elif tag == "tr":
            row = {
                "table_ids": list(self.tables),
                "row_in_table": [self.table_rows[t] for t in self.tables],
                "tr_pos": len(self.trs),
                "cells": [],
                "href": None,
                "link_texts": None,
            }
            for t in self.tables:
                self.table_rows[t] += 1
            self.trs.append(row)
            self.open_trs.append(row)
        elif tag in ("td", "th"):
            cell = {"tag": tag, "texts": []}
            if self.open_trs:
                self.open_trs[-1]["cells"].append(cell)
            self.open_cells.append(cell)
        elif tag == "a":
            href = dict(attrs).get("href") if any(k == "href" for k, _ in attrs) else None
            anchor = {"href": href, "texts": []}
            self.anchors.append(anchor)
            self.open_anchors.append(anchor)
            if href is not None:
                for row in self.open_trs:
                    if row["href"] is None:
                        row["href"] = href
                        row["link_texts"] = anchor["texts"]

    def handle_endtag(self, tag):
        stack = {
            "table": self.tables,
            "tr": self.open_trs,
            "td": self.open_cells,
            "th": self.open_cells,
            "a": self.open_anchors,
        }.get(tag)
        if stack:
            stack.pop()

    def handle_data(self, data):
        text = data.strip()
        if not text:
            return
        for cell in self.open_cells:
            cell["texts"].append(text)
        for anchor in self.open_anchors:
            anchor["texts"].append(text)


def _parse(html: str | None) -> _Tree:
    tree = _Tree()
    if html:
        tree.feed(html)
        tree.close()
    return tree


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for row in _parse(html).trs:
                out.append({"page_id": page_id, **row})
        yield pd.DataFrame(out, columns=["page_id", "table_ids", "row_in_table", "tr_pos", "cells", "href", "link_texts"])


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, a in enumerate(_parse(html).anchors):
                out.append({"page_id": page_id, "anchor_pos": pos, "href": a["href"], "texts": a["texts"]})
        yield pd.DataFrame(out, columns=["page_id", "anchor_pos", "href", "texts"])


def table_rows(pages: DataFrame) -> DataFrame:
    """Every ``tr`` of every page with its cells' text nodes and first link.

    ``table_ids`` lists the enclosing tables (document order) and
    ``row_in_table`` the row's 0-based position in each of them; ``tr_pos`` is
    the row's position among all rows of the page.  Text nodes are stripped
    and empty ones dropped; ``href`` is the first anchor with an ``href``
    attribute inside the row.
    """
    return pages.select("page_id", "html").mapInPandas(_rows, ROW_SCHEMA)


def anchors(pages: DataFrame) -> DataFrame:
    """Every anchor of every page in document order: href (or NULL) and texts."""
    return pages.select("page_id", "html").mapInPandas(_anchors, ANCHOR_SCHEMA)
