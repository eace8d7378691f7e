"""Delimited-file layout: line numbering, delimiter, cells, header and bindings.

Every landed file may use its own delimiter, preamble, header names and column order.  All files are handled
in one job: a first pass looks at the first lines of each file only and decides its layout, and the decisions, one
row per file, are brought to the lines in a single pass over them.

Line numbering is the one place where a whole file would naturally land in a single task (``row_number`` over the
path).  Numbering fixed-width buckets of the ordering key apart from each other and adding the sizes of earlier
buckets avoids that, so a file that holds a large share of all lines is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.text import normalize_name, strip
from feeledger.schema import CODE_FIELD, FIELDS
from feeledger.storage import materialize

# Width of the ordering-key buckets used for skew-safe numbering.  A bucket
# never holds more than this many distinct keys of one group.
RANK_BUCKET = 1 << 16
# Lines looked at when sniffing the delimiter, and rows searched for a header.
SNIFF_LINES = 5
# Up to so many files, their layouts (some 500 bytes each) are sent to every executor; beyond, they are joined by
# path and one of so many parts of a file.
BROADCAST_FILES = 100_000
SPREAD = 64
HEADER_SEARCH_ROWS = 20
# Candidate delimiters in order of preference, with their regex escapes.
DELIMITERS = [(",", ","), ("\t", "\\t"), ("|", "\\|")]


def dense_rank_within(
    df: DataFrame, group: list[str], order: str | list[str], out: str, distinct: bool = False
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``group``.

    Rows are ordered by ``order`` (one column or several; the first must be
    numeric).  Rows are bucketed by ``first order column div RANK_BUCKET``;
    each bucket is numbered on its own and shifted by the number of rows in
    earlier buckets of the same group, so no group is numbered by one task.
    A bucket holds at most ``RANK_BUCKET`` rows when the first order column
    is unique within the group.  With ``distinct``, rows equal in the group
    and order columns count once.

    The rows are shuffled once, on (group, bucket): de-duplication, the
    in-bucket numbering and the bucket sizes all use that partitioning, and
    the small table of bucket offsets is brought to it for the final join.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    b = "_rank_bucket"
    with_b = df.withColumn(b, F.floor(F.col(order_cols[0]) / F.lit(RANK_BUCKET)).cast("long")).repartition(
        *group, b
    )
    if distinct:
        with_b = with_b.dropDuplicates([*group, b, *order_cols])
    local = with_b.withColumn(
        "_rank_local",
        F.row_number().over(Window.partitionBy(*group, b).orderBy(*order_cols)) - 1,
    )
    counts = local.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *group,
        b,
        (
            F.sum("_n").over(
                Window.partitionBy(*group)
                .orderBy(b)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_rank_offset"),
    )
    return (
        local.join(offsets, [*group, b], "left")
        .withColumn(out, (F.coalesce(F.col("_rank_offset"), F.lit(0)) + F.col("_rank_local")).cast("long"))
        .drop(b, "_rank_local", "_rank_offset")
    )


FILE = ["path", "file_code", "source_file"]


def line_buckets(release_lines: DataFrame) -> DataFrame:
    """How many distinct lines each file has in each bucket of line numbers: ``FILE``, ``bucket``, ``n``, ``landed_at``.

    Line numbers are marked in bitmaps where they are read, so the lines themselves are neither read nor moved.
    """
    marks = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")))
    return release_lines.groupBy(*FILE, F.bitmap_bucket_number("line_no").alias("bucket")).agg(marks.alias("n"), F.max("landed_at").alias("landed_at"))


def number_lines(release_lines: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Landed lines to ``(file_code, source_file, path, landed_at, row_ord, line)``.

    Exact repeated rows (same path and line number) count once; ``row_ord`` is the gap-free 0-based position of the
    line within its path.  The lines are moved once, by path and bucket.
    """
    buckets = line_buckets(release_lines) if buckets is None else buckets
    earlier = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.groupBy("path", "bucket").agg(F.sum("n").alias("n")).select("path", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    lines = release_lines.select(*FILE, "landed_at", "line_no", "line", F.bitmap_bucket_number("line_no").alias("bucket"))
    own = Window.partitionBy("path", "bucket").orderBy("line_no")
    placed = lines.repartition("path", "bucket").withColumns({"within": F.dense_rank().over(own) - 1, "before": F.lag("line_no").over(own)})
    # Of repeated rows the first in order is kept.
    once = placed.where(F.col("before").isNull() | (F.col("before") != F.col("line_no")))
    return once.join(offsets, ["path", "bucket"]).select("file_code", "source_file", "path", "landed_at", (F.col("offset") + F.col("within")).cast("long").alias("row_ord"), "line")


def files_of(buckets: DataFrame) -> DataFrame:
    """One row per landed file: ``FILE``, ``landed_at`` and its number of ``lines``."""
    return buckets.groupBy(*FILE).agg(F.max("landed_at").alias("landed_at"), F.sum("n").cast("long").alias("lines"))


def first_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``files`` with ``head``, an array of each one's first ``HEADER_SEARCH_ROWS`` lines (``line_no``, ``line``).

    Only low line numbers are read.  Numbers can have gaps, so the limit rises until no file lacks a line.
    """
    limit = 4 * HEADER_SEARCH_ROWS
    while True:
        near = lines.where(F.col("line_no") <= limit).groupBy("path").agg(F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("near"))
        head = F.slice(F.coalesce("near", F.array().cast("array<struct<line_no:bigint,line:string>>")), 1, HEADER_SEARCH_ROWS).alias("head")
        heads = materialize(files.join(near, "path", "left").select(*files.columns, head))
        if heads.where(F.size("head") < F.least("lines", F.lit(HEADER_SEARCH_ROWS))).isEmpty():
            return heads
        limit = min(limit * 64, (1 << 63) - 1)


def with_file(lines: DataFrame, per_file: DataFrame, few: bool) -> DataFrame:
    """Bring one row per ``path`` to that file's lines, without moving all lines of a file to one task.

    ``few``: there are no more than ``BROADCAST_FILES`` files.
    """
    if few:
        return lines.join(F.broadcast(per_file), "path")
    spread = per_file.select("*", F.explode(F.array(*map(F.lit, range(SPREAD)))).alias("_part"))
    return lines.withColumn("_part", F.pmod(F.floor(F.col("row_ord") / RANK_BUCKET), F.lit(SPREAD)).cast("int")).join(spread, ["path", "_part"]).drop("_part")


def _outside_quotes(line: Column) -> Column:
    return F.regexp_replace(line, '"[^"]*"', "")


def sniff_delimiter(head: Column) -> Column:
    """The delimiter of a file from its first lines.

    From the first ``SNIFF_LINES`` lines, a candidate qualifies when its count outside quoted spans is positive and
    equal on every non-empty sample line.  The first qualifying candidate of comma, tab, pipe wins; comma otherwise.
    """
    sample = F.filter(F.transform(F.slice(head, 1, SNIFF_LINES), lambda x: x["line"]), lambda line: F.length(line) > 0)
    bare = F.transform(sample, _outside_quotes)
    counted = lambda escaped: F.transform(bare, lambda line: F.length(line) - F.length(F.regexp_replace(line, escaped, "")))
    choice = F.lit(",")
    for delimiter, escaped in reversed(DELIMITERS):
        counts = counted(escaped)
        choice = F.when((F.array_min(counts) > 0) & (F.array_min(counts) == F.array_max(counts)), F.lit(delimiter)).otherwise(choice)
    return choice


def _split_with(line: Column, esc: str) -> Column:
    # The line is prefixed with its delimiter so that every cell token starts
    # with one; a token is either a quoted cell (doubled quotes inside, text
    # after the closing quote kept) or a run of non-delimiter characters.
    pattern = f'{esc}("(?:[^"]++|"")*+"?[^{esc}]*+|[^{esc}]*+)'
    d = {"\\t": "\t", "\\|": "|", ",": ","}[esc]
    return F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(pattern), 1)


def _unquote(cell: Column) -> Column:
    inner = F.regexp_extract(cell, r'(?s)^"((?:[^"]++|"")*+)"?(.*)$', 1)
    tail = F.regexp_extract(cell, r'(?s)^"((?:[^"]++|"")*+)"?(.*)$', 2)
    return F.when(
        F.startswith(cell, F.lit('"')), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)
    ).otherwise(cell)


def split_cells(line: Column, delimiter: Column) -> Column:
    """Split a line into cells on its delimiter, honouring ``"`` quoting.

    An empty line gives an empty array; a trailing delimiter gives a trailing
    empty cell; cells are not trimmed.
    """
    tokens = F.lit(None).cast("array<string>")
    plain = tokens
    for d, esc in reversed(DELIMITERS):
        chosen = delimiter == F.lit(d)
        tokens = F.when(chosen, _split_with(line, esc)).otherwise(tokens)
        plain = F.when(chosen, F.split(line, esc)).otherwise(plain)
    return (
        F.when(line == F.lit(""), F.array().cast("array<string>"))
        .when(F.contains(line, F.lit('"')), F.transform(tokens, _unquote))
        .otherwise(plain)
    )


def normalized_cells(cells: Column) -> Column:
    return F.transform(cells, normalize_name)


@dataclass
class Layout:
    """The alias vocabulary: per source, field, normalized alias and fallback."""

    aliases: DataFrame

    @property
    def vocabulary(self) -> DataFrame:
        """One row per source: ``fields`` (name, aliases and fallback position) and the aliases of the code field."""
        fields = self.aliases.groupBy("source_file", "field").agg(
            F.collect_set("alias").alias("aliases"), F.max("fallback_position").cast("int").alias("fallback"), F.bool_or("required").alias("required")
        )
        return fields.groupBy("source_file").agg(
            F.array_sort(F.collect_list(F.struct("field", "aliases", "fallback"))).alias("fields"),
            F.flatten(F.collect_list(F.when(F.col("required"), F.col("aliases")))).alias("code_aliases"),
        )


def file_layouts(heads: DataFrame, layout: Layout) -> DataFrame:
    """The whole layout of each file in one row, from its first lines.

    * ``delimiter``;
    * ``header_row``, the first of these lines that holds an alias of the code field, or NULL, with its normalized
      ``names``; the data start at ``data_start``, after the line numbered ``header_line``;
    * ``binds``, every field of the source with its ``position``: the leftmost column whose name is one of its aliases.
      A file without a header takes the configured positions (not NULL and at least 0) instead; the two are never
      mixed field by field.  An unbound field has position NULL.
    """
    known = heads.join(F.broadcast(layout.vocabulary), "source_file").withColumn("delimiter", sniff_delimiter(F.col("head")))
    cells = F.transform("head", lambda x: normalized_cells(split_cells(x["line"], F.col("delimiter"))))
    known = known.withColumn("cells", cells)
    found = F.array_position(F.transform("cells", lambda c: F.arrays_overlap(c, F.col("code_aliases"))), True)
    known = known.withColumn("header_row", F.when(found > 0, found - 1)).withColumn("names", F.get("cells", F.col("header_row").cast("int")))
    leftmost = lambda f: F.array_min(F.filter(F.transform("names", lambda name, i: F.when(F.array_contains(f["aliases"], name), i)), lambda i: i.isNotNull()))
    position = lambda f: F.when(F.col("header_row").isNotNull(), leftmost(f)).when(f["fallback"] >= 0, f["fallback"])
    return known.select(
        *FILE,
        "lines",
        "delimiter",
        "header_row",
        "names",
        F.coalesce(F.col("header_row") + 1, F.lit(0)).cast("long").alias("data_start"),
        F.get("head", F.col("header_row").cast("int"))["line_no"].alias("header_line"),
        F.transform("fields", lambda f: F.struct(f["field"].alias("field"), position(f).cast("int").alias("position"))).alias("binds"),
    )


def positions(binds: Column) -> Column:
    """The position of each of ``FIELDS`` as a struct, which is read faster than an array is searched."""
    position = lambda name: F.get(F.filter(binds, lambda b: b["field"] == name), F.lit(0))["position"]
    return F.struct(*[position(name).alias(name) for name in FIELDS])


def text_at(position: Column) -> Column:
    """The stripped cell at a position ('' when it is NULL or beyond the row)."""
    return F.coalesce(strip(F.get("cells", position)), F.lit(""))


def field(name: str) -> Column:
    """The stripped cell bound to ``name`` ('' when the field is unbound)."""
    return text_at(F.col("at")[name])


def data_rows(lines: DataFrame, per_file: DataFrame, few: bool) -> DataFrame:
    """Lines at or after each file's data start, with their cells, and ``year`` if the files have one.

    ``at`` holds the positions of ``FIELDS``, from which ``field`` takes single values.  ``values`` maps every field of
    the source to its stripped cell; an unbound field or a position beyond the row gives ``''``.  Building the map takes
    longer than all else, so it is for those who want every field.
    """
    year = [c for c in per_file.columns if c == "year"]
    layouts = per_file.select("path", "delimiter", "data_start", "binds", positions(F.col("binds")).alias("at"), *year)
    joined = with_file(lines, layouts, few).where(F.col("row_ord") >= F.col("data_start"))
    # A generator is worked out once for each line.  As a plain column, the cells could be split anew for every field.
    cells = F.explode(F.array(split_cells(F.col("line"), F.col("delimiter")))).alias("cells")
    split = joined.select("file_code", "source_file", "path", "landed_at", "row_ord", "delimiter", "binds", "at", cells, *year)
    value = lambda b: F.struct(b["field"].alias("key"), text_at(b["position"]).alias("value"))
    return split.withColumn("values", F.map_from_entries(F.transform("binds", value))).drop("binds")


def valid_rows(data: DataFrame) -> DataFrame:
    """Data rows with a non-empty code.  Blank rows have none."""
    return data.where(field(CODE_FIELD) != F.lit(""))


@dataclass
class ParsedLines:
    """Landed lines of many files and the layout of each.

    ``numbered`` has ``file_code, source_file, path, landed_at, row_ord, line`` (from ``number_lines`` or from unpacked
    archives).  ``lines`` are the same with their ``line_no``, not numbered yet, for looking at some files only, and
    ``files`` has a row for each; both are taken from the numbered lines unless given.  The layouts are stored;
    whatever holds a row per line is worked out in one pass where it is used.
    """

    numbered: DataFrame
    layout: Layout
    lines: DataFrame | None = None
    files: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.lines is None:
            self.lines = self.numbered.withColumn("line_no", F.col("row_ord"))
        if self.files is None:
            self.files = materialize(self.numbered.groupBy(*FILE).agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("lines")))

    @cached_property
    def few(self) -> bool:
        return self.files.count() <= BROADCAST_FILES

    @cached_property
    def per_file(self) -> DataFrame:
        return materialize(file_layouts(first_lines(self.lines, self.files), self.layout))

    @property
    def delimiters(self) -> DataFrame:
        return self.per_file.select("path", "file_code", "delimiter")

    @property
    def headers(self) -> DataFrame:
        return self.per_file.select("path", "source_file", "header_row", "data_start")

    @property
    def names(self) -> DataFrame:
        return self.per_file.where(F.col("header_row").isNotNull()).select("path", "header_row", "names")

    @property
    def bindings(self) -> DataFrame:
        """Bound fields: ``path, field, position`` and whether the ``origin`` is the header or the fallback."""
        origin = F.when(F.col("header_row").isNull(), "fallback").otherwise("header").alias("origin")
        return self.per_file.select("path", F.inline("binds"), origin).where(F.col("position").isNotNull())

    @property
    def header_bindings(self) -> DataFrame:
        return self.bindings.where("origin = 'header'").drop("origin")

    @property
    def rows(self) -> DataFrame:
        """Every line split into cells."""
        return with_file(self.numbered, self.delimiters.select("path", "delimiter"), self.few).withColumn("cells", split_cells(F.col("line"), F.col("delimiter"))).drop("line")

    @property
    def data(self) -> DataFrame:
        return data_rows(self.numbered, self.per_file, self.few)

    @property
    def valid(self) -> DataFrame:
        return valid_rows(self.data)
