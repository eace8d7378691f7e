import datetime as dt

from pyspark.sql import functions as F

from feeledger.operators.layout import Layout, ParsedLines, number_lines, split_cells
from feeledger.operators.records import standard_rows
from helpers import frame, landed

T = dt.datetime(2025, 1, 1)


def test_split_cells(spark):
    cases = [
        ('a,"b,c",d', ",", ["a", "b,c", "d"]),
        ('"say ""hi""",x', ",", ['say "hi"', "x"]),
        ("a,b,", ",", ["a", "b", ""]),
        (",a", ",", ["", "a"]),
        ("", ",", []),
        ("a|b|c", "|", ["a", "b", "c"]),
        ("a\tb", "\t", ["a", "b"]),
        ('x,y"z,w', ",", ["x", 'y"z', "w"]),
        (' a , b ', ",", [" a ", " b "]),
    ]
    df = spark.createDataFrame([(i, line, d) for i, (line, d, _) in enumerate(cases)], "i int, line string, d string")
    got = {r["i"]: r["cells"] for r in df.select("i", split_cells(F.col("line"), F.col("d")).alias("cells")).collect()}
    for i, (_, _, expected) in enumerate(cases):
        assert got[i] == expected, cases[i]


def _parsed(spark, data_dir, files):
    rows = []
    for path, (source, lines) in files.items():
        rows += [("X" + path, source, path, i * 10, line, T) for i, line in enumerate(lines)]
    d = landed(spark, data_dir, release_lines=rows)
    return ParsedLines(number_lines(d.release_lines), Layout(d.column_aliases))


def test_sniff_header_and_bindings(spark, data_dir):
    preamble20 = ["note"] * 20
    files = {
        "pipe": ("CLFS", ["HCPCS|MOD|PRICE", "80053||14.24", "81001||3.51"]),
        "prose": ("CLFS", ["Notes, in dollars; see layout", "HCPCS\tPRICE", "80053\t1.00"]),
        "row20": ("CLFS", preamble20 + ["Code,Rate,Price", "80053,1,2"]),
        "row19": ("CLFS", ["x"] * 19 + ["Code,Rate,Price", "80053,1,2"]),
        "noheader": ("MPFS", ["99213,10112,00,,92.34,61.12,A"]),
    }
    p = _parsed(spark, data_dir, files)
    delim = {r["path"]: r["delimiter"] for r in p.delimiters.collect()}
    assert delim["pipe"] == "|"
    assert delim["prose"] == ","  # a prose line among the first five defeats every candidate
    headers = {r["path"]: (r["header_row"], r["data_start"]) for r in p.headers.collect()}
    assert headers["pipe"] == (0, 1)
    assert headers["row19"] == (19, 20)
    assert headers["row20"] == (None, 0)  # row 20 is never a header
    binds = {(r["path"], r["field"]): (r["position"], r["origin"]) for r in p.bindings.collect()}
    assert binds[("row19", "price")] == (1, "header")  # "Rate" is the leftmost price alias
    assert binds[("noheader", "non_facility_price")] == (4, "fallback")
    assert ("row19", "modifier") not in binds
    valid = {(r["path"], r["row_ord"]): r["values"] for r in p.valid.collect()}
    assert valid[("row19", 20)]["price"] == "1"
    assert valid[("noheader", 0)]["carrier_id"] == "10112"


def test_numbering_dedups_copies_and_is_gap_free(spark, data_dir):
    rows = [("F", "CLFS", "p", n, f"l{n}", T) for n in (5, 100, 7, 100, 70000, 3)]
    lines = number_lines(frame(spark, data_dir, "release_lines", rows))
    got = sorted((r["row_ord"], r["line"]) for r in lines.collect())
    assert got == [(0, "l3"), (1, "l5"), (2, "l7"), (3, "l100"), (4, "l70000")]


def test_each_line_is_split_once(spark, data_dir):
    parsed = _parsed(spark, data_dir, {"lab": ("CLFS", ["HCPCS,MOD,PRICE", "80053, 26 ,14.24"])})
    assert [r["values"]["modifier"] for r in parsed.valid.collect()] == ["26"]
    plan = parsed.valid._jdf.queryExecution().optimizedPlan().toString()
    # One pattern for each of three delimiters.
    assert plan.count("regexp_extract_all(") == 3


def test_records_are_made_without_a_map_of_all_fields(spark, data_dir):
    lines = ["HCPCS,MOD,PRICE", "80053, 26 ,$14.24", " , ,", ",x,1", "80054,,free", "80055"]
    rows = standard_rows(_parsed(spark, data_dir, {"lab": ("CLFS", lines)}).data.withColumn("year", F.lit(2025)))
    got = [tuple(r) for r in rows.orderBy("row_ord").select("procedure_code", "pcd_modifier", F.col("fee_schd_price").cast("string"), "issue", "raw").collect()]
    assert got == [
        ("80053", "26", "14.2400", "none", None),
        ("", "", None, "blank", " , ,"),
        ("", "X", "1.0000", "empty_code", ",x,1"),
        ("80054", "", None, "bad_price", "80054,,free"),
        ("80055", "", None, "none", None),
    ]
    # For each line, building the map takes longer than all else.
    assert "map_from_entries(" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_lines_are_left_out_while_numbering(spark):
    rows = [("A", "CLFS", "a.csv", None, n, f"line {n}") for n in (70_000, 3, 3, 9, 70_000, 3)]
    numbered = number_lines(spark.createDataFrame(rows, "file_code string, source_file string, path string, landed_at timestamp, line_no long, line string"))
    assert sorted((r["row_ord"], r["line"]) for r in numbered.collect()) == [(0, "line 3"), (1, "line 9"), (2, "line 70000")]
    # Grouping whole lines to drop repeats costs as much as parsing them.
    assert "first(line" not in numbered._jdf.queryExecution().toString()
