from decimal import Decimal

from pyspark.sql import functions as F

from feeledger.functions.text import clean_date, clean_price, normalize_name, strip


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return {r["raw"]: r["out"] for r in df.select("raw", fn(F.col("raw")).alias("out")).collect()}


def test_clean_price_cases(spark):
    out = _one(
        spark,
        ["$1,234.50", "1e3", "-2", "", "n/a", "NA", "-", "(5)", "12d", "nan", "inf", "1_000", " 12.5000 ",
         "0.00005", "-0.00005", "100000000000000", "99999999999999.99", "0x1p3"],
        clean_price,
    )
    assert out["$1,234.50"] == Decimal("1234.5000")
    assert out["1e3"] == Decimal("1000.0000")
    assert out["-2"] == Decimal("-2.0000")
    assert out[" 12.5000 "] == Decimal("12.5000")
    # ties round away from zero
    assert out["0.00005"] == Decimal("0.0001")
    assert out["-0.00005"] == Decimal("-0.0001")
    assert out["99999999999999.99"] == Decimal("99999999999999.9900")
    for junk in ["", "n/a", "NA", "-", "(5)", "12d", "nan", "inf", "1_000", "100000000000000", "0x1p3"]:
        assert out[junk] is None, junk


def test_clean_date_cases(spark):
    out = _one(
        spark,
        ["1/5/2025", "01-05-2025", "20250105", "2025-1-5", "", "02/30/2025", "1/5/25", "2025115", "junk"],
        clean_date,
    )
    assert out["1/5/2025"] == "2025-01-05"
    assert out["01-05-2025"] == "2025-01-05"
    assert out["20250105"] == "2025-01-05"
    assert out["2025-1-5"] == "2025-01-05"
    assert out[""] is None
    for kept in ["02/30/2025", "1/5/25", "2025115", "junk"]:
        assert out[kept] == kept


def test_strip_and_normalize(spark):
    out = _one(spark, [" a\t", "　b\x1c", "\xa0c "], strip)
    assert out == {" a\t": "a", "　b\x1c": "b", "\xa0c ": "c"}
    edges = {"a": "a", "é": "é", "": "", " ": "", "a b": "a b", "a\x85": "a", "\u2003é": "é", "!a~\n": "!a~", "\x7f ": "\x7f", None: None}
    assert _one(spark, list(edges), strip) == edges
    names = _one(spark, ["HCPCS Code", "Non-Facility Price", "Mod_1", "Année"], normalize_name)
    assert names == {"HCPCS Code": "hcpcscode", "Non-Facility Price": "nonfacilityprice", "Mod_1": "mod1", "Année": "anne"}
    twice = _one(spark, list(names.values()), normalize_name)
    assert all(k == v for k, v in twice.items())
