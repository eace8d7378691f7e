from decimal import Decimal

from feeledger.operators import hashing
from feeledger.operators.hashing import content_hash

SCHEMA = (
    "path string, file_code string, row_ord long, procedure_code string, mdcr_carrier_id string, "
    "mdcr_fee_schd_id string, pcd_modifier string, fee_schd_price decimal(18,4), "
    "pos_fee_schd_price decimal(18,4), fee_schd_type_code string"
)


def test_fingerprint_law(spark):
    one, two, three = Decimal(1), Decimal(2), Decimal(3)
    a = [("99213", "1", "01", "", one, None, "A"), ("99213", "1", "02", "", two, None, "A"), ("80053", "NA", "NA", "", three, None, "N")]
    files = {
        "base": a,
        "codes_reordered": [a[2], a[0], a[1]],
        "localities_swapped": [a[1], a[0], a[2]],
        "row_repeated": a + [a[2]],
        "null_vs_empty": a[:2] + [("80053", "NA", "NA", "", three, None, None)],
        "empty_type": a[:2] + [("80053", "NA", "NA", "", three, None, "")],
    }
    rows = [(p, "F", i, *r) for p, rs in files.items() for i, r in enumerate(rs)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    h = {r["path"]: r["content_hash"] for r in content_hash(df).collect()}
    assert h["base"] == h["codes_reordered"]
    assert h["base"] != h["localities_swapped"]
    assert h["base"] != h["row_repeated"]
    assert h["null_vs_empty"] != h["empty_type"]


def test_long_files_are_ranked_in_stretches(spark, monkeypatch):
    rows = [("long", "F", i, f"9921{i % 2}", "1", str(i), "", Decimal(i), None, "A") for i in range(10)]
    df = spark.createDataFrame([*rows, ("short", *rows[0][1:])], SCHEMA).repartition(3)
    whole = sorted(content_hash(df).collect())
    monkeypatch.setattr(hashing, "RANK_ROWS", 3)
    assert sorted(content_hash(df).collect()) == whole
    assert [r["n_records"] for r in whole] == [10, 1]
    # Fingerprints are kept in ledgers, so they must stay as they are.
    assert whole[1]["content_hash"] == "f7980db1664d706fab57256bdb0c87bb319939c7ec5a12101a6c434f762f8b4c"
