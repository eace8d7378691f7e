import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeledger.operators.merge import merge_counts, merge_each, summarize_chunks
from feeledger.plans.backlog import apply_in_order, change_rows, unit_counts
from feeledger.schema import KEY, PAYLOAD, PRICING_SCHEMA
from feeledger.storage import materialize

A = (Decimal("1.0000"), None, "A")
B = (Decimal("2.0000"), None, "A")
C = (Decimal("3.0000"), Decimal("1.0000"), "A")
A_NULL = (None, None, "A")
ALL_NULL = (None, None, None)

# (stored payload or None, rows of the file, expected final payload, new, updated, unchanged, total)
CASES = {
    "c1": (None, [A, B], B, 1, 0, 0, 2),
    "c2": (A, [A, A], A, 0, 0, 2, 2),
    "c3": (A, [A, B], B, 0, 1, 1, 2),
    "c4": (A, [B, A], B, 0, 1, 0, 2),
    "c5": (A, [B, C, A], C, 0, 1, 0, 3),
    "c6": (A, [A_NULL], A_NULL, 0, 1, 0, 1),
    "c7": (ALL_NULL, [ALL_NULL], ALL_NULL, 0, 0, 1, 1),
}

RECORD_SCHEMA = (
    "path string, file_code string, row_ord long, procedure_code string, mdcr_carrier_id string, "
    "mdcr_fee_schd_id string, pcd_modifier string, procedure_fee_year int, "
    "fee_schd_price decimal(18,4), pos_fee_schd_price decimal(18,4), fee_schd_type_code string"
)


def _key(code):
    return (code, "NA", "NA", "", 2025)


@pytest.mark.parametrize("chunk_rows", [1, 2, 16384])
def test_merge_cases(spark, chunk_rows):
    records, store = [], []
    for case, (stored, rows, *_rest) in CASES.items():
        if stored is not None:
            store.append(_key(case) + stored)
        for i, p in enumerate(rows):
            records.append((case, case, i) + _key(case) + p)
    rec = spark.createDataFrame(records, RECORD_SCHEMA)
    st = spark.createDataFrame(store, PRICING_SCHEMA)
    merged = merge_each(rec, st, chunk_rows=chunk_rows)
    counts = {r["path"]: r for r in merge_counts(merged, rec.select("path", "file_code").distinct()).collect()}
    winners = {r["path"]: r for r in merged.collect()}
    for case, (stored, rows, final, new, updated, unchanged, total) in CASES.items():
        c = counts[case]
        assert (c["new"], c["updated"], c["unchanged"], c["total"]) == (new, updated, unchanged, total), case
        w = winners[case]
        result = tuple(w["winner"]) if w["change"] else stored
        assert result == final, case


def _simulate(store, units):
    """Apply units one by one: per key, the last row differing from the state before the unit."""
    state = dict(store)
    per_unit = []
    for seq, rows in units:
        before = dict(state)
        by_key = {}
        for _, key, p in sorted(rows, key=lambda r: r[0]):
            by_key.setdefault(key, []).append(p)
        new = updated = unchanged = total = 0
        for key, ps in by_key.items():
            total += len(ps)
            if key not in before:
                state[key] = ps[-1]
                new += 1
                continue
            s = before[key]
            diff = [p for p in ps if p != s]
            if diff:
                state[key] = diff[-1]
                updated += 1
                first_diff = next(i for i, p in enumerate(ps) if p != s)
                unchanged += first_diff
            else:
                unchanged += len(ps)
        per_unit.append((seq, new, updated, unchanged, total))
    return state, per_unit


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ordered_fold_equals_release_by_release(spark, seed):
    rng = random.Random(seed)
    payloads = [A, B, C, A_NULL, ALL_NULL]
    keys = [(f"{c:05d}", car, "00", mod, 2025) for c in range(6) for car in ("10112", "NA") for mod in ("", "26")]
    store = {k: rng.choice(payloads) for k in keys if rng.random() < 0.5}
    units = []
    for seq in range(5):
        rows = []
        for i in range(rng.randint(0, 40)):
            rows.append((i, rng.choice(keys[:8]), rng.choice(payloads)))
        units.append((seq, rows))
    expected_state, expected_counts = _simulate(store, units)

    rec = spark.createDataFrame(
        [(seq, *k, i, *p) for seq, rows in units for i, k, p in rows],
        "seq long, procedure_code string, mdcr_carrier_id string, mdcr_fee_schd_id string, pcd_modifier string, "
        "procedure_fee_year int, row_ord long, fee_schd_price decimal(18,4), pos_fee_schd_price decimal(18,4), "
        "fee_schd_type_code string",
    )
    st = spark.createDataFrame([(*k, *p) for k, p in store.items()], PRICING_SCHEMA)
    final, results = apply_in_order(rec.repartition(5), st, chunk_rows=2)
    got_state = {tuple(r[c] for c in KEY): tuple(r[c] for c in PAYLOAD) for r in final.collect()}
    assert got_state == expected_state
    got_counts = {r["seq"]: (r["new"], r["updated"], r["unchanged"], r["total"]) for r in unit_counts(results).collect()}
    for seq, new, updated, unchanged, total in expected_counts:
        if total:
            assert got_counts[seq] == (new, updated, unchanged, total), seq
    assert final.groupBy(*KEY).count().where(F.col("count") > 1).count() == 0


def test_rows_of_a_key_are_not_collected(spark):
    rows = [("f", "f", i) + _key("k") + (B if i == 700 else A) for i in range(1000)]
    merged = merge_each(spark.createDataFrame(rows, RECORD_SCHEMA), spark.createDataFrame([_key("k") + A], PRICING_SCHEMA), chunk_rows=300)
    assert [(tuple(r["winner"]), r["unchanged"], r["n"]) for r in merged.collect()] == [(B, 700, 1000)]
    assert "collect_list" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_summarised_while_sorted(spark):
    prices = [(A, 0), (A, 1), (B, 2), (A, 3), (A, 5)]
    rows = spark.createDataFrame([("k", n, *p) for p, n in prices], "k string, row_ord long, fee_schd_price decimal(18,4), pos_fee_schd_price decimal(18,4), fee_schd_type_code string")
    chunks = summarize_chunks(rows, ["k"], chunk_rows=4)
    got = {r["chunk"]: r["s"] for r in chunks.collect()}
    assert [tuple(got[0][c]) if c in ("f", "l", "l2") else got[0][c] for c in ("n", "f", "rf", "l", "l2", "has_l2")] == [4, A, 2, A, B, True]
    assert (got[1]["n"], got[1]["rf"], got[1]["l2"], got[1]["has_l2"]) == (1, 1, None, False)
    # Grouping the sorted rows once more takes longer than summing up along them.
    assert "Aggregate" not in chunks._jdf.queryExecution().optimizedPlan().toString()


def test_change_log_does_not_move_results_to_join_units(spark, capsys):
    price = "struct<fee_schd_price:decimal(18,4)>"
    results = materialize(spark.createDataFrame([], f"seq long, procedure_code string, mdcr_carrier_id string, mdcr_fee_schd_id string, pcd_modifier string, procedure_fee_year int, change string, old_price decimal(18,4), winner {price}"))
    units = materialize(spark.createDataFrame([(0, "A", "CLFS")], "seq long, file_code string, source_file string"))
    change_rows(results, units, "2025-01-01 00:00:00").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
