"""Merkle manifests against trees built whole, in memory."""

import random
import zlib
from hashlib import sha256

import pytest

from feeledger.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place long, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    values = [row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of digests, and the siblings of each with their sides."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            if at ^ 1 < len(nodes):
                paths[i].append((at & 1, nodes[at ^ 1]))
            else:
                paths[i].append(None)
            above[i] = at >> 1
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    order = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    found, members = {}, {name: sorted((r for r in rows if r[2] == name), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for name in order}
    trees = {name: tree([leaf(r) for r in members[name]]) for name in order}
    root, upper = tree([trees[name][0] for name in order])
    for name, above in zip(order, upper, strict=True):
        for row, path in zip(members[name], trees[name][1], strict=True):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            at = leaf(row, int(tampered))
            for step in path + above:
                at = digest(at) if step is None else digest(step[1], at) if step[0] else digest(at, step[1])
            proof = digest(*(step[1] for step in path + above if step))
            found.setdefault((row[0], leaf(row)), []).append((trees[name][0], root, proof, at, at == root))
    return {k: sorted(v) for k, v in found.items()}


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_equals_whole_trees(spark, monkeypatch, tmp_path, levels):
    """Small superblocks make trees of several levels; the rows hold NULL in each column and repeated ones."""
    monkeypatch.setattr(queries, "merkle_manifest", lambda rows: manifest.merkle_manifest(rows, levels))
    rng = random.Random(levels)
    rows = [(i * 3**20, "web", rng.choice(("en", "de", "zz", "é")), rng.choice((None, 5)), f"text {i} ü") for i in range(77)]
    rows += [(1, None, None, None, None), (2, "x", None, 1, ""), (3, "x", "lone", 1, "only one of its language"), (None, "x", "en", 1, "no id"), rows[5], rows[5]]
    spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for r in queries.dataset_manifest(spark, str(tmp_path)).collect():
        found.setdefault((r["doc_id"], r["leaf"]), []).append((r["subroot"], r["root"], r["proof_sha256"], r["folded_root"], r["verified"]))
    assert {k: sorted(v) for k, v in found.items()} == expected(rows)
    assert {v[-1] for group in found.values() for v in group} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_rows(spark, tmp_path, n):
    rows = [(i, "s", "en", 1, "t") for i in range(n)]
    spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r["doc_id"], r["leaf"]): [tuple(r)[2:]] for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(rows) if n else found == {}
