"""SimHash groups against a version that compares all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from feeledger.llm import simhash as sh
from sample_texts import TEXTS


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius=4):
    """The smallest index that each value reaches by steps of ``radius`` bits at most."""
    root = list(range(len(values)))
    while True:
        before = list(root)
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= radius:
                    root[i] = min(root[i], root[j])
        if root == before:
            return root


def test_equals_all_pairs(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    texts = [*TEXTS, "ONE", "Ünder Écoute a b c", "a b c\x0bd\x1ce f"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice((3, 4, 5, 400)))
        for _ in range(5):
            changed = list(base)
            changed[rng.randrange(len(base))] = rng.choice(words)
            texts.append(rng.choice((" ", "\n\t")).join(changed))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, root long").repartition(4)
    found = {r["doc_id"]: r for r in sh.simhash_groups(docs).collect()}
    values = [fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{v:016x}" for v in values]
    expected = groups(values)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert 12 < len(set(expected)) < len(texts)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_links_join_all_that_lie_close(spark, monkeypatch, radius):
    """Crowded fingerprints, so that tiles are split and one is dense, and values at both ends of the range."""
    monkeypatch.setattr(sh, "TILE", 16)
    monkeypatch.setattr(sh, "_PAIRS", 64)
    rng = random.Random(radius)
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    centres = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(20))]
    values = sorted({flip(centres[0], rng.randrange(4)) for _ in range(150)} | {flip(c, rng.randrange(6)) for c in centres for _ in range(5)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = sh.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius).collect()
    place = {v: i for i, v in enumerate(signed)}
    root = list(range(len(values)))
    for _ in values:
        for a, b in found:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == groups(values, radius)


def test_long_texts_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choices(["ab", "Cde", "f", "ghijkl"], k=2_000))
    whole = fingerprint(text)
    for piece in (1, 7, 100):
        monkeypatch.setattr(sh, "_PIECE", piece)
        assert sh.simhash(text.encode(), 4, 42) == whole


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "only without an id"), (None, "shared text"), (5, "shared text"), (5, "shared text"), (9, None), (8, " ")]
    found = sorted(sh.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (8, 8), (9, 8)]
    assert sh.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
