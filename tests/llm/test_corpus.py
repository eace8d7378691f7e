"""Corpus operators against plain Python versions on small made-up texts."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feeledger.llm import language, language_model, personal_data, queries, url_filter
from feeledger.llm.decontamination import contamination
from feeledger.llm.fingerprints import fingerprints, lexicon, likeness
from feeledger.llm.near_duplicates import near_duplicates
from feeledger.llm.order import successors
from feeledger.llm.packing import pack
from feeledger.llm.preferences import preference_pairs
from feeledger.llm.token_file import Boundaries, read_token_file, write_token_file
from sample_texts import TEXTS

DOCS = "doc_id long, text string"


def ids_of(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_boundaries_come_back_one_by_one_and_at_once():
    for values in ([], [0], [1, 1, 1], [3, 3, 10**6], np.cumsum(np.random.default_rng(1).integers(1, 999, 300)).tolist()):
        found = Boundaries.of(np.array(values, np.int64))
        assert found.all().tolist() == values == [found[i] for i in range(len(values))]


def test_token_file_round_trip(docs, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    write_token_file(docs, path, f"{tmp_path}/tokens", end_id=2, block_tokens=500)
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_file(docs.sparkSession, f"{tmp_path}/tokens").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        expected = [*ids_of(path, text), 2]
        assert found[i] == (start, expected)
        start += len(expected)


def test_packing_keeps_every_id_once(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    pieces = pack(docs, path, separator_id=0, capacity=64, piece=16).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for i, text in enumerate(TEXTS):
        assert [x for _, ids in sorted(by_doc[i]) for x in ids] == [*ids_of(path, text), 0]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    vocabulary = {"en": "the and of house water bring together".split(), "de": "der und haus wasser zusammen bringen nicht".split()}
    make = lambda lang: " ".join(rng.choices(vocabulary[lang], k=40))
    known = language.fit(spark.createDataFrame([(make(x), x) for x in ("en", "de") * 20] + [(None, "en"), ("x", None)], "text string, lang string"))
    texts = [(i, make(("en", "de")[i % 2])) for i in range(20)] + [(20, None), (21, "12 34"), (22, "")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(texts, DOCS), known).collect()}
    assert all(found[i]["lang_pred"] == ("en", "de")[i % 2] and not found[i]["rejected"] for i in range(20))
    assert all((found[i]["lang_pred"], found[i]["rejected"]) == ("und", True) for i in (20, 21, 22))


def test_likelihood_counts_and_gain_over_single_words(spark):
    rng = random.Random(2)
    # In these made-up texts a word is always followed by one of two others.
    follow = {k: [(2 * k) % 50, (2 * k + 1) % 50] for k in range(50)}

    def text():
        k, out = rng.randrange(50), []
        for _ in range(60):
            out.append(f"w{k}")
            k = rng.choice(follow[k])
        return " ".join(out)

    rows = [(i, text()) for i in range(300)] + [(300, None), (301, "never seen before")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r for r in language_model.score(docs, docs.where("doc_id < 250")).collect()}
    assert found[0]["train_tokens"] == 250 * 61
    assert (found[300]["n_tokens"], found[300]["n_known"]) == (1, 1)
    assert (found[301]["n_tokens"], found[301]["n_known"]) == (4, 1)
    held = [found[i] for i in range(250, 300)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 10 * len(held)


def test_model_probabilities_add_up():
    weights = language_model.Weights.start(np.full(8, 1 / 8))
    one, two, norm = weights.tables()
    assert np.allclose(np.exp(one[:, None, :] + two[None, :, :] - norm[:, :, None]).sum(2), 1, atol=1e-4)


def test_benchmark_passages(spark):
    rng = random.Random(4)
    words = [f"b{i}" for i in range(30)]
    items = [" ".join(rng.choices(words, k=n)) for n in (15, 15, 3, 0, 12)] + [None]
    texts = [" ".join(rng.choices(words, k=20)) + " " + rng.choice(items[:5]).upper() + ", " + rng.choice(items[:5]) for _ in range(40)] + [None, "", "b1"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination(spark.createDataFrame(list(enumerate(texts)), DOCS), bench).collect()}
    split = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    for i, text in enumerate(texts):
        own, hit, names = split(text), set(), set()
        for k, item in enumerate(items):
            w = split(item)
            for window in [w[j : j + 10] for j in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(k))
        assert found[i] == (len(own), len(hit), sorted(names))


def test_fingerprints_survive_edits(spark):
    rng = random.Random(9)
    words = [f"t{i}" for i in range(400)]
    texts = [" ".join(rng.sample(words, 80)) for _ in range(40)]
    near = [" ".join([*t.split()[:70], *rng.sample(words, 10)]) for t in texts]
    rows = list(enumerate([*texts, *near, texts[0], None, ""]))
    docs = spark.createDataFrame(rows, DOCS)
    found = fingerprints(docs, lexicon(docs), ["doc_id"])
    by_id = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert len(by_id) == len(rows) and by_id[0] == by_id[80] and by_id[81] == by_id[82]
    pairs = spark.createDataFrame([(by_id[i], by_id[i + 40], by_id[(i + 1) % 40]) for i in range(40)], "a string, b string, c string")
    close, far = pairs.agg(F.avg(likeness(F.col("a"), F.col("b"))), F.avg(likeness(F.col("a"), F.col("c")))).first()
    assert close > 0.5 > 0.3 > far


@pytest.mark.parametrize("changed", [0, 8], ids=["copies", "near copies"])
def test_fingerprints_of_a_text_that_a_third_of_all_rows_copy(spark, changed):
    rng = random.Random(3)
    words = [f"t{i}" for i in range(2000)]
    make = lambda: rng.sample(words, 100)
    copied, others = make(), [make() for _ in range(200)]
    copies = [list(copied) for _ in range(100)]
    for text in copies:
        for at in rng.sample(range(100), changed):
            text[at] = rng.choice(words)
    edited = [a[:75] + b[:25] for a, b in zip(copies, others, strict=False)]
    table = lambda texts: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    terms = lexicon(table(copies + others))
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints(table(copies + edited + others), terms, ["doc_id"]).collect()}
    pairs = spark.createDataFrame([(found[i], found[i + 100], found[(i + 1) % 100], found[i + 200]) for i in range(100)], "a string, edited string, copy string, other string")
    edit, copy, other = pairs.agg(*(F.avg(likeness(F.col("a"), F.col(c))) for c in ("edited", "copy", "other"))).first()
    assert edit > 0.4 and copy > 0.6 and other < 0.15


def test_fingerprints_without_terms_of_the_lexicon_survive_edits(spark):
    text = lambda i, kept: " ".join(f"t{k}x{i}" if k < kept else f"u{k}x{i}" for k in range(80))
    docs = spark.createDataFrame([(i, text(i, 80)) for i in range(40)] + [(i + 40, text(i, 60)) for i in range(40)], DOCS)
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints(docs, spark.createDataFrame([], "term long"), ["doc_id"]).collect()}
    pairs = spark.createDataFrame([(found[i], found[i + 40], found[(i + 1) % 40]) for i in range(40)], "a string, b string, c string")
    close, far = pairs.agg(F.avg(likeness(F.col("a"), F.col("b"))), F.avg(likeness(F.col("a"), F.col("c")))).first()
    assert close > 0.4 and far < 0.1


def test_fingerprints_of_rows_with_repeated_and_missing_ids(spark, tmp_path):
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    rows = [(1, text(1)), (1, text(1)), (1, None), (2, text(2)), (3, text(3)), (None, text(3)), (None, text(3)), (None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (0, len(text(3))), (0, len(text(3))), (1, len(text(1))), (2, len(text(2))), (3, len(text(3)))]
    assert len({r["fingerprint"] for r in found if r["n_chars"] and r["doc_id"] in (3, None)}) == 1
    assert all((r["near_next"] is None, r["edited_sha256"] is None) == (r["doc_id"] is None,) * 2 for r in found)


def test_successors_wrap_around(spark):
    ids = [3, 8, 1, 40, 12, 8]
    found = {r["v"]: r["next"] for r in successors(spark.createDataFrame([(i,) for i in ids], "v long"), "v").collect()}
    assert found == {1: 3, 3: 8, 8: 12, 12: 40, 40: 1}


def test_personal_data(docs):
    field = personal_data.fit(docs)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, field).collect()}
    pieces = lambda i: [(personal_data.KINDS[s["kind"]], TEXTS[i][s["start"] : s["end"]]) for s in found[i]["pattern_spans"]]
    assert pieces(8) == [("email", "jo@mail.example.com"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert pieces(9) == [("email", "jo@mail.example.com"), ("phone", "+1 (555) 010-0199")]
    assert not found[0]["pattern_spans"] and not found[4]["field_spans"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[8] == "Write to [email] or call [phone]; host [ip], card [card]."
    assert masked[0] is None and masked[4] == TEXTS[4]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(6)
    words = [f"n{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    for base in list(texts):
        for _ in range(4):
            w = base.split()
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w))
    texts += [None, "", "  "]
    found = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS), shingle_words=2).collect()}
    sets = [set(zip(w, w[1:], strict=False)) if len(w := (t or "").split()) > 1 else {tuple(w)} - {()} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_preference_pairs(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up conversations.
    good = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 0, "user", "Hi"), (2, 0, None, None)]
    bad = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (2, 0, None, None), (3, 0, "user", "alone")]
    found = {r["conv_id"]: r for r in preference_pairs(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert set(found) == {1, 2}
    one = found[1]
    assert (one["prompt_turns"], one["prompt"]) == (1, "<|user|>\nHi<|end|>\n")
    assert [one["chosen"][s["start"] : s["end"]] for s in one["chosen_mask"]] == ["Hello<|end|>\n"]
    assert [one["rejected"][s["start"] : s["end"]] for s in one["rejected_mask"]] == ["No<|end|>\n"]
    assert (found[2]["chosen"], found[2]["chosen_mask"]) == ("", [])


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    outcomes = [(f"{'bad' if i % 2 else 'good'}.example.org", bool(i % 2)) for i in range(200)] + [(None, True), ("x.org", None)]
    known = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean"))
    urls = ["http://A.Example.NET/en/1?q", "http://a.example.net/de", "http://bad.example.org/x", "https://good.example.org#top", "http://new.example.org", None, "no address"]
    found = [tuple(r)[1:] for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, known).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("a.example.net", "/de", "net/", "block"),
        ("bad.example.org", "/x", None, "block"),
        ("good.example.org", "", None, "allow"),
        ("new.example.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_hosts_without_labels_are_judged_by_the_nearest_level_that_has_some(spark):
    outcomes = [(f"h{i % 20}.{domain}", i % 100 < bad) for domain, bad in (("bad.org", 99), ("good.org", 1), ("worse.net", 99), ("worst.net", 99)) for i in range(400)]
    outcomes += [("fine.bad.org", False)] * 200
    known = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean"))
    hosts = {"new.bad.org": "block", "new.bad.org:80": "block", "fine.bad.org": "allow", "new.good.org": "allow", "h1.worse.net": "block"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)] + [(9, None)], "page_id long, url string")
    assert {r["host"]: r["verdict"] for r in url_filter.judge(pages, {}, known).collect()} == hosts | {"": "allow"}
    levels = {(r["level"], r["name"]): r for r in known.collect()}
    assert levels["domain", "bad.org"]["lower"] > 0.2 > levels["domain", "good.org"]["lower"]
    assert levels["suffix", "net"]["share"] > levels["all", ""]["share"] > levels["domain", "good.org"]["share"]
    none = url_filter.host_reputation(spark.createDataFrame([], "host string, bad boolean"))
    assert {r["verdict"] for r in url_filter.judge(pages, {}, none).collect()} == {"allow"}


@pytest.mark.parametrize("name", ["packing", "languages", "likelihood", "passages", "fingerprints", "personal data", "near-duplicates"])
def test_empty_tables(spark, tokenizer_dir, name):
    docs = spark.createDataFrame([], DOCS + ", lang string")
    bench = spark.createDataFrame([], "item_id long, text string")
    run = {
        "packing": lambda: pack(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), separator_id=0),
        "languages": lambda: language.identify(docs, language.fit(docs)),
        "likelihood": lambda: language_model.score(docs, docs),
        "passages": lambda: contamination(docs, bench),
        "fingerprints": lambda: fingerprints(docs, lexicon(docs), ["doc_id"]),
        "personal data": lambda: personal_data.find_personal_data(docs, personal_data.fit(docs)),
        "near-duplicates": lambda: near_duplicates(docs),
    }
    assert run[name]().count() == 0
