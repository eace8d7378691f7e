"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``.

They apply the operators of this package to whole tables and return a row for each document, piece, page
or conversation, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import language, language_model, personal_data, url_filter
from feeledger.llm.decontamination import contamination
from feeledger.llm.fingerprints import fingerprints, lexicon, likeness
from feeledger.llm.infilling import fill_in_middle, restore
from feeledger.llm.manifest import digest_of, merkle_manifest
from feeledger.llm.near_duplicates import near_duplicates
from feeledger.llm.order import successors
from feeledger.llm.packing import pack
from feeledger.llm.simhash import simhash_groups
from feeledger.llm.text import light
from feeledger.llm.token_file import read_token_file, write_token_file
from feeledger.sources.tables import read_table
from feeledger.storage import materialize, run_folder

#: Verdicts on hosts and paths that hold whatever is known of a host.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(share: int) -> Column:
    """Documents of one in ``share`` ids, dealt by checksum, are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % share == 0


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and read back where each lies and a checksum of its ids."""
    path = run_folder(spark, "tokens")
    write_token_file(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), path, end_id=2)
    found = read_token_file(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents: where each piece lies and a checksum of its ids."""
    pieces = pack(docs, _vocabulary("byte_bpe_50k.json"), separator_id=0)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens: where each piece lies."""
    return packed_pieces(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those with a known one."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs.where(~_held_out(5))))
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", "score", "margin", "rejected")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    found = language_model.score(docs, docs.where(~_held_out(10)))
    return found.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that a benchmark item has, too."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def _one_row_each(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) with the greatest text of each repeated id; only those texts are moved."""
    repeated = light(materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id")))
    greatest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(greatest)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter taken from the next one.

    They show how well a fingerprint survives an edit, and that it tells different texts apart.  Rows that
    repeat a doc_id give one row, for the greatest of their texts.  Rows without a doc_id give one each; as
    they have no next document, all columns that compare are NULL.
    """
    every = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(every)
    docs = _one_row_each(every.where("doc_id IS NOT NULL"))
    after = successors(docs, "doc_id")
    # Texts are dealt out by id once; only the parts that are taken move on from there.
    taken = docs.select("doc_id", F.floor(F.length("text") / 4).cast("int").alias("taken")).join(after, "doc_id").withColumnsRenamed({"doc_id": "to", "next": "doc_id"})
    heads = docs.join(taken, "doc_id").select(F.col("to").alias("doc_id"), F.col("doc_id").alias("next"), "taken", F.expr("substring(text, 1, taken)").alias("head"))
    edited = docs.join(heads, "doc_id").select(
        "doc_id", "next", F.length("text").alias("n_chars"), F.array("text", F.concat(F.expr("substring(text, 1, length(text) - taken)"), "head")).alias("texts")
    )
    digests = edited.select("doc_id", "next", F.col("n_chars").cast("long").alias("n_chars"), F.sha2(F.col("texts")[1].cast("binary"), 256).alias("edited_sha256"))
    both = fingerprints(edited.select("doc_id", F.posexplode("texts").alias("edited", "text")), terms, ["doc_id", "edited"])
    wide = both.groupBy("doc_id").agg(F.min_by("fingerprint", "edited").alias("fingerprint"), F.max_by("fingerprint", "edited").alias("edited_fingerprint"))
    found = materialize(digests.join(wide, "doc_id"))
    following = found.select(F.col("doc_id").alias("next"), F.col("fingerprint").alias("next_fingerprint"))
    nameless = materialize(every.where("doc_id IS NULL").withColumn("row", F.monotonically_increasing_id()))
    alone = nameless.select("doc_id", "row", F.length("text").cast("long").alias("n_chars")).join(fingerprints(nameless, terms, ["row"]), "row").drop("row")
    compared = found.join(following, "next").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
    return compared.unionByName(alone, allowMissingColumns=True)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)),
        F.sha2(listed(F.col("pattern_spans")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("pattern_spans", "field_spans"))).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of consecutive words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every crawled page, by rules and by how many toxic texts its host has brought.

    A page's address ends with the id of the document made from it, which links it to the labels.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    document = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^0-9/]*(?:[?#].*)?$', 1) as bigint)")
    linked = pages.select(url_filter.host_of(F.col("url")).alias("host"), document.alias("doc_id"))
    outcomes = linked.join(labels, "doc_id").select("host", (F.col("toxic") == 1).alias("bad"))
    return url_filter.judge(pages, URL_RULES, url_filter.host_reputation(outcomes))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and rearranged for filling in its middle, with checksums of the result and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256")
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most."""
    return simhash_groups(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest over all documents and the proof of each, checked on documents of which a seventh are changed on purpose."""
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = digest_of([F.col("n_chars") + 1 if c == "n_chars" else c for c in columns])
    leaf = digest_of(columns)
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), leaf.alias("leaf"), F.when(tampered, changed).otherwise(leaf).alias("presented"))
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    return merkle_manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
