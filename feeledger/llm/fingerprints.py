"""I-Match fingerprints: hashes of a document's mid-frequency terms over randomised lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band: neither words that most
texts have nor those that hardly any has.  Copies and near copies of a text count together as one, or
else a text that is copied often would have no mid-frequency terms.  Hashes deal the lexicon into parts,
and each part into levels that halve in size.  In each part a document is known by its terms on the
highest level that it reaches.  That is a small subset whatever the document's length, so most of them
survive an edit.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.text import light, plain_words
from feeledger.storage import materialize

PARTS = 32

#: The band, as natural logarithms of documents over documents with the term: from a fifth of all
#: documents down to a thousandth.  No more terms can lie above ``e**-HIGH`` of all documents than
#: ``e**HIGH`` times the mean number of distinct terms, which bounds the lexicon at every size.
LOW = log(5)
HIGH = log(1_000)


#: A text with fewer than one term in so many in the lexicon is known by all its terms instead.
FEW = 6

#: What a group of copies adds to the uses of its terms, in whole numbers so that sums don't depend on their order.
ONE = 1 << 30


def _hashes(text: Column) -> Column:
    return F.transform(plain_words(text), lambda w: F.xxhash64(w))


def _sketch(words: Column) -> Column:
    """The least hash of three consecutive words: equal for copies, and for most near copies."""
    return F.coalesce(F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))), F.lit(0))


def lexicon(docs: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Hashes of the terms whose inverse document frequency lies in the band: ``term``.

    Texts with equal sketches count as one, in which each has an equal share.
    """
    texts = docs.select(_hashes(F.col("text")).alias("words")).select("words", _sketch(F.col("words")).alias("sketch"))
    groups = materialize(texts.groupBy("sketch").agg(F.count("*").alias("size")))
    shared = light(groups.where("size > 1"))
    share = F.floor(F.lit(ONE) / F.coalesce("size", F.lit(1)))
    each = texts.join(shared, "sketch", "left").select(share.alias("share"), F.explode(F.array_distinct("words")).alias("term"))
    idf = F.log(F.lit(max(groups.count(), 1) * ONE) / F.col("uses"))
    counted = each.groupBy("term").agg(F.sum("share").alias("uses")).where("uses > 0")
    return materialize(counted.where(idf.between(low, high)).select("term"))


def fingerprints(docs: DataFrame, terms: DataFrame, by: list[str]) -> DataFrame:
    """The fingerprint of each ``text``, with the columns ``by`` that tell texts apart.

    It is a string of ``PARTS`` hashes of 8 hexadecimal digits, ``-`` where the text has no term of that
    part.  A text with hardly any term of the lexicon is dealt out by all its terms, and one without
    words has one hash of itself.  NULL counts as empty.  Equal texts have equal fingerprints; rows with
    equal ``by`` are taken as one text.  Other columns are ignored.
    """
    texts = docs.select(*by, F.coalesce("text", F.lit("")).alias("text"))
    each = texts.select(*by, F.explode(F.array_distinct(_hashes(F.col("text")))).alias("term")).join(F.broadcast(terms.select("term", F.lit(True).alias("listed"))), "term", "left")
    dealt = F.xxhash64("term", F.lit(1))
    bits = F.shiftrightunsigned(dealt, 5).bitwiseOR(F.lit(1 << 58))
    level = F.bit_count(bits.bitwiseAND(-bits) - 1)  # zeros at the end: half as many terms on each level
    subset = each.select(*by, "listed", F.pmod(dealt, F.lit(PARTS)).cast("int").alias("part"), level.alias("level"), F.xxhash64("term", F.lit(2)).alias("hash"))
    listed = F.when(F.col("listed"), F.col("hash"))
    hashed = subset.groupBy(*by, "part", "level").agg(F.bit_xor(listed).alias("set"), F.count("listed").alias("n"), F.bit_xor("hash").alias("set_all"), F.count("*").alias("n_all"))
    # A row of its own for the text as a whole, so that none gets lost for lack of words.
    whole = texts.select(*by, F.lit(-1).alias("part"), F.lit(0).alias("level"), F.xxhash64("text").alias("set_all"))
    top = hashed.unionByName(whole, allowMissingColumns=True).groupBy(*by, "part").agg(
        F.max_by("set", F.when(F.col("n") > 0, F.col("level"))).alias("top"), F.max_by("set_all", "level").alias("top_all"), F.sum("n").alias("n"), F.sum("n_all").alias("n_all")
    )
    entry = lambda top: F.struct("part", F.lower(F.lpad(F.right(F.hex(F.xxhash64(top)), F.lit(8)), 8, "0")).alias("hash"))
    parts = top.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("top").isNotNull(), entry("top")))).alias("parts"),
        F.map_from_entries(F.collect_list(entry("top_all"))).alias("parts_all"),
        (F.sum("n") * FEW < F.sum("n_all")).alias("few"),
    )
    chosen = parts.select(*by, "parts_all", F.when(F.col("few"), F.col("parts_all")).otherwise(F.col("parts")).alias("parts"))
    filled = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.coalesce(F.try_element_at("parts", i), F.lit("-"))), " ")
    return chosen.select(*by, F.when(F.size("parts_all") > 1, filled).otherwise(F.element_at("parts_all", -1)).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among the parts that either fingerprint has, from 0 to 1."""
    x, y = F.split(one, " "), F.split(other, " ")
    used = F.filter(F.arrays_zip(x.alias("x"), y.alias("y")), lambda p: (p["x"] != "-") | (p["y"] != "-") | p["x"].isNull() | p["y"].isNull())
    equal = F.size(F.filter(used, lambda p: p["x"] == p["y"]))
    return F.when(one == other, 1.0).otherwise(F.coalesce(equal / F.greatest(F.size(used), F.lit(1)), F.lit(0.0)))
