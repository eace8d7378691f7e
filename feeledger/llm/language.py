"""Language identification by compression.

A text is compressed once for each language, with a dictionary of raw text in that language.  The
language whose dictionary gives the smallest output has the most character sequences in common with
the text.  A prediction is rejected when the runner-up comes too close.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.batches import slices

UNDETERMINED = "und"

#: Bounds of the sample a language's dictionary is made from: texts, characters of each, bytes in all.
#: (The texts are those with the smallest hashes, so the choice does not depend on the order of rows.)
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 110_000

#: Long texts are compressed in blocks, so that the dictionary counts throughout and not their own past.
BLOCK_BYTES = 4_096
LEVEL = 6

#: Shorter texts say too little for a close decision to count against them.
SURE_BYTES = 200

_NO_LETTERS = re.compile(r"[\W\d_]+")

PREDICTIONS = {"lang_pred": "string", "score": "double", "margin": "double", "rejected": "boolean"}


def letters(text: str) -> bytes:
    """The lower-cased words of a text without digits, signs and marks, each between blanks."""
    return f" {_NO_LETTERS.sub(' ', text.lower()).strip()} ".encode()


def fit(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from a bounded sample of its texts; frequent languages first.

    Rows with a NULL or blank text or a NULL ``lang`` are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.trim("text") != "")).select(
        "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("text").alias("order")
    )
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    numbers = labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    found = {row["lang"]: b"" for row in numbers}
    for row in usable.withColumn("n", first).where(F.col("n") <= SAMPLE_TEXTS).orderBy("lang", "n").toLocalIterator():
        if len(found[row["lang"]]) < DICTIONARY_BYTES:
            found[row["lang"]] = (found[row["lang"]] + letters(row["text"]))[:DICTIONARY_BYTES]
    return {lang: text for lang, text in found.items() if text.strip()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.002) -> DataFrame:
    """Predict the language of every whole ``text``.

    Adds to the columns of ``docs``, or replaces, ``lang_pred``, ``score`` (0 to 1, the smallest output's share against the
    runner-up's), ``margin`` (how much smaller it is, as a share of the runner-up) and ``rejected``.
    A text that is NULL or has no letter gets ``und`` with score 0 and is rejected, as is any text
    when no language is known.  One of ``SURE_BYTES`` or more whose margin lies below ``margin`` keeps its best
    language but is rejected.  Equal sizes go to the language that comes first in ``dictionaries``.  Repeated
    rows are judged each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = []
        for rank, (lang, known) in enumerate(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_checksum=False, write_content_size=False, write_dict_id=False)
            compressors.append((compressor, rank, lang))

        def predict(text: str | None) -> tuple[str, float, float, bool]:
            if not compressors or not text or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, 0.0, True
            data = letters(text)
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), rank, lang) for c, rank, lang in compressors)
            if len(sizes) == 1:
                return sizes[0][2], 1.0, 1.0, False
            (best, _, lang), (second, _, _) = sizes[:2]
            lead = 1 - best / second
            return lang, second / (best + second), lead, lead < margin and len(data) >= SURE_BYTES

        for batch in slices(batches):
            found = [predict(text) for text in batch.column("text").to_pylist()]
            langs, scores, margins, rejected = zip(*found, strict=True)
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *PREDICTIONS])

    kept = docs.drop(*PREDICTIONS)
    return kept.mapInArrow(run, kept.withColumns({name: F.lit(None).cast(kind) for name, kind in PREDICTIONS.items()}).schema)
