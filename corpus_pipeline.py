"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the rows that the one before it kept.  All but the last return the columns of documents.

The stages set how many rows at a time go to Python workers (``spark.sql.execution.arrow.*``) for the session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import language, personal_data, queries
from feeledger.llm.decontamination import contamination
from feeledger.llm.near_duplicates import near_duplicates
from feeledger.llm.text import light
from feeledger.sources.tables import read_table
from feeledger.storage import materialize, run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Python workers live on from stage to stage and keep the memory that their largest batch took.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def _in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for name, value in BATCHES.items():
            spark.conf.set(name, value)
        return stage(spark, docs, sf_dir)

    return run_stage


@_in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and note the others' languages."""
    found = language.identify(docs, language.fit(docs)).where(~F.col("rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: the doc_id, or for rows without one a stored number of their own above all ids."""
    nameless = materialize(docs.where("doc_id IS NULL").withColumn("row_key", F.monotonically_increasing_id()))
    if nameless.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    named = docs.where("doc_id IS NOT NULL").withColumn("row_key", F.col("doc_id"))
    return named.unionByName(nameless.withColumn("row_key", F.col("row_key") + F.lit(max(last, 0) + 1)))


@_in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; those without a doc_id come last."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    dropped = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(light(materialize(dropped)), "row_key", "left_anti").select(*docs.columns)


@_in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = _keyed(docs)
    found = contamination(keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return keyed.join(light(materialize(found.select(F.col("doc_id").alias("row_key")))), "row_key", "left_anti").select(*docs.columns)


@_in_small_batches
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs, personal_data.fit(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_in_small_batches
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return queries.packed_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    out = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
