"""Prepares raw documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  Its result is written
as Parquet and read again as the ``docs`` of the next one, so a lost executor never costs
more than the stage it was working on.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, decontaminate, disclosure, language, simhash
from tillstream.llm.common import read_table, stored, tokenizer_path, unused

SMALLEST_SHARE = 0.3
# An item as short as a word or two would reject every document that says it.
SHORTEST_ITEM = 16


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus's languages.

    The languages are learned from the documents that name theirs; if none does, nothing
    can be judged and everything stays.  A document is in none of them if most of its letters
    are in a script that none is written in, if its trigrams are less likely in the languages
    found than if all trigrams were equally likely, or if no language covers three tenths.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs
    row = unused("row", docs.columns)
    rows = docs.withColumn(row, F.xxhash64("text"))
    found = language.identify(rows, model, id_column=row)
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < SMALLEST_SHARE)
                           | (F.col("known") < 0.5) | (F.col("likelihood") < -log(language.BUCKETS)))
    return _without(rows, rejected.select(row), row)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id, or any if several have it.

    Rows are told apart by a number of their own, as ids may be missing or repeat.
    """
    row = unused("row", docs.columns)
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows, id_column=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))
    kept = (groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order).alias("first"))
            .select(F.col("first.row").alias(row)))
    return _without(rows, rows.select(row).join(kept, row, "left_anti"), row)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    row = unused("row", docs.columns)
    rows = docs.withColumn(row, F.xxhash64("text"))
    items = read_table(spark, folder, "benchmark").where(F.length("text") >= SHORTEST_ITEM)
    found = decontaminate.contaminated(rows, items, id_column=row)
    return _without(rows, found.select(F.col("doc_id").alias(row)), row)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and remove the terms that disclose it; every document stays."""
    cleaned = disclosure.sanitise(docs, disclosure.find(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path())
    decoded = bpe.encode_and_decode(docs, vocabulary)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def _without(rows: DataFrame, rejected: DataFrame, row: str) -> DataFrame:
    """``rows`` without those whose column ``row`` is rejected, and without that column.

    It holds a row's own number, or a hash of its text where the text alone decides.

    The rejected values are stored first: Spark then knows their size, and sends them to the
    documents if they are few instead of shuffling every text.
    """
    return rows.join(stored(rejected.distinct(), "rejected"), row, "left_anti").drop(row)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", free_of_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
