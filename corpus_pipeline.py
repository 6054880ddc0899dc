"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of (spark, docs, data_dir) that returns a DataFrame. Its result is written as Parquet and read
back as the next stage's documents, so a failed run can go on from the last stage that finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, language, packing, secrets, simhash
from rivulet.llm.common import held_out, read_table, staged
from rivulet.session import scratch_path


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and record the language found for the others.

    A language that the model could not learn stays as given; without any labelled document to learn from, all do.
    """
    model = language.fit(docs.filter(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__found", language.identify(model)).filter(F.col("__found.lang_pred") != language.UNDETERMINED)
    unknown = F.col("lang").isNotNull() & ~F.col("lang").isin(model.languages)
    return found.withColumn("lang", F.when(unknown, F.col("lang")).otherwise(F.col("__found.lang_pred"))).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates: that with the smallest id, or without an id where none has one.

    Different texts under one id, or without an id, are told apart by a hash of the text.
    """
    keyed = docs.withColumn("__row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    stays = simhash.near_duplicates(keyed, "__row").filter(F.col("__row") == F.col("component_id")).select("__row").distinct()
    return keyed.join(stays, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = decontaminate.find(docs, read_table(spark, data_dir, "benchmark"), "__found")
    return found.filter(F.size("__found.hits") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    found = secrets.scan(docs, scratch_path(spark, "secret-ledger"))
    text = secrets.redact(F.col("text"), F.col("secret_spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: one row per piece with its token ids."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("language", with_known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
