"""Token counts per source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is reduced to additive sums and committed under its id. Totals are the sums of all committed batches,
so inserts, deletions and revisions cost work in proportion to the change and not to the corpus. Committing an id again
changes nothing, whatever stopped the first attempt.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table
from rivulet.llm.packing import encoder, tokenizer_path
from rivulet.session import scratch_path

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["n_docs", "n_chars", "n_tokens"]
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_chars long, n_tokens long"


def counted(documents: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """(source, lang, tokenizer, n_docs, n_chars, n_tokens) per document; a null text counts as empty."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer_file).encode
        for texts in batches:
            yield pd.Series([len(encode(text or "")) // 4 for text in texts], dtype="int64")

    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return documents.select("source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("n_docs"), size.alias("n_chars"), tokens("text").alias("n_tokens"))


def signed(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes from counted rows that came and counted rows that went; a revised document is in both."""
    if removed is None:
        if added is None:
            raise ValueError("a change adds or removes something")
        return added
    gone = removed.select(*GROUP, *[(-F.col(c)).alias(c) for c in SUMS])
    return gone if added is None else added.select(*GROUP, *SUMS).union(gone)


def commit(spark: SparkSession, rollup: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch to the rollup folder; False when its id was committed before.

    The batch counts once Spark has marked its folder complete; what an attempt left behind before that is replaced.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
        raise ValueError("batch ids are made of letters, digits, '_', '.' and '-'")
    if batch in _committed(spark, rollup):
        return False
    sums = changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
    sums.write.mode("overwrite").parquet(f"{rollup}/batch-{batch}")
    return True


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current totals per source, language and tokenizer version; groups that no document is left in are gone."""
    folders = [f"{rollup}/batch-{batch}" for batch in _committed(spark, rollup)]
    changes = spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)
    return changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]).filter("n_docs <> 0 or n_tokens <> 0")


def _committed(spark: SparkSession, rollup: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{rollup}/batch-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName().removeprefix("batch-") for status in found or [])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters and tokens per source, language and tokenizer version, over all documents."""
    rollup = scratch_path(spark, "token-rollup")
    path = tokenizer_path()
    version = path.rpartition("/")[2].removesuffix(".json")
    commit(spark, rollup, "documents", signed(added=counted(read_table(spark, data_dir, "documents"), path, version)))
    return totals(spark, rollup)
