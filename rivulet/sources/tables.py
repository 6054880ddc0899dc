"""Batch and streaming readers over a folder of Parquet tables (one per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet import session
from rivulet.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer splits than there are task slots.

    A large table arrives as many files and row groups and is left alone; a
    small or single-row-group file would otherwise put all per-row parsing in one
    task.  Topic logs are hashed on ``seq``: copies of a record land together, so
    dropping them later needs no second shuffle, and the placement is
    deterministic when a task is retried.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    if "seq" in df.columns:
        return df.repartition(slots, "seq")
    return df.repartition(slots)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so nothing is inferred."""
    session.configure(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(table_path(data_dir, name)))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: every new Parquet file is a new slice of the topic."""
    session.configure(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name))
