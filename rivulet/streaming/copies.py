"""A derived stream that holds every record of its source once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rivulet.streaming import seen
from rivulet.streaming.tables import remove, written


def follow(source: DataFrame, root: str) -> DataStreamWriter:
    """Copy ``source``, a stream with a ``seq``, to ``copy`` under ``root``; copies of a record are left out, however late.

    A micro-batch writes a folder named by its id, so one that runs again replaces its own rows.
    """
    versions: list[int] = []

    def each_batch(records: DataFrame, batch_id: int) -> None:
        spark, here = records.sparkSession, f"{root}/seen/{batch_id}"
        before = spark.read.schema(seen.RANGES).parquet(f"{root}/seen/{batch_id - 1}") if batch_id else spark.createDataFrame([], seen.RANGES)
        new = written(seen.unseen(records, before), f"{root}/copy/batch={batch_id}")
        written(seen.extended(before, new), here)
        versions.append(batch_id)
        if len(versions) > 2:
            remove(spark, f"{root}/seen/{versions.pop(0)}")

    return source.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")


def copied(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch long").parquet(f"{root}/copy").drop("batch")
