"""What streaming jobs keep between micro-batches: tables in folders of their own, one version per batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` in place of what an earlier attempt left, and read them back, so later steps depend on files alone."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
