"""The keyed archive as Parquet tables partitioned by day: measurements, parameters and alarms.

Files are sorted by key within each day, so reads of one sensor skip most row groups.
Writes follow the archive's key rules.  ``append_new`` inserts only keys that
are not stored yet (anti join against the stored keys of the touched days), so a
replay or a retried job inserts nothing twice.  ``upsert`` rewrites only the
touched days: it stages their new content in the checkpoint folder, then
replaces those partitions in one dynamic-overwrite write, leaving every other day
and, until the commit, the old files readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet import session
from rivulet.operators import archive as A
from rivulet.schemas import STORED_ALARMS, STORED_MEASUREMENTS, STORED_PARAMETERS

SCHEMAS = {"measurements": STORED_MEASUREMENTS, "parameters": STORED_PARAMETERS, "alarms": STORED_ALARMS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _with_day(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("day", T.DateType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def create_archive(spark: SparkSession, root: str, fresh: bool = False) -> None:
    """Create the three tables if absent; with ``fresh`` they start empty again (an overwrite by Spark)."""
    for name, schema in SCHEMAS.items():
        path = table_path(root, name)
        if fresh or not _exists(spark, path):
            empty = spark.createDataFrame([], _with_day(schema))
            empty.write.mode("overwrite").partitionBy("day").parquet(path)


def read_archive(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(_with_day(SCHEMAS[name])).parquet(table_path(root, name))


def append_new(spark: SparkSession, root: str, name: str, batch: DataFrame) -> int:
    """Insert the first row of every key of ``batch`` that is not stored yet; returns how many were added."""
    columns, key = A.TABLES[name]
    rows = batch.withColumn("day", F.to_date("ts"))
    stored = read_archive(spark, root, name).join(rows.select("day").distinct(), on="day", how="left_semi")
    new = A.new_rows(rows, stored, [*key, "day"], [*columns, "day"])
    counted = Observation(f"added_{name}")
    clustered = new.sortWithinPartitions("day", *key)
    clustered.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("day").parquet(table_path(root, name))
    return int(counted.get["rows"])


def upsert(spark: SparkSession, root: str, name: str, batch: DataFrame) -> None:
    """Last writer wins per key: the touched days are rebuilt from a staged copy and replaced in one write."""
    columns, key = A.TABLES[name]
    rows = batch.withColumn("day", F.to_date("ts"))
    days = rows.select("day").distinct()
    current = read_archive(spark, root, name).join(days, on="day", how="left_semi")
    merged = A.upsert(rows, current, [*key, "day"], [*columns, "day"])
    staging = session.scratch_path(spark, f"upsert-{name}")
    merged.sortWithinPartitions("day", *key).write.mode("overwrite").partitionBy("day").parquet(staging)
    staged = spark.read.schema(_with_day(SCHEMAS[name])).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path(root, name)))
