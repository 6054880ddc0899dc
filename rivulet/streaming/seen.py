"""Which records of a topic a job has taken in, kept as ranges of their numbers.

Records are numbered as they arrive, so the ranges run together and stay few however long the topic grows. A record that
comes very late falls into a gap between ranges and counts as new; a copy falls inside one and does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = "lo long, hi long"
BUCKET = 1 << 16  # record numbers compared in one task


def _bucket(number: Column) -> Column:
    return F.floor(number / BUCKET).cast("long")


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records whose ``seq`` no range of ``seen`` holds, each once."""
    span = records.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if span["lo"] is None:
        return records
    near = seen.select(F.greatest("lo", F.lit(span["lo"])).alias("lo"), F.least("hi", F.lit(span["hi"])).alias("hi")).filter("lo <= hi")
    pieces = near.select(F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi")))).alias("bucket"), "lo", "hi")
    rows = records.select(_bucket(F.col("seq")).alias("bucket"), F.col("seq").alias("lo"), F.col("seq").alias("hi"), F.struct("*").alias("record"))
    before = Window.partitionBy("bucket").orderBy("lo", F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    checked = rows.unionByName(pieces, allowMissingColumns=True).withColumn("covered", F.max("hi").over(before))
    return checked.filter("record is not null and (covered is null or covered < lo)").select("record.*")


def _joined(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges that touch or overlap made one."""
    order = Window.partitionBy(*within).orderBy("lo", "hi")
    reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.when(F.col("lo") <= reached + 1, 0).otherwise(1))
    numbered = opened.withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*within, "number").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def extended(seen: DataFrame, records: DataFrame) -> DataFrame:
    """``seen`` with the numbers of ``records`` added: one row per unbroken range."""
    new = records.select(_bucket(F.col("seq")).alias("bucket"), F.col("seq").alias("lo"), F.col("seq").alias("hi"))
    # The second pass has one row per gap and bucket, whatever the number of records.
    return _joined(_joined(new, "bucket").select("lo", "hi").union(seen.select("lo", "hi"))).select("lo", "hi")
