"""Replay a recorded topic log as a file stream: the log is cut into slices by arrival time, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_slices(topic: DataFrame, slices: int) -> list[DataFrame]:
    """``topic`` cut at equal arrival-time widths between its first and last arrival; no slices for an empty topic."""
    bounds = topic.agg(F.min("arrival_ts").alias("lo"), F.max("arrival_ts").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return []
    width = (bounds["hi"] - bounds["lo"]) / slices
    cuts = [bounds["lo"] + width * i for i in range(1, slices)]
    arrival = F.col("arrival_ts")
    lower = [F.lit(True)] + [arrival >= F.lit(c) for c in cuts]
    upper = [arrival < F.lit(c) for c in cuts] + [F.lit(True)]
    return [topic.filter(lo & hi) for lo, hi in zip(lower, upper)]


def replay_topic(topic: DataFrame, folder: str, slices: int) -> str:
    """Write ``topic`` to ``folder`` as one Parquet file per arrival slice.

    A file stream over the folder with ``maxFilesPerTrigger=1`` then sees the log
    in the order the broker received it, one slice per micro-batch.
    """
    for part in arrival_slices(topic, slices) or [topic]:
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder
