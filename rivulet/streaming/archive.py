"""Continuous archiving: each topic fills its own keyed table as it grows.

A micro-batch adds only keys that its table doesn't hold yet. One that runs again after a crash, or a topic that is read
from its start again, finds its keys stored and adds nothing; stored rows never change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions import alerts as AF
from rivulet.operators import codecs
from rivulet.sources import archive as store


def alarms(topic: DataFrame) -> DataFrame:
    """Alert records as alarm messages."""
    message = AF.alarm_message(F.col("value"), F.col("lower"), F.col("upper"))
    return codecs.decoded_alerts(topic).select("seq", "sensor_id", "ts", message.alias("message"))


ROWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "measurements": codecs.decoded_readings,
    "parameters": codecs.decoded_updates,
    "alarms": alarms,
}


def follow(topic: DataFrame, table: str, archive_root: str, checkpoint: str) -> DataStreamWriter:
    """A streaming query that archives ``topic`` in ``table``; the topic is read in seq order, so the first record of a key stays.

    ``checkpoint`` keeps the position in the topic. An archive that starts afresh needs a new one.
    """

    def each_batch(records: DataFrame, batch_id: int) -> None:
        store.append_new(records.sparkSession, archive_root, table, ROWS[table](records))

    return topic.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/{table}")
