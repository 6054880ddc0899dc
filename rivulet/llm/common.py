"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Later steps then depend on the files alone: a lost executor costs a re-read, not the work before it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning: CRC-32 of its id's text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def runs_of(texts: Iterable[str | None], most: int, overlap: int = 0) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts into runs of about ``most`` characters: (row numbers, pieces).

    A text longer than ``most`` is cut into pieces that share ``overlap`` characters, so memory stays bounded for
    texts of any length and every window of ``overlap`` + 1 characters lies in exactly one piece.
    """
    rows: list[int] = []
    pieces: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(1, len(text) - overlap), most):
            piece = text[at : at + most + overlap]
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= most:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces
