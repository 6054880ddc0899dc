"""Removal of long repeated passages, by suffix sorting with bucket-pointer refinement.

Every string of ``LENGTH`` bytes is put in the bucket of one q-gram it contains, chosen by the string's content alone, so
equal strings share a bucket. Buckets with one member are done. The others are refined by sorting on the bucket
identifiers of later offsets, each round doubling the depth with the identifiers of the round before, until strings in one
bucket agree on their whole length. Neighbouring strings with the same q-gram travel as one stretch of text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, staged
from rivulet.llm.rolling import Rolling

LENGTH = 400  # bytes
GRAM = 25  # bytes; the first buckets
PIECE = 1 << 19  # bytes of text sorted into buckets at once
GROUP_BYTES = 2 << 20  # text refined in one task at a time
FULL_BUCKET = 4096  # buckets with more different stretches are refined string by string across tasks
STRETCH = "key long, mark long, at long, n int, gram long, whole long"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width``."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def stretches(pieces: list[bytes], rolling: Rolling, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of strings in one bucket: (piece, first start in it, number of starts, q-gram, fingerprint of all their text)."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    rolling.read(data)
    grams = rolling.of(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    # The smallest q-gram of a string, the last one where several are equal: its place is kept in the low bits.
    places = np.uint64((1 << 24) - 1)
    chosen = _lowest(grams & ~places | places - np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    at = (places - (chosen & places)).astype(np.int64)
    ends = np.cumsum([len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), np.diff(np.r_[0, ends]))[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= ends[piece])
    if not len(inside):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    new = np.r_[True, (np.diff(at[inside]) != 0) | (np.diff(inside) != 1) | (np.diff(piece[inside]) != 0)]
    first = np.flatnonzero(new)
    start, n = inside[first], np.diff(np.r_[first, len(inside)])
    whole = rolling.of(start, start + n - 1 + length)
    return piece[start], start - np.r_[0, ends[:-1]][piece[start]], n, grams[at[start]].view(np.int64), whole.view(np.int64)


def _pieces(text: str | None, length: int) -> Iterator[tuple[int, bytes]]:
    """A text's bytes in pieces that share ``length`` - 1 bytes, so every string starts in exactly one of them."""
    data = (text or "").encode("utf-8", "replace")
    for at in range(0, max(0, len(data) - length + 1), PIECE):
        yield at, data[at : at + PIECE + length - 1]


def repeated_starts(texts: list[bytes], starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of the strings that occur more than once; text i has strings at its first ``starts[i]`` bytes.

    Depth ``d`` gives every place a bucket for its next ``d`` bytes. The next round sorts on pairs of buckets, those of a
    place and of the place ``d`` bytes later; places alone in their bucket are never sorted again.
    """
    rolling = Rolling()
    rolling.read(np.frombuffer(b"".join(texts), np.uint8))
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    end = (begin + sizes)[text]
    depth = min(length, 2 * GRAM)
    place = np.flatnonzero(np.arange(len(text)) + depth <= end)
    keys = rolling.of(place, place + depth)
    while True:
        if depth == length:
            kept = place - begin[text[place]] < starts[text[place]]
            place, keys = place[kept], keys[kept]
        _, bucket, members = np.unique(keys, return_inverse=True, return_counts=True)
        shared = members[bucket] > 1
        place, bucket = place[shared], bucket[shared]
        if depth == length or not len(place):
            return text[place], place - begin[text[place]]
        buckets = np.full(len(text), -1, np.int64)
        buckets[place] = bucket
        step = min(depth, length - depth)
        later = np.where(place + step < len(text), buckets[np.minimum(place + step, len(text) - 1)], -1)
        kept = (later >= 0) & (place + step + depth <= end[place])
        place, depth = place[kept], depth + step
        keys = bucket[kept].astype(np.uint64) << np.uint64(32) | later[kept].astype(np.uint64)


def _runs(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last) of unbroken runs of starts."""
    new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(start) != 1)]) if len(text) else np.empty(0, np.int64)
    last = np.r_[new[1:], len(text)] - 1 if len(new) else new
    return text[new], start[new], start[last]


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """(column, count) of the values that occur more than once.

    The counts are staged, so that a join with them may split a very common value over many tasks; joined as an aggregate,
    they would hold all its rows in one.
    """
    return staged(rows.groupBy(column).count().filter("count > 1"), f"repeated-{column}")


def _shared(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose value in ``column`` occurs more than once."""
    return rows.join(_repeated(rows, column).select(column), column)


def repeated_spans(documents: DataFrame, length: int = LENGTH, full_bucket: int = FULL_BUCKET) -> DataFrame:
    """(key, mark, spans): where strings of ``length`` bytes start that also start elsewhere; spans are (first, last).

    ``documents`` has the columns key, mark and text.
    """

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()

        def emit(rows: list[int], offsets: list[int], pieces: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
            piece, start, n, gram, whole = stretches(pieces, rolling, length)
            row = pa.array(np.array(rows, np.int64)[piece])
            columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.array(offsets, np.int64)[piece] + start)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int32()), pa.array(gram), pa.array(whole)], ["key", "mark", "at", "n", "gram", "whole"])

        for batch in batches:
            rows, offsets, pieces, size = [], [], [], 0
            for row, text in enumerate(batch.column(2)):
                for offset, piece in _pieces(text.as_py(), length):
                    rows.append(row)
                    offsets.append(offset)
                    pieces.append(piece)
                    size += len(piece)
                    if size >= PIECE:
                        yield emit(rows, offsets, pieces, batch)
                        rows, offsets, pieces, size = [], [], [], 0
            if rows:
                yield emit(rows, offsets, pieces, batch)

    found = staged(documents.select("key", "mark", "text").mapInArrow(bucketed, STRETCH), "stretches")
    met = staged(_shared(found, "gram"), "shared-stretches")
    # Equal stretches repeat all their strings; one of each stands for them in the refinement.
    kinds = staged(met.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("key", "mark", "at", "n")).alias("one")), "stretch-kinds")
    crowd = _repeated(kinds, "gram").withColumnRenamed("count", "kinds")
    copied = met.join(kinds.filter("copies > 1").select("gram", "whole"), ["gram", "whole"]).select("key", "mark", F.col("at").alias("first"), (F.col("at") + F.col("n") - 1).alias("last"))

    wanted = kinds.join(crowd, "gram").select("one.*", "gram", "copies", (F.col("kinds") > full_bucket).alias("full"))
    lists = wanted.groupBy("key", "mark").agg(F.collect_list(F.struct("at", "n", "gram", "copies", "full")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for key, mark, text, stretch in zip(*(c for c in batch.columns), strict=True):
                data = text.as_py().encode("utf-8", "replace")
                for w in stretch.as_py():
                    part = data[w["at"] : w["at"] + w["n"] - 1 + length]
                    out.append({"key": key.as_py(), "mark": mark.as_py(), **w, "text": part})
                    size += len(part)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(out, cut_type)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, cut_type)

    cut_type = pa.schema([("key", pa.int64()), ("mark", pa.int64()), ("at", pa.int64()), ("n", pa.int32()), ("gram", pa.int64()), ("copies", pa.int64()), ("full", pa.bool_()), ("text", pa.binary())])
    texts = documents.join(lists, ["key", "mark"]).select("key", "mark", "text", "wanted").mapInArrow(cut, "key long, mark long, at long, n int, gram long, copies long, full boolean, text binary")
    texts = staged(texts, "stretch-texts")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    spans = "key long, mark long, first long, last long"

    def refine(table: pa.Table) -> pa.Table:
        # Documents that repeat as whole rows bring a stretch along twice; it counts once here and as copies above.
        place = np.unique(np.stack([table[c].to_numpy() for c in ("key", "mark", "at")]), axis=1, return_index=True)[1]
        table = table.take(pa.array(place))
        text, start = repeated_starts(table["text"].to_pylist(), table["n"].to_numpy(), length)
        row, first, last = _runs(text, start)
        alone = table["copies"].to_numpy()[row] == 1
        row, first, last = row[alone], first[alone], last[alone]
        at = table["at"].to_numpy()[row]
        return pa.table({"key": table["key"].take(pa.array(row)), "mark": table["mark"].take(pa.array(row)), "first": pa.array(at + first), "last": pa.array(at + last)})

    group = F.pmod(F.xxhash64("gram"), F.lit(max(1, math.ceil(size / GROUP_BYTES))))
    refined = texts.filter("not full").groupBy(group).applyInArrow(refine, spans)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            for i in range(batch.num_rows):
                rolling.read(np.frombuffer(batch["text"][i].as_py(), np.uint8))
                n = batch["n"][i].as_py()
                row = pa.array(np.full(n, i))
                at = pa.array(batch["at"][i].as_py() + np.arange(n))
                found = pa.array(rolling.of(np.arange(n), np.arange(n) + length).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["key"].take(row), batch["mark"].take(row), at, found], ["key", "mark", "first", "string"])

    single = texts.filter("full").dropDuplicates(["key", "mark", "at"]).mapInArrow(strings, "key long, mark long, first long, string long")
    crowded = _shared(single, "string").select("key", "mark", "first", F.col("first").alias("last"))
    every = copied.union(refined).union(crowded)
    return every.groupBy("key", "mark").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_spans(text: str | None, spans: list[dict] | None, length: int = LENGTH) -> tuple[bytes, int, int]:
    """(what is left of a text's bytes, bytes removed, runs removed) without the strings that start in ``spans``."""
    data = (text or "").encode("utf-8", "replace")
    kept, at, runs = [], 0, 0
    end = -1
    for span in sorted(spans or [], key=lambda s: s["first"]):
        if span["first"] > end:
            kept.append(data[at : span["first"]])
            runs += 1
        end = max(end, span["last"] + length)
        at = end
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): texts without the bytes of strings that occur more than once.

    ``kept`` is binary, as a cut may fall inside a character. Null texts count as empty; texts shorter than ``length``
    stay whole. Rows that repeat a key or a whole row are documents of their own.
    """
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"), F.col(key).alias("name"))
    spans = repeated_spans(rows.select("key", "mark", "text"), length)

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, span in zip(texts, found, strict=True):
            left, removed, runs = without_spans(text.as_py(), span.as_py(), length)
            out.append({"n_bytes": len(left) + removed, "n_removed": removed, "n_spans": runs, "kept": left})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    joined = rows.join(spans, ["key", "mark"], "left")
    return joined.select(F.col("name").alias(key), cut("text", "spans").alias("cut")).select(key, "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated passages, and a checksum of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
