"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

Fingerprints that differ in at most three of 64 bits differ in at most one bit in one of their halves. Of each half, 23
bits are decoded with the binary Golay code: the codewords near a word serve as its keys, and two words one bit apart
always share one. Fingerprints that share a key are compared, links are verified bit by bit, and links form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, staged
from rivulet.llm.components import components

SHINGLE = 3  # words
DISTANCE = 3  # bits; the keys below guarantee to find links up to this distance
SEED = 42
GENERATOR = 0b101011100011  # of the (23, 12) Golay code


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash over all word shingles, repeats included: a bit is set where over half of their XXH64 hashes set it.

    Words are runs without white space, A-Z lower-cased. Fewer words than a shingle has form one shingle; none give 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    total, shingles = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, shingles, 1 << 16):
        spans = zip(starts[at : min(at + (1 << 16), shingles)].tolist(), ends[at + shingle - 1 : at + shingle - 1 + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, column: str = "fingerprint", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add each document's fingerprint as a signed 64-bit number."""

    @F.arrow_udf("long")
    def look(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn(column, look(text))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the code's generator polynomial."""
    rest = words.astype(np.int64).copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def _patterns() -> np.ndarray:
    """For each remainder, the changes that lead to the codewords used as keys; the nearest first, -1 where there are fewer.

    Every word has exactly one codeword within three bits. Where it is exactly three away, a neighbouring word may decode
    to one of the five codewords at distance four, so these are keys too.
    """
    bits = 1 << np.arange(23)
    out = np.full((2048, 6), -1, np.int64)
    out[0, 0] = 0
    changes, last = np.zeros(1, np.int64), np.full(1, -1)
    for weight in range(1, 5):
        pick = np.concatenate([np.stack([np.full(22 - k, i), np.arange(k + 1, 23)]) for i, k in enumerate(last)], axis=1)
        changes, last = changes[pick[0]] | bits[pick[1]], pick[1]
        rest = _syndromes(changes)
        if weight < 4:
            out[rest, 0] = changes
            three = rest
            continue
        kept = np.isin(rest, three)
        order = np.argsort(rest[kept], kind="stable")
        out[np.unique(three), 1:] = changes[kept][order].reshape(-1, 5)
    return out


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, own) of 64-bit fingerprints; two of them within three bits share a key that is ``own`` for either one.

    Per half: each near codeword with the nine bits outside the code (an error inside), and the 23 bits as they are (an
    error among the nine).
    """
    rows, keys, own = [], [], []
    index = np.arange(len(values))
    for half in (0, 1):
        part = (values.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        word, outside = part & 0x7FFFFF, part >> 23
        changes = _patterns()[_syndromes(word)]
        for column in range(6):
            there = changes[:, column] >= 0
            codeword = (word ^ changes[:, column]) >> 11
            rows.append(index[there])
            keys.append((half * 2 << 32 | codeword << 9 | outside)[there])
            own.append(np.full(there.sum(), column == 0))
        rows.append(index)
        keys.append((half * 2 + 1) << 32 | word)
        own.append(np.ones(len(index), bool))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(own)


def near_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of different fingerprints within ``distance`` bits; ``prints`` holds each fingerprint once."""
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"links of more than {DISTANCE} bits need other keys")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys, own = fuzzy_keys(values)
            yield pa.record_batch({"key": pa.array(keys), "fingerprint": pa.array(values[rows]), "own": pa.array(own)})

    keyed = prints.select("fingerprint").mapInArrow(spread, "key long, fingerprint long, own boolean")
    near = keyed.select("key", F.col("fingerprint").alias("a"))
    nearest = keyed.filter("own").select("key", F.col("fingerprint").alias("b"))
    return near.join(nearest, "key").filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id) per document; the component is named by its smallest key.

    Documents with equal fingerprints are one node, so large groups of copies cost no links. Null and empty texts have
    fingerprint zero and link like others; null keys name no component.
    """
    marked = staged(fingerprints(documents.select(key, text), "fingerprint", text, shingle).select(key, "fingerprint"), "fingerprints")
    nodes = staged(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "fingerprint-groups")
    found = components(near_pairs(nodes, distance))
    rooted = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the component of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
