"""Benchmark decontamination with suffix arrays of the training text.

Every task sorts the word suffixes of its share of the documents into a suffix array and binary-searches all suffixes
of the benchmark items in it. Hits give the longest verbatim matches and where they lie; documents with hits can go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, staged
from rivulet.llm.rolling import Rolling

WINDOW = 10  # words that must agree; shorter items must agree as a whole
BLOCK_BYTES = 8 << 20  # benchmark text searched in one pass; some 3 bytes are sent to every worker for each byte of it
SHARD_BYTES = 4 << 20  # document text per suffix array
FOUND = "struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<struct<item:string,words:bigint,at:bigint>>>"

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


class Words:
    """Fingerprints (64 bits) of the words of a run of bytes: letters, digits and everything beyond ASCII, lower-cased."""

    def __init__(self) -> None:
        self.rolling = Rolling()

    def read(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(fingerprint, first byte) of each word."""
        letters = _LOWER[np.frombuffer(data, np.uint8)]
        inside = np.concatenate([[False], _IN_WORD[letters], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.rolling.read(letters)
        return self.rolling.of(starts, ends), starts


@dataclass
class Benchmark:
    """A block of benchmark items in word numbers (from 1), with each different suffix, cut to the window, once.

    ``words`` holds all items, each followed by a 0; item i starts at ``begins[i]``. Suffix s occurs at the places
    ``place[first[s] : first[s + 1]]`` of ``words``. The search keys are made where they are used, once per worker.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    place: np.ndarray
    first: np.ndarray
    items: list[str | None]
    window: int

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Benchmark:
        reader = Words()
        texts = [reader.read((text or "").encode("utf-8", "replace"))[0] for _, text in items]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *texts]))
        numbered = [np.append(np.searchsorted(vocabulary, words) + 1, 0).astype(np.uint32) for words in texts]
        begins = np.cumsum([0, *[len(words) for words in numbered]])
        words = np.concatenate([np.empty(0, np.uint32), *numbered])
        place = [begin + np.arange(max(len(words) - window, min(len(words) - 1, 1))) for begin, words in zip(begins, numbered, strict=False)]
        place = np.concatenate([np.empty(0, np.int64), *place]).astype(np.uint32)
        block = cls(vocabulary, words, begins, place, np.empty(0, np.int64), [k for k, _ in items], window)
        keys = _sortable(block.suffixes(place))
        order = np.argsort(keys, kind="stable")
        differs = np.ones(len(keys), bool)
        differs[1:] = keys[order][1:] != keys[order][:-1]
        block.place, block.first = place[order], np.append(np.flatnonzero(differs), len(keys))
        return block

    def suffixes(self, places: np.ndarray) -> np.ndarray:
        """The words from each place on, as many as the window has, 0 after the end of an item."""
        rows = np.concatenate([self.words, np.zeros(self.window, np.uint32)])[places[:, None] + np.arange(self.window)]
        return np.where(np.minimum.accumulate(rows > 0, axis=1), rows, 0)

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per different suffix: its length, and bounds of the document suffixes that start with it."""
        rows = self.suffixes(self.place[self.first[:-1]])
        return (rows > 0).sum(axis=1), _sortable(rows), _sortable(np.where(rows > 0, rows, 0xFFFFFFFF))

    @cached_property
    def likely(self) -> np.ndarray:
        out = np.zeros(1 << 22, bool)
        out[self.vocabulary >> np.uint64(42)] = True
        return out

    def items_with(self, suffixes: np.ndarray) -> np.ndarray:
        """Items in which any of the (different) suffixes occurs."""
        places = [self.place[self.first[s] : self.first[s + 1]] for s in suffixes]
        return np.unique(np.searchsorted(self.begins, np.concatenate(places), "right") - 1)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Vocabulary number of each word, 0 for words that no item has."""
        out = np.zeros(len(words), np.int64)
        maybe = np.flatnonzero(self.likely[words >> np.uint64(42)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
            out[maybe] = np.where(self.vocabulary[at] == words[maybe], at + 1, 0)
        return out


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that compare in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def search(benchmark: Benchmark, words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (word position, different benchmark suffix) where a window of the benchmark occurs inside one document.

    A position has at most one full window and one shorter item of each length, so the result grows with the text alone.
    Only suffixes that start with enough words known to the benchmark can match, so only those enter the suffix array.
    """
    none = np.empty(0, np.int64)
    lengths, low, high = benchmark.keys
    if not len(words) or not len(lengths):
        return none, none
    window, least = benchmark.window, int(lengths.min())
    known = benchmark.numbers(words)
    stop = np.flatnonzero(np.r_[(known[:-1] == 0) | (document[1:] != document[:-1]), True])
    stop = np.where(known[stop] == 0, stop, stop + 1)  # the first position that no match may cover
    at = np.arange(len(known))
    run = np.append(stop, len(known))[np.searchsorted(stop, at, "right")] - at
    starts = np.flatnonzero((run >= least) & (known > 0))
    if not len(starts):
        return none, none
    reach = np.arange(window)
    rows = np.where(reach < run[starts, None], np.concatenate([known, np.zeros(window, np.int64)])[starts[:, None] + reach], 0)
    keys = _sortable(rows)
    order = np.argsort(keys, kind="stable")  # the suffix array
    array, starts = keys[order], starts[order]
    first = np.searchsorted(array, low, "left")
    count = np.searchsorted(array, high, "right") - first
    each = np.repeat(np.arange(len(count)), count)
    at = np.repeat(first, count) + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    return starts[at], each


def _longest(rolling: Rolling, passages: np.ndarray, item: np.ndarray, least: int) -> tuple[int, int]:
    """(words, first position) of the longest run that both share, found by halving; they share one of ``least`` words."""
    n = len(passages)
    rolling.read_codes(np.concatenate([passages, item]))

    def shared(length: int) -> np.ndarray:
        ours = rolling.of(slice(0, n - length + 1), slice(length, n + 1))
        theirs = rolling.of(slice(n, n + len(item) - length + 1), slice(n + length, n + len(item) + 1))
        return np.flatnonzero(np.isin(ours, theirs))

    most = min(n, len(item))
    while least < most:
        middle = (least + most + 1) // 2
        if len(shared(middle)):
            least = middle
        else:
            most = middle - 1
    return least, int(shared(least)[0])


def _matches(benchmark: Benchmark, texts: list[str | None], reader: Words) -> list[dict]:
    """What ``find`` returns, for the texts of one shard."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    words, starts = reader.read(b" ".join(encoded))
    begin = np.cumsum([0, *[len(e) + 1 for e in encoded]])
    document = np.searchsorted(begin, starts, "right") - 1
    first = np.searchsorted(document, np.arange(len(texts) + 1))
    out = [{"n_words": int(first[i + 1] - first[i]), "hits": [], "items": []} for i in range(len(texts))]
    at, suffix = search(benchmark, words, document)
    order = np.argsort(at, kind="stable")
    at, suffix = at[order], suffix[order]
    reached = np.maximum.accumulate(at + benchmark.keys[0][suffix]) if len(at) else at
    edges = np.searchsorted(at, first)
    rolling = Rolling()
    for i in np.flatnonzero(edges[1:] > edges[:-1]):
        mine = slice(edges[i], edges[i + 1])
        opens = np.flatnonzero(np.r_[True, at[mine][1:] > reached[mine][:-1]])
        spans = list(zip(at[mine][opens], reached[mine][np.append(opens[1:], len(at[mine])) - 1], strict=True))
        out[i]["hits"] = [{"start": int(s - first[i]), "end": int(e - first[i])} for s, e in spans]
        # The hit passages alone, each followed by a code that no word has.
        passages = np.concatenate([np.append(words[s:e], np.uint64(1)) for s, e in spans])
        places = np.concatenate([np.arange(s, e + 1) for s, e in spans]) - first[i]
        for k in benchmark.items_with(np.unique(suffix[mine])):
            item = benchmark.vocabulary[benchmark.words[benchmark.begins[k] : benchmark.begins[k + 1] - 1] - 1]
            length, where = _longest(rolling, passages, item, min(benchmark.window, len(item)))
            out[i]["items"].append({"item": benchmark.items[k], "words": length, "at": int(places[where])})
    return out


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len((row[1] or "").encode("utf-8", "replace"))
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find(documents: DataFrame, items: DataFrame, column: str = "contamination", text: str = "text", item: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Add ``column`` to ``documents``: n_words, merged word spans that occur in items, and the items they belong to.

    Each item comes with the length and place of its longest verbatim match. Null texts have no words, an item without
    words never matches, and items that repeat an id count once in ``contaminated``. A benchmark larger than one block
    is searched block by block, with the documents staged in between.
    """

    def searched(rows: DataFrame, benchmark: Benchmark | None) -> DataFrame:
        block = None if benchmark is None else rows.sparkSession.sparkContext.broadcast(benchmark)

        @F.arrow_udf(FOUND)
        def look(texts: pa.Array, before: pa.Array) -> pa.Array:
            held = Benchmark.of([], window) if block is None else block.value
            reader, out, shard, size = Words(), [], [], 0
            values = texts.to_pylist()
            for i, value in enumerate(values):
                shard.append(value)
                size += len(value or "")
                if size >= SHARD_BYTES or i == len(values) - 1:
                    out += _matches(held, shard, reader)
                    shard, size = [], 0
            for found, earlier in zip(out, before.to_pylist(), strict=True):
                found["hits"] = _merged(found["hits"] + (earlier["hits"] if earlier else []))
                found["items"] += earlier["items"] if earlier else []
            return pa.array(out, _arrow_type())

        return rows.withColumn(column, look(F.col(text), F.col(column)))

    result, passes = documents.withColumn(column, F.lit(None).cast(FOUND)), 0
    for block in _blocks(items.select(F.col(item).cast("string"), F.col("text"))):
        result = searched(staged(result, "benchmark-pass") if passes else result, Benchmark.of(block, window))
        passes += 1
    return result if passes else searched(result, None)


def _arrow_type() -> pa.DataType:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.struct([("n_words", pa.int64()), ("hits", span), ("items", pa.list_(pa.struct([("item", pa.string()), ("words", pa.int64()), ("at", pa.int64())])))])


def hit_words(found: Column) -> Column:
    """How many words of a document lie inside matches."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of words, words shared with benchmark items, and which items those are."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    items = F.array_sort(F.array_distinct(F.array_compact(found["items"]["item"])))
    return find(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit_words(found) > 0).alias("contaminated"),
    )
