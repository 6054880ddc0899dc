"""Token ids through a table of distinct words, and texts back from ids.

Documents are taken in blocks. A block's texts become places in a list of its distinct words; the words alone travel to
the tasks that encode them, each distinct word once for the whole corpus, and their ids are joined back by place. Common
words thus cost one row per block, however often they occur, and no task or broadcast holds the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rivulet.llm.common import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK = 1 << 24  # bytes of text that share a list of words; a longer document is a block of its own
SLICE = 1 << 18  # words or ids turned into output at once


@cache
def load(tokenizer_file: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits as four planes of bytes: the upper planes are nearly all zero and compress away."""
    return np.ascontiguousarray(numbers, "<u4").view("u1").reshape(-1, 4).T.tobytes()


def _unpacked(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


class Block:
    """Documents as places in the list of their distinct words, the most frequent word first."""

    def __init__(self, number: int, keys: list[pa.Array], texts: list[pa.Array], groups: int) -> None:
        self.keys = pa.concat_arrays(keys)
        words = pc.ascii_split_whitespace(pc.fill_null(pa.concat_arrays(texts).cast(pa.large_string()), ""))
        self.ends = words.offsets.to_numpy()[1:]
        coded = words.flatten().dictionary_encode()
        places = coded.indices.to_numpy()
        order = np.argsort(-np.bincount(places, minlength=len(coded.dictionary)), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.places = rank[places]
        # Words travel in groups, by a hash of the word; ``order`` holds the places of the words so sorted.
        listed = coded.dictionary.take(pa.array(order))
        group = hash_array(listed.to_numpy(zero_copy_only=False), categorize=False) % groups
        self.order = np.argsort(group, kind="stable")
        self.groups, self.starts = np.unique(group[self.order], return_index=True)
        self.words = listed.take(pa.array(self.order))
        content = blake2b(self.places, digest_size=8, key=self.order[:8].tobytes())
        content.update(self.words.buffers()[-1] or b"")
        self.content = int.from_bytes(content.digest(), "little", signed=True)
        self.name = TaskContext.get().partitionId() << 32 | number

    def rows(self, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        """Rows of this block, with what tells it from other blocks and from itself with other content."""
        count = len(next(iter(columns.values())))
        return pa.RecordBatch.from_pydict({"block": pa.array(np.full(count, self.name)), "content": pa.array(np.full(count, self.content)), **columns})


def _blocks(batches: Iterator[pa.RecordBatch], groups: int, most: int) -> Iterator[Block]:
    keys, texts, size, number = [], [], 0, 0
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = lengths[start - 1] if start else 0
            end = min(batch.num_rows, int(np.searchsorted(lengths, before + most - size)) + 1)
            keys.append(batch.column(0).slice(start, end - start))
            texts.append(batch.column(1).slice(start, end - start))
            size += int(lengths[end - 1] - before)
            start = end
            if size >= most:
                yield Block(number, keys, texts, groups)
                keys, texts, size, number = [], [], 0, number + 1
    if keys:
        yield Block(number, keys, texts, groups)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all members of the given stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def encode(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK) -> DataFrame:
    """(key, ids): the token ids of each document's whole text, without special tokens around it.

    Ids equal those of the tokenizer for the whole text, given one that drops white space and never looks across it. A
    null text counts as empty and has no ids. Rows that repeat a key are encoded each on their own. Documents are read
    twice, so they have to come from a table or another source that gives the same rows in the same order again; the job
    fails if it doesn't. Groups of words grow with the corpus; raise ``spark.sql.shuffle.partitions`` to make them smaller.
    """
    kind, key_type = documents.schema[key].dataType.simpleString(), to_arrow_type(documents.schema[key].dataType)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    groups = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, groups, block_bytes):
            lists = pa.LargeListArray.from_arrays(np.r_[block.starts, len(block.words)], block.words)
            yield block.rows({"group": pa.array(block.groups.astype(np.int32)), "words": pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, current = load(tokenizer_file), {}, None
        for batch in batches:
            for at, (group, line) in enumerate(zip(batch.column("group").to_pylist(), batch.column("words"), strict=True)):
                if group != current:
                    known, current = {}, group
                words = line.as_py().split(" ")
                new = [word for word in words if word not in known]
                for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                    known[word] = np.array(found.ids, "<u4").tobytes()
                ids = [known[word] for word in words]
                sizes = np.fromiter(map(len, ids), "<u4", len(ids)) // 4
                yield batch.slice(at, 1).select(["block", "content", "group"]).append_column("sizes", pa.array([_packed(sizes)])).append_column(
                    "ids", pa.array([_packed(np.frombuffer(b"".join(ids), "<u4"))]))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, groups, block_bytes):
            keys = pa.ListArray.from_arrays(pa.array([0, len(block.keys)], pa.int32()), block.keys)
            yield block.rows({"places": pa.array([_packed(block.places)]), "order": pa.array([_packed(block.order)]), "ends": pa.array([block.ends.astype("<i8").tobytes()]), "keys": keys})

    def joined(block: pa.Table) -> Iterator[pa.RecordBatch]:
        found = block.filter(pc.is_valid(block["group"])).select(["group", "sizes", "ids"]).sort_by("group")
        texts = block.filter(pc.is_null(block["group"])).select(["places", "order", "ends", "keys"]).to_pylist()
        if len(texts) != 1 or not len(found) or len(block["content"].unique()) > 1:
            raise RuntimeError("the documents changed between two reads; write them to a table first")
        places, order, ends, keys = (texts[0][c] for c in ("places", "order", "ends", "keys"))
        sizes, ids = (np.concatenate([_unpacked(planes.as_py()) for planes in found[c]]) for c in ("sizes", "ids"))
        ids = ids.astype(np.int32)
        lengths, starts = np.zeros((2, len(sizes)), np.int64)
        order = _unpacked(order)
        lengths[order], starts[order] = sizes, np.cumsum(sizes) - sizes
        coded, ends, done, first = _unpacked(places), np.frombuffer(ends, "<i8"), 0, 0
        while done < len(ends):
            last = max(done + 1, int(np.searchsorted(ends, first + SLICE, "right")))
            part = coded[first : ends[last - 1]]
            bounds = np.r_[0, np.cumsum(lengths[part])][np.r_[first, ends[done:last]] - first]
            values = ids[_ragged(starts[part], lengths[part])]
            yield pa.RecordBatch.from_arrays([pa.array(keys[done:last], key_type), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))], [key, "ids"])
            done, first = last, int(ends[last - 1])

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks arrive whole and one after the other."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch.column("block").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(names)) + 1, len(names)].tolist()
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if held and held[-1].column("block")[0].as_py() != names[start]:
                    yield from joined(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from joined(pa.Table.from_batches(held))

    lists = rows.mapInArrow(listed, "block long, content long, group int, words string")
    found = lists.repartition("group").sortWithinPartitions("group").mapInArrow(encoded, "block long, content long, group int, sizes binary, ids binary")
    texts = rows.mapInArrow(placed, f"block long, content long, places binary, order binary, ends binary, keys array<{kind}>")
    blocks = texts.unionByName(found, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "content")
    return blocks.mapInArrow(by_block, f"`{key}` {kind}, ids array<int>")


def _texts(ids: pa.ListArray, names: pa.Array) -> Iterator[pa.Array]:
    """The names of each row's ids, joined by blanks; some rows at a time, in order."""
    ends, done = ids.offsets.to_numpy(), 0
    while done < len(ids):
        last = max(done + 1, int(np.searchsorted(ends, ends[done] + SLICE, "right")) - 1)
        pieces = names.take(ids.values.slice(int(ends[done]), int(ends[last] - ends[done])))
        yield pc.binary_join(pa.LargeListArray.from_arrays(ends[done : last + 1].astype(np.int64) - ends[done], pieces), pa.scalar(" ", pa.large_string()))
        done = last


@cache
def _pieces(tokenizer_file: str) -> pa.Array:
    """Pieces in the order of their ids; the vocabulary bounds its size."""
    names = {number: piece for piece, number in load(tokenizer_file).get_vocab(with_added_tokens=True).items()}
    return pa.array([names.get(number) for number in range(max(names) + 1)], pa.large_string())


def _decoding_pieces(tokenizer_file: str) -> pa.Array:
    if load(tokenizer_file).decoder is not None:
        raise ValueError("this tokenizer's pieces aren't joined by blanks")
    return _pieces(tokenizer_file)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that a column of token ids stands for: the piece of every id, joined by blanks; null where ids are null."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        found = pa.concat_arrays([pa.array([], pa.string()), *(part.cast(pa.string()) for part in _texts(column, _decoding_pieces(tokenizer_file)))])
        return pc.if_else(column.is_valid(), found, None) if column.null_count else found

    return text(ids)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text decoded from them."""
    return token_digest(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_digest(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ids as decimal numbers joined by blanks, and the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _decoding_pieces(tokenizer_file)
        numerals = pa.array(range(len(pieces))).cast(pa.large_string())
        for batch in batches:
            ids = batch.column("ids")
            sums = [[sha256(text.as_buffer()).hexdigest() for part in _texts(ids, names) for text in part] for names in (numerals, pieces)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids.value_lengths().cast(pa.int64()), *map(pa.array, sums)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return encode(documents, tokenizer_file).mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
