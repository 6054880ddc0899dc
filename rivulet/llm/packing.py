"""Packing by power-of-two decomposition: training sequences that never cross documents and need no padding.

Each document's tokens are cut into pieces whose lengths are powers of two, as many full sequences first and then the
binary digits of the rest. Every piece is a sequence of its own; sequences of equal length form a bucket to batch from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table

SEQUENCE = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_WORDS = 1 << 19  # token ids of so many distinct words are kept per worker
KEPT_PIECES = 1 << 20  # and of so many pieces that words are made of
PIECE = 1 << 20  # characters split into words at once
# The tokenizer starts a new word at every blank before a visible character, so ids do not depend on what surrounds it.
_WORD = re.compile(r"(?= \S)")
_WIDE = re.compile(r" \s| \Z|\0")
# How the tokenizer cuts words into pieces, for texts of letters, digits and signs that all Unicode versions class alike.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ʯ"
_CLEAR = re.compile(rf"[\t\n\r -~{_LETTER}]+")
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+")
# The letter that stands for each byte: printable bytes stand for themselves, the others for 256 and up.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {byte: chr(256 + number) for number, byte in enumerate(sorted({*range(256)} - _PRINTED))}


def _words(text: str) -> list[str]:
    """``text`` cut before every blank that a visible character follows; a plain split where all blanks are such."""
    return _WORD.split(text) if _WIDE.search(text) else text.replace(" ", "\0 ").split("\0")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers; the ids of words met before are kept."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")

    def encode(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            cut = _WORD.search(text, start + PIECE) if len(text) - start > PIECE else None
            end = cut.start() if cut else len(text)
            words = _words(text[start:end])
            new = list(set(words).difference(self.known))
            if new:
                if len(self.known) + len(new) > KEPT_WORDS:
                    self.known.clear()
                    new = list(set(words))
                self.learn(new)
            parts += map(self.known.__getitem__, words)
            start = end
        return b"".join(parts)

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words: from pieces met before where possible, as words mostly differ in the signs around them."""
        other = []
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        for word in words:
            if _CLEAR.fullmatch(word) and not self.special.search(word):
                self.known[word] = b"".join([self.pieces.get(piece) or self.merged(piece) for piece in _PIECES.findall(word)])
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = pack_ids(f"<{len(found)}I", *found.ids)

    def merged(self, piece: str) -> bytes:
        tokens = self.merges.tokenize(piece.encode().decode("latin-1").translate(_LETTERS))
        self.pieces[piece] = ids = pack_ids(f"<{len(tokens)}I", *[token.id for token in tokens])
        return ids


@cache
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per Python process, so that a worker keeps the words it met in earlier tasks."""
    return Encoder(tokenizer_file)


def binary_lengths(tokens: int, most: int = SEQUENCE) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the powers of two that make up the rest, largest first."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", most: int = SEQUENCE) -> DataFrame:
    """One row per piece: the key, start, length, ids (binary, little-endian 32-bit), doc_tokens, sequence_id, offset.

    ``most`` must be a power of two. A null text counts as empty, so its document is the end mark alone. Rows that repeat
    a key are packed each on their own. No row moves between tasks; sequence ids number the rows of each input split.
    """
    if most & (most - 1) or most < 1:
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows, starts, lengths, ids, totals, held = [], [], [], [], [], 0
            for row, value in enumerate(batch.column(1)):
                tokens = encode(value.as_py() or "") + end
                total, start = len(tokens) // 4, 0
                for length in binary_lengths(total, most):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    ids.append(tokens[4 * start : 4 * (start + length)])
                    start += length
                held += len(tokens)
                if held > 1 << 24 or row == batch.num_rows - 1:
                    keys = batch.column(0).take(pa.array(rows, pa.int64()))
                    arrays = [keys, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())]
                    yield pa.RecordBatch.from_arrays(arrays, [key, "start", "length", "ids", "doc_tokens"])
                    rows, starts, lengths, ids, totals, held = [], [], [], [], [], 0

    kind = documents.schema[key].dataType.simpleString()
    pieces = documents.select(key, text).mapInArrow(cut, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences in one folder per length, from which batches of equal length can be drawn."""
    pieces.write.partitionBy("length").parquet(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed, with a checksum of each piece's ids in place of the ids."""
    return pack_digest(read_table(spark, data_dir, "documents"))


def pack_digest(documents: DataFrame) -> DataFrame:
    pieces = pack(documents, tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
