import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.common import staged
from rivulet.llm.word_table import TOKENIZER_FILE, decode, encode, token_digest


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def odd_texts():
    """Texts made up to strain word splitting: marks after blanks, wide blanks, special tokens, long and empty texts."""
    choice = random.Random(3).choice
    parts = ["it's", "naïve", "é", "́", " ", "　", " ", "\x0b", "\x1c", "<|endoftext|>", "<|startoftext|>x", "İstanbul", "ΟΔΟΣ", "12'34", "…", "中文", "\x00", "Å", "ﬁ"]
    mixed = ["".join(choice(parts) + choice(["", " ", "\n", "\t ", "\r\n"]) for _ in range(60)) for _ in range(200)]
    return [None, "", " ", "\n\n", "word", "word", "same " * 50_000, "z" * 30_000, " ".join(f"w{i}" for i in range(40_000)), *mixed]


def test_ids_and_texts_equal_those_of_the_tokenizer(spark, path):
    texts = odd_texts()
    documents = spark.createDataFrame([(i % 300, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, ids string").repartition(3)
    documents = staged(documents, "texts")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i % 300, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = encode(documents, path, block_bytes=1 << 14).withColumn("text", decode(F.col("ids"), path)).collect()
    assert sorted((row["doc_id"], row["ids"], row["text"]) for row in got) == sorted(expected)
    digests = {(row["doc_id"], row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) for row in token_digest(documents, path).collect()}
    assert digests == {(i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()) for i, ids, text in expected}


def test_no_documents(spark, path):
    assert encode(spark.createDataFrame([], "doc_id string, text string"), path).collect() == []
