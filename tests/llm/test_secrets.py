"""Secret scans: spans against plain regular expressions, the ledger, redaction. All credentials here are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from rivulet.llm.secrets import RULES, Rule, matched_spans, redact, scan

KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None,
    "",
    "no secrets here",
    f"é𝄞 password={'a1' * 5} and {KEY}, token = \"{'0f' * 14}\" end",
    "secret=token: abcdefgh api-key:zz API_KEY:'longenough'",
    f"{KEY[:18]} {'ab' * 11} {'ab' * 12}",
    "Token==x passwd : 12345 passwd : 123456",
    "AKIA" + KEY,
]


def plain(text):
    """The same findings by Python's own regular expressions."""
    text = text or ""
    found = []
    for rank, (pattern, group, least) in enumerate(
        [(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    ):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


@pytest.fixture
def versions(spark):
    rows = [(i, f"path{i}", t) for i, t in enumerate(TEXTS)] + [(99, None, TEXTS[3]), (99, None, TEXTS[3])]
    return spark.createDataFrame(rows, "doc_id long, secret_spans string, text string")


def test_spans_equal_plain_search(versions, tmp_path):
    rows = scan(versions, f"{tmp_path}/ledger").collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert [(s["start"], s["rank"], s["end"]) for s in row["secret_spans"]] == plain(row["text"])


def test_only_unseen_pairs_are_scanned(spark, versions, tmp_path):
    ledger = f"{tmp_path}/ledger"
    first = sorted(map(str, scan(versions, ledger).collect()))
    size = spark.read.parquet(ledger).count()
    assert size == len(RULES) * len({t or "" for t in TEXTS})
    assert sorted(map(str, scan(versions, ledger).collect())) == first
    assert spark.read.parquet(ledger).count() == size
    revised = (*RULES[:2], Rule("hex", r"[0-9a-f]{30,}", version=2))
    rows = scan(versions, ledger, rules=revised).collect()
    assert spark.read.parquet(ledger).count() == size + size // len(RULES)
    assert not [s for r in rows for s in r["secret_spans"] if s["kind"] == "hex"]


def test_redaction_covers_every_span(versions, tmp_path):
    rows = scan(versions, f"{tmp_path}/ledger").withColumn("clean", redact(F.col("text"), F.col("secret_spans"))).collect()
    for row in rows:
        secret = {i for s in row["secret_spans"] for i in range(s["start"], s["end"])}
        expected, open_mask = "", False
        for i, letter in enumerate(row["text"] or ""):
            expected += "" if i in secret and open_mask else "[secret]" if i in secret else letter
            open_mask = i in secret
        assert (row["clean"] or "") == expected


def test_empty_table(spark, tmp_path):
    nothing = spark.createDataFrame([], "text string")
    assert scan(nothing, f"{tmp_path}/ledger").count() == 0


def test_texts_full_of_secrets_take_time_in_proportion(spark):
    """100,000 made-up tokens in one text, and masks where spans touch, overlap and begin the text."""
    import time

    text = "".join(f"token=abc{n:06d};\n" for n in range(100_000))
    began = time.monotonic()
    table = spark.createDataFrame([(text,)], "text string").withColumn("spans", matched_spans(F.col("text"), RULES[0]))
    found = table.select(F.size("spans").alias("n"), F.element_at("spans", -1)["end"].alias("end"), F.md5(redact(F.col("text"), F.col("spans"))).alias("masked")).first()
    assert (found["n"], found["end"]) == (100_000, len(text) - 2)
    assert found["masked"] == hashlib.md5(("[secret];\n" * 100_000).encode()).hexdigest()
    assert time.monotonic() - began < 60
    spans = "array(struct(0L as start, 3L as end), struct(2L as start, 5L as end), struct(5L as start, 6L as end), struct(8L as start, 9L as end))"
    assert spark.range(1).select(redact(F.lit("éabcdefghij"), F.expr(spans))).first()[0] == "[secret]fg[secret]ij"
