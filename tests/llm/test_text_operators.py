"""Operators on whole texts against brute-force versions. All texts here are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, html, language, packing, quality, repeats, simhash, token_counts
from rivulet.llm.components import components

WORDS = "the of river stone Grün été 7b7 and light small over Under walk into".split()


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark, texts):
    """Texts as documents, with columns whose names operators also use for their results."""
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score double")


def test_packing_round_trip(spark):
    texts = [None, "", "a", "two  blanks \n and more ", "nul\0 here", prose(1, 900), prose(1, 900), " <|endoftext|> x" * 3]
    tokenizer = packing.tokenizer_path(os.environ["TOKENIZER_DIR"])
    rows = packing.pack(documents(spark, texts), tokenizer, most=256).collect()
    plain = packing.encoder(tokenizer).tokenizer
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0 for r in rows)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
    assert packing.pack(documents(spark, []), tokenizer).count() == 0


def test_benchmark_passages(spark):
    items = [(1, prose(5, 30)), (2, "Short item, here!"), (3, None), (3, prose(6, 12)), (None, prose(7, 11)), (4, "...")]
    hidden = prose(5, 30).split()
    texts = [None, "", prose(8, 50), "".join(c.upper() if c < "\x80" else c for c in " - ".join(hidden[4:17])), prose(8, 20) + " short ITEM here short item here", prose(6, 12) * 2, prose(7, 11), hidden[0]]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(text):
        return word.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))

    found = decontaminate.find(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), "spans").orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        words, hit, ids = cut(text), set(), set()
        for item, passage in items:
            passage = cut(passage)
            size = min(10, len(passage))
            for a in range(len(passage) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == passage[a : a + size]:
                        hit |= set(range(b, b + size))
                        ids.add(item)
        assert row.spans.n_words == len(words)
        assert {i for s in row.spans.hits for i in range(s.start, s.end)} == hit
        assert {int(i.item) if i.item else None for i in row.spans["items"]} == ids
    assert found[3].spans["items"][0].words == 13
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find(documents(spark, texts), nothing).filter("size(contamination.hits) > 0").count() == 0


def test_benchmark_in_several_blocks(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 12)) for i in range(4)], "item_id long, text string")
    docs = documents(spark, [prose(i, 12) + " " + prose(i + 1, 12) for i in range(4)])
    names = F.array_sort(F.transform("contamination.items", lambda x: x["item"]))
    whole = decontaminate.find(docs, items).select("doc_id", "contamination.hits", names).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    assert decontaminate.find(docs, items).select("doc_id", "contamination.hits", names).collect() == whole


def test_near_duplicates(spark):
    base = prose(11, 400).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 40)]
    texts = [None, "", "  ", "one", "One", *near, " ".join(base), " ".join(base), prose(12, 300)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
    assert [rows[i].component_id for i in range(len(texts))] == least
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_fuzzy_keys_meet_within_three_bits():
    pick = np.random.default_rng(3)
    a = pick.integers(-(2**63), 2**63 - 1, 4000)
    b = a.copy()
    for _ in range(3):
        b ^= np.int64(1) << pick.integers(0, 63, len(b))
    rows, keys, _ = simhash.fuzzy_keys(a)
    others, other_keys, own = simhash.fuzzy_keys(b)
    shared = set(zip(rows.tolist(), keys.tolist(), strict=True)) & set(zip(others[own].tolist(), other_keys[own].tolist(), strict=True))
    assert {row for row, _ in shared} == set(range(4000))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 45)] + [(9, i) for i in range(1, 9)] + [(5, 5), (9, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 20 for i in range(20, 46)} | {i: 1 for i in range(1, 10)}


@pytest.mark.parametrize("full_bucket", [4096, 1])
def test_repeated_passages(spark, full_bucket):
    length = 60
    shared, other = prose(21, 40), prose(22, 40)
    texts = [None, "", "short", shared, prose(1, 9) + shared[:150] + prose(2, 9), prose(3, 9) + shared[40:230], other, other, "ab" * 90, "é" * 29 + prose(4, 30)]
    rows = documents(spark, texts).select(F.col("doc_id").alias("key"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("mark"), "text")
    spans = {r.key: [s.asDict() for s in r.spans] for r in repeats.repeated_spans(rows, length, full_bucket).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for i, text in enumerate(texts):
        covered = {k for at in range(len(data[i]) - length + 1) if seen[data[i][at : at + length]] > 1 for k in range(at, at + length)}
        left = bytes(b for k, b in enumerate(data[i]) if k not in covered)
        runs = sum(k - 1 not in covered for k in covered)
        assert repeats.without_spans(text, spans.get(i), length) == (left, len(covered), runs)


def test_a_very_common_value_is_shared_out(spark):
    """Half of the rows have one value; the join that keeps repeated values must not put them all in one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(0, 40000, 1, 8).select("id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 30000).alias("gram"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeats._shared(rows, "gram").select((F.col("gram") == -1).alias("common"), F.spark_partition_id().alias("task"))
        counts = found.groupBy("common", "task").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    common = [r["count"] for r in counts if r.common]
    assert sum(common) == 20000 and sum(r["count"] for r in counts) == 30000
    assert len(common) > 1


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_language_on_unseen_text(spark):
    sound = {"aa": "tok pek lim sor", "bb": "ñau éol üir ôen"}
    rows = [(i, " ".join(random.Random(i).choices(sound[lang].split(), k=20)), lang) for i in range(120) for lang in sound]
    rows += [(1000, None, "aa"), (1001, "tok", None), (1002, "", "bb")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = model.predict(["sor lim tok", "üir ñau", None, "", "12 !?", "tok " * 300_000])
    assert found["lang_pred"].tolist() == ["aa", "bb", "und", "und", "und", "aa"]
    assert found["score"].between(0, 1).all() and (found["score"][:2] > 0.5).all()
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict(["tok"])["lang_pred"].tolist() == ["und"]


def test_a_rare_language_is_learned(spark):
    sound = {"aa": "tok pek lim sor", "bb": "ñau éol üir ôen", "cc": "wyx zzu qax vuv"}
    rows = [(i, " ".join(random.Random(i).choices(sound[lang].split(), k=8)), lang) for lang, n in (("aa", 6000), ("bb", 3000), ("cc", 3)) for i in range(n)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_rows=300)
    assert model.predict(["sor lim tok", "üir ñau", "zzu vuv wyx"])["lang_pred"].tolist() == ["aa", "bb", "cc"]


def _matches_by_comparison(items, text, window):
    """(words, hit positions, items with their longest match), by comparing every pair of positions."""
    words, hit, found = (text or "").split(), set(), []
    for name, item in items:
        other = (item or "").split()
        best = (0, 0)
        for i in range(len(words)):
            for j in range(len(other)):
                n = 0
                while i + n < len(words) and j + n < len(other) and words[i + n] == other[j + n]:
                    n += 1
                if n >= min(window, len(other)):
                    hit |= set(range(i, i + n))
                    best = max(best, (n, i), key=lambda b: (b[0], -b[1]))
        if best[0]:
            found.append((name, *best))
    return len(words), hit, found


def test_benchmark_matches_equal_plain_comparison():
    for seed in range(60):
        pick = random.Random(seed)
        texts = [None, *(" ".join(pick.choices("abcdef"[: 2 + seed % 5], k=pick.randrange(30))) for _ in range(7))]
        items = [(str(i), t) for i, t in enumerate(texts[:4])]
        block = decontaminate.Benchmark.of(items, 4)
        for text, got in zip(texts[3:], decontaminate._matches(block, texts[3:], decontaminate.Words()), strict=True):
            hit = {p for h in got["hits"] for p in range(h["start"], h["end"])}
            assert (got["n_words"], hit, [(i["item"], i["words"], i["at"]) for i in got["items"]]) == _matches_by_comparison(items, text, 4)


def test_repetitive_text_against_repetitive_item():
    block = decontaminate.Benchmark.of([("a", "x " * 2000), ("b", "x " * 9 + "y")], 10)
    found = decontaminate._matches(block, ["x " * 100_000], decontaminate.Words())[0]
    assert found == {"n_words": 100_000, "hits": [{"start": 0, "end": 100_000}], "items": [{"item": "a", "words": 2000, "at": 0}]}


def test_quality_held_out():
    texts = [prose(i, 60 + i % 50) for i in range(1200)]
    bad = [" | ".join(prose(i, 40).upper().split()) + "!!" for i in range(300)]
    rows = np.array([quality.measures(t) for t in [*texts, *bad]])
    model = quality.fit(rows[:500], np.concatenate([rows[500:1000], rows[1200:1350]]))
    assert 0.6 < model.prior < 0.95
    assert (model.scores(rows[1000:1200]) >= quality.THRESHOLD).mean() > 0.9
    assert (model.scores(rows[1350:]) < quality.THRESHOLD).mean() > 0.9
    assert 0 <= model.scores(quality.measures(None)[None])[0] <= 1
    assert quality.fit(rows[:0], rows).scores(rows[:1])[0] == 0.5


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for all of our readers and their friends.</p></div>
<article><h1>Fish &amp; <b>chips</b></h1><p>First  para<i>graph</i>.<br>Next line<p>Second one with a <a href=y>link</a>.
<ul><li>one<li>two</ul><aside>See also</aside><form>Mail <input></form>
<section class="comments"><p>Great article, I loved reading all of it and will come back again soon!</p></section></article><footer>(c)</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, PAGE.replace("First", f"First {i}")) for i in range(20)] + [(20, None), (21, ""), (22, "plain <")], "page_id long, html string")
    rows = pages.select("page_id", html.main_text(html.fit(pages)).alias("text")).orderBy("page_id").collect()
    assert rows[3].text == "Fish & chips First 3 paragraph. Next line Second one with a link. one two"
    assert [r.text for r in rows[20:22]] == ["", ""]


def test_long_lists_and_tables_stay_in_their_article(spark):
    pages = spark.createDataFrame([(PAGE.replace("First", f"First {i}"),) for i in range(20)], "html string")
    model = html.fit(pages)
    text = "<p>" + "The list below names all the parts of the machine that was made up for this test. " * 2
    items, rows = "<li>item</li>" * 50, ("<tr>" + "<td>cell</td>" * 4 + "</tr>") * 30
    found = model.extract(f"<body><nav>{items}</nav><article>{text}<ul>{items}</ul><table>{rows}</table></article></body>").split()
    assert (found.count("item"), found.count("cell")) == (50, 120)
    remarks = f"<section class=comments><div>{text * 30}</div></section>"
    assert model.extract(f"<body><article><p>Short.</p>{remarks}</article></body>") == "Short."


def test_names_of_topics_are_no_menus(spark):
    usual = "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article><h1>Title</h1>" + f"<p>{prose(3, 30)}</p>" * 4 + "</article>"
    model = html.fit(spark.createDataFrame([(f"{usual}{i}",) for i in range(20)], "html string"))
    text = "The part below is about social structure, related work and search methods, and made up for this test. "
    parts = f"""<h2 id="social-structure" class="header">One</h2><section id="related-work" data-role="search">two</section>
    <p id="search-methods">three</p><p title="class=ad">four</p><p class="big ad">five</p><p role="search">six</p>"""
    assert model.extract(f"<body><article>{parts}</article></body>") == "One two three four"
    for start in ('<body class="has-sidebar">', '<body class="sidebar">', "<body><form>"):
        assert model.extract(f"<html>{start}<div>{f'<p>{text}</p>' * 3}</div></html>") == (text * 3).strip()


def test_copies_of_a_page_count_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(html, "ContentModel", lambda pages: seen.append(sorted(len(page.roles) for page, _ in pages)))
    different = [f"<article>{'<p>x' * i}</article>" for i in range(40)]
    for rows in (different, different + different[7:8] * 500, different[::-1] + different[9:10] * 500):
        html.fit(spark.createDataFrame([(r,) for r in rows], "html string").repartition(3), fit_pages=10)
    assert len(set(seen[0])) == 10 and seen[0] == seen[1] == seen[2]


def test_token_rollup(spark, tmp_path):
    rollup, tokenizer = f"{tmp_path}/rollup", packing.tokenizer_path()
    rows = spark.createDataFrame([("a", "en", "one two"), ("a", "en", "one two"), ("b", None, None), (None, "en", "x")], "source string, lang string, text string")
    counted = token_counts.counted(rows, tokenizer, "v1")
    assert token_counts.totals(spark, rollup).count() == 0
    assert token_counts.commit(spark, rollup, "1", token_counts.signed(counted))
    before = {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in token_counts.totals(spark, rollup).collect()}
    assert before == {("a", "en"): (2, 4), ("b", None): (1, 0), (None, "en"): (1, 1)}
    assert not token_counts.commit(spark, rollup, "1", token_counts.signed(counted))
    longer = counted.filter("source = 'a'").limit(1).withColumn("n_tokens", F.lit(9).cast("long"))
    assert token_counts.commit(spark, rollup, "2", token_counts.signed(longer, counted.filter("source = 'a' or source = 'b'").dropDuplicates(["source"])))
    after = {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in token_counts.totals(spark, rollup).collect()}
    assert after == {("a", "en"): (2, 11), (None, "en"): (1, 1)}


def test_word_by_word_encoding_equals_the_tokenizer():
    """Made-up texts of signs, digits, letters and blanks in any order, with special tokens and letters of many scripts."""
    import os
    import random

    from rivulet.llm.packing import TOKENIZER_FILE, Encoder

    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    parts = [*"aZé7 .,'$\n\t-_", "'s", "'ll", "  ", "\r\n", "ß", "ʯ", "²", "×", "<|endoftext|>", "\x1c", "日本", "\xa0", "don't"]
    texts = ["".join(random.Random(n).choices(parts, k=40)) for n in range(3000)]
    for text, found in zip(texts, encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == b"".join(token.to_bytes(4, "little") for token in found.ids)
