"""The whole chain on a small corpus made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import language
from rivulet.llm.common import held_out

LINES = ["the river of light walks under a small stone bridge at night", "le petit pont sur la belle rivière dort sous une lune claire"]
KEY = "AKIA" + "Z9" * 8


def test_stages_take_effect(spark, tmp_path):
    own = [" ".join(f"{w}{(i * 7 + k) % 31}" for k, w in enumerate(LINES[i % 2].split() * 6)) for i in range(40)]
    passage = " ".join(f"question{i}" for i in range(14))
    texts = [*own, own[3], f"{own[4]} {passage} {own[5]}", "1234 !!", None, f"{own[6]} key {KEY} {own[7]}"]
    rows = [(i, t, ["en", "fr"][i % 2], "made", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(40)) - kept.keys() == set() and kept.keys() - set(range(40)) == {44}
    assert KEY not in kept[44] and kept[44].startswith(own[6])
    packed = corpus_pipeline.packed(spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept.keys()


def test_a_filter_does_not_repeat_the_prediction(spark):
    model = language.fit(spark.createDataFrame([(1, LINES[0], "en"), (2, LINES[1], "fr")], "doc_id long, text string, lang string"))
    found = spark.range(3).selectExpr("cast(id as string) text").withColumn("found", language.identify(model)).filter("found.lang_pred <> 'und'").select("text", "found.score")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, LINES[0], None), (2, LINES[1], None), (3, "12 !?", None), (4, None, None), (5, "\u6cb3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_known_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (2, None), (5, None)}


def test_a_language_that_was_not_learned_stays_as_given(spark):
    ids = spark.range(100).select("id", held_out(F.col("id")).alias("apart")).collect()
    apart, learned = [r.id for r in ids if r.apart], [r.id for r in ids if not r.apart]
    rows = [(i, LINES[i % 2], ["en", "fr"][i % 2]) for i in learned] + [(apart[0], "wyx zzu qax", "cc"), (apart[1], LINES[0], None)]
    kept = corpus_pipeline.with_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    found = {r.doc_id: r.lang for r in kept}
    assert found[apart[0]] == "cc" and found[apart[1]] == "en" and len(found) == len(rows)


def test_different_texts_stay_under_missing_and_repeated_ids(spark):
    texts = [" ".join(f"{w}{i * 13 + k}" for k, w in enumerate(LINES[i % 2].split() * 3)) for i in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4])], key=str)
