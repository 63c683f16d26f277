"""Word-for-word copies of odd benchmark items, budgets beside unwanted nodes, archive addresses and very long strings.

All texts are made up for the tests."""

from __future__ import annotations

import random
import string
import time

from pyspark.sql import functions as F

from commitpulse.llm import decontamination, mixing, personal_data, secrets, warc


def test_word_for_word_copies_of_any_item(spark):
    items = {1: "12 7 19 4 88 3 5 61 7 20 15 9", 2: "Then Anna Berg met Carl Dorn and Eva Falk with Gustav Hahn near Ida Jung in Kiel",
             3: "Is 7 prime?", 4: "Which of these rivers is the longest one in the country?", 5: "yes"}
    docs = [(i, f"Some words before it. {text} And some more behind it.") for i, text in items.items()] + [(9, "Nothing here is 8 prime."), (10, None)]
    found = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                                   spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in (1, 2, 3, 4)]


def test_nodes_without_weight_leave_the_budget_to_others(spark):
    docs = spark.createDataFrame([(i, "w " * 50, lang, source) for i, (lang, source) in enumerate([("en", "bad")] * 40 + [("en", "good")] * 5 + [("de", "good")] * 40)],
                                 "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame([(["en"], 0.5), (["de"], 0.5), (["en", "bad"], 0.0)], "path array<string>, weight double")
    mixed = mixing.mix_documents(docs, {"lang": F.col("lang"), "source": F.col("source")}, weights, 1000, max_epochs=1)
    taken = {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg(F.sum("copies").alias("n")).collect()}
    assert taken == {("en", "good"): 5, ("de", "good"): 15}


def test_addresses_that_differ_in_case_stay_apart(spark):
    urls = spark.createDataFrame([("http://A.example/Some",), ("http://a.example/some",)], "url string")
    assert [r.k for r in urls.select(warc.url_key(F.col("url")).alias("k")).collect()] == ["example,a)/Some", "example,a)/some"]


def test_very_long_strings_take_seconds(spark):
    draw = random.Random(1)
    noise = "".join(draw.choices(string.ascii_letters + string.digits, k=200_000))
    started = time.time()
    values = spark.createDataFrame([("ab" * 60_000 + noise[:30] + "ab" * 30_000,), (noise,), ("ab" * 11,)], "value string")
    found = [r.e for r in values.select(secrets.highest_entropy(F.col("value")).alias("e")).collect()]
    assert found[0] > 3.6 and found[1] > 4 and abs(found[2] - 1) < 1e-9
    spans = personal_data.well_formed_spans(" @" * 400_000 + " ann@mail.example")
    assert [(a, kind) for a, kind, _ in spans] == [(800_001, 0)]
    assert time.time() - started < 120
