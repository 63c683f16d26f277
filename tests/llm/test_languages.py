"""Language identification on made-up languages, measured on held-out texts, and its edge cases."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from commitpulse.llm.languages import codewords, document_languages, learn_languages, predict_languages

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu", "ne"], "bb": ["schle", "gro", "ung", "kei", "tzen"],
             "cc": ["eau", "lle", "oi", "qui", "ment"], "dd": ["ción", "ar", "llo", "que", "ño"]}
SCHEMA = "doc_id long, text string, lang string, held_out boolean, score string"


def sentence(lang: str, seed: int, words: int = 12) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 6, 7, 40):
        code = codewords(n).astype(int)
        distance = (code[:, None] != code[None]).sum(axis=2) + 10**6 * np.eye(n, dtype=int)
        assert distance.min() >= (1 if n == 2 else 2 if n < 7 else 4)
        assert (np.abs(code.sum(axis=0)) < n).all()


def test_held_out_texts_and_edge_cases(spark):
    rows = [(i, sentence(lang, i), lang, i % 5 == 0, "x") for i, lang in enumerate(list(SYLLABLES) * 50)]
    odd = [(900, None), (901, ""), (902, " 12 !\n"), (903, sentence("bb", 903, 30_000)), (904, "ñ"), (None, sentence("cc", 904)),
           (905, "日本語")]
    documents = spark.createDataFrame(rows + [(i, t, None, True, "x") for i, t in odd], SCHEMA)
    model = learn_languages(documents.where("NOT held_out AND lang IS NOT NULL"))
    found = predict_languages(documents, model).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.lang_pred for r in found}
    held_out = [(i, lang) for i, _, lang, out, _ in rows if out]
    assert np.mean([by_id[i] == lang for i, lang in held_out]) >= 0.95
    assert [by_id[i] for i in (900, 901, 902)] == ["und"] * 3
    assert by_id[903] == "bb" and by_id[None] == "cc"
    assert by_id[904] in SYLLABLES and by_id[905] in SYLLABLES


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "some text", None, False, "x")], SCHEMA)
    model = learn_languages(documents.where("lang IS NOT NULL"))
    assert [r.lang_pred for r in predict_languages(documents, model).collect()] == ["und"]
    assert predict_languages(documents.limit(0), model).collect() == []


def test_documents_of_the_table(spark, sf001):
    found = document_languages(spark, sf001).alias("f")
    documents = spark.read.parquet(f"{sf001}/documents.parquet").alias("d")
    right = F.avg((F.col("d.lang") == F.col("f.lang_pred")).cast("int"))
    assert found.join(documents, "doc_id").where("held_out AND lang IS NOT NULL").agg(right).first()[0] >= 0.97
