"""What languages are learned from, on texts in languages made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.llm import language_id
from marketlake.llm.language_id import fit, has_letter, identify

WORDS = {"aa": ["kala", "moto", "sana"], "bb": ["strk", "prvn", "zmlk"], "cc": ["ouille", "eaux", "quoi"]}


def _text(pick, lang, words=12):
    return " ".join(pick.choices(WORDS[lang], k=words))


def test_a_rare_language_is_learned(spark, monkeypatch):
    # With room for 20 examples, a draw from all rows would miss the 2 of 400.
    monkeypatch.setattr(language_id, "SAMPLED", 20)
    pick = random.Random(1)
    rows = [(i, _text(pick, "cc" if i < 2 else "ab"[i % 2] * 2), "cc" if i < 2 else "ab"[i % 2] * 2) for i in range(400)]
    docs = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, text string, lang string")
    unseen = spark.createDataFrame([(i, _text(pick, lang), lang) for i, lang in enumerate(WORDS)], docs.schema)
    found = {row.doc_id: row.lang_pred for row in identify(unseen, fit(docs, F.lit(True))).collect()}
    assert found == dict(enumerate(WORDS))


def test_long_texts_are_learned_to_their_end(spark):
    pick = random.Random(2)
    rows = [(i, "- " * 15_000 + _text(pick, lang), lang) for i in range(8) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unseen = spark.createDataFrame([(i, _text(pick, lang), lang) for i, lang in enumerate(WORDS)], docs.schema)
    found = {row.doc_id: row.lang_pred for row in identify(unseen, fit(docs, F.lit(True))).collect()}
    assert found == dict(enumerate(WORDS))


def test_numerals_are_no_letters():
    assert [has_letter(text) for text in (None, "", "12 _", "½ ² ①", "½ a", "漢")] == [False] * 4 + [True] * 2
