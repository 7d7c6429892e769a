from __future__ import annotations

from smogflow.llm.language_mix import identify, is_held_out, learn
from smogflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.conftest import documents


def test_held_out_documents_are_recognised(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    held_out = is_held_out(docs.doc_id)
    model = learn(docs.where(~held_out))
    found = identify(docs.where(held_out).drop("lang"), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    right = found.where("lang = lang_pred").count()
    assert right >= 0.98 * found.count() > 0


def test_a_text_in_two_languages_is_a_mixture(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    model = learn(docs)
    one = {r.lang: r.text for r in docs.where("lang in ('en', 'fr') and length(text) between 3000 and 4000").collect()}
    both = model.mixture(one["en"][:3000] + "\n" + one["fr"][:1000])
    assert set(both) == {"en", "fr"} and 0.6 < both["en"] < 0.9
    assert set(model.mixture(one["fr"])) == {"fr"}


def test_odd_rows(spark, odd_rows):
    docs = documents(spark, [*odd_rows, (8, "12 - 34 !", "a")], "score")
    model = learn(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, model).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 8: ("und", 0.0)} | dict.fromkeys([4, 5, 6, 7, None], ("en", 1.0))
    assert identify(docs, learn(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    assert identify(docs.limit(0), model).count() == 0
