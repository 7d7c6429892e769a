from __future__ import annotations

import corpus_pipeline
from smogflow.llm.common import stored
from smogflow.session import new_work_dir
from smogflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.conftest import documents, made_up_text


def test_each_stage_takes_effect_and_keeps_clean_documents(spark):
    root = data_dir("sf0.001")
    item = read_table(spark, root, "benchmark").where("length(text) > 150").first().text
    table = read_table(spark, root, "documents")
    french = table.where("lang = 'fr' and length(text) > 1000").first().text
    # Made up for the test: an address in a reserved domain.
    rows = [(1, made_up_text(1, 300), "a"), (2, made_up_text(1, 300), "b"), (3, french[:500] + " " + item + " " + french[500:900], "a"),
            (4, made_up_text(4, 200) + " me@mail.example.com " + made_up_text(5, 200), "b"), (5, "...", "a"), (6, None, None)]
    docs, kept = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        path = new_work_dir(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == before
    assert kept == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4], [1, 4]]
    assert "<EMAIL>" in docs.where("doc_id = 4").first().text


def test_documents_with_null_or_equal_ids(spark):
    root = data_dir("sf0.001")
    item = read_table(spark, root, "benchmark").where("length(text) > 150").first().text
    clean = [made_up_text(i, 300) for i in range(8)]
    leak = f"{made_up_text(20, 100)} {item} {made_up_text(21, 100)}"
    rows = [(None, t, "a") for t in clean[:4]] + [(7, t, "b") for t in clean[4:]]
    rows += [(None, clean[0], "a"), (7, clean[4], "b"), (7, clean[4], "b"), (None, leak, "a"), (7, leak + " x", "b"), (None, "...", "a"), (7, "", "b")]
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(0, t) for t in clean[:4]] + [(7, t) for t in clean[4:]])


def test_further_columns_of_any_name_pass_through(spark):
    root = data_dir("sf0.001")
    rows = [(i, made_up_text(i, 300), "a") for i in range(3)] + [(3, made_up_text(0, 300), "a")]
    names = ["given_id", "place", "doc", "file", "row", "component_id", "size", "begin", "part", "_metadata"]
    docs = documents(spark, rows).selectExpr("*", *[f"concat('{n} of ', doc_id) `{n}`" for n in names], "'own' taken", "'own' first_slot")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    found = docs.collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2]
    assert all(r[n] == f"{n} of {r.doc_id}" for r in found for n in names) and all(0 < r.taken <= 600 for r in found)


def test_empty_tables_and_long_texts(spark):
    root = data_dir("sf0.001")
    docs = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    assert docs.count() == 0
    docs = documents(spark, [(1, made_up_text(1, 200_000), "a"), (2, made_up_text(2, 200_000), "a"), (3, made_up_text(2, 200_000), "b")])
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    assert {r.doc_id: len(r.text) for r in docs.collect()} == {i: len(made_up_text(i, 200_000)) for i in (1, 2)}


def test_all_stages_in_turn(spark):
    root = data_dir("sf0.001")
    mixed = corpus_pipeline.run(spark, root)
    ids = [r.doc_id for r in mixed.collect()]
    assert len(ids) == len(set(ids)) > 0.5 * read_table(spark, root, "documents").count()
    assert mixed.where("taken <= 0 or taken > 2 * n_words").count() == 0
