from __future__ import annotations

import os
import uuid

import pytest

from smogflow.llm import token_counts
from smogflow.llm.token_counts import run_token_counts, with_token_counts
from smogflow.session import checkpoint_dir
from tests.conftest import data_dir
from tests.llm.conftest import documents, made_up_text

TEXTS = ["It's 12 o'clock", "<|endoftext|> a<|startoftext|>B", "é É ß İ \x1c\x1d x　y", "ΑΣ Σ", "\n\n", "日本語 text", made_up_text(1, 5000)]


@pytest.mark.parametrize("file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_are_those_of_the_library(spark, odd_rows, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [(100 + i, t, "a") for i, t in enumerate(TEXTS)] + odd_rows
    cache = f"{checkpoint_dir(spark)}/counts-{uuid.uuid4().hex}"
    got = with_token_counts(documents(spark, rows, "digest"), path, cache, by_word).collect()
    whole = token_counts.encoder(path)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == sorted(
        (str(i), len((t or "").encode()), whole([t or ""])[0]) for i, t, _ in rows)


def test_only_distinct_misses_are_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = f"{checkpoint_dir(spark)}/counts-{uuid.uuid4().hex}"
    stored = lambda: spark.read.parquet(cache).count()
    with_token_counts(documents(spark, [(1, "a b", "x"), (2, "a b", "y"), (3, "c", "x")]), path, cache, True).collect()
    assert stored() == 2
    again = with_token_counts(documents(spark, [(4, "c", "x"), (5, "new one", "x")]), path, cache, True)
    assert {r.doc_id: r.n_tokens for r in again.collect()} == {4: 1, 5: 2} and stored() == 3
    assert with_token_counts(documents(spark, []), path, cache, True).count() == 0 and stored() == 3


def test_a_second_run_with_the_same_cache_encodes_nothing(spark):
    cache = f"{checkpoint_dir(spark)}/counts-{uuid.uuid4().hex}"
    run = lambda: sorted(run_token_counts(spark, data_dir("sf0.001"), cache=cache).collect())
    kept = lambda: spark.read.parquet(cache).count()
    first = run()
    after_first = kept()
    assert run() == first and kept() == after_first > 0
