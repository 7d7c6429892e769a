from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from smogflow.llm.piece_encoding import decode_ids, encode_texts, piece_model
from tests.llm.conftest import documents

ALPHABETS = ["aeinorst", "the of and ing tion ", "ab ", "a               ", "abcXYZ019 \n\t\r", "ингосва тел", "漢字かな ab", "\x00\x1f🙂é▁  "]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model):
    library, pick = SentencePieceProcessor(model_file=model), random.Random(7)
    texts = ["", " ", "a", "<s> </s> <unk> <0x0A>", "▁", " " * 300, "a" * 3000, "\n\n", "﻿x"]
    texts += ["".join(pick.choices(pick.choice(ALPHABETS), k=pick.randint(1, 80))) for _ in range(20_000)]
    ids = piece_model(model).encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == library.encode(texts, add_bos=True, add_eos=True)
    assert [piece_model(model).decode(i) for i in ids] == library.decode([np.frombuffer(i, "<u4").tolist() for i in ids])


def test_any_ids_decode_as_in_the_library(model):
    library, pick = SentencePieceProcessor(model_file=model), random.Random(8)
    for _ in range(5_000):
        ids = [pick.choice([pick.randint(0, 31_999), pick.randint(0, 258), pick.randint(259, 300)]) for _ in range(pick.randint(0, 8))]
        assert piece_model(model).decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_documents_come_back_whole(spark, odd_rows, model):
    rows = decode_ids(encode_texts(documents(spark, odd_rows, extra="ids"), model), model)
    assert sorted((r.doc_id or 0, r.decoded) for r in rows.collect()) == sorted((i or 0, t or "") for i, t, _ in odd_rows)
    assert decode_ids(encode_texts(documents(spark, []), model), model).count() == 0
