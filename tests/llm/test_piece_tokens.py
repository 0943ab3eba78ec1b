"""Pieces of texts against the sentencepiece library, and back to the texts."""

from __future__ import annotations

import os
import random

import pytest

from rowforge.llm.piece_tokens import PieceCodec, encode_pieces


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


ODD = ["", " ", " " * 37, "a    b  c", "\n\t x", "<s></s> <0x41>", "a\x00b", "日本語 한국어 😀", "é" * 50, "ab" * 20_000, "x " * 20_000]


def test_ids_equal_the_library(model_file):
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" ▁ab1é\n<0xA>tehin", k=rng.randint(1, 60))) for _ in range(3000)]
    assert [codec.encode(t) for t in texts] == codec.library.encode(texts)
    assert codec.library.decode([codec.encode(t) for t in ODD]) == ODD
    assert codec.library.decode(codec.encode("a▁b")) == "a b"  # the sign for a space is read as one


def test_words_are_known_whatever_signs_follow(model_file):
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    text = "so so, so. so² (so\nso)"
    assert codec.encode(text) == codec.library.encode(text)
    assert set(codec.known) == {"▁so", ",", ".", "²", "▁(", "so", "\n", ")"}


def test_rows(spark, model_file):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(0, None, ""), (0, None, ""), (None, "two words", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_pieces(docs, model_file).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.decoded) for r in found) == sorted((i is None, i or 0, t or "") for i, t, _ in rows)
    assert all(r.agrees and (len(r.ids) > 0) == (r.decoded != "") for r in found)
    assert encode_pieces(docs.limit(0), model_file).collect() == []
