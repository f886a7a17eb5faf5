"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")

from districtflow.llm import bpe  # noqa: E402

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(VOCABULARY)


def made_up_texts():
    """Invented texts full of white space, special tokens and rare characters."""
    draw = random.Random(3)
    letters = "ab tThe's  \n\t<|endoftext|>éß日本😀1234!?\x00\x85　"
    parts = ["<|endoftext|>", " ", "the", "a", "'s", "\n\n"]
    return [
        "", " ", "a", "<|endoftext|>", "a" * 5000, " a" * 300, "  \n\n  a  ",
        *("".join(draw.choice(letters) for _ in range(draw.randint(1, 80))) for _ in range(500)),
        *("".join(draw.choice(parts) for _ in range(9)) for _ in range(200)),
        "".join(draw.choice("abcdefgh") for _ in range(20_000)),
    ]


def test_ids_and_text_equal_the_librarys(spark, library):
    texts = made_up_texts()
    df = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string")
    tokens = bpe.encode_documents(df, VOCABULARY).withColumn("back", bpe.decoded("token_ids", VOCABULARY))
    rows = tokens.orderBy("doc_id").collect()
    assert len(rows) == len(texts) + 1
    assert rows[-1].token_ids == [] and rows[-1].back == ""
    for text, row in zip(texts, rows, strict=False):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False) == text


def test_any_ids_decode_as_in_the_library(library):
    coder = bpe.BytePairCoder(open(VOCABULARY, encoding="utf-8").read())
    draw = random.Random(1)
    for _ in range(500):
        ids = [draw.randrange(50257) for _ in range(8)]
        assert coder.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)
    assert coder.decode(np.array([-1, 10**9])) == ""


def test_forgetting_pieces_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    coder = bpe.BytePairCoder(open(VOCABULARY, encoding="utf-8").read())
    for text in made_up_texts()[:50]:
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_column_of_the_same_name_is_replaced_and_no_rows_stay_no_rows(spark):
    df = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, token_ids string")
    assert bpe.encode_documents(df, VOCABULARY).first().token_ids == [64, 275]
    assert bpe.encoding_digest(df.limit(0), VOCABULARY).count() == 0
