"""Piece encoding, against the reference encoder for the same vocabulary and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from crmforge.llm.pieces import Encoder, decode, encode, load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def reference():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def odd_texts():
    """Texts invented for the test."""
    rnd = random.Random(4)
    chars = "aaabcdeethinorg   \n\t\0=->*é漢字😀▁ßЖ'.,0123<>ABx"
    texts = ["", " ", "  ", "a", " a  b ", "</s><0x0A><unk>", "x" * 3000, " " * 500 + "y", "=" * 700, "漢字" * 400,
             "  \r\n", " ".join(["internationalization"] * 5)]
    texts += ["".join(rnd.choice(chars) for _ in range(rnd.randint(1, 300))) for _ in range(400)]
    texts += ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(2000))]
    return texts


def test_equals_reference_encoder(spark, reference, data_root):
    encoder = Encoder(load_vocabulary(PATH))
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = odd_texts() + [r.text for r in documents.select("text").collect()]
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        ids, counts = encoder.encode(part)
        place = 0
        for text, n, expected in zip(part, counts.tolist(), reference.encode(part)):
            assert ids[place:place + n].tolist() == expected, text[:80]
            place += n


def test_round_trip(spark):
    rows = [(k, text, "pieces") for k, text in enumerate(odd_texts())] + [(9999, None, "x")]
    df = encode(spark.createDataFrame(rows, "id int, text string, pieces string"), PATH)
    for r in decode(df, PATH).collect():
        assert r.decoded == (None if r.text is None else r.text.replace("▁", " "))
    assert encode(df.where("false"), PATH).count() == 0
