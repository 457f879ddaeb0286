"""Byte-level BPE against the library that defines it, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from crmforge.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'v", "don't", "'S", "22", "!", "?!", "é", "中文", " ", "😀", "٣", "\r\n", "​", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.load_ranks(vocabulary), special_tokens={})


def test_equals_the_library(spark, vocabulary, library):
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(BITS, k=rnd.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "a" * 5000, "ab" * 4000, "word " * 3000, " " * 999, texts[5], texts[5]]
    rows = [(k, text, "kept", 1) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, n int").repartition(3)
    tokens = byte_pairs.decode(byte_pairs.encode(df, vocabulary), vocabulary)
    assert tokens.columns == ["doc_id", "text", "n", "ids", "ends", "decoded"]
    got = {row.doc_id: row for row in tokens.collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert got[k].ids == library.encode_ordinary(text or "")
        assert bytes(got[k].decoded) == (text or "").encode()
        assert not got[k].ends or got[k].ends[-1] == len((text or "").encode())


def test_one_long_text_and_an_empty_table(spark, vocabulary, library):
    text = "Many words and numbers like 1234, isn't it? " * 20_000
    one = byte_pairs.encode(spark.createDataFrame([(text,)], "text string"), vocabulary)
    assert one.first().ids == library.encode_ordinary(text)
    assert byte_pairs.decode(one.where("text is null"), vocabulary).count() == 0


def test_offsets_lead_back_to_the_text(spark, vocabulary):
    text = "naïve café, 中文 words"
    row = byte_pairs.encode(spark.createDataFrame([(text,)], "text string"), vocabulary).select(
        F.slice("ids", 3, 4).alias("some"), F.element_at("ends", 2).alias("begin"), F.element_at("ends", 6).alias("end")).first()
    outputs = {rank: token for token, rank in byte_pairs.load_ranks(vocabulary).items()}
    assert b"".join(outputs[k] for k in row.some) == text.encode()[row.begin:row.end]
