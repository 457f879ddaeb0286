"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmforge.llm.language import _predict, identify, train_languages


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_held_out_accuracy(documents):
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(documents.where(~held))
    row = identify(documents.where(held), model).agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.97 and row[1] >= 0 and row[2] <= 1


def test_odd_texts(spark, documents):
    model = train_languages(documents)
    rows = [(1, None, 1), (2, "", 2), (3, " 12 - 3 \n", 3), (4, "of the and with that" * 20000, 4), (5, "жук", 5), (6, "a", 6)]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows, "doc_id int, text string, score int"), model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred == "en"
    assert got[5].lang_pred in model.languages and got[6].lang_pred in model.languages
    assert identify(documents.where("false"), model).count() == 0


def test_neighbours_do_not_matter(documents):
    model = train_languages(documents)
    texts = [r.text for r in documents.limit(40).collect()]
    names, scores = _predict(texts, model)
    alone = [_predict([text], model) for text in texts]
    assert list(names) == [n[0] for n, _ in alone] and np.allclose(scores, [s[0] for _, s in alone])


def test_nothing_is_known_without_labels(documents):
    model = train_languages(documents.where("false"))
    assert model.languages == ()
    assert {(r.lang_pred, r.score) for r in identify(documents, model).collect()} == {("und", 0.0)}
