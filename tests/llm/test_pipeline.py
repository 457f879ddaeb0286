"""The cleaning pipeline over a small corpus."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from crmforge.session import written


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = written(spark, stage(spark, docs, folder), name)
        left[name] = docs.count()
        if name != "pieces":
            assert docs.columns == before.columns
    assert 0.9 * before.count() <= left["pieces"] <= left["benchmark"] < left["repeated_strings"]
    assert left["near_duplicates"] < left["language"] < 1000
    assert docs.where("pieces is null").count() == 0
    assert docs.agg(F.count_distinct("doc_id")).first()[0] == left["pieces"]
