"""Corpus operators and pipeline stages on empty tables, repeated ids and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from crmforge.llm import embeddings, language, repeats, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_rows():
    """Two texts invented for the test, each under two ids, one of which they share."""
    a, b = " ".join(f"alpha{k}" for k in range(60)), " ".join(f"beta{k}" for k in range(60))
    return a, b, [(3, a, "en", "x", 1), (5, a, "en", "x", 1), (5, b, "en", "x", 1), (9, b, "en", "x", 1), (9, b, "en", "x", 1)]


def test_no_text_is_lost_with_its_id(spark):
    a, b, rows = made_up_rows()
    kept = corpus_pipeline.one_of_each_copy(spark, spark.createDataFrame(rows, DOCS).coalesce(1), "")
    assert sorted(r.text for r in kept.collect()) == [a, b]


def test_rows_of_one_id_are_one_group(spark):
    _, _, rows = made_up_rows()
    groups = simhash.near_duplicates(spark.createDataFrame(rows + [(20, "other words altogether", "en", "x", 1)], DOCS)).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(3, 3), (5, 3), (9, 3), (20, 20)}


def test_repeats_of_ids_with_several_texts(spark):
    a, b, rows = made_up_rows()
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in got) == [(3, len(a)), (5, 0), (5, len(b)), (9, 0), (9, 0)]
    assert {r.source for r in got} == {"x"}


def test_empty_tables_and_clashing_columns(spark, data_root):
    names = ("document", "row", "kept", "spans", "n_bytes", "lang_pred", "score", "_language", "carried")
    schema = DOCS + "".join(f", {name} string" for name in names)
    empty = spark.createDataFrame([], schema)
    text = "The words of one text in plain English, said once and for all to be read by everyone who likes to read. "
    full = spark.createDataFrame([(k, text + str(k) + " zq" * k, "en", "x", 1, *names) for k in range(1, 40, 20)], schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, f"{data_root}/sf0.001").count() == 0
        out = stage(spark, full, f"{data_root}/sf0.001")
        if name != "pieces":
            assert out.columns == full.columns
            assert all(tuple(r)[5:] == names for r in out.collect())


def test_many_languages_and_none(spark):
    rows = [(k, f"{chr(0x4E00 + 40 * k)}{chr(0x4E01 + 40 * k)}{chr(0x4E02 + 40 * k)} " * 9, f"l{k:03}") for k in range(130)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.identify(docs, language.train_languages(docs)).where("lang <> lang_pred").count() == 0
    nothing = language.train_languages(docs.where("false"))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, nothing).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("shift", [0, 100])
def test_vectors_of_every_length_link(spark, shift):
    rows = [(k + shift, [1.0 * k, 2.0 * k, 3.0 * k]) for k in range(1, 6)] + [(k + shift, [float(k), float(k)]) for k in range(10, 13)]
    got = embeddings.near_vectors(spark.createDataFrame(rows + [(99, [5.0])], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id - shift, r.n_links, r.component_id - shift) for r in got if r.vec_id != 99} == (
        {(k, 4, 1) for k in range(1, 6)} | {(k, 2, 10) for k in range(10, 13)})
