"""Removal of repeated strings, against a direct statement of the rule."""

from __future__ import annotations

import random

import pytest

from crmforge.llm import repeats

SCHEMA = "doc_id long, text string, start string, open int"


def expected(rows, width=100):
    """Spans and remaining bytes per document, from a set of all strings seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - width + 1):
            part = raw[at:at + width]
            if part in seen:
                gone[at:at + width] = b"\1" * width
            seen.add(part)
        out[doc_id] = (len(raw), gone.count(1), len(bytes(gone).replace(b"\0", b" ").split()),
                       bytes(b for b, g in zip(raw, gone) if not g))
    return out


def made_up_corpus():
    """Texts invented for the test: shared passages, near copies, long runs of one letter, odd rows."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, line = prose(60), prose(22)
    rows = [(1, None), (2, ""), (3, "short"), (4, "a" * 900), (5, "b" + "a" * 450 + "c" + "a" * 300)]
    for k in range(10, 60):
        text = prose(rnd.randint(5, 120))
        rows.append((k, rnd.choice([text, text + shared, shared + text, text + line + "\n" + prose(9) + line,
                                    shared[rnd.randint(0, 60):] + text, prose(3) + rows[-1][1]])))
    rows += [(100 + k, rows[20][1]) for k in range(4)] + [(200, "\0" * 250), (201, "xyz " * 200)]
    return rows


@pytest.mark.parametrize("crowd", [2000, 3])
def test_equals_the_rule(spark, crowd):
    rows = made_up_corpus()
    df = spark.createDataFrame([(a, b, "x", 1) for a, b in rows] + [(None, "no id", "x", 1)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.spans), bytes(r.kept))
           for r in repeats.remove_repeats(df.repartition(5), crowd=crowd).collect()}
    assert got == expected(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(empty).count() == 0
    twice = spark.createDataFrame([(7, "word " * 10 + "end", "", 0)] * 2, SCHEMA)
    assert [len(r.spans) for r in repeats.remove_repeats(twice).collect()] == [0, 0]


def test_carries_columns_and_whole_characters(spark):
    shared = "é" * 40 + " passage "
    rows = [(1, "a" + shared * 2, "x", 5), (2, "é" + shared * 2 + "é", "y", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars int")
    got = {r.doc_id: r for r in repeats.remove_repeats(df, whole_characters=True).collect()}
    assert [got[k].n_chars for k in (1, 2)] == [5, 6]
    assert all(set(bytes(r.kept).decode()) <= set(shared + "a") for r in got.values())
