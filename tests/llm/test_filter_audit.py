"""The filter audit against filters applied one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from crmforge.llm import filter_audit

DOCS = "doc_id long, text string, lang string, kept string, total int"


def failures(docs):
    """Letters that each document fails, from a direct reading of the five rules."""
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    out = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text), "E": first[text] < doc_id}
        out[doc_id] = {letter for letter, failed in tests.items() if failed}
    return out


def expected(docs, good, toxic):
    failed, rows = failures(docs), {}
    for part in {lang or "" for _, _, lang in docs}:
        ids = {doc_id for doc_id, _, lang in docs if (lang or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order):
                gone = {d for d in left if letter in failed[d]}
                left -= gone
                shapley[letter] += len(gone)
                rows[part, "".join(order), step + 1] = (
                    len(left), len(gone), sum(letter in failed[d] for d in ids) - len(gone), sum(failed[d] == {letter} for d in ids),
                    len(gone & good), len(gone & toxic))
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                rows[part, "".join(order), step + 1] += (shapley[letter],)
    return rows


def made_up_documents():
    """Texts invented for the test, each breaking some of the rules."""
    rnd = random.Random(4)
    docs = []
    for k in range(400):
        vocabulary = rnd.choice([30, 900])
        text = " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(rnd.choice([5, 199, 200, 260])))
        text = rnd.choice([text, text, text.upper(), text + " #", docs[rnd.randrange(len(docs))][1] if docs else text])
        docs.append((k * 900, text, rnd.choice(["en", "de", None, ""])))
    return docs + [(1, None, "en"), (2, "", "fr"), (3, " \n ", "fr")]


def test_equals_filters_run_in_every_order(spark):
    docs = made_up_documents()
    good, toxic = {d for d, *_ in docs if d % 7 < 3}, {d for d, *_ in docs if d % 5 == 1}
    df = spark.createDataFrame([(*row, "x", 1) for row in docs] + [(None, "no id", "en", "x", 1)], DOCS)
    labels = spark.createDataFrame([(d, int(d in good), int(d in toxic)) for d, *_ in docs if d in good | toxic] + [(5, None, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.posting_lists(df.repartition(5)), labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected(docs, good, toxic)
    assert len(got) == 600 * len({lang or "" for _, _, lang in docs})


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "same", "en", "", 0), (1, "same", "en", "", 0), (2, "same", "en", "", 0), (1, "has #", "en", "", 0)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(filter_audit.posting_lists(docs), labels).where("filter_order = 'DEABC'").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in row] == [(1, 1), (0, 1), (0, 0), (0, 0), (0, 0)]
    assert filter_audit.audit_filters(filter_audit.posting_lists(docs.where("false")), labels).count() == 0


def test_sorted_difference():
    rnd = random.Random(2)
    for _ in range(300):
        a, b = (np.array(sorted(rnd.sample(range(60), rnd.randint(0, 40))), np.int64) for _ in range(2))
        assert filter_audit.without(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))
