"""Ranked search against a plain statement of the score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crmforge.llm.ranking import best_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counted:
            damping = 25 + 75 * count.total() * n_docs // all_terms if all_terms else 1
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 8 * damping)) for t in terms(text) if count[t])
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("block_cells", [4_000_000, 300])
def test_equals_the_formula(spark, block_cells):
    rnd = random.Random(8)
    words = ["the", "The", "Été", "été", "zebra", "a1", "x", "中文", "end", "on", "one", "none"] + [f"w{k}" for k in range(40)]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", "-", ", ", "\n", " "]) for _ in range(n))
    docs = [(k, text(rnd.choice([0, 1, 5, 40]))) for k in range(300)] + [(300 + k, "same words here") for k in range(15)]
    docs += [(400, None), (401, " -- "), (402, "zebra " * 4000)]
    items = [(k, text(rnd.randint(1, 12))) for k in range(12)] + [(90, "same here here"), (91, "unknown"), (92, "?")]
    df = spark.createDataFrame([(*row, "s", 5) for row in docs] + [(None, "zebra", "s", 5)], "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame([*items, (93, None), (None, "zebra")], "item_id long, text string")
    got = best_documents(df.repartition(4), wanted, k=10, block_cells=block_cells)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert best_documents(docs.where("false"), items).count() == 0
    assert best_documents(docs, items.where("false")).count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs.union(docs), items).collect()] == [(1, 1, 1), (1, 2, 1)]
