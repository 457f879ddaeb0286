"""Benchmark items planted in texts made up for the test, against a comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from crmforge.llm.decontaminate import find_benchmark_items


def test_equals_all_windows(spark):
    rnd = random.Random(8)
    words = lambda n: [rnd.choice("straße élan") if rnd.random() < .1 else "w%d" % rnd.randint(0, 300) for _ in range(n)]
    items = [(k, words(rnd.randint(15, 60))) for k in range(30)] + [(90, ["one", "two", "three"])]
    docs = []
    for k in range(120):
        inside = list(rnd.choice(items)[1])
        if k % 3 == 1:  # one changed word
            inside[rnd.randrange(len(inside))] = "changed"
        if k % 3 == 2:  # half of an item is no match
            inside = inside[:len(inside) // 2]
        docs.append((k, " ".join(words(40)) + ".\n" + ", ".join(inside).upper() + "! " + " ".join(words(30))))
    docs += [(500, None), (501, ""), (502, "..."), (503, "w1 " * 30000)]

    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    grams = lambda w, n: Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    expected = set()
    for doc_id, text in docs[:-1]:
        w = split(text)
        for item_id, item in items:
            item, n = split(" ".join(item)), min(5, len(item))
            own = grams(item, n)
            for at in range(len(w) - len(item) + 1):
                window = grams(w[at:at + len(item)], n)
                if (own & window).total() >= 0.8 * (own | window).total():
                    expected.add((doc_id, item_id))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(91, None), (92, " ")], "item_id int, text string")
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id int, text string"), bench)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got == expected and len({d for d, _ in got}) >= 30


def test_shorter_documents_and_exact_threshold(spark):
    """Items made up for the test: one word deleted, and one word changed so that the similarity is just 0.8."""
    items = [[f"i{k}w{n}" for n in range(49)] for k in range(1000)]
    docs = [(k, " ".join(w[:24] + ["changed"] * (k >= 100) + w[25:])) for k, w in enumerate(items)]
    docs += [(2000, " ".join(items[0][:40])), (2001, " ".join(items[0][:39]))]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)], "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {
        (k, k, 0, 49 if k >= 100 else 48) for k in range(1000)} | {(2000, 0, 0, 40)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, none).count() == 0
    assert find_benchmark_items(docs.where("false"), none.union(docs)).count() == 0
