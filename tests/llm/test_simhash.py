"""Fingerprints and near-duplicate groups, against direct statements of both."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from crmforge.llm.components import connected_components
from crmforge.llm.simhash import near_duplicates, near_links


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [words[k:k + 3] for k in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64(" ".join(g).encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("crowd", [200, 2])
def test_groups_equal_all_pairs(spark, crowd):
    rnd = random.Random(3)
    base = [" ".join(rnd.choice("ab cd Ef gh ÀB ij kl".split()) for _ in range(rnd.randint(0, 60))) for _ in range(25)]
    rows = [(k, rnd.choice(base) + rnd.choice(["", "", " x", "\x0b\x85 Y"])) for k in range(90)]
    rows += [(200, None), (201, " \n"), (202, "one two"), (203, "word " * 3000), (204, "word " * 3000 + "x")]
    df = spark.createDataFrame([(a, b, 1) for a, b in rows] + [(None, "x", 1)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(df, crowd=crowd).collect()}
    prints = {k: fingerprint(t) for k, t in rows}
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {k: (prints[k], groups[k]) for k in prints}


@pytest.mark.parametrize("distance,crowd", [(0, 9), (2, 200), (2, 1), (4, 3)])
def test_links_connect_close_fingerprints(spark, distance, crowd):
    rnd = random.Random(distance)
    values = {rnd.getrandbits(64) for _ in range(6)}
    for _ in range(60):
        values.add(rnd.choice(sorted(values)) ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randint(1, 3))) % 2**64)
    prints = dict(enumerate(sorted(values)))
    nodes = spark.createDataFrame([(v - 2**64 if v >> 63 else v, k) for k, v in prints.items()],
                                  "fingerprint long, first_id long")
    found = {r.node: r.component for r in connected_components(near_links(nodes, distance, crowd)).collect()}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {k: found.get(k, k) for k in prints} == want


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 500 for k in range(500, 560)}, 8: 8, 9: 8}
    assert connected_components(df.where(F.lit(False))).count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
