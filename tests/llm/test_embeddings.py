"""Groups of near vectors, against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from crmforge.llm.embeddings import near_vectors


def all_pairs(ids, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while True:
        new = np.array([min(root[k], *root[row]) if row.any() else root[k] for k, row in enumerate(linked)])
        if (new == root).all():
            return linked, dict(zip(ids, zip(linked.sum(axis=1).tolist(), root.tolist())))
        root = new


def test_table_against_all_pairs(spark, data_root):
    """The table's vectors, and copies of them with noise added for the test, many close to the threshold."""
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet")).orderBy("vec_id")
    vectors = np.array([r.embedding for r in df.collect()], float)
    random = np.random.default_rng(9)
    noise = random.standard_normal(vectors.shape) / vectors.shape[1] ** 0.5
    vectors = np.concatenate([vectors, *(vectors + amount * noise for amount in (0.1, 0.2, 0.3, 0.33))])
    ids = list(range(len(vectors)))
    linked, expected = all_pairs(ids, vectors)
    made = spark.createDataFrame(list(zip(ids, vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(made).collect()}
    found = sum(n for n, _ in got.values())
    assert linked.sum() > 1000 and 0.98 * linked.sum() <= found <= linked.sum()
    assert all(got[k][0] <= expected[k][0] for k in got)


@pytest.mark.parametrize("block", [2000, 7])
def test_hot_groups_and_odd_vectors(spark, block):
    random = np.random.default_rng(3)
    centre = random.standard_normal(32)
    vectors = [centre + 0.1 * random.standard_normal(32) for _ in range(60)] + [centre * k for k in (1, 2, 2, 1e150)]
    vectors += list(random.standard_normal((40, 32)))
    ids = list(range(100, 100 + len(vectors)))
    _, expected = all_pairs(ids, np.array([v / np.abs(v).max() for v in vectors]))
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None, 1.0], [1.0, 2.0], [], [float("inf")] + [1.0] * 31]
    rows = [(k, [float(x) for x in v], 1) for k, v in zip(ids, vectors)] + [(k, v, 1) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df, recall=0.999999, block=block).collect()}
    assert got == expected | {k: (0, k) for k in range(len(odd))}
    assert near_vectors(df.where("vec_id < 7")).count() == 7 and near_vectors(df.where("false")).count() == 0
