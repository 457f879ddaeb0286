"""Groups of embeddings with nearly the same direction.

Vectors are rotated at random and reduced to the signs of their components.
With one stored factor per vector these codes give an unbiased estimate of an
inner product and a bound on its error; only pairs whose estimate plus bound
reaches the threshold are computed exactly, in double precision.

Pairs are compared inside buckets of vectors that agree in a few sign bits, in
several independent tables. The number of bits grows with the logarithm of the
number of vectors, and the number of tables is the one at which a pair just at
the threshold meets with probability ``recall``; closer pairs meet more surely.

How it scales: equal vectors are one entry with a weight. A bucket of more than
``BLOCK`` entries is dealt out as pairs of blocks to separate tasks, so hot
buckets are compared in full without one task holding them. Tasks return counts
and spanning links, never all pairs.

Defined results: vectors that are null, zero, or hold null or non-finite
components link with nothing; others link with vectors of their own length, one
length at a time. Rows without an id are left out; rows that repeat an id add up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import whole_groups
from crmforge.llm.components import connected_components
from crmforge.session import written

BLOCK = 2000
#: Half-width of the confidence interval, in standard errors of the estimate.
CONFIDENCE = 4.0
LINKED = "id long, links long, root long"


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995, id_column: str = "vec_id",
                 vector_column: str = "embedding", block: int = BLOCK) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` and ``component_id``, the smallest id reachable by links."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where("vec_id is not null")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(~bad & F.exists("vector", lambda x: x != 0))
    named = spark.createDataFrame([], "vector array<double>, n_links long, component_id long")
    for length in usable.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect():
        named = named.union(_links_of_length(usable, length["size"], length["count"], threshold, recall, block))
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links_of_length(usable: DataFrame, size: int, count: int, threshold: float, recall: float, block: int) -> DataFrame:
    """Links and component of each distinct vector of one length."""
    spark = usable.sparkSession
    entries = written(spark, usable.where(F.size("vector") == size).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")), "vectors")

    agree = 1 - math.acos(threshold) / math.pi  # chance that a pair at the threshold shares a sign bit
    bits = min(size, 30, max(4, math.ceil(math.log2(max(2, count) / 64))))
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree ** bits)) if recall < 1 else 1
    rotations = _rotations(size, math.ceil(tables / (size // bits)))
    coded = entries.mapInArrow(lambda batches: _encode(batches, rotations, bits, tables), "id long, weight long, "
                               "keys array<int>, factor double, vector array<double>")
    placed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    crowded = placed.groupBy("table", "key").count().where(F.col("count") > block).select(
        "table", "key", F.ceil(F.col("count") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int")
    cells = (placed.join(crowded, ["table", "key"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)).cast("int") - 1)))
             .select(F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "table", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "id", "weight", "keys", "factor", "vector"))
    found = written(spark, cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _compare(batches, rotations[0], threshold), LINKED), "vector-links")

    groups = connected_components(found.where("root is not null").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (entries.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))


def _rotations(size: int, number: int) -> np.ndarray:
    """Random orthogonal matrices, the same in every run."""
    random = np.random.default_rng(1234)
    return np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(number)])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _encode(batches: Iterator[pa.RecordBatch], rotations: np.ndarray, bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors with a bucket key per table and the factor that corrects their sign code."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column("vector"), len(batch))
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = vectors @ rotations.transpose(0, 2, 1)
        factor = np.abs(turned[0]).sum(axis=1) / math.sqrt(vectors.shape[1])
        per_rotation = vectors.shape[1] // bits
        signs = np.concatenate([(t > 0)[:, :per_rotation * bits] for t in turned], axis=1)
        keys = (signs.reshape(len(batch), -1, bits) @ (1 << np.arange(bits))).astype(np.int32)[:, :tables]
        as_lists = lambda values: pa.ListArray.from_arrays(
            pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("weight"), as_lists(keys), pa.array(factor),
                                          as_lists(vectors)], names=["id", "weight", "keys", "factor", "vector"])


def _compare(batches: Iterator[pa.RecordBatch], rotation: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "cell", 4 << 20):
        cells = table.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(table)]
        out = [_compare_cell(table.slice(a, b - a), rotation, threshold) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        if out:
            ids, links, roots = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots, mask=roots == ids)],
                                             names=["id", "links", "root"])


def _compare_cell(cell: pa.Table, rotation: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of one cell that link: id, weight of the entries linked here, smallest id of their group."""
    cell = cell.combine_chunks()
    column = lambda name: cell.column(name).to_numpy()
    ids, weight, factor, own = column("id"), column("weight"), column("factor"), column("own")
    vectors = _matrix(cell.column("vector").combine_chunks(), len(cell))
    keys = _matrix(cell.column("keys").combine_chunks(), len(cell))
    table, low, high = (cell.column(c)[0].as_py() for c in ("table", "low", "high"))
    turned = vectors @ rotation.T
    size = vectors.shape[1]
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    estimate = (np.where(turned[left] > 0, 1, -1) @ turned[right].T) / (math.sqrt(size) * factor[left, None])
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor ** 2) / (factor ** 2 * max(1, size - 1)))
    a, b = np.nonzero(estimate + error[left, None] >= threshold)
    a, b = left[a], right[b]
    a, b = (x[(a < b) if low == high else slice(None)] for x in (a, b))
    linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
    linked &= ~(keys[a, :table] == keys[b, :table]).any(axis=1)  # an earlier table has counted the pair
    a, b = a[linked], b[linked]
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    root = ids.copy()
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (root == before).all():
            break
    used = links > 0
    return ids[used], links[used].astype(np.int64), root[used]
