"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree.

A fingerprint has 64 bits. Two texts are linked when at most ``max_distance``
bits differ. Links are found by multi-index hashing: each fingerprint is cut
into two segments of 32 bits, and of two fingerprints within the distance at
least one segment agrees but for half the distance. All values within that
small Hamming ball of a segment are looked up in the segment's table, and each
match is verified on all 64 bits.

How it scales: texts with equal fingerprints are one entry from the start. A
segment value shared by more than ``CROWD`` fingerprints is not expanded into
pairs: each fingerprint that looks it up lists the 64-bit values within half
the distance instead, and two fingerprints are within the distance exactly if
their lists meet, so linking every list entry to the smallest of its owners
loses no group.

Defined results: words are split at ASCII white space after lower-casing A-Z.
A text of fewer words than a shingle is one shingle; a null or blank text has
fingerprint zero and is linked like any other. Rows without an id are left
out; rows that repeat an id are linked, whatever their texts, and each is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import text_slices
from crmforge.llm.components import connected_components
from crmforge.session import written

HASH_SEED = 42
#: Fingerprints under one segment value that are compared pair by pair at most.
CROWD = 200


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id in reach."""
    prints = written(docs.sparkSession, fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # An id with several fingerprints links the first ids of all of them.
    several = prints.groupBy("doc_id").agg((F.min("fingerprint") < F.max("fingerprint")).alias("several")).where("several")
    same_id = prints.join(several, "doc_id", "left_semi").join(nodes, "fingerprint").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    links = near_links(nodes, max_distance, crowd).union(same_id)
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    named = nodes.join(groups, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``: a bit is set if it is set in over half of the shingle hashes."""
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .where("doc_id is not null")
            .mapInArrow(lambda batches: _fingerprint(batches, shingle_words), "doc_id long, fingerprint long"))


def _fingerprint(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for batch in text_slices(batches):
        hashes, counts = [], []
        for text in batch.column("text").to_pylist():
            words = (text or "").encode().lower().split()
            grams = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words][:len(words)]
            before = len(hashes)
            hashes.extend([digest(join(gram), HASH_SEED) for gram in grams])
            counts.append(len(hashes) - before)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(_majority(np.array(hashes, np.uint64), np.array(counts)).view(np.int64))],
            names=["doc_id", "fingerprint"])


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of consecutive hashes, the bits set in more than half of them."""
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        heads = np.concatenate(([0], np.cumsum(counts[full])[:-1]))
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), heads)
            result[full] |= (2 * ones > counts[full]).astype(np.uint64) << np.uint64(bit)
    return result


def _ball(bits: int, radius: int) -> list[int]:
    """All values of ``bits`` bits with at most ``radius`` bits set."""
    return [sum(1 << k for k in ones) for r in range(radius + 1) for ones in combinations(range(bits), r)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _xor_all(column: str, masks: list[int]):
    return F.transform(F.array(*(F.lit(m) for m in masks)), lambda m: m.bitwiseXOR(F.col(column)))


def near_links(nodes: DataFrame, max_distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes whose fingerprints differ in few bits.

    ``nodes`` holds ``fingerprint`` (distinct) and ``first_id``. ``max_distance``
    must be even and at most 4, so that the listed balls stay small.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4")
    half = max_distance // 2
    # If the first segment differs in more than half the distance, the second differs in less than half.
    radii = (half, half - 1) if half else (0,)
    segments = (F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32))
    entries = nodes.select("fingerprint", "first_id", F.explode(F.array(*(
        F.struct(F.lit(k).alias("segment"), segments[k].alias("value")) for k in range(len(radii))))).alias("at")).select(
        "fingerprint", "first_id", "at.segment", "at.value")
    lookups = None
    for k, radius in enumerate(radii):
        part = entries.where(F.col("segment") == k).select(
            F.col("fingerprint").alias("own"), F.col("first_id").alias("a"), "segment",
            F.explode(_xor_all("value", _ball(32, radius))).alias("value"))
        lookups = part if lookups is None else lookups.union(part)

    crowded = entries.groupBy("segment", "value").count().where(F.col("count") > crowd).select("segment", "value")
    crowded = written(nodes.sparkSession, crowded, "crowded-segments")
    sparse = entries.join(crowded, ["segment", "value"], "left_anti")
    pairs = lookups.join(sparse, ["segment", "value"]).where(
        (F.col("a") != F.col("first_id"))
        & (F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint"))) <= max_distance)).select(
        "a", F.col("first_id").alias("b"))

    dense = lookups.join(crowded, ["segment", "value"], "left_semi").select("own", "a").distinct()
    listed = dense.select("a", F.explode(_xor_all("own", [_signed(m) for m in _ball(64, half)])).alias("value"))
    owners = listed.groupBy("value").agg(F.min("a").alias("b"))
    return pairs.union(listed.join(owners, "value").where("a <> b").select("a", "b")).distinct()
