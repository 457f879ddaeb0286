"""Ranked lexical search: the best documents for each item of a query set.

All terms of the items form one Aho-Corasick automaton. A term is stored between
two blanks and everything that is no term character is a blank in the scanned
text, so only whole terms match. The automaton counts the terms of a document
straight from its text; no index of the documents is built or kept.

The texts are scanned twice: once for the number of documents that hold each term
and the overall length, once to score every document against every item. The
second scan keeps, per task, the best ``k`` documents of each item, so what is
shuffled does not depend on the length of the texts.

Items are taken in blocks of bounded size, each with its own automaton, and only a
block's terms travel to the tasks. Defined results: terms are the maximal runs of
ASCII letters, digits and non-ASCII characters, only A-Z lower-cased; a null or
blank text has none. Rows without an id are left out. Each row of ``docs`` is a
document of its own, also when rows repeat an id; of items that repeat an id the
one with the smallest text counts. Equal scores rank by ascending document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import text_slices

#: Upper-case letters become lower-case ones, and ASCII characters other than letters and digits blanks.
TO_TERMS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: Items times distinct terms of one block, and documents scored at once.
BLOCK_CELLS = 4_000_000
SCORED_ROWS = 256
#: Parts in which an item's candidates are ranked before they meet.
PARTS = 32


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(TO_TERMS).split()


class TermCounter:
    """Counts given terms in texts by one pass of an automaton over each."""

    def __init__(self, terms: list[bytes]):
        self.n_terms = len(terms)
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences per text and given term, and the number of all terms per text."""
        found, lengths = [], []
        for row, text in enumerate(texts):
            blanked = (text or "").encode().translate(TO_TERMS)
            lengths.append(len(blanked.split()))
            hits = map(itemgetter(1), self.automaton.iter(f" {blanked.decode('latin-1')} "))
            found.append(np.fromiter(hits, np.int64) + row * self.n_terms)
        counts = np.bincount(np.concatenate(found), minlength=len(texts) * self.n_terms)
        return counts.reshape(len(texts), self.n_terms), np.array(lengths, np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for at in range(0, len(batch), SCORED_ROWS):
            yield batch.slice(at, SCORED_ROWS)


def term_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, list[int]]:
    """Documents with a term, all their terms together, and the documents that hold each of ``terms``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in _rows(batches):
            counts, lengths = counter.count(batch.column("text").to_pylist())
            totals[:-2] += (counts > 0).sum(axis=0)
            totals[-2:] += (lengths > 0).sum(), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["place", "total"])

    sums = docs.select("text").mapInArrow(work, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = [0] * (len(terms) + 2)
    for row in sums.collect():  # one row per term of the block
        totals[row.place] = row.total
    return totals[-2], totals[-1], totals[:-2]


def _best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best candidates of each item."""
    order = np.lexsort((ids, -scores, items))
    place = np.arange(len(order))
    heads = np.concatenate(([True], items[order][1:] != items[order][:-1]))
    return order[place - np.maximum.accumulate(np.where(heads, place, 0)) < k]


def _block_candidates(docs: DataFrame, item_ids: list[int], item_terms: list[list[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents of each item in each task, for one block of items."""
    terms = sorted({term for words in item_terms for term in words})
    n_docs, all_terms, holding = term_statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding])
    number = {term: k for k, term in enumerate(terms)}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        # Scores stay far below 2**53, so products of doubles are exact.
        repeats = np.zeros((len(terms), len(item_terms)))
        for column, words in enumerate(item_terms):
            np.add.at(repeats[:, column], [number[word] for word in words], 1)
        kept = [np.empty(0, np.int64)] * 3
        floor = np.ones(len(item_terms))
        for batch in _rows(batches):
            counts, lengths = counter.count(batch.column("text").to_pylist())
            damping = np.array([25 + 75 * n * n_docs // all_terms if n else 1 for n in lengths.tolist()])
            parts = weights * (1_000_000_000 * counts // (1000 * counts + 8 * damping[:, None]))
            scores = parts.astype(float) @ repeats
            row, item = np.nonzero(scores >= floor)
            ids = batch.column("doc_id").to_numpy()[row]
            kept = [np.concatenate(pair) for pair in zip(kept, (item, ids, scores[row, item].astype(np.int64)))]
            best = _best(*kept, k)
            kept = [column[best] for column in kept]
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(floor)) == k)
            lowest = np.full(len(floor), np.iinfo(np.int64).max)
            np.minimum.at(lowest, kept[0], kept[2])
            floor[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(item_ids, np.int64)[kept[0]]), *map(pa.array, kept[1:])],
                                         names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(work, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each item.

    ``items`` holds ``item_id`` and ``text``. A term's weight falls with the number
    of documents that hold it, and its repeats in a document count less in long
    ones. Documents that share no weighted term with an item are not listed.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    queries = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    candidates = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    block: list[tuple[int, list[bytes]]] = []
    distinct: set[bytes] = set()
    for row in queries.orderBy("item_id").toLocalIterator():
        words = text_terms(row.text)
        if block and (len(block) + 1) * len(distinct.union(words)) > block_cells:
            candidates = candidates.union(_block_candidates(docs, *map(list, zip(*block)), k))
            block, distinct = [], set()
        if words:
            block.append((row.item_id, words))
            distinct.update(words)
    if block:
        candidates = candidates.union(_block_candidates(docs, *map(list, zip(*block)), k))

    best_first = [F.desc("score"), F.col("doc_id")]
    part = Window.partitionBy("item_id", F.pmod(F.hash("doc_id"), F.lit(PARTS))).orderBy(*best_first)
    finalists = candidates.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    whole = Window.partitionBy("item_id").orderBy(*best_first)
    return finalists.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
