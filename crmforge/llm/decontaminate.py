"""Finds benchmark items inside documents, whole or with small changes.

A document is read in windows of as many words as an item has. Each window gets
a SimHash fingerprint of its word shingles; an index over eight blocks of the
item fingerprints returns every item within ``RADIUS`` bits, because of so many
differing bits at most ``BLOCK_BITS`` can fall in the emptiest block. Each such item
is then compared exactly: the weight of common shingles (their number of
occurrences) over the weight of all, which must reach ``threshold``. A document with
fewer words than an item is one window, compared exactly without fingerprints.

Windows in which too few shingles belong to any item cannot reach the
threshold; they are skipped before fingerprinting, which loses no match.

How it scales: documents are never shuffled; the benchmark is sent to the
executors in blocks of ``ITEMS_PER_PASS`` items, each block one pass over the
documents. Defined results: words are runs of letters and digits in lower case;
an item shorter than a shingle is one shingle; items and documents that are
null or hold no word match nothing; repeated items and rows each match.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import text_slices

BLOCKS = 8
BLOCK_BITS = 2
RADIUS = (BLOCK_BITS + 1) * BLOCKS - 1
ITEMS_PER_PASS = 10_000
MATCH = "doc_id long, item_id long, similarity double, first_word int, n_words int"
#: Every ASCII byte but letters and digits separates words.
_SPLIT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_MIX = np.random.default_rng(77).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                         threshold: float = 0.8) -> DataFrame:
    """The best matching window per document and item: ``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for k in range(passes):
        block = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found.append(docs.mapInArrow(
            lambda batches, shared=shared: _search(batches, ItemIndex(shared.value, shingle_words), threshold), MATCH))
    return reduce(DataFrame.union, found)


def _words(text: str | None) -> np.ndarray:
    """A 64-bit value per word, equal for equal words within one Python process."""
    words = (text or "").lower().encode().translate(_SPLIT).split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n] * _MIX[0]
    for k in range(1, size):
        out = out + words[k:n + k] * _MIX[k]
    out ^= out >> np.uint64(31)
    out *= _MIX[63]
    return out ^ (out >> np.uint64(29))


def _bits(shingles: np.ndarray) -> np.ndarray:
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)


def _packed(ones: np.ndarray, total: int) -> np.ndarray:
    return np.packbits(2 * ones > total, axis=-1)


class ItemIndex:
    """Item fingerprints by block, and the shingles of each item."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        self.ids, self.sizes, self.weights, prints = [], [], [], []
        self.by_size: dict[int, set[int]] = defaultdict(set)  # shingle size -> window sizes
        known = defaultdict(list)
        for item_id, text in items:
            words = _words(text)
            if not len(words):
                continue
            size = min(shingle_words, len(words))
            shingles = _shingles(words, size)
            self.ids.append(item_id)
            self.sizes.append(len(words))
            self.weights.append(Counter(shingles.tolist()))
            self.by_size[size].add(len(words))
            known[size].append(shingles)
            prints.append(_packed(_bits(shingles).sum(axis=0), len(shingles)))
        self.known = {size: np.unique(np.concatenate(parts)) for size, parts in known.items()}
        self.maybe = {}
        for size, shingles in self.known.items():
            self.maybe[size] = np.zeros(1 << 22, bool)
            self.maybe[size][(shingles >> np.uint64(42)).astype(np.int64)] = True
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        self.sizes = np.array(self.sizes)
        # Per window size and block: which items lie within ``BLOCK_BITS`` of each block value.
        alike = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= BLOCK_BITS
        self.of_size = {n: np.flatnonzero(self.sizes == n) for n in set(self.sizes.tolist())}
        self.blocks = {n: [alike[:, self.prints[own, k]] for k in range(BLOCKS)] for n, own in self.of_size.items()}

    def candidates(self, fingerprints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Pairs of a fingerprint's place and an item of ``size`` words within the radius."""
        near = np.zeros((len(fingerprints), len(self.of_size[size])), bool)
        for k, block in enumerate(self.blocks[size]):
            near |= block[fingerprints[:, k]]
        window, item = np.nonzero(near)
        item = self.of_size[size][item]
        close = np.bitwise_count(self.prints[item] ^ fingerprints[window]).sum(axis=1) <= RADIUS
        return zip(window[close].tolist(), item[close].tolist())

    def longer_items(self, words: int, shingles: np.ndarray, listed: int, size: int, threshold: float) -> Iterator[tuple[int, float]]:
        """Items of more than ``words`` words that a whole text matches, of whose shingles ``listed`` belong to items."""
        text = None
        for window in self.by_size[size]:
            both = len(shingles) + window - size + 1
            if window <= words or listed < threshold * (both - listed):
                continue
            text = text or Counter(shingles.tolist())
            for item in self.of_size[window].tolist():
                common = (text & self.weights[item]).total()
                if common >= threshold * (both - common):
                    yield item, common / (both - common)

    def matches(self, words: np.ndarray, threshold: float) -> dict[int, tuple[float, int]]:
        """Best similarity and window start per item index."""
        best: dict[int, tuple[float, int]] = {}
        for size, known in self.known.items():
            shingles = _shingles(words, size)
            listed = self.maybe[size][(shingles >> np.uint64(42)).astype(np.int64)]
            if not listed.any():
                continue
            rest = shingles[listed]
            listed[listed] = known[np.minimum(np.searchsorted(known, rest), len(known) - 1)] == rest
            places = np.flatnonzero(listed)
            if not len(places):
                continue
            for item, similarity in self.longer_items(len(words), shingles, len(places), size, threshold):
                best[item] = (similarity, 0)
            longest = max(self.by_size[size])
            # Stretches of text around listed shingles; windows elsewhere hold none.
            for part in np.split(places, np.flatnonzero(np.diff(places) > longest) + 1):
                begin, end = max(0, part[0] - longest), min(len(shingles), part[-1] + longest + 1)
                ones = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_bits(shingles[begin:end]), axis=0, dtype=np.int32)))
                hits = np.concatenate(([0], np.cumsum(listed[begin:end])))
                for window in self.by_size[size]:
                    n = window - size + 1
                    if len(hits) <= n:
                        continue
                    full = np.flatnonzero(hits[n:] - hits[:-n] >= threshold * n)
                    for k, item in self.candidates(_packed(ones[full + n] - ones[full], n), window) if len(full) else ():
                        at = int(begin + full[k])
                        common = (Counter(shingles[at:at + n].tolist()) & self.weights[item]).total()
                        similarity = common / (2 * n - common)
                        if similarity >= threshold and similarity > best.get(item, (0,))[0]:
                            best[item] = (similarity, at)
        return best


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        out = [(doc, index.ids[item], similarity, at, min(len(words), int(index.sizes[item])))
               for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
               for words in [_words(text)]
               for item, (similarity, at) in index.matches(words, threshold).items()]
        if out:
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             names=["doc_id", "item_id", "similarity", "first_word", "n_words"])
