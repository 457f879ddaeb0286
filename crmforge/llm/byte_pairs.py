"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

A text is first cut into words, numbers, runs of other characters and white
space, as the pattern of these vocabularies asks::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs. Each character has a class, and each class stands for
a function from what came before to what comes after (see ``STEPS``). Functions
compose in any grouping, so the state at every character of many texts follows
from one scan over blocks, and state and class together say where a slice begins.
Slices are then merged pair by pair, best rank first, many slices side by side; the
result of each distinct slice is remembered. Every token keeps the byte offset at which it ends, and
decoding puts each token's bytes back at its place.

Work memory is bounded by slices of the texts, except for one very long text.
Defined results: a null or empty text has no tokens and decodes to no bytes; all
rows are kept, repeated ones too; columns named like the new ones are replaced.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from crmforge.llm.arrow_text import text_slices

LETTER, NUMBER, OTHER, JOINED, LONE, SPACES, SHORT_ENDING, LONG_ENDING, TEXT_END = range(9)
#: What the character before leaves: nothing open, an open run of a class, a space that joins what
#: follows, white space that goes on, or an apostrophe with one or two letters still to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)
#: Per class: the states in which the character goes on with the slice before it, and the state it leaves.
STEPS = {
    LETTER: ({IN_LETTERS: IN_LETTERS, AFTER_SPACE: IN_LETTERS, ONE_LEFT: FRESH, TWO_LEFT: ONE_LEFT}, IN_LETTERS),
    NUMBER: ({IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS}, IN_NUMBERS),
    OTHER: ({IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}, IN_OTHERS),
    JOINED: ({}, AFTER_SPACE),
    LONE: ({}, FRESH),
    SPACES: ({IN_SPACES: IN_SPACES}, IN_SPACES),
    SHORT_ENDING: ({IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}, ONE_LEFT),
    LONG_ENDING: ({IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}, TWO_LEFT),
    TEXT_END: ({}, FRESH),
}
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Slices remembered per task, and their bytes.
REMEMBERED, REMEMBERED_BYTES = 300_000, 1 << 25
#: Slices of more bytes are merged on their own, through a queue.
LONG = 64
NO_RANK = np.int32(2**31 - 1)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, before its neighbours are looked at."""
    codes = np.delete(np.arange(0x110000), slice(0xD800, 0xE000))
    every = pa.array(map(chr, codes.tolist()))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, holds in (LETTER, pc.utf8_is_alpha(every)), (NUMBER, pc.utf8_is_numeric(every)):
        classes[codes[holds.to_numpy(zero_copy_only=False)]] = kind
    classes[WHITE_SPACE] = SPACES
    return classes


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that texts can compose to, as numbers.

    Returns the function of each class, the table of compositions (first, then
    second), the value of each function in each state, and whether a character
    of a class begins a slice in a state.
    """
    single = [tuple(goes_on.get(state, after) for state in range(8)) for goes_on, after in STEPS.values()]
    known = {function: number for number, function in enumerate(dict.fromkeys(single))}
    waiting = list(known)
    while waiting:
        first = waiting.pop()
        for second in single:
            both = tuple(second[state] for state in first)
            if both not in known:
                known[both] = len(known)
                waiting.append(both)
    functions = list(known)
    composed = np.array([[known[tuple(b[state] for state in a)] for b in functions] for a in functions], np.uint8)
    begins = np.array([[state not in goes_on for goes_on, _ in STEPS.values()] for state in range(8)])
    return np.array([known[f] for f in single], np.uint8), composed, np.array(functions, np.uint8), begins


def _running(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """For each place, all functions up to it composed, by blocks that advance side by side."""
    n = len(functions)
    if n < 64:
        result = functions.copy()
        for k in range(1, n):
            result[k] = composed[result[k - 1], result[k]]
        return result
    width = int(n ** 0.5) + 1
    blocks = np.concatenate((functions, np.zeros(-n % width, np.uint8))).reshape(-1, width).T.copy()
    for k in range(1, width):
        blocks[k] = composed[blocks[k - 1], blocks[k]]
    before = _running(blocks[-1], composed)[:-1]
    blocks[:, 1:] = composed[before, blocks[:, 1:]]
    return blocks.T.reshape(-1)[:n]


def slice_starts(codes: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where slices begin in texts laid end to end, each followed by a mark at ``text_ends``."""
    classes = character_classes()[codes]
    classes[text_ends] = TEXT_END
    following = np.append(classes[1:], TEXT_END)
    last_space = np.flatnonzero((classes == SPACES) & (following != SPACES) & (following != TEXT_END))
    marks = np.flatnonzero(codes == ord("'"))
    one, two = (np.append(codes, [0, 0])[marks + k] for k in (1, 2))
    for ending in "re", "ve", "ll":
        classes[marks[(one == ord(ending[0])) & (two == ord(ending[1]))]] = LONG_ENDING
    classes[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    classes[last_space] = np.where(codes[last_space] == ord(" "), JOINED, LONE)

    of_class, composed, values, begins = transition_functions()
    after = values[_running(of_class[classes], composed), FRESH]
    before = np.concatenate(([FRESH], after[:-1]))
    return np.flatnonzero(begins[before, classes])


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one slice: neighbours whose union has the best rank are joined first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after, before = [*range(1, size + 1), size], list(range(-1, size))
    alive = bytearray(b"\1" * size)
    queue = [(ranks[word[k:k + 2]], k, k + 2) for k in range(size - 1) if word[k:k + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, at, stop = heapq.heappop(queue)
        middle = after[at]
        if not alive[at] or middle >= size or after[middle] != stop:
            continue
        alive[middle] = 0
        after[at], before[stop] = stop, at
        for begin, end in (at, after[stop]), (before[at], stop):
            if begin >= 0 and stop <= end and (begin, end) != (at, stop) and (rank := ranks.get(word[begin:end])) is not None:
                heapq.heappush(queue, (rank, begin, end))
    return [ranks[word[k:after[k]]] for k in range(size) if alive[k]]


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a byte string in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairRanks:
    """The rank of the union of any two neighbouring tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        parts = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items() for k in range(1, len(token))
                 if token[:k] in ranks and token[k:] in ranks]
        left, right, union = np.array(parts, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        # A last key that no pair has keeps every search inside the table.
        self.keys, self.unions = np.append(keys[order], -1), np.append(union[order].astype(np.int32), NO_RANK)
        self.byte_ids = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
        self.of_bytes = self.of(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).reshape(256, 256)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[place] == wanted, self.unions[place], NO_RANK)


def merge_side_by_side(words: list[bytes], pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and their number per word; each round joins the best pair of every word."""
    data = np.frombuffer(b"".join(words), np.uint8)
    word = np.repeat(np.arange(len(words)), list(map(len, words)))
    ids = pairs.byte_ids[data]
    rank = pairs.of_bytes[data, np.append(data[1:], 0)[:len(data)]]
    rank[np.append(word[1:] != word[:-1], True)[:len(data)]] = NO_RANK
    done = [(word[:0], ids[:0])]
    while len(ids):
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(ids))))
        settled = best == NO_RANK
        done.append((word[settled], ids[settled]))
        picked = np.flatnonzero((rank == best) & ~settled)
        picked = picked[np.append(True, word[picked][1:] != word[picked][:-1])[:len(picked)]]
        ids[picked] = rank[picked]
        # The pairs on both sides of a union are new; a pair that begins in the word before stays without a rank.
        stale = np.zeros(len(ids), bool)
        stale[picked] = True
        before = picked[picked > 0]
        stale[before[word[before - 1] == word[before]] - 1] = True
        kept = ~settled
        kept[picked + 1] = False
        ids, word, rank, stale = ids[kept], word[kept], rank[kept], stale[kept]
        at = np.flatnonzero(stale)
        rank[at] = NO_RANK
        at = at[at + 1 < len(ids)]
        at = at[word[at + 1] == word[at]]
        rank[at] = pairs.of(ids[at], ids[at + 1])
    word, ids = map(np.concatenate, zip(*done))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes lists of texts, remembering the slices of earlier ones."""

    def __init__(self, ranks: dict[bytes, int], pairs: PairRanks):
        self.ranks, self.pairs = ranks, pairs
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.forget()

    def forget(self) -> None:
        # Number 0 is the mark between texts, which has no ids.
        self.numbers: dict[str, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Merge and number the words not met before: tokens as they are, then short words, then long ones."""
        fresh = {word: word.encode() for word in dict.fromkeys(words) if word not in self.numbers}
        whole = {word: self.ranks[raw] for word, raw in fresh.items() if raw in self.ranks}
        short = {word: raw for word, raw in fresh.items() if len(raw) <= LONG and word not in whole}
        ids, counts = merge_side_by_side(list(short.values()), self.pairs)
        long = {word: merge_pairs(raw, self.ranks) for word, raw in fresh.items() if len(raw) > LONG and word not in whole}
        first = len(self.counts)
        self.numbers.update(zip([*whole, *short, *long], range(first, first + len(fresh))))
        self.counts = np.concatenate((self.counts, np.ones(len(whole), np.int64), counts, np.array([*map(len, long.values())], np.int64)))
        self.ids = np.concatenate((self.ids, np.array([*whole.values()], np.int32), ids, *(np.array(x, np.int32) for x in long.values())))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and their number per text."""
        if len(self.numbers) > REMEMBERED or self.ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        joined = "\n".join(texts) + "\n"
        marks = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = slice_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), marks)
        words = [joined[a:b] for a, b in pairwise([*starts.tolist(), len(joined)])]
        self._learn(words)
        place = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        place[np.searchsorted(starts, marks)] = 0
        counts = self.counts[place]
        first = (np.cumsum(self.counts) - self.counts)[place]
        ids = self.ids[np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)]
        text = np.searchsorted(marks, starts)
        return ids, np.bincount(text, weights=counts, minlength=len(texts)).astype(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(values))


def encode(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "ids",
           ends_column: str = "ends") -> DataFrame:
    """``docs`` with the token ids of each text, and the byte of the text at which each token ends."""
    docs = docs.drop(ids_column, ends_column)
    schema = StructType([*docs.schema.fields, *(StructField(c, ArrayType(IntegerType())) for c in (ids_column, ends_column))])
    ranks = load_ranks(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PairRanks(ranks)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for batch in text_slices(batches, text_column):
            ids, counts = encoder.encode([text or "" for text in batch.column(text_column).to_pylist()])
            ends = np.cumsum(encoder.sizes[ids], dtype=np.int64)
            begun = np.concatenate(([0], ends))[np.cumsum(counts) - counts]
            ends = (ends - np.repeat(begun, counts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(ids, counts), _lists(ends, counts)], names=schema.names)

    return docs.mapInArrow(work, schema)


class Decoder:
    """Puts the bytes of tokens back at their offsets."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.first = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first[[ranks[t] for t in tokens]] = np.cumsum([0, *map(len, tokens)])[:-1]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of one text."""
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[:len(ids)]
        source = np.repeat(self.first[ids] - starts, ends - starts)
        return self.bytes[source + np.arange(len(source))].tobytes()


def decode(encoded: DataFrame, vocabulary_path: str, ids_column: str = "ids", ends_column: str = "ends",
           bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with the UTF-8 bytes that its token ids stand for."""
    encoded = encoded.drop(bytes_column)
    schema = StructType([*encoded.schema.fields, StructField(bytes_column, BinaryType())])
    shared = encoded.sparkSession.sparkContext.broadcast(load_ranks(vocabulary_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [decoder.decode(ids.values.to_numpy(), ends.values.to_numpy())
                         for ids, ends in zip(part.column(ids_column), part.column(ends_column))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return encoded.mapInArrow(work, schema)
