"""SentencePiece encoding and decoding with a BPE piece vocabulary.

Encoding works on many texts at once. Their distinct words (cut before white
space, which no piece crosses) are laid end to end and indexed by a suffix
array; every piece is binary-searched once and yields all its occurrences as
edges from position to position. The edges, ordered by position, then settle
the encoding: starting from single characters, neighbouring symbols joined by
the best-ranked edge of their word become one symbol until no edge joins two
neighbours. Characters outside the vocabulary become byte pieces.

The result equals the reference encoder's for the same vocabulary; as there, a
space and ``\\u2581`` are one character, and decoding returns the space.

Work memory is bounded by slices of the texts, except for one very long text.
Words longer than ``LONG`` characters are joined one edge at a time through a
queue, so texts without spaces stay cheap. Defined results: a null text has null
pieces, an empty text none.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from crmforge.llm.arrow_text import text_slices

SPACE = "▁"
LONG = 64
#: Distinct words indexed at once, and remembered per task.
INDEXED_CHARS = 1 << 19
REMEMBERED_WORDS = 300_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_PIECE = np.int32(2**31 - 1)


@dataclass(frozen=True)
class PieceVocabulary:
    """``by_rank`` holds the ids of pieces, best join first; ``outputs`` are the bytes each id stands for.

    ``chars`` has the characters of each piece in that order, filled up with zeros.
    """

    by_rank: np.ndarray
    chars: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    outputs: tuple[bytes, ...]


def load_vocabulary(path: str) -> PieceVocabulary:
    """Read a ``.model`` file of the BPE kind with byte fallback."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
        raise ValueError("the vocabulary must be of the BPE kind with byte fallback")
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    byte_ids, pieces, outputs = np.zeros(256, np.int32), {}, []
    for number, piece in enumerate(model.pieces):
        output = b""
        if piece.type == kinds.BYTE:
            output = bytes([int(piece.piece[3:5], 16)])
            byte_ids[output[0]] = number
        elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED):
            pieces[number] = piece.piece
            output = piece.piece.replace(SPACE, " ").encode()
        outputs.append(output)
    order = sorted(pieces, key=lambda k: (-model.pieces[k].score, k))
    lengths = np.array([len(pieces[k]) for k in order])
    chars = np.zeros((len(order), lengths.max()), np.uint32)
    for row, k in zip(chars, order):
        row[:len(pieces[k])] = list(map(ord, pieces[k]))
    return PieceVocabulary(np.array(order, np.int32), chars, lengths, byte_ids, tuple(outputs))


def _packed(codes: np.ndarray, per_key: int, bits: int) -> np.ndarray:
    """The first ``per_key`` columns of small codes as one number each."""
    key = np.zeros(len(codes), np.int64)
    for k in range(per_key):
        key = (key << bits) | codes[:, k]
    return key


def match_pieces(chars: np.ndarray, ends: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """Edges by position: the rank of the piece that spans ``length`` characters from each place.

    Row ``place``, column ``length``; ``NO_PIECE`` where there is none. ``ends``
    holds the end of each word, which no edge crosses.
    """
    longest = vocabulary.chars.shape[1]
    edges = np.full((len(chars), longest + 1), NO_PIECE)
    # Characters become small codes, so that a few 64-bit keys hold all that a piece can span.
    alphabet, codes = np.unique(chars, return_inverse=True)
    bits = int(len(alphabet)).bit_length()
    per_key = min(63 // bits, longest)
    levels = -(-longest // per_key)
    codes = np.concatenate((codes + 1, np.zeros(levels * per_key, np.int64)))
    ahead = np.lib.stride_tricks.sliding_window_view(codes, levels * per_key)[:len(chars)]
    keys = [_packed(ahead[:, k * per_key:], per_key, bits) for k in range(levels)]
    order = np.lexsort(keys[::-1])

    at = np.minimum(np.searchsorted(alphabet, vocabulary.chars), len(alphabet) - 1)
    used = np.arange(longest) < vocabulary.lengths[:, None]
    possible = np.flatnonzero(((alphabet[at] == vocabulary.chars) | ~used).all(axis=1))
    lengths = vocabulary.lengths[possible]
    low_codes = np.zeros((len(possible), levels * per_key), np.int64)
    low_codes[:, :longest] = np.where(used, at + 1, 0)[possible]
    high_codes = np.where(np.arange(levels * per_key) < lengths[:, None], low_codes, (1 << bits) - 1)
    first = keys[0][order]
    lows = np.searchsorted(first, _packed(low_codes, per_key, bits))
    highs = np.searchsorted(first, _packed(high_codes, per_key, bits), side="right")
    for k in np.flatnonzero((highs > lows) & (lengths > per_key)).tolist():
        low, high = int(lows[k]), int(highs[k])
        for level in range(1, -(-int(lengths[k]) // per_key)):
            part, cut = keys[level][order[low:high]], slice(level * per_key, None)
            low, high = (low + int(np.searchsorted(part, _packed(low_codes[k:k + 1, cut], per_key, bits)[0])),
                         low + int(np.searchsorted(part, _packed(high_codes[k:k + 1, cut], per_key, bits)[0], side="right")))
        lows[k], highs[k] = low, high
    n = highs - lows
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    edges[order[np.repeat(lows, n) + within], np.repeat(lengths, n)] = np.repeat(possible, n)
    room = np.repeat(ends, np.diff(np.concatenate(([0], ends)))) - np.arange(len(chars))
    tail = np.flatnonzero(room < longest)
    edges[tail] = np.where(np.arange(longest + 1) <= room[tail, None], edges[tail], NO_PIECE)
    return edges


def _join_word(edges: np.ndarray, begin: int, end: int) -> list[int]:
    """Symbol starts of one long word, joining the best edge first, the leftmost of equals."""
    longest = edges.shape[1] - 1
    after, before = list(range(1, end - begin + 1)), list(range(-1, end - begin - 1))
    size = end - begin
    queue: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < size:
            stop = after[after[at]]
            if stop - at <= longest and (rank := int(edges[begin + at, stop - at])) != NO_PIECE:
                heapq.heappush(queue, (rank, at, stop))

    for at in range(size):
        offer(at)
    after.append(size)
    gone = bytearray(size + 1)
    while queue:
        _, at, stop = heapq.heappop(queue)
        if gone[at] or after[at] >= size or after[after[at]] != stop:
            continue
        gone[after[at]] = 1
        after[at] = stop
        if stop < size:
            before[stop] = at
        offer(at)
        offer(before[at])
    return [begin + k for k in range(size) if not gone[k]]


def _join_words(edges: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbol starts of all given words, one best edge value per word and round."""
    sizes = ends - begins
    word = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[word]
    longest = edges.shape[1] - 1
    done = []
    while len(start):
        stop = np.append(start[1:], 0)
        last = np.append(word[1:] != word[:-1], True)
        stop[last] = ends[word[last]]
        length = np.append(stop[1:], 0) - start
        rank = np.where(last | (length > longest), NO_PIECE, edges[start, np.where(last, 0, np.minimum(length, longest))])
        heads = np.flatnonzero(np.concatenate(([True], last[:-1])))
        best = np.minimum.reduceat(rank, heads)
        counts = np.diff(np.append(heads, len(start)))
        picked = (rank == np.repeat(best, counts)) & (rank != NO_PIECE)
        # The leftmost pick of each word joins; others with the same rank follow in later rounds.
        at = np.flatnonzero(picked)
        at = at[np.concatenate(([True], word[at][1:] != word[at][:-1]))] if len(at) else at
        kept = np.repeat(best != NO_PIECE, counts)
        done.append(start[~kept])
        kept[at + 1] = False
        start, word = start[kept], word[kept]
    return np.sort(np.concatenate(done)) if done else start


def encode_words(words: list[str], vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words end to end, and their number per word."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    edges = match_pieces(chars, ends, vocabulary)
    short = sizes <= LONG
    starts = [_join_words(edges, (ends - sizes)[short], ends[short])]
    starts += [np.array(_join_word(edges, int(ends[k] - sizes[k]), int(ends[k]))) for k in np.flatnonzero(~short)]
    start = np.sort(np.concatenate(starts))
    length = np.diff(np.append(start, len(chars)))
    rank = edges[start, length]
    known = rank != NO_PIECE
    ids = np.where(known, vocabulary.by_rank[np.where(known, rank, 0)], 0)
    word = np.searchsorted(ends, start, side="right")
    if not known.all():  # single characters outside the vocabulary
        raw = [chr(c).encode() for c in chars[start[~known]].tolist()]
        copies = np.ones(len(ids), np.int64)
        copies[~known] = [len(r) for r in raw]
        word, missing, ids = np.repeat(word, copies), np.repeat(~known, copies), np.repeat(ids, copies)
        ids[missing] = vocabulary.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return ids.astype(np.int32), np.bincount(word, minlength=len(words))


class _Numbers(dict):
    """Numbers words in the order they first appear, and lists the new ones."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes lists of texts, remembering the words of earlier ones."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and their number per text."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        places, sizes = [], []
        for text in texts:
            words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            places.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            sizes.append(len(words))
        fresh, self.numbers.fresh = self.numbers.fresh, []
        ids, counts, part, size = [self.ids], [self.counts], [], 0
        for word in fresh:
            part.append(word)
            size += len(word)
            if size >= INDEXED_CHARS:
                for out, x in zip((ids, counts), encode_words(part, self.vocabulary)):
                    out.append(x)
                part, size = [], 0
        if part:
            for out, x in zip((ids, counts), encode_words(part, self.vocabulary)):
                out.append(x)
        self.ids, self.counts = np.concatenate(ids), np.concatenate(counts)
        at = np.concatenate(places) if places else np.empty(0, np.int32)
        n = self.counts[at]
        first = (np.cumsum(self.counts) - self.counts)[at]
        pieces = self.ids[np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)]
        text = np.repeat(np.arange(len(texts)), sizes)
        return pieces, np.bincount(text, weights=n, minlength=len(texts)).astype(np.int64)


def encode(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each text; a column of that name is replaced."""
    docs = docs.drop(ids_column)
    schema = StructType([*docs.schema.fields, StructField(ids_column, ArrayType(IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in text_slices(batches, text_column):
            texts = batch.column(text_column)
            ids, counts = encoder.encode(texts.to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)),
                                             pa.array(ids), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)

    return docs.mapInArrow(work, schema)


def decode_ids(ids: list[int], vocabulary: PieceVocabulary) -> str:
    """The text of a piece sequence; bytes that form no character become ``\\ufffd``."""
    text = b"".join(map(vocabulary.outputs.__getitem__, ids)).decode("utf-8", "replace")
    return text.removeprefix(" ")


def decode(encoded: DataFrame, vocabulary_path: str, ids_column: str = "pieces", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text its piece ids stand for; a column of that name is replaced."""
    encoded = encoded.drop(text_column)
    schema = StructType([*encoded.schema.fields, StructField(text_column, StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [None if ids is None else decode_ids(ids, shared.value) for ids in part.column(ids_column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(work, schema)
