"""Language identification with one Bloom filter that answers for all languages at once.

Each slot of the filter holds a bit mask of languages. Looking up a byte n-gram
combines its slots with AND, which leaves the languages that contain it. Per
text the bits of each language are counted, corrected for the share of unknown
n-grams the filter would wrongly confirm, and the language with the largest
corrected share is the answer; the share itself is the score.

Training reads whole texts of at most about ``max_texts`` labelled rows, an equal
number per language, chosen by a hash of their text, so its cost does not grow with
the corpus. Only the filter (one to eight bytes a slot for every 64 languages) is
sent to the executors.

Defined results: a null text or one without a letter gives ``und`` and score 0.
A text of which no n-gram is known gets the most common training language with
score 0. Rows without text or label are not used for training; without any
training row every text gets ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from crmforge.llm.arrow_text import text_slices

GRAM_BYTES = 5
SLOT_BITS = 22
UNDETERMINED = "und"
_HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_GAP = " " * 8
#: Letters after lower-casing stay; every other ASCII byte separates words.
_CLEAN = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` hold language bits, 64 languages an array; ``languages`` name the bits, most common first."""

    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]
    false_rates: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n-grams of all texts, their number per text, and a mask of those that hold a letter up front."""
    raw = [f" {text.lower()} ".encode() for text in texts]
    data = _CLEAN[np.frombuffer(b"".join(x + _GAP.encode() for x in raw), np.uint8)]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + len(_GAP)
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    grams = words & np.uint64((1 << 8 * GRAM_BYTES) - 1)
    used = (data[:len(grams)] != 32) | (data[1:len(grams) + 1] != 32)
    return grams, sizes, used


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams * h) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in _HASHES]


def train_languages(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                    max_texts: int = 20_000, min_count: int = 2) -> LanguageFilter:
    """Learn which n-grams each language contains (seen at least ``min_count`` times in the sample)."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes, key=lambda x: (-sizes[x], x)))
    groups = [languages[k:k + 64] for k in range(0, len(languages), 64)]
    slots = tuple(_train_group(rows, group, sizes, max_texts // len(languages), min_count) for group in groups)
    filled = [np.count_nonzero(part & part.dtype.type(1 << k)) / len(part) for part, group in zip(slots, groups) for k in range(len(group))]
    return LanguageFilter(languages, slots, np.array(filled) ** len(_HASHES))


def _train_group(rows: DataFrame, languages: tuple[str, ...], sizes: dict[str, int], texts_each: int, min_count: int) -> np.ndarray:
    """The slots of up to 64 languages."""
    of_language = lambda values: F.element_at(F.create_map(*(F.lit(x) for pair in zip(languages, values) for x in pair)), F.col("lang"))
    share = of_language([min(1.0, texts_each / sizes[name]) * 1_000_003 for name in languages])
    sample = rows.where(F.col("lang").isin(*languages)).where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share)
    counted = (sample.mapInArrow(_count_grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    bits = of_language([(1 << k) - (1 << 64) * (k == 63) for k in range(len(languages))])
    masks = (counted.groupBy("gram").agg(F.bit_or(bits.cast("long")).alias("mask")).mapInArrow(_spread, "slot int, mask long")
             .groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow())
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(languages) <= 8 * t().nbytes)
    slots = np.zeros(1 << SLOT_BITS, kind)
    slots[masks.column("slot").to_numpy()] = masks.column("mask").to_numpy().astype(np.int64).view(np.uint64).astype(kind)
    return slots


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            grams, _, used = _grams([texts[k] for k in np.flatnonzero(langs == lang)])
            found, n = np.unique(grams[used[:len(grams)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                                              pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = _slots(batch.column("gram").to_numpy().astype(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slots).astype(np.int32)),
                                          pa.array(np.tile(batch.column("mask").to_numpy(), len(slots)))],
                                         names=["slot", "mask"])


def identify(docs: DataFrame, model: LanguageFilter, text_column: str = "text",
             language_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score; columns of these names are replaced."""
    docs = docs.drop(language_column, score_column)
    schema = StructType([*docs.schema.fields, StructField(language_column, StringType()),
                         StructField(score_column, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            names, scores = _predict(batch.column(text_column).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    return docs.mapInArrow(predict, schema)


def _predict(texts: list[str | None], model: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    texts = [text or "" for text in texts]
    grams, sizes, used = _grams(texts)
    places = _slots(grams)
    found = [np.bitwise_and.reduce([slots[s] for s in places]) * used[:len(grams)] for slots in model.slots]
    heads = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    total = np.maximum(1, np.add.reduceat(used.astype(np.int32), heads))
    in_language = lambda bits, k: (bits >> bits.dtype.type(k)) & bits.dtype.type(1)
    shares = np.stack([np.add.reduceat(in_language(found[k // 64], k % 64).astype(np.int32), heads) / total
                       for k in range(len(model.languages))], axis=1)
    shares = np.clip((shares - model.false_rates) / np.maximum(1e-9, 1 - model.false_rates), 0, 1)
    best = shares.argmax(axis=1)
    known = np.array([any(map(str.isalpha, text)) for text in texts])
    names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
    return names, np.where(known, shares[np.arange(len(best)), best], 0.0)
