"""Log-probability of texts under a unigram model over all subword segmentations.

A text is a sequence of words, then one end. A word's probability sums over
every way to build it from the pieces of an existing vocabulary: a forward
recursion in log space over the lattice of matching pieces. Words seen in
training are edges of that lattice as well, weighted by their discounted
counts; the discounted mass is what unseen spellings share. Words that the text
itself has used are edges too, weighted by their share of it so far, which makes
up for vocabulary and language differing between texts. Piece weights start
from the order of the vocabulary's scores and are re-estimated from the corpus
by expectation-maximisation.

How it scales: word counts are combined in each task before the shuffle. The
``frequent`` most common words travel to the executors as a table of bounded
size and score most tokens in place; only the others are joined by word and
summed per document. Texts themselves are never shuffled.

Defined results: words are split at ASCII white space after lower-casing A-Z;
a null text is an empty one and consists of its end. Rows without an id are
left out; rows that repeat an id add up. ``is_training`` null means false.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import text_slices
from crmforge.llm.pieces import NO_PIECE, SPACE, PieceVocabulary, load_vocabulary, match_pieces
from crmforge.session import written

#: Stands for the end of a text among the words.
END = b""
LATTICE_CHARS = 1 << 17
FREQUENT_WORDS = 250_000
#: Highest weight of a text's own words, and the number of tokens at which half of it is reached.
OWN_WEIGHT, OWN_TOKENS = 0.4, 50
SUMS = ("doc_id long, word string, n long, n_tokens long, n_known long, base_score double, score double, "
        "again array<struct<open:double,own:double>>")


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=16 << 20):
        learnt, other = Counter(), set()
        for text, training in zip(batch.column("text").to_pylist(), batch.column("is_training").to_pylist()):
            (learnt if training else other).update(_tokens(text))
        words = [*learnt, *(other - learnt.keys())]
        counts = np.zeros(len(words), np.int64)
        counts[:len(learnt)] = list(learnt.values())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)],
                                         names=["word", "n"])


class Lattice:
    """Forward and backward sums over the piece segmentations of many words at once."""

    def __init__(self, words: list[str], vocabulary: PieceVocabulary, weights: np.ndarray):
        """``weights``: log-probability per piece in rank order, then that of any single byte."""
        words = [SPACE + word for word in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes)
        self.edges = match_pieces(chars, ends, vocabulary)
        missing = self.edges[:, 1] == NO_PIECE
        self.edges[self.edges == NO_PIECE] = len(weights)
        self.costs = np.append(weights, -np.inf)[self.edges]
        width = 1 + (chars[missing] > 0x7F) + (chars[missing] > 0x7FF) + (chars[missing] > 0xFFFF)
        self.costs[missing, 1] = width * weights[-1]
        self.edges[missing, 1] = len(weights) - 1
        self.by_size = np.argsort(-sizes, kind="stable")
        self.sizes, self.begins = sizes[self.by_size], (ends - sizes)[self.by_size]
        self.nodes = self.begins + self.by_size  # each word has one node more than characters
        self.longest = self.edges.shape[1] - 1
        self.forward = np.full(len(chars) + len(words), -np.inf)
        self.forward[self.nodes] = 0
        for at in range(1, int(self.sizes[0]) + 1):
            live = int(np.searchsorted(-self.sizes, -at, side="right"))
            reach = np.arange(1, min(at, self.longest) + 1)[:, None]
            self.forward[self.nodes[:live] + at] = _log_sum(
                self.forward[self.nodes[:live] + at - reach] + self.costs[self.begins[:live] + at - reach, reach])

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithm of each word's probability, in the order given."""
        out = np.empty(len(self.sizes))
        out[self.by_size] = self.forward[self.nodes + self.sizes]
        return out

    def expected_counts(self, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in all words, weighted by ``counts`` and by segmentation."""
        used = np.zeros(int(self.edges.max()) + 1)
        backward = np.full(len(self.forward), -np.inf)
        backward[self.nodes + self.sizes] = 0
        total, counts = self.forward[self.nodes + self.sizes], counts[self.by_size]
        for at in range(int(self.sizes[0]) - 1, -1, -1):
            live = int(np.searchsorted(-self.sizes, -at, side="left"))
            reach = np.arange(1, self.longest + 1)[:, None]
            begins, nodes = self.begins[:live] + at, self.nodes[:live] + at
            paths = self.costs[begins, reach] + np.where(
                reach + at <= self.sizes[:live], backward[np.minimum(nodes + reach, len(backward) - 1)], -np.inf)
            top, parts = _parts_of_top(paths)
            with np.errstate(divide="ignore"):
                backward[nodes] = top + np.log(parts.sum(axis=0))
            share = parts * (np.exp(top + self.forward[nodes] - total[:live]) * counts[:live])
            used += np.bincount(self.edges[begins, reach].ravel(), share.ravel(), len(used))
        return used


def _parts_of_top(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest logarithm of each column, and every value as a part of that highest one."""
    top = np.maximum(values.max(axis=0), -1e300)
    return top, np.exp(values - top)


def _log_sum(values: np.ndarray) -> np.ndarray:
    top, parts = _parts_of_top(values)
    with np.errstate(divide="ignore"):
        return top + np.log(parts.sum(axis=0))


def _word_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, "word", LATTICE_CHARS)


def learn_piece_weights(words: DataFrame, vocabulary: PieceVocabulary, rounds: int) -> np.ndarray:
    """Log-probabilities of the pieces, from ``words`` (``word``, ``n``); the last entry is a single byte's."""
    share = 1 / (np.arange(len(vocabulary.by_rank) + 1) + 10.0)  # Zipf's law over the vocabulary's own order
    context = words.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast((vocabulary, _as_weights(share)))

        def expect(batches, shared=shared):
            total = 0.0
            for batch in _word_parts(batches):
                lattice = Lattice(batch.column("word").to_pylist(), *shared.value)
                used = lattice.expected_counts(batch.column("n").to_numpy().astype(float))
                total = total + np.pad(used, (0, len(shared.value[1]) + 1 - len(used)))
            if np.ndim(total):
                piece = np.flatnonzero(total[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece])], names=["piece", "uses"])

        uses = words.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        share = np.full(len(share), 0.1)  # pieces without a use keep a little weight
        share[uses.column("piece").to_numpy()] += uses.column("uses").to_numpy()
    return _as_weights(share)


def _as_weights(share: np.ndarray) -> np.ndarray:
    weights = np.log(share / share.sum())
    weights[-1] -= math.log(256)
    return weights


def score_texts(docs: DataFrame, vocabulary_path: str, rounds: int = 2, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Scores of all texts, learnt from those with ``is_training``; ``docs`` has ``doc_id``, ``text`` and that flag.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 under add-one word counts) and
    ``score`` (log10 under the model).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", "is_training").where("doc_id is not null")
    words = written(spark, docs.select("text", "is_training").mapInArrow(_count_words, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1),
                                             F.count_if(F.col("n") == 2)).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    spare = math.log(discount * distinct / total) if total else 0.0
    vocabulary = load_vocabulary(vocabulary_path)
    # Each distinct word counts once: the pieces are there to spell words not seen yet, not frequent ones.
    spellings = words.where("n > 0 and word <> ''").withColumn("n", F.lit(1).cast("long"))
    weights = learn_piece_weights(spellings, vocabulary, rounds)
    shared = spark.sparkContext.broadcast((vocabulary, weights))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _word_parts(batches):
            names, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            spelt = np.where([name != "" for name in names], Lattice(names, *shared.value).log_probabilities(), -np.inf)
            with np.errstate(divide="ignore"):
                seen = np.log(np.maximum(n - discount, 0) / max(1, total))
            score = np.logaddexp(seen, spare + spelt)
            score = np.where(np.isfinite(score), score, -math.log(total + distinct + 1)) / math.log(10)
            base = np.log10((n + 1) / (total + distinct + 1))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(base), pa.array(score)],
                                             names=["word", "seen", "base", "score"])

    scored = written(spark, words.mapInArrow(weigh, "word string, seen long, base double, score double"), "word-scores")
    table = scored.where(F.col("seen") >= _least_frequent(scored, frequent)).toArrow()
    common = spark.sparkContext.broadcast((
        {word: k for k, word in enumerate(table.column("word").cast(pa.binary()).to_pylist())},
        *(table.column(c).to_numpy() for c in ("base", "score"))))
    partial = written(spark, docs.select("doc_id", "text").mapInArrow(lambda batches: _sum_common(batches, common.value), SUMS), "text-sums")
    again = F.aggregate("again", F.lit(0.0), lambda total, x: total + F.log10(
        x["open"] * F.pow(F.lit(10.0), F.col("log_p")) + x["own"]))
    rare = partial.where("word is not null").select("doc_id", "word", "n", F.col("score").alias("fixed"), "again").join(
        scored.withColumnRenamed("score", "log_p"), "word").select(
        "doc_id", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("seen") > 0, F.col("n")).otherwise(0).alias("n_known"),
        (F.col("n") * F.col("base")).alias("base_score"), (F.col("fixed") + F.col("log_p") + F.coalesce(again, F.lit(0.0))).alias("score"))
    sums = partial.where("word is null").select(rare.columns).union(rare).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in rare.columns[1:]))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _least_frequent(scored: DataFrame, limit: int) -> int:
    """The smallest count for which at most ``limit`` words occur as often."""
    level = F.floor(F.log2("seen") * 8)
    levels = scored.where("seen > 0").groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("words"), F.min("seen").alias("least")).orderBy(F.desc("level")).collect()
    least, words = 2**62, 0
    for row in levels:
        words += row.words
        if words > limit:
            break
        least = row.least
    return least


def _earlier_uses(codes: np.ndarray) -> np.ndarray:
    """For each place, how often its value occurred before."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    uses = np.empty(len(codes), np.int64)
    uses[order] = np.arange(len(codes)) - np.repeat(heads, np.diff(np.append(heads, len(codes))))
    return uses


def _sum_common(batches: Iterator[pa.RecordBatch], common: tuple) -> Iterator[pa.RecordBatch]:
    """Per text one row of sums over common words, and one row for each other word.

    The row of another word holds what its first use adds to the score besides
    the word's own, and for each later use the weights of model and text.
    """
    number, base, score = common
    for batch in text_slices(batches):
        rows: list[tuple] = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            tokens = _tokens(text)
            codes = np.fromiter((number.get(token, -1) for token in tokens), np.int64, len(tokens))
            missing = np.flatnonzero(codes < 0)
            others: dict[bytes, int] = {}
            codes[missing] = [len(number) + others.setdefault(tokens[k], len(others)) for k in missing.tolist()]
            place, uses = np.arange(len(tokens)), _earlier_uses(codes)
            own = OWN_WEIGHT * uses / (place + OWN_TOKENS)
            left = 1 - OWN_WEIGHT * place / (place + OWN_TOKENS)
            known = codes < len(number)
            at = codes[known]
            rows.append((doc, None, None, len(tokens), len(at), float(base[at].sum()),
                         float(np.log10(left[known] * 10 ** score[at] + own[known]).sum()), None))
            names, n = list(others), np.bincount(codes[missing] - len(number), minlength=len(others)).tolist()
            first = missing[uses[missing] == 0]
            fixed = np.log10(left[first]).tolist()
            again: dict[int, list] = {}
            for k in missing[uses[missing] > 0].tolist():
                again.setdefault(int(codes[k]) - len(number), []).append({"open": left[k], "own": own[k]})
            rows.extend((doc, word.decode(), n[k], None, None, None, fixed[k], again.get(k)) for k, word in enumerate(names))
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                 pa.list_(pa.struct([("open", pa.float64()), ("own", pa.float64())]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[
            "doc_id", "word", "n", "n_tokens", "n_known", "base_score", "score", "again"])
