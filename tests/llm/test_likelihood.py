"""Text likelihoods, against plain sums and an enumeration of all segmentations."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from crmforge.llm.likelihood import Lattice, score_texts
from crmforge.llm.pieces import load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lattice_sums_all_segmentations():
    vocabulary = load_vocabulary(PATH)
    weights = np.log(np.random.default_rng(2).dirichlet(np.ones(len(vocabulary.by_rank) + 1)))
    rank = {"".join(map(chr, row[:n])): k for k, (row, n) in enumerate(zip(vocabulary.chars.tolist(), vocabulary.lengths))}

    def ways(text):
        """All products of piece probabilities that spell the text, and the pieces used."""
        if not text:
            return [(1.0, [])]
        out = []
        for n in range(1, len(text) + 1):
            head = text[:n]
            if head in rank:
                step, piece = math.exp(weights[rank[head]]), rank[head]
            elif n == 1:
                step, piece = math.exp(weights[-1] * len(head.encode())), len(weights) - 1
            else:
                continue
            out += [(step * p, [piece, *used]) for p, used in ways(text[n:])]
        return out

    words = ["a", "the", "thinner", "\U0001f600x", "né\x00", "internation"]
    lattice = Lattice(words, vocabulary, weights)
    sums = [sum(p for p, _ in ways("▁" + w)) for w in words]
    assert np.allclose(np.exp(lattice.log_probabilities()), sums)
    expected = Counter()
    for word, total, n in zip(words, sums, range(1, 7)):
        for p, used in ways("▁" + word):
            for piece in used:
                expected[piece] += n * p / total
    got = lattice.expected_counts(np.arange(1.0, 7.0))
    assert np.allclose([got[k] for k in expected], list(expected.values()))


@pytest.mark.parametrize("frequent", [250_000, 5, 0])
def test_counts_and_base_score(spark, frequent):
    texts = ["The cat sat", "the cat\x85 sat\n\ton THE mat", None, "", "zebra the", "é É e", "word " * 20000]
    rows = [(k, text, k != 4, "x") for k, text in enumerate(texts)]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["<end>"] for t in texts]
    counts = Counter(w for k, part in enumerate(tokens) if k != 4 for w in part)
    total, distinct = counts.total(), len(counts)
    df = spark.createDataFrame(rows, "doc_id int, text string, is_training boolean, score string")
    got = {r.doc_id: r for r in score_texts(df, PATH, frequent=frequent).collect()}
    for k, part in enumerate(tokens):
        r = got[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(part), sum(w in counts for w in part), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in part))
        assert -math.inf < r.score < 0
    assert score_texts(df.where("false"), PATH).count() == 0
    assert score_texts(df.where("doc_id = 4"), PATH).first().n_known == 0


def test_score_does_not_depend_on_the_common_table(spark):
    rows = [(k, t, k % 2 == 0) for k, t in enumerate(["a b a c a b", "b new new words new a", "c c c", "x a x"])]
    df = spark.createDataFrame(rows, "doc_id int, text string, is_training boolean")
    scores = [{r.doc_id: r.score for r in score_texts(df, PATH, frequent=n).collect()} for n in (1000, 2, 0)]
    assert all(math.isclose(scores[0][k], other[k]) for other in scores[1:] for k in scores[0])
