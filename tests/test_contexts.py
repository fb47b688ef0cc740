"""Tests for the tiled word-context matrix against a dense reference implementation."""

import random

import numpy as np

from tests.odd_tables import spelled
from wordspan.learning import related_words
from wordspan.learning.contexts import MIN_AFFINITY, Contexts

WORDS = [spelled(number) for number in range(60)]


def test_tiled_multiplication_matches_dense_matrix(documents_of):
    rng = random.Random(3)
    texts = [
        rng.choices([*WORDS, "42"], k=length) for length in (1, 2, 30, 512, 513, 1500)
    ]
    counts = np.zeros((len(WORDS), len(WORDS)))
    for words in texts:
        for pos, word in enumerate(words):
            for context in words[max(pos - 4, 0) : pos + 5]:
                if word != context and "42" not in (word, context):
                    counts[WORDS.index(word), WORDS.index(context)] += 1
    marginals = counts.sum(axis=1)
    ratios = np.maximum(counts, 1) * counts.sum() / np.outer(marginals, marginals)
    expected = (np.maximum(np.log(ratios), MIN_AFFINITY) * (counts > 0)) @ np.c_[
        marginals, np.ones(len(WORDS))
    ]

    contexts = Contexts.of(
        documents_of({f"d{n}": " ".join(words) for n, words in enumerate(texts)}),
        window=4,
    )
    vectors = contexts.margins.rows.selectExpr(
        "*", "array(double(margin), 1D) AS vector"
    )
    rows = {row.word: row for row in contexts.multiply(vectors, 2).collect()}
    assert [rows[word].margin for word in WORDS] == marginals.tolist() and len(
        rows
    ) == len(WORDS)
    assert np.allclose([rows[word].vector for word in WORDS], expected, rtol=1e-12)


def test_training_does_not_materialize_a_row_per_word_pair(
    documents_of, checkpointed, monkeypatch
):
    # The checkpointed DataFrames are counted below, so their backing tables must not be released.
    monkeypatch.setattr(related_words, "release", lambda *dfs: None)
    documents = documents_of({"d": " ".join(random.Random(4).choices(WORDS, k=2000))})
    assert related_words.learn_related_words(documents).count() == 5 * len(WORDS)
    assert max(df.count() for df in checkpointed) <= len(WORDS)
