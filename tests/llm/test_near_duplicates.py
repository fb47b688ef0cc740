import random

import numpy as np
import pytest

from tests.llm.texts import compute_expected_near_duplicates, generate_random_words
from tests.results import assert_rows
from wordspan.llm import near_duplicates
from wordspan.llm.minhash import MinHasher, hash_shingles
from wordspan.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


@pytest.fixture(scope="module")
def tangled() -> dict[int, str]:
    """Build a corpus of exact duplicates, near-threshold edits, shared passages and a chain of overlapping texts."""
    rng = random.Random(3)
    base = generate_random_words(rng, 80)
    passage = generate_random_words(rng, 60)
    long_doc = generate_random_words(rng, 300)
    edited = [
        [f"{word}x{n}" if rng.random() < n / 1200 else word for word in base]
        for n in range(120)
    ]
    shared_prefix_docs = [
        passage + generate_random_words(rng, rng.randrange(3, 30)) for _ in range(120)
    ]
    extended_docs = [[*words, "more"] for words in shared_prefix_docs[:40]]
    chain = [long_doc[start : start + 100] for start in range(0, 200, 8)]
    texts = [
        " ".join(words)
        for words in [
            *edited,
            *shared_prefix_docs,
            *extended_docs,
            *chain,
            *[base] * 150,
        ]
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hasher = MinHasher(40, 6)
    rng = random.Random(size)
    estimates = []
    for _ in range(100):
        words = generate_random_words(rng, size, 10**9)
        full_set, subset = (
            hash_shingles(" ".join(doc_words).encode(), 1)
            for doc_words in (words, words[: size * 4 // 5])
        )
        estimates.append(
            np.mean(hasher.signature(full_set) == hasher.signature(subset))
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


@pytest.mark.parametrize("width", [2, 5])
def test_connected_components_match_brute_force(
    table_of, tangled, width, without_broadcasts
):
    assert_rows(
        find_near_duplicates(table_of(tangled.items()), SimilarityConfig(width)),
        compute_expected_near_duplicates(tangled, width),
    )


def test_finds_all_duplicates_when_bucket_hub_matches_no_document(
    table_of, tangled, monkeypatch
):
    class SingleBucketHasher(MinHasher):
        def buckets(self, shingles):
            return np.zeros(1, np.uint64)

    monkeypatch.setattr(near_duplicates, "MinHasher", SingleBucketHasher)
    texts = {**tangled, -1: "the hub"}
    assert_rows(
        find_near_duplicates(table_of(texts.items()), SimilarityConfig(2)),
        compute_expected_near_duplicates(texts, 2),
    )


def test_similarity_threshold_is_inclusive(table_of):
    texts = dict(
        enumerate(
            [
                "a b c d e",
                "A  b\tc\x0bd\re f",
                "p q r s",
                "p q r s t",
                "É",
                "é",
                " é\n",
                "a\xa0b",
            ],
            1,
        )
    )
    result_df = find_near_duplicates(table_of(texts.items()), SimilarityConfig(2))
    assert_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id"), [(2, 1), (7, 6)]
    )


def test_handles_edge_case_rows(table_of):
    long_text = " ".join(generate_random_words(random.Random(1), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (None, "fox"),
        (5, "fox"),
        (5, "fox"),
        (6, "FOX"),
    ]
    df = table_of([*rows, (7, long_text), (8, long_text + " end")])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, 1, 2, 3, 4, 5, 7)],
    )
    assert_rows(
        find_near_duplicates(table_of(rows)),
        [
            *((n, 0, n, True) for n in (1, 2, 3, 4)),
            (None, 1, None, True),
            *[(5, 1, 5, True)] * 2,
            (6, 1, 5, False),
        ],
    )


def test_handles_empty_input(table_of):
    assert_rows(drop_near_duplicates(table_of([])), [])


def test_templated_pages_need_few_exact_comparisons(table_of, monkeypatch):
    rng = random.Random(11)
    template = generate_random_words(rng, 200)
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def generate_page() -> str:
        return " ".join(
            word + rng.choice("abcd") * (n % 6 == 3 and n < 192)
            for n, word in enumerate(template)
        )

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = {doc_id: generate_page() for doc_id in range(1000)}
    result_df = find_near_duplicates(
        table_of(texts.items()), SimilarityConfig(shingle_words=2)
    )
    assert_rows(result_df, compute_expected_near_duplicates(texts, 2))
    assert sum(pair_counts) < 0.1 * 1000 * 999 / 2
