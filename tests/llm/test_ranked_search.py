import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import spelled
from tests.results import assert_rows
from wordspan.llm import maxscore, queries, ranked_search
from wordspan.llm.impact_index import Bm25, build_index
from wordspan.llm.ranked_search import add_pair_lists, search

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def rank_brute_force(
    documents: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in documents
        if terms(text) and doc_id is not None
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    length_norms = [
        k1 * (100 - b + b * tf.total() * num_docs // total_terms)
        for _, tf in term_freqs
    ]
    rows = []
    for item_id, text in items:
        weights = {
            t: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in terms(text)
        }
        scores = [
            (
                -sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + norm))
                    for t, w in weights.items()
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        ]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
            if score
        ]
    return rows


def generate_zipf_text(rng: random.Random, num_words: int) -> str:
    return " ".join(spelled(int(400 ** rng.random())) for _ in range(num_words))


def test_sample_ranking_matches_brute_force(spark, medium_dir):
    documents = [
        (row["doc_id"], row["text"])
        for row in brute_force.table(medium_dir, "documents")
    ]
    items = [tuple(row.values()) for row in brute_force.table(medium_dir, "benchmark")]
    actual = queries.rank_documents(spark, medium_dir)
    assert actual.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(actual, rank_brute_force(documents, items, 50))


@pytest.mark.usefixtures("without_broadcasts")
def test_ranking_with_ties_across_many_shards_waves_and_blocks(table_of, monkeypatch):
    monkeypatch.setattr(ranked_search, "_BLOCK_TERMS", 60)
    rng = random.Random(1)
    texts = [generate_zipf_text(rng, rng.choice([3, 20, 60])) for _ in range(900)]
    texts[::3] = [texts[1]] * 300
    documents = list(zip(rng.sample(range(-500, 500), 900), texts))
    items = list(
        enumerate(
            [
                texts[1],
                texts[1],
                *(generate_zipf_text(rng, rng.randint(1, 12)) for _ in range(30)),
            ]
        )
    )
    index = build_index(
        table_of(documents), Bm25(k1_tenths=12, b_percent=75), shard_bytes=2000
    )
    assert index.shards.count() > 32
    index_with_pairs = add_pair_lists(index, table_of(items[:20], ITEMS_SCHEMA))
    assert_rows(
        search(index_with_pairs, table_of(items, ITEMS_SCHEMA), k=4),
        rank_brute_force(documents, items, 4, k1=12, b=75),
    )


def test_search_handles_edge_case_rows(table_of):
    long_text = "filler " * 300_000 + "needle"
    documents = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "fox"),
        (4, "Red_FOX"),
        (4, "Red_FOX"),
        (5, "fox red"),
    ]
    documents += [(6, "\xc9t\xe9\xa0x 42"), (7, "\xe9t\xe9"), (8, long_text)]
    items = [
        (1, "red"),
        (1, "fox"),
        (2, None),
        (3, ""),
        (None, "\xc9t\xe9\xa0X"),
        (4, long_text),
        (5, "owl"),
    ]
    index = add_pair_lists(
        build_index(table_of(documents)), table_of(items, ITEMS_SCHEMA)
    )
    expected = rank_brute_force(documents, [(1, "red fox"), *items[2:]], 5)
    assert [row[:3] for row in expected] == [
        (1, 1, 4),
        (1, 2, 4),
        (1, 3, 5),
        (None, 1, 6),
        (4, 1, 8),
    ]
    assert_rows(
        search(index, table_of([*items, items[0]], ITEMS_SCHEMA), k=5), expected
    )


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "red fox")]), ([(1, "red fox")], [])]
)
def test_empty_tables(table_of, documents, items):
    index = build_index(table_of(documents))
    items_df = table_of(items, ITEMS_SCHEMA)
    assert_rows(
        search(add_pair_lists(index, items_df) if items else index, items_df, k=3), []
    )


def generate_posting_lists(
    rng: np.random.Generator, num_docs: int, lengths: list[int]
) -> dict[str, maxscore.PostingList]:
    posting_lists = {}
    for term_id, length in enumerate(lengths):
        docs = np.sort(rng.choice(num_docs, length, replace=False))
        impacts = rng.integers(1, 9, length)
        weight = 1 + int(10 * math.log(num_docs / length))
        posting_lists[spelled(term_id)] = maxscore.PostingList(
            weight, weight * int(impacts.max()), docs, impacts
        )
    return posting_lists


def build_all_pair_lists(posting_lists: dict[str, maxscore.PostingList]) -> dict:
    return {
        a: {
            b: maxscore.intersect(posting_lists[a], posting_lists[b])
            for b in posting_lists
            if b != a
        }
        for a in posting_lists
    }


def test_pair_bounds_are_valid_and_tighter_than_per_term_bounds():
    rng = np.random.default_rng(2)
    for _ in range(50):
        posting_lists = generate_posting_lists(
            rng, 200, rng.integers(1, 60, 9).tolist()
        )
        bounds = maxscore.compute_suffix_bounds(
            list(posting_lists), posting_lists, build_all_pair_lists(posting_lists)
        )
        suffix_scores = list(
            itertools.accumulate(
                posting_list.probe(np.arange(200))
                for posting_list in reversed(posting_lists.values())
            )
        )
        assert all(
            scores.max() <= bound
            for scores, bound in zip(reversed(suffix_scores), bounds)
        )
        assert (
            bounds[0]
            < maxscore.compute_suffix_bounds(list(posting_lists), posting_lists, {})[0]
        )


def test_pair_bounds_prune_more_postings_without_changing_results(large_dir):
    term_freqs = [
        Counter(terms(row["text"])) for row in brute_force.table(large_dir, "documents")
    ]
    avg_doc_length = np.mean([tf.total() for tf in term_freqs])
    posting_counts = Counter()
    for item in brute_force.table(large_dir, "benchmark")[:20]:
        posting_lists = {}
        for term in set(terms(item["text"])):
            postings = [
                (n, tf[term], 50 * tf.total() // avg_doc_length)
                for n, tf in enumerate(term_freqs)
                if term in tf
            ]
            if postings:
                docs, counts, lengths = np.array(postings, int).T
                weight = int(1000 * math.log(len(term_freqs) / len(docs)))
                impacts = Bm25().impacts(counts, lengths)
                posting_lists[term] = maxscore.PostingList(
                    weight, weight * int(impacts.max()), docs, impacts
                )
        scores = sum(
            posting_list.probe(np.arange(len(term_freqs)))
            for posting_list in posting_lists.values()
        )
        top_docs = np.argsort(-scores, kind="stable")[:10]
        for name, pairs in [
            ("plain", {}),
            ("paired", build_all_pair_lists(posting_lists)),
        ]:
            ranking = maxscore.find_top_documents(
                posting_lists,
                pairs,
                len(term_freqs),
                10,
                floor=int(scores[top_docs[-1]]),
            )
            assert ranking.docs.tolist() == top_docs.tolist()
            posting_counts[name] += ranking.postings_used
        posting_counts["all"] += sum(
            len(posting_list.docs) for posting_list in posting_lists.values()
        )
    assert (
        posting_counts["paired"] < posting_counts["plain"] < posting_counts["all"] / 2
    )
