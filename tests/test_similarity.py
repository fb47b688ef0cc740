"""Compare document similarity, spelling results and mention PageRank scores against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import spelled
from tests.results import assert_rows
from wordspan.operators import mentions, spelling
from wordspan.plans.analysis import queries as analysis


def validate_and_compute_recall(
    rows: list, corpus: brute_force.DocumentBodies
) -> float:
    """Validate every reported pair and return the recall against each document's exact top-5 neighbors."""
    vectors = brute_force.compute_unit_vectors(corpus)
    reported_cosines = defaultdict(list)
    assert len(rows) == len({row[:2] for row in rows})
    for doc_id, related_id, cosine in rows:
        assert doc_id != related_id and cosine >= 0.3
        assert cosine == pytest.approx(
            brute_force.dot_product(vectors[doc_id], vectors[related_id]), abs=1e-9
        )
        reported_cosines[doc_id].append(cosine)
    num_found = num_expected = 0
    for doc_id, vector in vectors.items():
        cosines = (
            brute_force.dot_product(vector, vectors[other_id])
            for other_id in vectors
            if other_id != doc_id
        )
        top_cosines = sorted(cosine for cosine in cosines if cosine >= 0.3)[-5:]
        assert len(reported_cosines[doc_id]) <= len(top_cosines)
        num_expected += len(top_cosines)
        num_found += sum(
            cosine >= top_cosines[0] - 1e-9 for cosine in reported_cosines[doc_id]
        )
    return num_found / num_expected


def test_spelling_suggestions_for_many_long_words_with_common_prefix(
    documents_of, queries_of
):
    words = ["averylongcommonbeginning" + spelled(n) for n in range(1000, 2000)]
    documents = documents_of({"all": " ".join(words), "again": words[5]})
    expected_by_typo = {
        words[0][:-1] + "z": (words[5], 1, 2),
        "xx" + words[77]: (words[77], 2, 1),
        words[0][3:]: (None,) * 3,
    }
    suggestions = spelling.suggest_spelling(documents, queries_of(*expected_by_typo))
    assert_rows(
        suggestions,
        [(term, 1, *suggestion) for term, suggestion in expected_by_typo.items()],
    )


def is_one_edit_apart(first: str, second: str) -> bool:
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )
    first, second = first[prefix_length:], second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_spelling_families(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bodies = brute_force.load_document_bodies(data_dir).values()
    doc_frequency = Counter(
        word
        for body in bodies
        for word in set(brute_force.terms(body))
        if len(word) >= 8
    )
    family_by_word = {word: {word} for word in doc_frequency}
    for first, second in itertools.combinations(doc_frequency, 2):
        if is_one_edit_apart(first, second):
            merged = family_by_word[first] | family_by_word[second]
            family_by_word.update(dict.fromkeys(merged, merged))
    assert_rows(
        analysis.spelling_families(spark, data_dir),
        [
            (
                word,
                doc_frequency[word],
                min(members, key=lambda member: (-doc_frequency[member], member)),
                len(members),
            )
            for word, members in family_by_word.items()
        ],
    )


def test_mention_scores_satisfy_page_rank_equation(spark, medium_dir):
    corpus = brute_force.load_document_bodies(medium_dir)
    links = {
        doc_id: set(brute_force.tokens(body)) & corpus.keys() - {doc_id}
        for doc_id, body in corpus.items()
    }
    rows = analysis.rank_files_by_mentions(spark, medium_dir).collect()
    scores = {row[0]: row[-1] for row in rows}
    base_score = (
        0.15 + 0.85 * sum(scores[doc_id] for doc_id in corpus if not links[doc_id])
    ) / len(corpus)
    for doc_id in corpus:
        inbound_score = sum(
            scores[source] / len(targets)
            for source, targets in links.items()
            if doc_id in targets
        )
        assert scores[doc_id] == pytest.approx(
            base_score + 0.85 * inbound_score, rel=1e-5
        )


@pytest.mark.parametrize("names_fit_broadcast", [True, False])
def test_only_exact_mentions_of_other_files_are_links(
    documents_of, request, names_fit_broadcast
):
    if not names_fit_broadcast:
        request.getfixturevalue("without_broadcasts")
    corpus = {
        "a.txt": "b.txt b.txt\nc a.txt",
        "b.txt": "A.txt a.txt, gone.txt c",
        "c": None,
        "d.txt": "",
    }
    raw_scores = {
        "a.txt": 1,
        "b.txt": 1 + 0.85 / 2,
        "c": 1 + 0.85 / 2 + 0.85 * (1 + 0.85 / 2),
        "d.txt": 1,
    }
    degrees = {"a.txt": (0, 2), "b.txt": (1, 1), "c": (2, 0), "d.txt": (0, 0)}
    expected = [
        (doc_id, *degrees[doc_id], score / sum(raw_scores.values()))
        for doc_id, score in raw_scores.items()
    ]
    assert_rows(mentions.rank_by_mentions(documents_of(corpus)), expected)
