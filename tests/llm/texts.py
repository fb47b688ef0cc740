"""Synthetic text generation and brute-force reference implementations for tests."""

import itertools
import random
from collections.abc import Mapping

from tests.odd_tables import spelled


def generate_random_words(
    rng: random.Random, count: int, vocabulary_size: int = 100_000
) -> list[str]:
    return [spelled(rng.randrange(vocabulary_size)) for _ in range(count)]


def shingles(words: list, width: int) -> set[tuple]:
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def compute_expected_near_duplicates(
    texts: Mapping[int, str | None], width: int
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows computed from all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles((text or "").encode().lower().split(), width)
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and components[a] is not components[b]
            and 100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in texts
    ]
