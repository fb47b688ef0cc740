"""Tests that task count scales with input size, keeping task size bounded and results unchanged."""

import random

import pytest

from tests.odd_tables import spelled
from tests.plan_metrics import get_max_shuffle_partitions
from tests.results import assert_rows, collect_sorted_rows
from wordspan.jobs import build
from wordspan.operators import (
    document_counts,
    indexing,
    layouts,
    shared_phrases,
    word_statistics,
)

WORDS = [*map(spelled, range(30)), "42"]


@pytest.fixture
def documents(documents_of):
    """Return short documents, a long multi-passage one, a duplicate ID of each kind, and a null body."""
    rng = random.Random(13)
    batch_lengths = [
        {f"d{n}": 60 for n in range(80)} | {"book": 3000},
        {"d0": 60, "book": 60},
    ]
    originals, duplicates = (
        documents_of({k: " ".join(rng.choices(WORDS, k=n)) for k, n in lengths.items()})
        for lengths in batch_lengths
    )
    return originals.union(duplicates).union(documents_of({"none": None}))


def test_collocations(documents, monkeypatch, checkpointed):
    expected = collect_sorted_rows(word_statistics.collocations(documents))
    monkeypatch.setattr(document_counts, "TASK_TEXT_BYTES", 1000)
    assert_rows(word_statistics.collocations(documents), expected)
    assert (
        expected
        and get_max_shuffle_partitions(checkpointed, "body") >= 9
        and get_max_shuffle_partitions(checkpointed, "words") >= 6
    )


def test_frequent_phrases(documents, monkeypatch, checkpointed):
    expected = collect_sorted_rows(shared_phrases.frequent_phrases(documents))
    monkeypatch.setattr(shared_phrases, "_PAIRS_PER_TASK", 700)
    assert_rows(shared_phrases.frequent_phrases(documents), expected)
    assert (
        expected
        and get_max_shuffle_partitions(checkpointed, "body") >= 9
        and get_max_shuffle_partitions(checkpointed, "stretch") >= 9
    )


def test_word_pair_postings(documents, monkeypatch):
    expected = collect_sorted_rows(
        layouts.build_word_pair_postings(documents, WORDS[:20])
    )
    monkeypatch.setattr(document_counts, "TASK_TEXT_BYTES", 1000)
    pairs = layouts.build_word_pair_postings(documents, WORDS[:20])
    assert_rows(pairs, expected)
    assert (
        expected
        and get_max_shuffle_partitions([pairs], "body") >= 9
        and get_max_shuffle_partitions([pairs], "words") >= 6
    )


def test_write_postings(documents, monkeypatch, tmp_path):
    monkeypatch.setattr(build, "_SORTED_TEXT_BYTES", 1500)
    postings = build.write_postings(documents, str(tmp_path / "postings"))
    assert_rows(
        postings, collect_sorted_rows(indexing.build_document_postings(documents))
    )
    assert len(postings.inputFiles()) >= 9


def test_build_index(documents, monkeypatch):
    expected = collect_sorted_rows(
        indexing.collect_postings(indexing.build_document_postings(documents))
    )
    monkeypatch.setattr(indexing, "_GATHERED_TEXT_BYTES", 1500)
    index = indexing.build_index(documents)
    assert_rows(index, expected)
    assert get_max_shuffle_partitions([index], "positions") >= 9
