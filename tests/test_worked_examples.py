"""Small test cases with expected results computed by hand from each job's specification."""

import math

import pytest

from tests.odd_tables import to_arrow_table
from tests.results import assert_rows
from wordspan.operators import (
    block_search,
    indexing,
    inspection,
    layouts,
    query_modes,
    result_pages,
    search_log,
    shared_phrases,
)
from wordspan.operators.phrase_set import PhraseSet
from wordspan.scaling.joins import BROADCAST_BYTES_CONF
from wordspan.sources.tables import TABLE_SCHEMAS


@pytest.fixture
def table(spark):
    return lambda name, *rows: spark.createDataFrame(
        to_arrow_table(list(rows), TABLE_SCHEMAS[name])
    )


def test_match_all_terms_deduplicates_query_terms(documents_of, queries_of):
    hits = query_modes.match_all_terms(
        documents_of({"a": "fox the", "b": "owl"}), queries_of("the the", "the owl")
    )
    assert_rows(hits, [(1, "a", [("the", [1])])])


def test_boolean_search_supports_or_and_negation(documents_of, queries_of):
    documents = documents_of({"a": "red fox", "b": "fox wolf", "c": "or"})
    hits = query_modes.search_boolean(
        documents, queries_of("fox -red OR wolf", "-red", "or", "red OR red")
    )
    assert_rows(hits, [(1, "b", 2), (3, "c", 1), (4, "a", 2)])


def test_proximity_search_returns_smallest_window_within_limit(
    documents_of, queries_of
):
    documents = documents_of(
        {
            "a": "red x x fox red fox",
            "b": f"red{' x' * 10} fox",
            "c": f"red{' x' * 11} fox",
        }
    )
    windows = query_modes.search_proximity(documents, queries_of("red fox", "red red"))
    assert_rows(windows, [(1, "a", 3, 4), (1, "b", 0, 11)])


def test_gap_search_treats_numbers_as_placeholders(documents_of, queries_of):
    documents = documents_of({"a": "red 7 fox", "b": "the red old fox", "c": "red fox"})
    hits = query_modes.search_phrase_with_gaps(documents, queries_of("1 red 42 fox 2"))
    assert_rows(hits, [(1, "a", [0]), (1, "b", [1])])


def test_wildcard_patterns_match_whole_words(documents_of, queries_of):
    documents = documents_of({"a": "re fox bred ox ready box"})
    hits = query_modes.search_wildcard(documents, queries_of("re* *ox", "fox", "*"))
    assert_rows(hits, [(1, "a", [0, 4])])


def test_snippet_preserves_original_tokens(documents_of, queries_of):
    documents = documents_of({"a": " 1 2 3\n4 5 é\nRed,  fox! 7", "b": "owl"})
    hits = result_pages.hit_snippets(documents, queries_of("red fox"))
    assert_rows(hits, [(1, "a", 7, 13, 3, "2 3 4 5 é Red, fox! 7")])


def test_explain_misses_reports_each_reason(documents_of, queries_of):
    documents = documents_of(
        {"a": "red fox", "b": "red owl", "c": "fox of many more words", "d": "red"}
    )
    assert_rows(
        search_log.explain_misses(
            documents,
            queries_of("red fox", "fox red", "Fox, red", "owl fox", "red elk"),
        ),
        [
            ("fox red", 2, "not_adjacent", "fox", 2),
            ("owl fox", 1, "never_together", "owl", 1),
            ("red elk", 1, "unknown_term", "elk", 0),
        ],
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1000, 1 << 20], ids=["shuffled", "in pieces", "whole"]
)
def test_explain_misses_checks_all_terms_of_long_query_cooccur(
    documents_of, queries_of, use_settings, broadcast_bytes
):
    use_settings({BROADCAST_BYTES_CONF: str(broadcast_bytes)})
    common_words = [f"w{letter}" for letter in "abcdefghijk"]
    # For each rare word, the document with the most distinct words is missing one common word.
    # Only "rarewk" also appears in a smaller document that contains all of them.
    bodies = {
        word: " ".join(
            [f"rare{word}", *(w for w in common_words if w != word), "and more"]
        )
        for word in common_words
    }
    bodies["whole"] = " ".join(["rarewk", *common_words])
    queries = queries_of(
        *(" ".join([*common_words, f"rare{word}"]) for word in common_words)
    )
    assert_rows(
        search_log.explain_misses(documents_of(bodies), queries).select(
            "rarest_term", "reason"
        ),
        [
            (f"rare{word}", "not_adjacent" if word == "wk" else "never_together")
            for word in common_words
        ],
    )


def test_partial_match_returns_leftmost_longest_subphrase(documents_of, queries_of):
    documents = documents_of({"a": "red fox", "b": "old owl", "c": "old owl"})
    partial_matches = search_log.longest_partial_match(
        documents, queries_of("a red fox old owl", "red fox", "elk")
    )
    assert_rows(partial_matches, [("a red fox old owl", "red fox", 2, 1)])


def test_frequent_phrases_returns_only_maximal_phrases(documents_of):
    phrase = "one two three"
    documents = documents_of(
        {
            "a": f"{phrase} x",
            "b": f"{phrase} {phrase}",
            "c": f"y {phrase}",
            "d": "one two",
        }
    )
    assert_rows(
        shared_phrases.frequent_phrases(documents), [("one two three", 3, 3, 4)]
    )


def test_audit_reports_each_violation_once_per_entry(table):
    entries = table(
        "index_entries",
        (1, "red", 1, [("a", [0, 2])]),
        (1, "Fox", 1, [("b", [1, 1]), ("a", [0, 2])]),
        (1, "owl", 0, []),
        (2, "elk", 1, [("a", [0]), ("a", [])]),
    )
    violations = {
        (1, "red"): ["position_clash"],
        (1, "Fox"): [
            "bad_word",
            "wrong_frequency",
            "unsorted_documents",
            "bad_positions",
            "position_clash",
        ],
        (1, "owl"): ["no_postings"],
        (2, "elk"): ["repeated_document", "no_positions"],
    }
    assert_rows(
        inspection.audit_collection(entries),
        [(*key, violation) for key in violations for violation in violations[key]],
    )


def test_prune_blocks_keeps_only_blocks_overlapping_rarest_term(
    documents_of, queries_of
):
    corpus = {f"d{n}": "the" for n in range(10)} | {
        "d2": "the fox",
        "d5x": "fox",
        "d8x": "fox",
        "e": "fox",
    }
    documents = layouts.assign_doc_ranges(documents_of(corpus), range_size=3)
    blocks = layouts.build_posting_blocks(
        indexing.build_document_postings(documents), block_size=2
    )
    blocks = blocks.selectExpr("*", "doc_ranges[0] AS home_range").checkpoint()
    directory = layouts.build_block_directory(blocks)
    phrases = PhraseSet.of(queries_of("the fox", "the unknown")).with_statistics(
        directory
    )
    candidate_blocks = block_search.prune_blocks(blocks, directory, phrases)
    assert_rows(
        candidate_blocks.select("word", "block_no"),
        [("fox", 0), ("fox", 1), ("the", 1), ("the", 4)],
    )
