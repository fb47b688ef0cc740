"""Tests for tokenization, word normalization and term extraction."""

import itertools

import pytest
from pyspark.sql.functions import equal_null

from tests import brute_force
from tests.results import assert_rows
from wordspan.functions import text
from wordspan.operators import tokens


def test_text_functions_match_brute_force_on_all_short_strings(documents_of):
    alphabet = ["a", "Z", "7", " ", "\n", "\x0b", "\xa0", "\u2028", "\u212a"]
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]
    functions = [
        text.tokens,
        text.words,
        text.terms,
        text.normalize,
        text.is_valid_query,
    ]
    documents = documents_of({str(n): body for n, body in enumerate(texts)})
    actual = documents.select("body", *(function("body") for function in functions))

    def build_expected_row(body):
        normalized = None if body is None else " ".join(brute_force.words(body))
        return (
            body,
            brute_force.tokens(body),
            brute_force.words(body),
            brute_force.terms(body),
            normalized,
            bool(normalized),
        )

    assert_rows(actual, map(build_expected_row, texts))
    assert [text.parse_query_terms(body) for body in texts] == [
        brute_force.terms(body) for body in texts
    ]


@pytest.mark.parametrize(
    "body, words",
    [
        ("  red\tfox\n", ["", "red", "fox"]),
        ("red 42 fox", ["red", "", "fox"]),
        ("red 42 ", ["red", ""]),
        ("Don't re-run caf\xe9", ["dont", "rerun", "caf"]),
        ("", [""]),
        (" \n", []),
        (None, []),
    ],
)
def test_positions_count_every_token(documents_of, body, words):
    documents = documents_of({"a": body})
    expected = [("a", pos, word) for pos, word in enumerate(words)]
    assert_rows(tokens.word_positions(documents), expected)
    assert_rows(
        tokens.normalize_words(tokens.tokenize(documents)).drop("token"), expected
    )


def test_ngrams_do_not_span_empty_words(documents_of):
    documents = documents_of({"a": "a b c 4 d e f g", "short": "a b", "null": None})
    assert_rows(
        tokens.word_ngrams(documents, 3),
        [("a", 0, "a b c"), ("a", 4, "d e f"), ("a", 5, "e f g")],
    )


def test_in_list_filter_handles_special_characters(documents_of):
    special_values = ["it's", "back\\slash", "') OR ('a' = 'a", ""]
    documents = documents_of({doc_id: None for doc_id in [*special_values, "other"]})
    assert_rows(
        documents.filter(text.is_one_of("doc_id", special_values)).select("doc_id"),
        [(doc_id,) for doc_id in special_values],
    )
    assert documents.filter(text.is_one_of("doc_id", [])).isEmpty()


def test_normalize_word_is_idempotent(documents_of):
    normalized = text.normalize_word("body")
    documents = documents_of({"a": "\u0130stanbul's 2nd\tRe-Run", "b": None})
    assert documents.filter(
        ~equal_null(normalized, text.normalize_word(normalized))
    ).isEmpty()
