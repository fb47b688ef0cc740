"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.odd_tables import spelled
from tests.results import assert_rows
from wordspan.operators import estimates, segments
from wordspan.plans.analysis import queries as analysis
from wordspan.plans.logs import queries as logs
from wordspan.plans.search import queries as search
from wordspan.plans.stores import queries as stores


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_vocabulary_size(spark, data_dir):
    groups = defaultdict(list)
    for row in brute_force.table(data_dir, "corpus_files"):
        terms = brute_force.terms(row["body"])
        groups[False, row["provider"]].append(terms)
        groups[True, None].append(terms)
    rows = analysis.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter((row.is_total, row.provider) for row in rows) == Counter(
        groups.keys()
    )
    for row in rows:
        files = groups[row.is_total, row.provider]
        assert (row.file_count, row.word_count) == (len(files), sum(map(len, files)))
        assert row.posting_estimate == sum(len(set(terms)) for terms in files)
        assert row.entry_estimate == pytest.approx(
            len(set().union(*files)), rel=0.05, abs=2
        )


def test_corpus_without_words(documents_of):
    documents = documents_of({"a": "1 2 3", "b": None}).selectExpr(
        "*", "'p' AS provider"
    )
    sizes = estimates.approx_vocabulary_size(documents, "provider")
    assert_rows(sizes, [(False, "p", 2, 0, 0, 0), (True, None, 2, 0, 0, 0)])
    assert_rows(estimates.approx_common_phrases(documents), [])


def test_common_phrases(spark, data_dir):
    texts = map(brute_force.words, brute_force.load_document_bodies(data_dir).values())
    counts = Counter(
        " ".join(trigram)
        for words in texts
        for trigram in zip(words, words[1:], words[2:])
        if all(trigram)
    )
    total = counts.total()
    rows = analysis.approx_common_phrases(spark, data_dir).collect()
    assert {row.phrase for row in rows} >= {
        phrase for phrase, count in counts.items() if count >= total / 5000
    }
    for row in rows:
        assert row.total_occurrences == total
        assert counts[row.phrase] >= total / 10_000
        assert abs(row.occurrence_estimate - counts[row.phrase]) <= total / 10_000


def test_hit_counts_are_exact_for_small_corpus(spark, odd_dir):
    corpus = brute_force.load_document_bodies(odd_dir)
    queries = brute_force.table(odd_dir, "phrase_queries")
    expected = [
        (row["query_id"], len(brute_force.hits(corpus, row["query_text"])), len(corpus))
        for row in queries
    ]
    assert_rows(search.estimate_hit_counts(spark, odd_dir), expected)


def test_sampled_hit_counts_are_within_error_bounds(spark, queries_of):
    num_docs = 200_000
    steps = [1, 2, 7, 30, 100, 110, 400, 5000]
    phrase_exprs = ", ".join(
        f"IF(id % {step} = 0, 'every {spelled(step)}', '')" for step in steps
    )
    documents = spark.range(num_docs).selectExpr(
        "string(id) AS doc_id", f"concat_ws(' ', {phrase_exprs}) AS body"
    )
    queries = queries_of(*(f"every {spelled(step)}" for step in steps), "every every")
    *matched_rows, unmatched_row = sorted(
        estimates.estimate_hit_counts(documents, queries).collect()
    )
    assert unmatched_row.doc_estimate == 0
    for row, step in zip(matched_rows, steps, strict=True):
        assert row.doc_estimate <= row.file_count == num_docs
        assert (
            abs(row.doc_estimate - num_docs / step)
            <= 0.1 * num_docs / step + 0.001 * num_docs
        )


def test_latency_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in brute_force.searches(data_dir):
        if (
            row["store"] is not None
            and row["elapsed_ms"] is not None
            and 0 <= row["elapsed_ms"] < math.inf
        ):
            groups[
                row["store"], min(8, len(brute_force.terms(row["query_text"])))
            ].append(row["elapsed_ms"])
    rows = logs.store_latency_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(latencies)) for key, latencies in groups.items()
    )
    for row in rows:
        latencies = sorted(groups[row.store, row.term_count])
        for quantile, value in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == value
            ]
            assert (
                min(abs(rank - quantile * len(latencies)) for rank in ranks)
                <= 0.005 * len(latencies) + 1
            )


@pytest.mark.parametrize("blocks_per_page", [100, 1 << 16])
def test_segment_routing_has_no_false_negatives(
    spark, data_dir, monkeypatch, blocks_per_page
):
    monkeypatch.setattr(segments, "_BLOCKS_PER_PAGE", blocks_per_page)
    words_by_segment = defaultdict(set)
    for row in brute_force.table(data_dir, "index_entries"):
        words_by_segment[row["segment_id"]].add(row["word"])
    has_all_terms = {
        (row["query_id"], segment): terms <= words
        for row in brute_force.table(data_dir, "phrase_queries")
        if (terms := set(brute_force.terms(row["query_text"])))
        for segment, words in words_by_segment.items()
    }
    routes = [
        tuple(row)
        for row in stores.route_queries_to_segments(spark, data_dir).collect()
    ]
    required_routes = {pair for pair in has_all_terms if has_all_terms[pair]}
    assert len(routes) == len(set(routes))
    assert required_routes <= set(routes) <= set(has_all_terms)
    assert len(routes) - len(required_routes) <= 0.02 * (
        len(has_all_terms) - len(required_routes)
    )
