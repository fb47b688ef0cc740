"""Tests that index statistics select the anchor terms and common words are shuffled only for candidate documents."""

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.plan_metrics import has_column, get_metric, nodes
from tests.results import assert_rows
from wordspan.jobs import build, search
from wordspan.operators.phrase_set import PhraseSet
from wordspan.plans import scratch

# Without statistics, the heuristic picks the wrong anchors: the rare word is the shortest and is shared by two queries.
CORPUS = {
    f"d{n}": "the ox everywhere" if n % 1000 == 7 else "the same everywhere"
    for n in range(12_000)
}
QUERY_TEXTS = ["the ox", "ox everywhere", "the unknown"]
EXPECTED_HITS = [
    (query_id, *hit)
    for query_id, text in enumerate(QUERY_TEXTS, 1)
    for hit in brute_force.hits(CORPUS, text)
]


@pytest.fixture(scope="module")
def stores(spark, documents_of):
    index_stores = scratch.text_index(spark, segmented=True), scratch.collection(
        spark, segmented=True
    )
    build.index_documents(
        documents_of(CORPUS),
        *index_stores,
        scratch.quarantine(spark),
        segment_bytes=100_000,
    )
    return index_stores


def count_shuffled_documents(hits) -> int:
    shuffles = [
        exchange
        for exchange in nodes(hits, "ShuffleExchange")
        if has_column(exchange, "doc_id")
    ]
    return max(get_metric(exchange, "shuffleRecordsWritten") for exchange in shuffles)


def test_statistics_select_rarest_term_as_anchor(stores, queries_of):
    without_stats = PhraseSet.of(queries_of(*QUERY_TEXTS))
    with_stats = without_stats.with_statistics(stores[1].read())
    assert_rows(
        without_stats.anchored().rows.select("phrase", "anchor"),
        zip(QUERY_TEXTS, ["the", "everywhere", "unknown"]),
    )
    assert_rows(
        with_stats.anchored().rows.select("phrase", "anchor"),
        zip(QUERY_TEXTS, ["ox", "ox", "unknown"]),
    )


@pytest.mark.parametrize("store, broadcasts", [(0, True), (1, True), (1, False)])
def test_shuffles_only_documents_containing_rare_term(
    stores, queries_of, request, store, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    search_fn = (search.search_text_index, search.search_collection)[store]
    hits = search_fn(stores[store], queries_of(*QUERY_TEXTS)).drop("segment_id")
    assert_rows(hits, EXPECTED_HITS)
    assert 12 <= count_shuffled_documents(hits) < 50


def test_incorrect_statistics_do_not_drop_hits(stores, queries_of):
    entries_with_bad_stats = (
        stores[1]
        .read()
        .withColumn("doc_frequency", expr("IF(word = 'ox', 1000000, -5)"))
    )
    assert_rows(
        search.search_indexes([entries_with_bad_stats], queries_of(*QUERY_TEXTS))[
            0
        ].drop("segment_id"),
        EXPECTED_HITS,
    )
