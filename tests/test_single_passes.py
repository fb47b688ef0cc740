"""Segmented builds scan the postings once, and searching both stores plans the query once."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.odd_tables import spelled
from tests.plan_metrics import has_column, nodes
from tests.results import assert_rows, collect_sorted_rows
from wordspan.jobs import build, search
from wordspan.operators import candidates, indexing, word_quantiles
from wordspan.operators.segments import assign_segments
from wordspan.plans import scratch

CORPUS = {f"d{n}": " ".join(map(spelled, range(n, 900, 3))) for n in range(30)}


@pytest.fixture
def stores(spark):
    return scratch.text_index(spark, segmented=True), scratch.collection(
        spark, segmented=True
    )


@pytest.mark.parametrize("piece_bytes", [500, 1_000_000])
def test_word_range_partitioning_needs_no_sampling_pass(
    spark, stores, documents_of, monkeypatch, checkpointed, piece_bytes
):
    monkeypatch.setattr(build, "_SMALL_TEXT_BYTES", 0)
    monkeypatch.setattr(build, "_RANGE_TEXT_BYTES", 4000)
    monkeypatch.setattr(indexing, "_PIECE_BYTES", piece_bytes)
    valid_documents = documents_of(CORPUS).union(
        documents_of({"d0": f" {'z' * 30} 42 a", "empty": "", "none": None})
    )
    documents = valid_documents.union(
        documents_of({None: "left out", "a,b": "left out"})
    )
    report = build.index_documents(
        documents, *stores, scratch.quarantine(spark), segment_bytes=20_000
    )
    (shuffle,) = nodes(checkpointed[-1], "ShuffleExchange")
    assert (
        "rangepartitioning" not in shuffle.outputPartitioning().toString()
        and shuffle.numPartitions() >= 8
    )
    assert report.segments > 1 and report.quarantined == 1
    expected = collect_sorted_rows(
        indexing.build_index(assign_segments(valid_documents, report.segments))
    )
    for store in stores:
        assert_rows(
            store.read().select("segment_id", "word", "doc_frequency", "postings"),
            expected,
        )
    files = spark.read.text(
        f"{stores[0].folder()}/segment_id=1", wholetext=True
    ).orderBy("_metadata.file_name")
    words_per_file = [
        [line.partition(",")[0] for line in file.value.splitlines()]
        for file in files.collect()
    ]
    assert len(words_per_file) >= 4 and sum(words_per_file, []) == sorted(
        word for segment, word, *_ in expected if segment == 1
    )


def test_no_range_boundaries_for_words_with_common_prefix(documents_of):
    postings = indexing.build_document_postings(documents_of(CORPUS)).withColumn(
        "word", expr("'samebeginning' || word")
    )
    assert (
        word_quantiles.compute_range_boundaries(
            postings.agg(word_quantiles.quantiles(lit(True))).first()[0], 4
        )
        is None
    )


def test_both_stores_share_one_plan_but_search_their_own_postings(
    stores, documents_of, queries_of, monkeypatch, checkpointed
):
    planning_calls = []
    original_worth_narrowing = candidates._worth_narrowing
    monkeypatch.setattr(candidates, "COMMON_WORD_POSTINGS", 1)
    monkeypatch.setattr(
        candidates,
        "_worth_narrowing",
        lambda query_terms: planning_calls.append(query_terms)
        or original_worth_narrowing(query_terms),
    )
    for write, matching_doc_id in (stores[0].write, "a"), (stores[1].replace, "b"):
        write(
            indexing.build_index(
                assign_segments(
                    documents_of(
                        dict.fromkeys("abc", "the") | {matching_doc_id: "the ox"}
                    ),
                    1,
                )
            )
        )
    hits = search.search_both_stores(*stores, queries_of("the ox", None, "")).drop(
        "segment_id"
    )
    assert_rows(hits, [("text", 1, "a", [0]), ("collection", 1, "b", [0])])
    aggregates = [
        node
        for df in [*checkpointed, hits]
        for node in nodes(df, "ObjectHashAggregate")
    ]
    assert (
        len(planning_calls) == 1
        and sum(has_column(node, "ranked") for node in aggregates) == 1
    )
