"""Index builds distribute long documents and large vocabularies across tasks without changing the stored index."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests import brute_force
from tests.odd_tables import spelled
from tests.plan_metrics import get_max_shuffle_partitions
from tests.results import assert_rows, collect_sorted_rows
from wordspan.functions import text
from wordspan.jobs import build
from wordspan.operators import indexing
from wordspan.plans import scratch

# Synthetic texts covering each kind of chunk boundary where a split could drop, add or shift a token.
CHUNK_BOUNDARY_CASES = {
    "plain": "red fox red hen red",
    "indented": " " * 20 + "red fox",
    "trailing": "red fox" + "\r\n" * 20,
    "gap": "red" + " \t\x0b\f" * 10 + "fox 42 7 red 1",
    "blank": " \n" * 20,
    "one token": "fox" * 20,
    "wide": "\ufeffcaf\xe9\xa0red \U0001f98a\U0001f98afox\u2028hen \x85 \u7ea2\u72d0 red",
    "short": "red",
    "empty": "",
    "none": None,
}


def build_test_stores(spark, documents, segmented=False):
    stores = scratch.text_index(spark, segmented), scratch.collection(spark, segmented)
    return *stores, build.index_documents(documents, *stores, scratch.quarantine(spark))


def test_long_document_postings_are_distributed_across_tasks(
    spark, documents_of, monkeypatch
):
    original_stage = build.stage
    tokens_per_file = []
    words = list(map(spelled, range(1000)))
    repeats = 600

    def stage_spy(postings):
        staged = original_stage(postings)
        tokens_per_file.extend(
            row[1]
            for row in staged.groupBy("_metadata.file_name")
            .agg(F.sum(size("positions")))
            .collect()
        )
        return staged

    monkeypatch.setattr(build, "stage", stage_spy)
    _, collection, report = build_test_stores(
        spark, documents_of({"book": " ".join(words * repeats)})
    )
    assert (
        report.tokens == len(words) * repeats
        and max(tokens_per_file) < report.tokens / 2
    )
    positions_by_word = {
        word: list(range(offset, report.tokens, len(words)))
        for offset, word in enumerate(words)
    }
    assert_rows(
        collection.read(),
        [
            (word, 1, [("book", positions)])
            for word, positions in positions_by_word.items()
        ],
    )


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_batched_postings_match_row_wise_postings(
    documents_of, monkeypatch, use_settings, batch_rows
):
    use_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    monkeypatch.setattr(indexing, "_BATCH_POSTINGS", 3)
    documents = (
        documents_of(CHUNK_BOUNDARY_CASES)
        .union(documents_of(CHUNK_BOUNDARY_CASES))
        .selectExpr("*", "length(body) AS length")
        .coalesce(1)
    )
    batched = indexing.build_document_postings(documents, in_batches=True)
    row_wise = indexing.build_document_postings(documents)
    assert batched.dtypes == row_wise.dtypes
    assert_rows(batched, collect_sorted_rows(row_wise))


@pytest.mark.parametrize("length", [1, 2, 5, 1000])
def test_chunking_preserves_tokens(documents_of, length):
    for body, chunks in (
        documents_of(CHUNK_BOUNDARY_CASES)
        .filter("body != ''")
        .select("body", text.pieces("body", length))
        .collect()
    ):
        assert [
            token for chunk in chunks for token in brute_force.tokens(chunk)
        ] == brute_force.tokens(body)


def test_chunking_handles_long_whitespace_and_multibyte_characters(documents_of):
    documents = documents_of(
        {"blank": " " * 2_000_000, "mixed": "a\U0001f98a " * 200_000}
    )
    assert_rows(
        documents.select("doc_id", size(text.pieces("body", 300_000))),
        [("blank", 0), ("mixed", 2)],
    )


@pytest.mark.parametrize("segmented", [False, True])
def test_chunked_build_matches_unchunked_stores_and_report(
    spark, documents_of, monkeypatch, segmented
):
    valid_documents = documents_of(CHUNK_BOUNDARY_CASES).union(
        documents_of({"plain": CHUNK_BOUNDARY_CASES["plain"], "gap": "fox fox red owl"})
    )
    documents = valid_documents.union(
        documents_of({"a,b": "left out of both", None: "and so is this"})
    )
    *_, unchunked_report = build_test_stores(spark, documents, segmented)
    monkeypatch.setattr(indexing, "_PIECE_BYTES", 4)
    *stores, report = build_test_stores(spark, documents, segmented)
    assert report == unchunked_report
    for store in stores:
        assert_rows(
            store.read().drop("segment_id"),
            collect_sorted_rows(indexing.build_index(valid_documents)),
        )


def test_range_partition_count_scales_with_text_size(
    spark, documents_of, monkeypatch, checkpointed
):
    words = sorted(map(spelled, range(300)))
    monkeypatch.setattr(build, "_RANGE_TEXT_BYTES", 1000)
    text_index, *_ = build_test_stores(
        spark, documents_of({f"d{n}": " ".join(words) for n in range(8)})
    )
    assert get_max_shuffle_partitions(checkpointed, "positions") >= 9
    files = (
        spark.read.text(text_index.folder(), wholetext=True)
        .orderBy("_metadata.file_name")
        .collect()
    )
    assert [
        line.partition(",")[0] for file in files for line in file.value.splitlines()
    ] == words
