"""Tests that index builds shuffle text at most once and shuffle postings as compact rows, for any input."""

import pytest
from pyspark.sql.functions import length, lit

from tests.odd_tables import spelled
from tests.plan_metrics import (
    has_column,
    get_metric,
    get_max_shuffle_partitions,
    nodes,
    count_shuffled_rows,
)
from tests.results import assert_rows, collect_sorted_rows
from wordspan import schemas
from wordspan.jobs import build
from wordspan.operators import indexing, layouts
from wordspan.plans import scratch
from wordspan.sources.block_collection import BlockCollection


def test_partition_sizing_does_not_shuffle_repartitioned_text(spark, monkeypatch):
    documents = spark.range(20_000).selectExpr(
        "string(id) AS doc_id", "repeat('fox ', 10) AS body"
    )
    collected_dfs = []
    original_collect = type(documents).collect
    monkeypatch.setattr(
        type(documents),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    monkeypatch.setattr(indexing, "_GATHERED_TEXT_BYTES", 80_000)
    index = indexing.build_index(documents.repartition(3, "doc_id"))
    assert count_shuffled_rows(collected_dfs) < 2000
    assert [(entry.word, entry.doc_frequency) for entry in index.collect()] == [
        ("fox", 20_000)
    ]
    assert get_max_shuffle_partitions([index], "positions") in (10, 11)


def test_single_positions_are_not_shuffled_as_arrays(documents_of):
    documents = documents_of({f"d{n}": "the red fox and the hen" for n in range(50)})
    index = indexing.build_index(documents)
    array_index = indexing.collect_postings(
        indexing.build_document_postings(documents).repartition(3, "word")
    )
    assert_rows(index, collect_sorted_rows(array_index))
    (compact_shuffle,), (array_shuffle,) = (
        nodes(df, "ShuffleExchange") for df in (index, array_index)
    )
    assert get_metric(compact_shuffle, "dataSize") < 0.9 * get_metric(
        array_shuffle, "dataSize"
    )


@pytest.mark.parametrize("segment", [{}, {"segment_id": 7}])
def test_preserves_postings_for_null_ids_duplicate_ids_and_edge_case_text(
    documents_of, segment
):
    unique_docs = documents_of(
        {"a": "fox", None: "fox 42 fox", "none": None, "blank": " \t", "empty": ""}
    )
    documents = unique_docs.union(documents_of({"a": "fox"})).withColumns(
        {name: lit(n) for name, n in segment.items()}
    )
    entries = [
        ("", 2, [(None, [1]), ("empty", [0])]),
        ("fox", 3, [(None, [0, 2]), ("a", [0]), ("a", [0])]),
    ]
    assert_rows(
        indexing.build_index(documents),
        [(*segment.values(), *entry) for entry in entries],
    )
    assert indexing.build_index(documents.filter("false")).isEmpty()


@pytest.mark.parametrize(
    "task_bytes, moved_twice, least_tasks", [(1_000_000, 0, 3), (4000, 200, 12)]
)
def test_block_collection_reshuffles_only_postings_of_skewed_words(
    spark, documents_of, monkeypatch, checkpointed, task_bytes, moved_twice, least_tasks
):
    documents = documents_of(
        {
            f"d{n}": f"the {spelled(n % 20)} x{spelled(n)} y{spelled(n)}"
            for n in range(200)
        }
    )
    written_dfs = []
    monkeypatch.setattr(layouts, "_RANKED_BYTES", task_bytes)
    monkeypatch.setattr(
        BlockCollection, "replace", lambda _, blocks: written_dfs.append(blocks)
    )
    build.write_block_collection(
        documents, scratch.new_block_collection(spark), block_size=4
    )
    assert sum(len(block.postings) for block in written_dfs[0].collect()) == 800
    shuffles = [
        node
        for df in checkpointed + written_dfs
        for node in nodes(df, "ShuffleExchange")
    ]
    shuffled_rows = sum(
        get_metric(node, "shuffleRecordsWritten")
        for node in shuffles
        if has_column(node, "positions")
    )
    assert (
        shuffled_rows == 800 + moved_twice
        and get_max_shuffle_partitions(written_dfs, "positions") >= least_tasks
    )


@pytest.mark.parametrize("task_bytes", [50, 400, 1_000_000])
def test_unordered_blocks_match_ordered_blocks_including_edge_cases(
    spark, monkeypatch, task_bytes
):
    edge_cases = [
        ("the", "d1", [1]),
        ("the", None, [4]),
        ("fox", "a", None),
        ("fox", "a", [None]),
        ("fox", "b", []),
    ]
    rows = [
        *(("the", f"d{n}", [n]) for n in range(11)),
        *edge_cases,
        ("", "", [0, 3]),
        (None, "a", [2]),
    ]
    postings = spark.createDataFrame(rows, schemas.POSTINGS_SCHEMA).withColumn(
        "doc_range", length("doc_id")
    )
    monkeypatch.setattr(layouts, "_RANKED_BYTES", task_bytes)
    ordered, unordered = (
        layouts.build_posting_blocks(postings, 3, in_order)
        for in_order in (True, False)
    )
    assert unordered.dtypes == ordered.dtypes
    assert_rows(unordered, collect_sorted_rows(ordered))
    assert layouts.build_posting_blocks(
        postings.filter("false"), in_order=False
    ).isEmpty()
