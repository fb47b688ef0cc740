"""Tests for database-backed collections, written and read through Spark's data source API."""

import json

import pytest
from pyspark.sql.functions import concat, lit

from tests.document_store import DocumentStore, requests
from tests.results import assert_rows, collect_sorted_rows
from tests.test_phrase_search import EXPECTED_HITS, CORPUS
from wordspan.jobs import build, search
from wordspan.operators import indexing
from wordspan.sources.block_collection import BlockCollection
from wordspan.sources.collection import Collection


@pytest.fixture
def database(spark, tmp_path, use_settings) -> dict:
    """Return constructor arguments for a collection backed by an empty fake database."""
    use_settings({"spark.sql.python.filterPushdown.enabled": "true"})
    spark.dataSource.register(DocumentStore)
    return {
        "spark": spark,
        "location": "library.words",
        "format": "document_store",
        "options": {"root": str(tmp_path)},
    }


@pytest.fixture
def index(documents_of):
    return indexing.build_index(documents_of(CORPUS))


def test_replace_overwrites_collection_and_search_pushes_down_keys(
    database, index, queries_of, tmp_path
):
    collection = Collection(**database)
    collection.replace(index.withColumn("word", concat("word", lit("x"))))
    collection.replace(index)
    stored = json.loads((tmp_path / "library.words.json").read_text())
    assert {
        "_id": "go",
        "docFrequency": 1,
        "postings": [{"docId": "d5", "positions": [0, 1, 2]}],
    } in stored
    assert_rows(
        search.search_collection(collection, queries_of("red fox")),
        [(1, *hit) for hit in EXPECTED_HITS["red fox"]],
    )
    assert {tuple(sorted(keys)) for keys in requests(tmp_path).values()} == {
        ("fox", "red")
    }
    assert_rows(collection.read(), collect_sorted_rows(index))


def test_segments_use_composite_key_and_are_replaced_individually(
    database, index, tmp_path
):
    collection = Collection(**database, segmented=True)
    initial = index.selectExpr("explode(array(0L, 1L)) AS segment_id", "*")
    collection.replace(initial)
    assert_rows(
        search.Searcher(collection).search("go go"),
        [(segment, "d5", [0, 1]) for segment in (0, 1)],
    )
    (fetched_keys,) = requests(tmp_path).values()
    assert sorted(fetched_keys, key=str) == [
        {"word": "go", "segmentId": segment} for segment in (0, 1)
    ]

    updates = index.filter("word = 'fox'").selectExpr(
        "explode(array(1L, 2L)) AS segment_id", "*"
    )
    collection.replace_segments(updates)
    assert_rows(
        collection.read(),
        collect_sorted_rows(initial.filter("segment_id = 0").union(updates)),
    )


def test_blocks_fit_size_limit_and_are_fetched_by_word_and_range(
    database, documents_of, queries_of, tmp_path
):
    database["options"]["maxDocumentBytes"] = "500"
    documents = documents_of(
        {f"d{n:03}": "the rare one" if n == 150 else "the end" for n in range(400)}
    )
    blocks = BlockCollection(**database)
    build.write_block_collection(documents, blocks, block_size=4)
    assert_rows(
        search.search_block_collection(blocks, queries_of("the rare")),
        [(1, "d150", [0])],
    )
    # One request reads the block directory. The others fetch the rare word's block and 10 of the 100 blocks for ``the``.
    assert sorted(map(len, requests(tmp_path).values())) == [1, 11, 11, 101]
