"""Tests for store output formats, write validation and recovery from failed writes."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import upper

from tests.results import assert_rows, collect_sorted_rows
from tests.test_phrase_search import CORPUS
from wordspan.operators import indexing
from wordspan.sources import text_files
from wordspan.sources.collection import FILE_FORMATS, Collection
from wordspan.sources.folders import BatchTable, VersionedTable

INDEX_LINES = [
    ", 3, [(d2, [0]), (d3, [1]), (d7, [0])]",
    "caf, 1, [(d6, [2])]",
    "dont, 1, [(d6, [0])]",
    "fox, 4, [(d1, [1, 3]), (d2, [2]), (d3, [2]), (d4, [0])]",
    "go, 1, [(d5, [0, 1, 2])]",
    "red, 5, [(d1, [0, 2]), (d10, [0]), (d2, [1]), (d3, [0]), (d4, [1])]",
    "rerun, 1, [(d6, [1])]",
]


@pytest.fixture
def index(documents_of):
    return indexing.build_index(documents_of(CORPUS))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), "key string, value int")


@pytest.fixture
def pairs(spark):
    return lambda values_sql: spark.sql(
        f"SELECT string(key), int(value) FROM VALUES {values_sql} AS given(key, value)"
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_collection_reads_latest_write(spark, index, tmp_path, file_format):
    store = Collection(spark, str(tmp_path), file_format)
    store.replace(index.withColumn("word", upper("word")))
    store.replace(index)
    assert store.read().dtypes == index.dtypes
    assert_rows(store.read(), collect_sorted_rows(index))


def test_stored_document_schema(spark, index, tmp_path):
    Collection(spark, str(tmp_path), "json").replace(index)
    records = [
        json.loads(line)
        for file in tmp_path.rglob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    assert {
        "_id": "go",
        "docFrequency": 1,
        "postings": [{"docId": "d5", "positions": [0, 1, 2]}],
    } in records


@pytest.mark.parametrize("broadcasts", [True, False])
def test_upsert_replaces_all_rows_for_key(spark, table, pairs, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    table.replace(pairs("('a', 1), ('a', 2), ('b', 3), ('c', 4), (NULL, 5)"))
    keys = pairs("('a', 0), (NULL, 0), ('d', 0), ('b', 0), ('unknown', 0)").select(
        "key"
    )
    table.upsert(pairs("('a', 6), (NULL, 7), ('d', 8)"), keys)
    table.upsert(pairs("('b', 9)"), pairs("('b', 0), ('d', 0)").select("key"))
    expected = [("a", 6), ("b", 9), ("c", 4), (None, 7)]
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(table.folder()), expected)


def test_cleanup_removes_only_versions_written_by_same_instance(spark, table, pairs):
    VersionedTable(spark, table.location, table.schema).replace(
        pairs("('earlier run', 0)")
    )
    for value in range(3):
        table.replace(pairs(f"('a', {value})"))
    for num_to_keep, remaining_versions in [(1, [0, 2, 3]), (0, [0, 3])]:
        assert table.remove_replaced(num_to_keep) == [f"{table.location}/version=0"]
        assert sorted(
            version_dir.name for version_dir in Path(table.location).iterdir()
        ) == [f"version={n}" for n in remaining_versions]


def test_batch_writes_are_idempotent_and_atomic(spark, pairs, tmp_path):
    batches = BatchTable(spark, str(tmp_path), "key string, value int")
    pairs("('half-written', 0)").write.parquet(f"{tmp_path}/batch=1/attempt=0")
    assert_rows(batches.read(), [])
    for batch_id, values_sql in [(0, "('a', 1)"), (1, "('a', 2)"), (1, "('a', 2)")]:
        batches.add(pairs(values_sql), batch_id)
    assert_rows(batches.read(), [("a", 1), ("a", 2)])


def test_uncommitted_write_is_not_visible(table, pairs):
    pairs("('half-written', 0)").write.parquet(f"{table.location}/version=0")
    with pytest.raises(FileNotFoundError):
        table.read_existing()
    table.replace(pairs("('a', 1)"))
    pairs("('half-written', 0)").write.parquet(f"{table.location}/version=2")
    assert_rows(table.read(), [("a", 1)])
    table.upsert(pairs("('b', 2)"), pairs("('b', 2)").select("key"))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_full_paths_distinguish_files_with_same_name(spark, tmp_path):
    for dir_name in ("one", "two"):
        (tmp_path / dir_name).mkdir()
        # Synthetic data: the last byte is not valid UTF-8.
        (tmp_path / dir_name / "same.txt").write_bytes(dir_name.encode() + b" \xff")
    documents = text_files.read_corpus(spark, f"{tmp_path}/*/*.txt", full_paths=True)
    assert_rows(
        documents,
        [
            (f"file:{tmp_path}/{name}/same.txt", f"{name} \ufffd")
            for name in ("one", "two")
        ],
    )


def test_export_raises_if_directory_exists(documents_of, tmp_path):
    with pytest.raises(FileExistsError):
        text_files.write_corpus(documents_of(CORPUS), str(tmp_path))
