"""Tests for batch job output: quarantined records, file order, and idempotency across failures and reruns."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.odd_tables import to_arrow_table
from tests.results import assert_matches_sql, assert_rows
from wordspan import cli
from wordspan.jobs import build, migration, search
from wordspan.jobs.resumable_build import ResumableBuild, UnfinishedBuildError
from wordspan.plans import archive, scratch
from wordspan.plans.build import queries as build_queries
from wordspan.sources import folders, tables
from wordspan.sources.collection import Collection


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop_half_way(rows, folder, *_, **__):
    """Stub for ``write_folder`` that writes partial output without a ``_SUCCESS`` marker, then fails."""
    rows.limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    raise SimulatedJobFailure


def snapshot_file_mtimes(folder: Path) -> set[tuple[Path, int]]:
    return {
        (file, file.stat().st_mtime_ns) for file in folder.rglob("*") if file.is_file()
    }


def read_stored_keys(folder: Path, *columns: str) -> list[tuple]:
    files = sorted(folder.glob("part-*.parquet"))
    assert len(files) > 1
    return [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=list(columns)).to_pylist()
    ]


def test_build_quarantines_doc_ids_invalid_in_text_format(spark, documents_of):
    invalid_ids = ["a,b", '"a"', " a", "a\t", "a\nb", ""]
    text_index = scratch.text_index(spark)
    collection = scratch.collection(spark)
    quarantine = scratch.quarantine(spark)
    documents = documents_of(dict.fromkeys([*invalid_ids, "f (1) [2].txt"], "fox"))
    build.index_documents(documents, text_index, collection, quarantine)
    assert_rows(
        quarantine.read(),
        [(None, doc_id, "unwritable_doc_id") for doc_id in invalid_ids],
    )
    assert_rows(text_index.read_lines(), [("fox, 1, [(f (1) [2].txt, [0])]",)])


@pytest.mark.parametrize("segmented", [False, True])
def test_build_scans_corpus_once_and_reports_metrics(spark, documents_of, segmented):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents = documents_of(
        {"a": "red fox red", "b": " fox", "c": None, "d,e": "left out"}
    )
    stores = scratch.text_index(spark, segmented), scratch.collection(spark, segmented)
    report = build.index_documents(
        documents.mapInArrow(count_rows, documents.schema),
        *stores,
        scratch.quarantine(spark),
    )
    assert rows_read.value == 4
    assert report == build.BuildReport(
        documents=4,
        quarantined=1,
        text_bytes=28,
        tokens=5,
        postings=4,
        segments=1,
        entries=3,
        longest_posting_list=2,
    )


@pytest.mark.parametrize("emptied", ["false", "body = 'none'"])
def test_build_reports_zeros_for_empty_input(spark, small_dir, emptied):
    stores = scratch.text_index(spark, segmented=True), scratch.collection(
        spark, segmented=True
    )
    report = build.index_documents(
        tables.read_corpus_table(spark, small_dir).filter(emptied),
        *stores,
        scratch.quarantine(spark),
    )
    assert (
        report == build.BuildReport()
        and stores[0].read().isEmpty()
        and stores[1].read().isEmpty()
    )


def test_segmentation_does_not_change_search_results(spark, small_dir):
    hits = build_queries.index_and_search(spark, small_dir, segment_bytes=10_000)
    assert_matches_sql(hits, "index_and_search", small_dir)


def test_segments_and_blocks_bound_record_size_for_skewed_corpus(spark):
    corpus = spark.range(3000).selectExpr(
        "string(id) AS doc_id", "repeat('the ', 50) AS body"
    )
    text_index = scratch.text_index(spark, segmented=True)
    collection = scratch.collection(spark, segmented=True)
    build.index_documents(
        corpus, text_index, collection, scratch.quarantine(spark), segment_bytes=50_000
    )
    assert text_index.read_lines().filter("length(line_text) > 65000").isEmpty()
    blocks = scratch.new_block_collection(spark)
    build.write_block_collection(corpus, blocks)
    assert_rows(
        blocks.read().selectExpr("max(size(postings))", "sum(size(postings))"),
        [(128, 3000)],
    )
    assert_rows(collection.read().selectExpr("sum(doc_frequency)"), [(3000,)])


def test_import_quarantines_all_malformed_lines_with_reason(spark, odd_dir):
    quarantine = scratch.quarantine(spark)
    entries = migration.import_lines(
        archive.text_index(spark, odd_dir, quarantine).read_lines(), quarantine
    )
    reasons = Counter(row.reason for row in quarantine.read().collect())
    assert reasons == {
        "null_line": 2,
        "line_break": 1,
        "missing_field": 5,
        "bad_count": 3,
        "bad_position": 3,
    }
    assert entries.count() + reasons.total() == len(
        brute_force.table(odd_dir, "index_lines")
    )


def test_search_quarantines_malformed_lines_only_for_query_terms(
    spark, odd_dir, queries_of
):
    quarantine = scratch.quarantine(spark)
    text_index = archive.text_index(spark, odd_dir, scratch.quarantine(spark))
    search.search_text_index(text_index, queries_of("red wolf"), quarantine)
    assert_rows(
        quarantine.read(),
        [(1, "wolf", "missing_field"), (1, "wolf, 1", "missing_field")],
    )


def test_build_resumes_without_rebuilding_completed_shards(
    spark, small_dir, tmp_path, monkeypatch
):
    corpus = tables.read_corpus_table(spark, small_dir)
    index = ResumableBuild(spark, str(tmp_path))
    assert index.run(corpus, shard_count=4, max_shards=2) == [0, 1]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(folders, "write_folder", stop_half_way)
        index.run(corpus, shard_count=4)
    with pytest.raises(UnfinishedBuildError):
        index.read()

    partial_snapshot = snapshot_file_mtimes(tmp_path)
    assert index.run(corpus.limit(0), shard_count=9) == [2, 3]
    final_snapshot = snapshot_file_mtimes(tmp_path)
    assert partial_snapshot < final_snapshot
    assert index.run(corpus, shard_count=4) == []
    assert snapshot_file_mtimes(tmp_path) == final_snapshot
    assert_matches_sql(index.read(), "resume_index_build", small_dir)


def run_with_failure_and_reruns(monkeypatch, job) -> None:
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(folders, "write_folder", stop_half_way)
        job()
    job()
    job()


def test_load_lines_is_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    collection = Collection(spark, str(tmp_path), segmented=True)
    collection.replace(archive.entries(spark, odd_dir))
    initial_snapshot = snapshot_file_mtimes(tmp_path)
    lines = archive.read_segment_lines(spark, odd_dir)
    quarantine = scratch.quarantine(spark)
    run_with_failure_and_reruns(
        monkeypatch, lambda: migration.load_lines(lines, collection, quarantine)
    )
    assert initial_snapshot < snapshot_file_mtimes(tmp_path)
    loaded_partitions = {
        folder.name for folder in tmp_path.glob("version=0/load=2/segment_id=*")
    }
    assert (
        loaded_partitions
        and {folder.name for folder in tmp_path.glob("version=0/segment_id=*")}
        - loaded_partitions
    )
    assert_matches_sql(collection.read(), "load_text_into_collection", odd_dir)


def test_cli_build_search_and_compare(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("The red fox")
    (tmp_path / "b.md").write_text("red fox")
    store_args = [
        "--text-index",
        f"{tmp_path}/text",
        "--collection",
        f"{tmp_path}/collection",
    ]
    cli.main(
        [
            "build",
            f"{tmp_path}/*.txt",
            *store_args,
            "--quarantine",
            f"{tmp_path}/quarantine",
        ]
    )
    cli.main(
        [
            "search",
            *store_args[:2],
            "--phrase",
            "Red fox!",
            "--output",
            f"{tmp_path}/hits",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/hits"), [(1, 0, "a.txt", [1])])
    cli.main(["compare", *store_args, "--phrase", "fox"])
    assert capsys.readouterr().out.count("(a.txt, [2])") == 2
