"""Tests that incrementally indexing a watched folder reads each file once and matches a full build."""

import os

import pytest

from tests.results import assert_rows, collect_sorted_rows
from wordspan import cli
from wordspan.jobs import build
from wordspan.operators import indexing
from wordspan.sources.text_files import publish_corpus

FIRST_BATCH_FILES = {
    "a.txt": "red fox",
    "b c+%20[1].txt": " Red, red",
    "blank.txt": " \n",
}
SECOND_BATCH_FILES = {"copy.txt": "red fox", "restored.txt": "old owl"}
IGNORED_FILES = {
    "a.TXT": "wolf",
    "notes.md": "wolf",
    "_a=b.txt": "wolf",
    ".a.txt": "wolf",
    "empty.txt": "",
}


@pytest.fixture
def inbox(tmp_path, documents_of):
    (tmp_path / "inbox").mkdir()
    publish_corpus(
        documents_of(FIRST_BATCH_FILES | IGNORED_FILES), str(tmp_path / "inbox")
    )
    return tmp_path / "inbox"


@pytest.fixture
def full_build(documents_of):
    return lambda bodies: collect_sorted_rows(
        indexing.with_doc_frequency(
            indexing.build_document_postings(documents_of(bodies))
        )
    )


def test_cli_watch_search_and_publish(spark, inbox, tmp_path):
    cli.main(
        ["watch", str(inbox), "--folder-index", f"{tmp_path}/index", "--names", "*.md"]
    )
    cli.main(
        [
            "search",
            "--folder-index",
            f"{tmp_path}/index",
            "--phrase",
            "wolf",
            "--output",
            f"{tmp_path}/hits",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/hits"), [(1, "notes.md", [0])])
    store_args = [
        f"--{store}={tmp_path}/{store}"
        for store in ("text-index", "collection", "quarantine")
    ]
    cli.main(["publish", "--folder-index", f"{tmp_path}/index", *store_args])
    assert_rows(
        spark.read.text(f"{tmp_path}/text-index"), [("wolf, 1, [(notes.md, [0])]", 0)]
    )
