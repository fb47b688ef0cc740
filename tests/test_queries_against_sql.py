"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.results import assert_matches_sql
from wordspan.plans.catalog import discover_queries

QUERIES = discover_queries()

# One query per join strategy used for tables that are too large to broadcast.
QUERIES_WITH_JOINS = [
    "build_blocked_index",
    "explain_misses",
    "facet_hits",
    "hit_snippets",
    "longest_partial_match",
    "search_blocked_index",
    "search_boolean",
    "search_collection",
    "search_phrase_with_gaps",
    "stream_token_phrases",
]

# One query per store type. Each store must be readable even when no rows were written to it.
QUERIES_WITH_WRITES = [
    "build_and_store_index",
    "compare_stores",
    "load_text_into_collection",
    "lookup_terms",
    "resume_index_build",
    "search_blocked_index",
]


@pytest.fixture(scope="class")
def comparisons(request, spark, small_dir, odd_dir) -> dict[tuple[str, str], Future]:
    """Return a future for each selected case in the class. Cases run concurrently, as a small job uses only one core."""
    data_dirs = {"sample": small_dir, "odd": odd_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                compare, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in cases
        }


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_edge_case_tables_without_broadcasts(spark, odd_dir, name):
    compare(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_WRITES)
def test_empty_tables(spark, tmp_path, name):
    compare(spark, name, odd_tables.write(tmp_path, {}))
