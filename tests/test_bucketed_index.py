"""Tests that a large lookup against the bucketed index shuffles only the query terms."""

import shutil

import pytest

from tests.plan_metrics import find_subtree_nodes, has_column, nodes
from tests.results import assert_matches_sql, assert_rows, collect_sorted_rows
from wordspan.operators.index_search import lookup_terms, get_query_terms
from wordspan.sources import tables
from wordspan.sources.bucketed_index import BucketedIndex


@pytest.fixture(scope="module")
def entries(spark, small_dir):
    return tables.read_table(spark, small_dir, "index_entries")


@pytest.fixture(scope="module")
def index(spark, entries, tmp_path_factory) -> BucketedIndex:
    """Return a copy of a stored index that is not registered in this session's catalog."""
    base_dir = tmp_path_factory.mktemp("bucketed")
    BucketedIndex(spark, str(base_dir / "written"), segmented=True).write(
        entries, buckets=5
    )
    return BucketedIndex(
        spark,
        str(shutil.copytree(base_dir / "written", base_dir / "a reader's copy")),
        segmented=True,
    )


def has_postings_shuffle(df) -> bool:
    return any(
        has_column(exchange, "postings") for exchange in nodes(df, "ShuffleExchange")
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("shuffle_partitions", ["2", "9"])
def test_lookup_without_broadcast_does_not_shuffle_entries(
    spark, small_dir, index, use_settings, shuffle_partitions
):
    use_settings({"spark.sql.shuffle.partitions": shuffle_partitions})
    result = index.lookup(get_query_terms(tables.searches(spark, small_dir)))
    assert_matches_sql(result, "lookup_terms", small_dir)
    (join,) = nodes(result, "SortMergeJoin")
    assert not find_subtree_nodes(
        join.left(), "ShuffleExchange"
    ) and not has_postings_shuffle(result)


@pytest.mark.usefixtures("without_broadcasts")
def test_unbucketed_lookup_returns_same_entries_with_shuffle(spark, small_dir, entries):
    result = lookup_terms(entries, tables.searches(spark, small_dir))
    assert_matches_sql(result, "lookup_terms", small_dir)
    assert has_postings_shuffle(result)


def test_most_frequent_words_are_stored_outside_buckets(spark, entries, index):
    assert_rows(index.read(), collect_sorted_rows(entries))
    common_words = {
        row.word
        for row in spark.read.parquet(f"{index.location}/common")
        .select("word")
        .collect()
    }
    assert len(common_words) == 5 and "the" in common_words


def test_rejects_overwrite_and_read_of_incomplete_index(
    spark, entries, index, tmp_path
):
    with pytest.raises(FileExistsError):
        index.write(entries)
    with pytest.raises(FileNotFoundError):
        BucketedIndex(spark, str(tmp_path)).read()
