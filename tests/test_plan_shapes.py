"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.plan_metrics import get_metric, nodes
from tests.results import assert_rows
from wordspan.jobs import search
from wordspan.operators import (
    evaluation,
    index_search,
    indexing,
    inspection,
    result_pages,
    search_log,
    text_search,
)
from wordspan.operators.phrase_set import PhraseSet
from wordspan.plans import archive
from wordspan.plans.search import queries as search_queries
from wordspan.scaling.joins import BROADCAST_BYTES_CONF, Lookup
from wordspan.sources import tables


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def files(spark, small_dir):
    return tables.read_table(spark, small_dir, "corpus_files").select("doc_id", "body")


def count_shuffles(plan: str) -> int:
    return plan.count(") Exchange")


def test_postings_need_no_shuffle_and_index_needs_one(files, plan_of):
    assert count_shuffles(plan_of(indexing.build_document_postings(files))) == 0
    plan = plan_of(indexing.build_index(files))
    assert count_shuffles(plan) == 1
    assert "ReadSchema: struct<doc_id:string,body:string>" in plan
    assert "Python" not in plan


def test_text_search_does_not_shuffle_documents(spark, small_dir, files, plan_of):
    assert count_shuffles(plan_of(text_search.search_phrase(files, "of the"))) == 0
    plan = plan_of(
        text_search.find_matches(
            files, PhraseSet.of(tables.read_saved_queries(spark, small_dir))
        )
    )
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert "doc_id" not in shuffled_columns


@pytest.mark.usefixtures("without_broadcasts")
def test_large_phrase_set_is_not_broadcast(spark, small_dir, files, plan_of):
    assert "Broadcast" not in plan_of(
        text_search.search_phrases(files, tables.read_saved_queries(spark, small_dir))
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_phrase_uses_skew_join_without_broadcast(
    spark, queries_of, plan_of, use_settings
):
    use_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    documents = spark.range(300).selectExpr(
        "string(id) AS doc_id", "repeat('the ', 100) AS body"
    )
    counts = text_search.count_hits(
        text_search.find_matches(documents, PhraseSet.of(queries_of("the", "the the")))
    )
    assert_rows(counts, [("the", 300, 30_000), ("the the", 300, 29_700)])
    assert plan_of(counts).count(") SortMergeJoin(skew=true)") == 2


def test_term_filter_is_pushed_down_to_collection_scan(
    spark, small_dir, queries_of, plan_of
):
    collection = archive.copy_collection(spark, small_dir)
    single_phrase_plan = plan_of(
        index_search.search_phrase(
            indexing.get_valid_postings(collection.read()), "of the"
        )
    )
    assert "In(_id, [of,the])" in single_phrase_plan
    assert count_shuffles(single_phrase_plan) == 1
    assert "In(_id, [fox,of,the])" in plan_of(
        search.search_collection(collection, queries_of("of the", "fox"))
    )


def test_top_hits_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "10, Partial" in plan_of(search_queries.top_phrase_hits(spark, small_dir))


def test_snippets_shuffle_only_matching_documents(files, queries_of, plan_of):
    plan = plan_of(result_pages.hit_snippets(files, queries_of("of the")))
    (body_shuffle,) = re.finditer(r"\) Exchange\nInput.*body", plan)
    assert (
        plan.index("LeftSemi", plan.index(") BroadcastHashJoin")) < body_shuffle.start()
    )


def test_evaluation_does_not_shuffle_text(spark, small_dir, files, plan_of):
    labels = tables.read_table(spark, small_dir, "relevance_labels")
    plan = plan_of(
        evaluation.evaluate_search(
            files, tables.read_saved_queries(spark, small_dir), labels
        )
    )
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert not re.search("body|words", shuffled_columns)


@pytest.mark.usefixtures("without_broadcasts")
def test_documents_are_bloom_filtered_before_shuffle_without_broadcast(
    spark, small_dir, files, plan_of
):
    queries = tables.read_saved_queries(spark, small_dir)
    labels = tables.read_table(spark, small_dir, "relevance_labels")
    for result in result_pages.hit_snippets(files, queries), evaluation.evaluate_search(
        files, queries, labels
    ):
        plan = plan_of(result)
        assert (
            plan.index("Join condition: ((~bloom_bits")
            < re.search(r"\) Exchange\nInput.*body", plan).start()
        )


def test_term_set_join_does_not_shuffle_documents(spark, small_dir, files, plan_of):
    plan = plan_of(search_log.explain_misses(files, tables.searches(spark, small_dir)))
    assert "array_contains(words" in plan
    assert not re.search(r"\) Exchange\nInput.*(doc_id|words)", plan)


def test_term_sets_over_limit_are_not_broadcast_even_in_chunks(spark, use_settings):
    broadcast_limit, min_row_bytes = 20_000, 32
    use_settings(
        {
            BROADCAST_BYTES_CONF: str(broadcast_limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    word_sets = spark.range(700).selectExpr(
        "string(id) AS doc_id", "array('a' || id % 7, 'b', 'c' || id) AS words"
    )
    term_sets = spark.range(4900).selectExpr(
        "array('a' || id % 7, 'b', 'c' || id DIV 7) AS terms", "0L AS witness"
    )
    cooccurring = search_log._find_cooccurring_term_sets(
        Lookup.of(term_sets.selectExpr("*", "concat_ws(' ', terms) term_set")),
        word_sets,
    )
    assert_rows(cooccurring, [(f"a{n % 7} b c{n}",) for n in range(700)])
    assert (
        sum(
            get_metric(exchange, "numOutputRows")
            for exchange in nodes(cooccurring, "BroadcastExchange")
        )
        * min_row_bytes
        < broadcast_limit
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_audit_does_not_shuffle_exploded_positions(spark, small_dir, plan_of):
    plan = plan_of(
        inspection.audit_collection(
            tables.read_table(spark, small_dir, "index_entries")
        )
    )
    assert count_shuffles(plan) == 2 and not re.search(
        r"\) Exchange\nInput.*pos#", plan
    )
