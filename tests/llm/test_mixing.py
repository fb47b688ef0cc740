import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array, xxhash64

from tests.results import assert_rows, collect_sorted_rows
from wordspan.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string"
MAX_DOCUMENT_LENGTH = 30


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 2000 + ["books"] * 500 + [None] * 200 + ["code"] * 100
    return [
        (doc_id, "w " * rng.randrange(MAX_DOCUMENT_LENGTH), source)
        for doc_id, source in enumerate(sources)
    ]


def test_weights_reach_target_entropy_and_sample_matches_budgets(table_of, skewed):
    mixture = mix_sources(
        table_of(skewed, SCHEMA), target_entropy=0.9, max_epochs=10, block_tokens=300
    )
    weights = mixture.weights.collect()
    total_weight = sum(row.tokens**mixture.exponent for row in weights)
    assert [row.weight for row in weights] == pytest.approx(
        [row.tokens**mixture.exponent / total_weight for row in weights]
    )
    assert -sum(
        row.weight * math.log(row.weight, 4) for row in weights
    ) == pytest.approx(0.9, abs=1e-5)

    sampled_rows = mixture.documents.collect()
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    sample_counts = Counter(row.doc_id for row in sampled_rows)
    for source, tokens, _, budget in weights:
        assert (
            0
            <= budget
            - sum(
                len(row.text.split()) + 1
                for row in sampled_rows
                if row.source == source
            )
            < MAX_DOCUMENT_LENGTH
        )
        assert {sample_counts[row[0]] for row in skewed if row[2] == source} == {
            budget // tokens,
            budget // tokens + 1,
        }


def test_each_epoch_reshuffles_the_same_blocks(table_of, skewed):
    sampled_df = mix_sources(
        table_of(skewed[:500], SCHEMA), budget_share=2, block_tokens=300
    ).documents
    blocks = (
        sampled_df.groupBy("epoch", "block_order")
        .agg(sort_array(collect_list("doc_id")))
        .collect()
    )
    first_epoch, second_epoch = (
        [ids for epoch, _, ids in sorted(blocks) if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert (
        len(first_epoch) > 20
        and first_epoch != second_epoch
        and sorted(first_epoch) == sorted(second_epoch)
    )


def test_max_epochs_caps_upsampling_regardless_of_query_plan(table_of, skewed, request):
    mixture = mix_sources(table_of(skewed, SCHEMA), target_entropy=1, max_epochs=2)
    assert max(
        row.budget / row.tokens for row in mixture.weights.collect()
    ) == pytest.approx(2, abs=1e-3)
    sampled_rows = collect_sorted_rows(mixture.documents.select("doc_id", "epoch"))
    assert {epoch for _, epoch in sampled_rows} == {0, 1}

    request.getfixturevalue("without_broadcasts")
    repartitioned_mixture = mix_sources(
        table_of(skewed[::-1], SCHEMA).repartition(5), target_entropy=1, max_epochs=2
    )
    assert (
        collect_sorted_rows(repartitioned_mixture.documents.select("doc_id", "epoch"))
        == sampled_rows
    )


def test_samples_edge_case_rows_once_when_target_entropy_is_already_met(table_of):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x y", "a"),
        (None, None, None),
        (3, "z " * 200_000, ""),
    ]
    df = table_of([*rows, (4, "same", "a"), (4, "same", "a")], SCHEMA)
    mixture = mix_sources(df.withColumn("epoch", lit("old")), target_entropy=0)
    assert mixture.exponent == 1
    assert collect_sorted_rows(
        mixture.documents.filter("epoch = 0").drop("epoch", "block_order")
    ) == collect_sorted_rows(df)
    assert mixture.documents.count() == df.count()


def test_empty_input_returns_empty_mixture(table_of):
    assert mix_sources(table_of([], SCHEMA)).documents.isEmpty()


def test_rejects_budget_exceeding_max_epochs(table_of):
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(table_of([], SCHEMA), max_epochs=1, budget_share=2)


def test_samples_each_source_in_block_order_until_budget_is_exhausted(table_of, skewed):
    df = table_of(skewed, SCHEMA)
    mixture = mix_sources(df, target_entropy=0.8, max_epochs=4, block_tokens=300)
    all_epochs_df = mix_sources(
        df, target_entropy=0, max_epochs=4, budget_share=4, block_tokens=300
    ).documents
    remaining_budget = {row.source: row.budget for row in mixture.weights.collect()}
    expected = []
    for row in all_epochs_df.orderBy(
        "epoch", "block_order", xxhash64(lit(0), "doc_id")
    ).collect():
        remaining_budget[row.source] -= len(row.text.split()) + 1
        if remaining_budget[row.source] >= 0:
            expected.append((row.doc_id, row.epoch))
    assert_rows(mixture.documents.select("doc_id", "epoch"), expected)
