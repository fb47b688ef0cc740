"""Search logs too large to broadcast produce the same results without shuffling one row per token position."""

import random

import pytest

from tests.odd_tables import spelled
from tests.plan_metrics import get_metric, nodes, count_shuffled_rows
from tests.results import assert_rows, collect_sorted_rows
from wordspan.operators import containment, search_log
from wordspan.scaling.joins import BROADCAST_BYTES_CONF, Lookup

NUM_POSITIONS = 60_000


@pytest.fixture
def corpus_and_log(spark, documents_of):
    """Return 20 documents that each repeat one line, and a log of searches for line fragments, half with an extra word."""
    rng = random.Random(11)
    words = [*map(spelled, range(30)), "42"]
    lines = [rng.choices(words, k=15) for _ in range(20)]
    fragments = [
        rng.choice(lines)[rng.randrange(8) :][: rng.randint(1, 11)] for _ in range(300)
    ]
    query_texts = [
        " ".join(fragment + rng.choices(words, k=n % 2))
        for n, fragment in enumerate(fragments)
    ]
    documents = documents_of(
        {f"d{n}": " ".join(line * 200) for n, line in enumerate(lines)}
    )
    return documents, spark.createDataFrame(
        list(enumerate(query_texts)), "search_id bigint, query_text string"
    )


@pytest.fixture
def assert_stays_in_place(use_settings, checkpointed):
    def check(run_query) -> None:
        expected = collect_sorted_rows(run_query())
        checkpointed.clear()
        use_settings(
            {
                BROADCAST_BYTES_CONF: "10000",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        result = run_query()
        assert_rows(result, expected)
        assert (
            expected
            and 0 < count_shuffled_rows([*checkpointed, result]) < NUM_POSITIONS / 2
        )

    return check


def test_longest_partial_match(corpus_and_log, assert_stays_in_place):
    assert_stays_in_place(lambda: search_log.longest_partial_match(*corpus_and_log))


def test_replay_searches(corpus_and_log, assert_stays_in_place):
    assert_stays_in_place(lambda: search_log.replay_searches(*corpus_and_log))


def test_explain_misses(corpus_and_log, assert_stays_in_place):
    assert_stays_in_place(lambda: search_log.explain_misses(*corpus_and_log))


@pytest.mark.parametrize(
    "limit", ["_SCANNED_SETS", "_SCANNED_WORDS"], ids=["many sets", "long documents"]
)
def test_term_set_matching_avoids_join_explosion(
    spark, monkeypatch, checkpointed, limit
):
    monkeypatch.setattr(search_log, limit, 5)
    monkeypatch.setattr(containment, "_BLOCK_WORDS", 700)
    rng = random.Random(12)
    words = [*map(spelled, range(40))]
    doc_word_lists = [rng.sample(words[1:], 10) for _ in range(300)]
    query_term_sets = {tuple(rng.sample(words, rng.randint(1, 6))) for _ in range(400)}
    word_sets = spark.createDataFrame(
        [(f"d{n % 290}", doc_words) for n, doc_words in enumerate(doc_word_lists)],
        ["doc_id", "words"],
    )
    term_sets = spark.createDataFrame(
        [(" ".join(terms), list(terms)) for terms in query_term_sets],
        ["term_set", "terms"],
    )
    cooccurring = search_log._find_cooccurring_term_sets(
        Lookup.of(term_sets.selectExpr("*", "xxhash64('d0') AS witness")), word_sets
    )
    assert_rows(
        cooccurring,
        [
            (" ".join(terms),)
            for terms in query_term_sets
            if any(map(set(terms).issubset, doc_word_lists))
        ],
    )
    joins = (
        node
        for df in [*checkpointed, cooccurring]
        for node in nodes(df, "BroadcastHashJoin")
    )
    assert all(
        get_metric(join, "numOutputRows") <= 2 * len(query_term_sets) for join in joins
    )
