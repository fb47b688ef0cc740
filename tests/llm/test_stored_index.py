import random

import pytest

from tests.llm.test_ranked_search import (
    ITEMS_SCHEMA,
    rank_brute_force,
    generate_zipf_text,
)
from tests.results import assert_rows
from wordspan.llm.impact_index import build_index
from wordspan.llm.ranked_search import add_pair_lists, search
from wordspan.llm.stored_index import StoredIndex


def test_tune_replaces_pair_lists_and_ranking_matches_brute_force(
    spark, table_of, tmp_path
):
    rng = random.Random(3)
    index_path = str(tmp_path / "index")
    documents = [
        *enumerate(generate_zipf_text(rng, 20) for _ in range(60)),
        (60, "red fox"),
        (60, "red fox"),
        (61, None),
    ]
    items = list(enumerate(generate_zipf_text(rng, 6) for _ in range(8)))
    index = add_pair_lists(
        build_index(table_of(documents)), table_of([(1, "red fox")], ITEMS_SCHEMA)
    )
    StoredIndex(spark, index_path).write(index)

    def read_pair_terms() -> set[str]:
        return {
            term
            for pair in StoredIndex(spark, index_path).read().pairs.collect()
            for term in pair[1:3]
        }

    assert read_pair_terms() == {"red", "fox"}
    StoredIndex(spark, index_path).tune(table_of(items, ITEMS_SCHEMA))
    assert (
        set()
        < read_pair_terms()
        <= {term for _, text in items for term in text.split()}
    )
    actual = search(
        StoredIndex(spark, index_path).read(), table_of(items, ITEMS_SCHEMA), k=4
    )
    assert_rows(actual, rank_brute_force(documents, items, 4))


def test_empty_index_round_trips_and_missing_index_or_overwrite_raises(
    spark, table_of, tmp_path
):
    store = StoredIndex(spark, str(tmp_path / "index"))
    empty_index = build_index(table_of([]))
    with pytest.raises(FileNotFoundError):
        store.read()
    store.write(empty_index)
    with pytest.raises(FileExistsError):
        store.write(empty_index)
    loaded_index = store.read()
    assert (
        loaded_index.documents,
        loaded_index.postings.count(),
        loaded_index.pairs,
    ) == (0, 0, None)
