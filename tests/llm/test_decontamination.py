import random

import pytest

from tests.llm.texts import generate_random_words, shingles
from tests.results import assert_rows
from wordspan.llm.decontamination import decontaminate, find_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("threshold, broadcasts", [(0.8, True), (0.4, False)])
def test_contaminated_pairs_match_brute_force(table_of, request, threshold, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(6)
    preamble = generate_random_words(rng, 8)
    items = [
        generate_random_words(rng, size)
        for size in (1, 2, 3, 4, 5, 6, 9, 14, 30, 70, 300, 1500)
    ]
    items += [preamble + generate_random_words(rng, 12) for _ in range(5)]
    documents = [preamble + generate_random_words(rng, 50) for _ in range(50)] + [
        item[:-1] for item in items
    ]
    for item in items * 8:
        noise_rate = rng.choice([0, 0.02, 0.05, 0.15])
        leaked_words = [
            word + "x" if rng.random() < noise_rate else word for word in item
        ]
        documents.append(
            generate_random_words(rng, rng.choice([0, 2000]))
            + leaked_words
            + generate_random_words(rng, rng.choice([0, 30]))
        )

    expected = []
    for doc_id, words in enumerate(documents):
        doc_shingles = {width: shingles(words, width) for width in range(1, 6)}
        for item_id, item in enumerate(items):
            item_shingles = shingles(item, 5)
            overlap = len(item_shingles & doc_shingles[min(len(item), 5)])
            if overlap / len(item_shingles) >= threshold:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item),
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    assert any(row[-1] < 1 for row in expected)
    input_dfs = table_of(enumerate(map(" ".join, documents))), table_of(
        enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    assert_rows(find_contamination(*input_dfs, threshold), expected)


def test_handles_edge_case_rows(table_of):
    # Synthetic benchmark question.
    question = "Which café sells 3 blue plums a day?"
    items_df = table_of(
        [(1, question), (1, question), (None, question), (2, None), (3, ""), (4, "?!")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (1, "WHICH Café\nsells - 3 blue plums, a day"),
        (None, question),
        (2, "filler " * 200_000 + question),
    ]
    clean_rows = [
        (3, None),
        (4, ""),
        (None, "yes"),
        (5, "which café sells"),
        (5, "which café sells"),
    ]
    documents_df = table_of([*contaminated_rows, contaminated_rows[0], *clean_rows])
    assert_rows(
        find_contamination(documents_df, items_df),
        [
            (doc_id, item_id, 8, 4, 4, 1.0)
            for doc_id, _ in contaminated_rows
            for item_id in (1, None)
        ],
    )
    decontaminated_df = decontaminate(documents_df, items_df)
    assert decontaminated_df.columns == documents_df.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_detects_unsegmented_scripts_short_items_and_matches_at_threshold(table_of):
    # Synthetic benchmark items: Chinese, Japanese, Thai, two words, and five shingles (one document contains four).
    items = [
        "哪家咖啡馆每天卖三个蓝色的李子和两个红色的苹果？",
        "どの店がプラムを売りますか",
        "ร้านไหนขาย",
        "Blue plums",
    ]
    items.append("a b c d e f g h i")
    documents = [
        f"他问{items[0][:-1]}然后走了",
        items[0],
        f"友達は{items[1]}と聞いた",
        f"ถามว่า{items[2]}บ้าง",
    ]
    documents += [
        "李子blue, plums苹果",
        "a b c d e f g h",
        "a b c d e f g",
        "哪家咖啡馆每天卖苹果 plums blue",
    ]
    result_df = find_contamination(
        table_of(enumerate(documents)), table_of(enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows(
        result_df.select("doc_id", "item_id", "item_words", "containment"),
        [
            (0, 0, 23, 1.0),
            (1, 0, 23, 1.0),
            (2, 1, 13, 1.0),
            (3, 2, 10, 1.0),
            (4, 3, 2, 1.0),
            (5, 4, 9, 0.8),
        ],
    )


def test_handles_empty_input(table_of):
    assert (
        decontaminate(
            table_of([(1, "one two three")]), table_of([], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert_rows(
        find_contamination(
            table_of([]), table_of([(1, "one two three")], ITEMS_SCHEMA)
        ),
        [],
    )
