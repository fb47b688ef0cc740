import re
import zlib
from collections import Counter
from statistics import fmean

import pytest

from tests import brute_force
from tests.results import assert_rows
from wordspan.llm import queries
from wordspan.llm.language import identify_language, learn_profiles

LABELLED_TEXTS = [
    ("The weather is rather nice, and they think so.", "en"),
    ("With this, the other thing is enough", "en"),
    ("Das schöne Wetter ist nicht schlecht; ÜBERHAUPT nicht.", "de"),
    ("Погода сегодня хорошая", "ru"),
]
SCHEMA = "text string, lang string"


def build_ngram_profile(texts: list[str], size: int) -> list[str]:
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_profiles_and_distances_match_brute_force(table_of):
    profiles = learn_profiles(
        table_of(
            [*LABELLED_TEXTS, (None, "xx"), ("12", "yy"), ("unknown", None)], SCHEMA
        ),
        60,
    )
    assert profiles == {
        lang: build_ngram_profile(
            [t for t, label in LABELLED_TEXTS if label == lang], 60
        )
        for lang in ("de", "en", "ru")
    }

    texts = [
        "another weather",
        "nicht schön",
        "хорошо",
        "z" * 2_100_000 + " wetter schlecht" * 2,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile([text], 30)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else 60
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in profiles.items()
        )
        expected.append((doc_id, lang, 1 - distance / (60 * len(doc_profile))))
    assert [row[1] for row in expected] == ["en", "de", "ru", "de"]
    assert_rows(identify_language(table_of(enumerate(texts)), profiles, 30), expected)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in brute_force.table(medium_dir, "documents")
    }
    rows = queries.identify_languages(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_handles_edge_case_rows(table_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ½"),
        (None, "ab"),
        (4, "ab"),
        (4, "ab"),
        (5, "漢"),
    ]
    tied_profiles = {"second": ["a"], "first": ["a"]}
    result_df = identify_language(table_of(rows), tied_profiles).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert_rows(
        result_df,
        [
            *((n, "und", False) for n in (1, 2, 3)),
            *((n, "first", True) for n in (None, 4, 4)),
            (5, "first", False),
        ],
    )


def test_handles_empty_input(table_of):
    assert learn_profiles(table_of([], SCHEMA)) == {}
    assert_rows(identify_language(table_of([(1, "text")]), {}), [(1, "und", 0.0)])
    assert_rows(identify_language(table_of([]), {"en": ["e"]}), [])


def test_rejects_too_many_languages(table_of):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(table_of(LABELLED_TEXTS, SCHEMA), max_languages=2)
