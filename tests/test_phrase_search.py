"""All phrase matchers return the same hits as a brute-force sliding-window search."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.results import assert_rows
from wordspan.jobs import build, search
from wordspan.operators import (
    index_search,
    indexing,
    layouts,
    text_search,
    token_search,
    tokens,
)
from wordspan.operators.phrase_set import MAX_IN_LIST_SIZE, PhraseSet
from wordspan.plans import scratch

CORPUS = {
    "d1": "Red fox, red FOX!",
    "d2": "  red\tfox\n",
    "d3": "red 42 fox",
    "d4": "fox red",
    "d5": "go go go",
    "d6": "Don't re-run caf\xe9",
    "d7": "",
    "d8": " \n",
    "d9": None,
    "d10": "red",
}

EXPECTED_HITS = {
    "red fox": [("d1", [0, 2]), ("d2", [1])],
    "fox red": [("d1", [1]), ("d4", [0])],
    "RED!": [("d1", [0, 2]), ("d10", [0]), ("d2", [1]), ("d3", [0]), ("d4", [1])],
    "red 42 fox": [("d1", [0, 2]), ("d2", [1])],
    "go go": [("d5", [0, 1])],
    "go go go go": [],
    "red fox red": [("d1", [0])],
    "dont rerun": [("d6", [0])],
    "re run": [],
    "ed fo": [],
    "red wolf": [],
    "4 2": [],
    "": [],
    None: [],
}


def in_text(documents, queries):
    return text_search.search_phrases(documents, queries)


def in_postings(documents, queries):
    return index_search.search_phrases(
        indexing.build_document_postings(documents), queries
    )


def in_tokens(documents, queries):
    phrases = PhraseSet.of(queries)
    matches = token_search.find_token_matches(tokens.word_positions(documents), phrases)
    return phrases.answer(text_search.matches_to_hits(matches))


MATCHERS = [in_text, in_postings, in_tokens]


@pytest.mark.parametrize("phrase", EXPECTED_HITS)
def test_single_phrase_search(documents_of, phrase):
    documents = documents_of(CORPUS)
    assert_rows(text_search.search_phrase(documents, phrase), EXPECTED_HITS[phrase])
    assert_rows(
        index_search.search_phrase(indexing.build_document_postings(documents), phrase),
        EXPECTED_HITS[phrase],
    )


@pytest.mark.parametrize("rarest_first", [False, True])
def test_sequential_phrase_searches_on_each_store(spark, documents_of, rarest_first):
    stores = scratch.text_index(spark), scratch.collection(spark)
    build.index_documents(documents_of(CORPUS), *stores, scratch.quarantine(spark))
    for store in stores:
        searcher = search.Searcher(store, rarest_first)
        for phrase in ["red fox", "red wolf", "4 2"]:
            assert_rows(searcher.search(phrase), EXPECTED_HITS[phrase])


@pytest.mark.parametrize("segmented", [False, True])
def test_cached_store_is_searched_without_shuffle(
    spark, documents_of, capsys, segmented
):
    stores = scratch.text_index(spark, segmented=segmented), scratch.collection(
        spark, segmented=segmented
    )
    build.index_documents(documents_of(CORPUS), *stores, scratch.quarantine(spark))
    with search.Searcher(stores[0]).resident() as searcher:
        for phrase, expected in EXPECTED_HITS.items():
            assert_rows(searcher.search(phrase).drop("segment_id"), expected)
        searcher.search("red fox").explain()
    plan_above_cache, cache_scan, _ = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert cache_scan and "Exchange" not in plan_above_cache
    assert_rows(searcher.search("red fox").drop("segment_id"), EXPECTED_HITS["red fox"])


def test_phrase_search_on_blocked_index(documents_of):
    blocks = layouts.build_posting_blocks(
        indexing.build_document_postings(documents_of(CORPUS)), block_size=2
    )
    assert_rows(
        index_search.search_phrase(indexing.get_valid_postings(blocks), "red fox"),
        EXPECTED_HITS["red fox"],
    )


@pytest.mark.parametrize(
    "term, expected", [("G-O!", [("d5", [0, 1, 2])]), ("wolf", []), ("42", [])]
)
def test_single_term_search(documents_of, term, expected):
    assert_rows(
        index_search.search_term(
            indexing.build_document_postings(documents_of(CORPUS)), term
        ),
        expected,
    )


@pytest.mark.parametrize("matcher", MATCHERS)
@pytest.mark.parametrize(
    "repeats",
    [1, MAX_IN_LIST_SIZE // len(EXPECTED_HITS) + 1],
    ids=["short list", "long table"],
)
def test_batch_phrase_search(documents_of, queries_of, matcher, repeats):
    query_texts = list(EXPECTED_HITS) * repeats
    expected = [
        (query_id, *hit)
        for query_id, text in enumerate(query_texts, 1)
        for hit in EXPECTED_HITS[text]
    ]
    assert_rows(matcher(documents_of(CORPUS), queries_of(*query_texts)), expected)


@pytest.mark.parametrize("matcher", MATCHERS)
def test_queries_without_terms_return_no_hits(documents_of, queries_of, matcher):
    assert_rows(matcher(documents_of(CORPUS), queries_of("42", None)), [])


def _text_strategy(max_words: int):
    return st.lists(
        st.sampled_from(["a", "a", "A,", "b", "b", "ab", "7", ""]), max_size=max_words
    ).map(" ".join)


@pytest.mark.parametrize("matcher", MATCHERS)
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(_text_strategy(40), min_size=12, max_size=20),
    st.lists(_text_strategy(7), min_size=25, max_size=30),
)
def test_random_text_with_small_passages_matches_brute_force(
    documents_of, queries_of, monkeypatch, matcher, bodies, query_texts
):
    monkeypatch.setattr(text_search, "MIN_PASSAGE_WORDS", 3)
    corpus = {f"d{n}": body for n, body in enumerate(bodies)}
    expected = [
        (query_id, *hit)
        for query_id, text in enumerate(query_texts, 1)
        for hit in brute_force.hits(corpus, text)
    ]
    assert_rows(matcher(documents_of(corpus), queries_of(*query_texts)), expected)


def _build_padded_text(length: int, passages: dict[int, str]) -> str:
    words = ["zzz"] * length
    for start, passage in passages.items():
        words[start : start + len(passage.split())] = passage.split()
    return " ".join(words)


def test_both_stores_return_expected_hits_for_million_word_document(
    spark, documents_of, queries_of
):
    # Both documents are synthetic: filler text with known phrases at known positions.
    advertisement = "The first thing that put us out was that advertisement"
    experience = "Your experience has been a most entertaining one"
    mornings = "who was usually very late in the mornings"
    story = {
        3: f"{mornings},",
        66: '"Penang lawyer."',
        97: 'date "1884." It',
        116: "play soccer",
    }
    book = {
        10_542: advertisement,
        10_574: "play soccer",
        11_399: experience,
        118_850: "flourishing distilleries",
        1_084_380: "soccer",
    }
    expected_hits = {
        "play soccer": "(book.txt, [10574]) (story.txt, [116])",
        "soccer play": "",
        "play football": "",
        "play cricket": "",
        "soccer": "(book.txt, [10575, 1084380]) (story.txt, [117])",
        "Tobias Gregson Shows What He Can Do": "",
        "Alkali Plain": "",
        "Avenging Angels": "",
        "flourishing distilleries": "(book.txt, [118850])",
        mornings: "(story.txt, [3])",
        "mornings who was usually very late in the": "",
        advertisement: "(book.txt, [10542])",
        "Penang lawyer": "(story.txt, [66])",
        experience: "(book.txt, [11399])",
    }
    text_index = scratch.text_index(spark)
    collection = scratch.collection(spark)
    documents = documents_of(
        {
            "story.txt": _build_padded_text(118, story),
            "book.txt": _build_padded_text(1_084_381, book),
        }
    )
    build.index_documents(documents, text_index, collection, scratch.quarantine(spark))

    truncated_labels = {
        advertisement: "The first thing that put us out was that advert..."
    }
    assert_rows(
        search.compare_stores(text_index, collection, queries_of(*expected_hits)),
        [
            (query_id, truncated_labels.get(query, query), True, hits, hits, True)
            for query_id, (query, hits) in enumerate(expected_hits.items(), 1)
        ],
    )
