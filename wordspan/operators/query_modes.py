"""Query modes beyond exact phrase matching: all terms, boolean, proximity, gaps and wildcards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    explode,
    expr,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    trim,
)

from wordspan.functions import text
from wordspan.functions.arrays import evaluate_once
from wordspan.operators.index_search import (
    find_all_terms_hits,
    match_documents_with_all_terms,
    find_phrase_hits,
)
from wordspan.operators.indexing import vocabulary
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import (
    matches_to_hits,
    split_into_passages,
    passage_stride,
)
from wordspan.operators.tokens import word_positions
from wordspan.scaling.joins import Lookup
from wordspan.schemas import columns_except

_FRAGMENT_LENGTH = 4


def match_all_terms(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Find the documents that contain all of a query's terms in any order, with ``term_positions`` for each term."""
    term_sets = PhraseSet.of(queries, text.term_set("query_text"))
    postings = _tokens_to_postings(term_sets.keep_wanted(word_positions(documents)))
    return term_sets.answer(find_all_terms_hits(postings, term_sets))


def search_boolean(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Answer queries like ``fox -red OR wolf``, counting the ``alternatives_met`` by each document.

    ``OR`` separates alternatives, and a leading ``-`` excludes a word. An alternative that requires no word
    matches nothing.
    """
    id_cols = columns_except(queries, "query_text")
    clauses = queries.select(
        *id_cols, explode(split("query_text", r"(?<!\S)OR(?!\S)")).alias("query_text")
    )
    required = text.term_set(regexp_replace("query_text", r"(?<!\S)-\S*", ""))
    excluded = text.terms(regexp_replace("query_text", r"(?<!\S)[^-\s]\S*", ""))
    term_sets = PhraseSet.of(clauses.withColumn("excluded", excluded), required)

    query_terms = Lookup.of(
        queries.select(explode(text.terms("query_text")).alias("word")).distinct()
    )
    doc_terms = documents.select(
        "doc_id", explode(array_distinct(text.terms("body"))).alias("word")
    )
    doc_terms = (
        query_terms.join(doc_terms, "word", "left_semi")
        .groupBy("doc_id")
        .agg(expr("collect_list(word) AS words"))
    )
    candidates = match_documents_with_all_terms(
        doc_terms, term_sets, ["doc_id"]
    ).select("phrase", "doc_id", "words")
    return (
        term_sets.answer(candidates)
        .filter("NOT arrays_overlap(excluded, words)")
        .groupBy(*id_cols, "doc_id")
        .agg(expr("int(count(*)) AS alternatives_met"))
    )


def search_proximity(
    documents: DataFrame, queries: DataFrame, slop: int = 10
) -> DataFrame:
    """Find the shortest window ``start_pos, end_pos`` containing all distinct terms, per query and document.

    The window may span ``slop`` more positions than there are terms, and ties go to the earliest window. Every
    such window contains the anchor term, so only the context around its occurrences is scanned. Queries
    with fewer than two distinct terms return no rows.
    """
    has_multiple_terms = size(array_distinct(text.terms("query_text"))) > 1
    term_sets = PhraseSet.of(
        queries.filter(has_multiple_terms), text.term_set("query_text")
    )
    max_distance_sql = f"(size(terms) + {slop - 1})"
    anchor_contexts = (
        _find_anchor_occurrences(
            documents, term_sets, overlap=term_sets.longest + slop - 1
        )
        .selectExpr("*", f"greatest(index - {max_distance_sql}, 0) AS first")
        .selectExpr(
            "phrase",
            "doc_id",
            "terms",
            "offset + first AS offset",
            "index - first AS index",
            f"slice(words, first + 1, index - first + 1 + {max_distance_sql}) AS words",
        )
        .filter("size(array_intersect(words, terms)) = size(terms)")
    )
    distances = expr("transform(terms, term -> array_position(window, term))")
    windows = (
        anchor_contexts.selectExpr("*", "explode(sequence(0, index)) AS start")
        .filter("array_contains(terms, words[start])")
        .selectExpr(
            "*",
            "offset + start AS start_pos",
            f"slice(words, start + 1, {max_distance_sql} + 1) AS window",
        )
        .select(
            "phrase", "doc_id", "start_pos", evaluate_once(distances).alias("distances")
        )
        .filter("array_min(distances) > 0")
    )
    shortest_windows = windows.groupBy("doc_id", "phrase").agg(
        expr("min(struct(int(array_max(distances)) AS width, start_pos)) AS best")
    )
    return term_sets.answer(
        shortest_windows.selectExpr(
            "phrase",
            "doc_id",
            "best.start_pos",
            "best.start_pos + best.width - 1 AS end_pos",
        )
    )


def search_phrase_with_gaps(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Search for phrases, treating an inner query token with no letters as a placeholder for any single word."""
    phrases = PhraseSet.of(queries, trim(text.normalize("query_text")))
    overlap = phrases.longest - 1
    matches = (
        _find_anchor_occurrences(documents, phrases, overlap)
        .selectExpr("*", "index + 1 - int(array_position(terms, anchor)) AS start")
        .filter(f"start >= 0 AND start < {passage_stride(overlap)}")
        .select(
            "*",
            evaluate_once(expr("slice(words, start + 1, size(terms))")).alias("window"),
        )
        .filter(
            "window = terms OR forall(zip_with(terms, window, (term, word) -> term IN ('', word)), fits -> fits)"
        )
    )
    return phrases.answer(
        matches_to_hits(matches.selectExpr("doc_id", "phrase", "offset + start AS pos"))
    )


def search_wildcard(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Run a phrase search for the queries that contain ``*``, which matches zero or more letters within a word.

    Each pattern is expanded to all matching words and then searched as a single term.
    """
    patterns = transform(
        text.tokens("query_text"),
        lambda token: lower(regexp_replace(token, r"[^\p{Alpha}*]", "")),
    )
    phrase = array_join(F.filter(patterns, lambda pattern: pattern.rlike("[a-z]")), " ")
    phrases = PhraseSet.of(queries.filter(phrase.contains("*")), phrase)
    expansions = Lookup.of(_expand_patterns(phrases, vocabulary(documents)))
    tokens = expansions.join(word_positions(documents), "word").selectExpr(
        "doc_id", "pos", "pattern AS word"
    )
    return phrases.answer(find_phrase_hits(_tokens_to_postings(tokens), phrases))


def _find_anchor_occurrences(
    documents: DataFrame, phrases: PhraseSet, overlap: int
) -> DataFrame:
    """Join each phrase to every occurrence of its ``anchor``, located by ``index`` in a passage's ``words``."""
    passages = split_into_passages(documents.select("doc_id", "body"), overlap)
    anchors = passages.selectExpr("*", "posexplode_outer(words) AS (index, anchor)")
    return phrases.anchored().join_exploded(
        anchors, "anchor", passages, ["doc_id", "offset"]
    )


def _expand_patterns(phrases: PhraseSet, words: DataFrame) -> DataFrame:
    """Return ``word, pattern`` for every word that matches a term pattern in the phrases.

    Words and patterns are joined on a shared literal fragment before the regex is tested. ``^`` and ``$``
    mark word boundaries, so that prefixes and suffixes make selective join keys.
    """
    longest_literal_sql = """array_max(transform(split('^' || word || '$', '[*]'),
                                             piece -> struct(length(piece), piece AS piece))).piece"""
    # Atomic groups commit to the first match of each inner literal, which prevents catastrophic backtracking.
    atomic_groups_sql = "regexp_replace(word, '[*]+([a-z]+)(?=[*])', '(?>.{0,}?$1)')"
    patterns = phrases.vocabulary.rows.selectExpr(
        "word AS pattern",
        f"left({longest_literal_sql}, {_FRAGMENT_LENGTH}) AS fragment",
        f"'^' || regexp_replace({atomic_groups_sql}, '[*]+', '.*') || '$' AS regex",
    )
    words = words.select("word")
    fragments = (
        words.selectExpr("word", f"explode(sequence(1, {_FRAGMENT_LENGTH})) AS letters")
        .filter("letters <= length(word) + 2")
        .selectExpr("*", "explode(sequence(1, length(word) + 3 - letters)) AS start")
        .selectExpr("word", "substr('^' || word || '$', start, letters) AS fragment")
    )
    matches = (
        phrases.vocabulary.derive(patterns)
        .join(fragments, "fragment")
        .filter("word RLIKE regex")
    )
    return matches.select("word", "pattern").distinct()


def _tokens_to_postings(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("doc_id", "word").agg(
        expr("sort_array(collect_list(pos)) AS positions")
    )
