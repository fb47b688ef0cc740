"""Search log analysis: hit counts, zero-result diagnostics and latency percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, expr, isnotnull, least, lit, size

from wordspan.functions import text
from wordspan.operators.containment import (
    find_contained_by_witness,
    find_contained_blockwise,
)
from wordspan.operators.document_counts import count_query_hits, count_candidate_phrases
from wordspan.operators.phrase_filter import MAX_PREFIX_TERMS, PhraseFilter
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import (
    split_into_passages,
    find_matches,
    passage_stride,
)
from wordspan.scaling.joins import Lookup
from wordspan.scaling.ordering import compute_running_totals
from wordspan.scaling.workspace import materialize

LONG_QUERY_TERMS = 8

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# For up to this many terms, linear scans of a document's words are cheaper than building a hash set once.
_SCANNED_TERMS = 8

# Scanning costs O(term sets * documents * words), so cap the number of term sets and the words per document.
_SCANNED_SETS = 1 << 14
_SCANNED_WORDS = 1 << 10


def valid_elapsed_ms() -> Column:
    """Return ``elapsed_ms`` if it is finite and non-negative, otherwise null."""
    return expr(
        "IF(elapsed_ms >= 0 AND elapsed_ms < double('Infinity'), elapsed_ms, NULL)"
    )


def store_latency_percentiles(searches: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per store and term count."""
    term_count = least(size(text.terms("query_text")), lit(LONG_QUERY_TERMS))
    return (
        searches.filter(isnotnull("store") & isnotnull(valid_elapsed_ms()))
        .groupBy("store", term_count.alias("term_count"))
        .agg(
            expr("count(*) AS searches"),
            expr(
                f"percentile_approx(elapsed_ms, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS ms"
            ),
        )
        .selectExpr(
            "store",
            "term_count",
            "searches",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )


def replay_searches(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return every search with its ``term_count``, ``doc_count`` and ``match_count``; misses get zero hit counts."""
    phrases = PhraseSet.of_many(
        searches.withColumn("term_count", size(text.terms("query_text")))
    )
    return count_query_hits(documents, phrases)


def explain_misses(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the searched phrases that have no matches, with their rarest term and a ``reason``.

    The reason is ``unknown_term`` if a term occurs in no document, ``never_together`` if no single document
    contains all terms, and ``not_adjacent`` otherwise.
    """
    phrases = PhraseSet.of_many(searches)
    matched_phrases = phrases.table.derive(
        count_candidate_phrases(documents.select("doc_id", "body"), phrases)
        .select("phrase")
        .distinct()
    )
    doc_words = materialize(
        documents.select("doc_id", array_distinct(text.terms("body")).alias("words"))
    )
    term_stats = phrases.keep_wanted(
        doc_words.selectExpr(
            "doc_id", "size(words) AS richness", "explode_outer(words) AS word"
        )
        .groupBy("word")
        .agg(
            expr("count(*) AS frequency"),
            expr("max_by(xxhash64(doc_id), richness) AS witness"),
        )
    )
    misses = materialize(
        phrases.vocabulary.derive(term_stats)
        .join(
            matched_phrases.join(phrases.word_uses(), "phrase", "left_anti"),
            "word",
            "left",
        )
        .fillna({"frequency": 0})
        .groupBy("phrase", "askers")
        .agg(
            expr(
                "sort_array(collect_list(struct(frequency, word, witness))) AS by_rarity"
            )
        )
        .selectExpr(
            "phrase",
            "askers",
            "concat_ws(' ', by_rarity.word) AS term_set",
            "by_rarity[0] AS rarest",
        )
    )
    in_vocab_sets = (
        misses.filter("rarest.frequency > 0")
        .select("term_set", "rarest.witness")
        .distinct()
    )
    cooccurring_sets = _find_cooccurring_term_sets(
        phrases.table.derive(
            in_vocab_sets.selectExpr("*", "split(term_set, ' ') AS terms")
        ),
        doc_words,
    )
    return (
        phrases.table.derive(
            cooccurring_sets.selectExpr("term_set", "true AS is_together")
        )
        .join(misses, "term_set", "left")
        .selectExpr(
            "phrase",
            "askers AS searches",
            """CASE WHEN rarest.frequency = 0 THEN 'unknown_term'
                    WHEN is_together THEN 'not_adjacent'
                    ELSE 'never_together' END AS reason""",
            "rarest.word AS rarest_term",
            "int(rarest.frequency) AS rarest_frequency",
        )
    )


def _find_cooccurring_term_sets(term_sets: Lookup, doc_words: DataFrame) -> DataFrame:
    """Return each ``term_set`` whose ``terms``, sorted rarest first, all occur in the ``words`` of one document.

    One matching document is enough, so each set is first checked against its ``witness``: the document with the
    most distinct words among those containing its rarest term. This nearly always succeeds for common words.
    If few sets remain, they are broadcast and checked against the short documents that contain their two rarest
    terms. Long documents, or all documents if many sets remain, are checked blockwise using sorted postings.
    """
    term_checks = [
        f"(size(terms) <= {i} OR array_contains(words, get(terms, {i})))"
        for i in range(1, _SCANNED_TERMS)
    ]
    overflow_check = (
        f"(size(terms) <= {_SCANNED_TERMS} OR size(array_except(terms, words)) = 0)"
    )
    contains_other_terms = " AND ".join([*term_checks, overflow_check])

    is_short = size("words") <= _SCANNED_WORDS
    short_docs = doc_words.filter(is_short)
    long_docs = doc_words.filter(~is_short)
    witness_candidates = term_sets.join(
        short_docs.selectExpr("xxhash64(doc_id) AS witness", "words"), "witness"
    )
    witness_matches = witness_candidates.filter(
        f"{contains_other_terms} AND array_contains(words, terms[0])"
    ).select("term_set")
    matched_sets = materialize(
        witness_matches.union(find_contained_by_witness(term_sets.rows, long_docs))
    )
    remaining_sets = term_sets.derive(matched_sets).join(
        term_sets.rows, "term_set", "left_anti"
    )
    sets_by_pair = Lookup.of(
        remaining_sets.selectExpr(
            "term_set", "terms", "substring_index(term_set, ' ', 2) AS pair"
        )
    )
    if not sets_by_pair.is_small or sets_by_pair.rows.count() > _SCANNED_SETS:
        return (
            find_contained_blockwise(sets_by_pair.rows, doc_words)
            .union(matched_sets)
            .distinct()
        )

    matched_sets = matched_sets.union(
        materialize(find_contained_blockwise(sets_by_pair.rows, long_docs))
    )
    pairs = sets_by_pair.derive(
        sets_by_pair.rows.selectExpr(
            "pair", "terms[0] AS anchor", "get(terms, 1) AS second"
        ).distinct()
    )
    anchors = short_docs.selectExpr("*", "explode_outer(words) AS anchor")
    candidate_docs = pairs.join(anchors, "anchor")
    candidate_docs = candidate_docs.filter(
        "second IS NULL OR array_contains(words, second)"
    ).drop("anchor", "second")
    scan_matches = sets_by_pair.join(candidate_docs, "pair").filter(
        contains_other_terms
    )
    return scan_matches.select("term_set").union(matched_sets).distinct()


def longest_partial_match(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """For each searched phrase with no matches, find its longest contiguous subphrase that occurs in the corpus.

    Returns ``phrase, best_part, part_terms, doc_count``; ties go to the leftmost subphrase. All phrase suffixes
    are sorted together with the corpus excerpts that share a prefix with one. Each suffix is then adjacent to the
    excerpt with the longest common prefix, which avoids enumerating all subphrases or all suffix-excerpt pairs.
    """
    phrases = PhraseSet.of_many(searches)
    suffixes = phrases.table.rows.selectExpr(
        "phrase", "terms", "explode(sequence(1, size(terms))) AS first"
    ).selectExpr("phrase", "first", "slice(terms, first, size(terms)) AS tail")
    sorted_df = compute_running_totals(
        suffixes.selectExpr(
            "concat_ws(' ', tail) AS run", "phrase", "first", "0 AS excerpt_no"
        ).unionByName(
            _extract_candidate_excerpts(
                documents, suffixes, phrases.longest
            ).selectExpr("run", "1 AS excerpt_no"),
            allowMissingColumns=True,
        ),
        ["run", "phrase"],
        ["excerpt_no"],
    )
    excerpts = sorted_df.filter("phrase IS NULL").selectExpr(
        "excerpt_no", "run AS excerpt"
    )
    term_matches_sql = (
        "zip_with(split(run, ' '), split(excerpt, ' '), (term, word) -> term <=> word)"
    )
    longest_subphrases = materialize(
        sorted_df.filter("phrase IS NOT NULL")
        .selectExpr(
            "run",
            "phrase",
            "first",
            "explode(array(excerpt_no, excerpt_no + 1)) AS excerpt_no",
        )
        .join(excerpts.hint("merge"), "excerpt_no")
        .selectExpr(
            "phrase",
            "first",
            f"int(array_position({term_matches_sql} || array(false), false)) - 1 AS part_terms",
        )
        .groupBy("phrase")
        .agg(expr("min(struct(-part_terms, first, part_terms)) AS best"))
        .selectExpr(
            "phrase AS whole",
            "concat_ws(' ', slice(split(phrase, ' '), best.first, best.part_terms)) AS best_part",
            "best.part_terms",
        )
        .filter("part_terms > 0 AND best_part != whole")
    )
    subphrases = PhraseSet.of_many(longest_subphrases, col("best_part"))
    return count_query_hits(documents, subphrases).selectExpr(
        "whole AS phrase", "best_part", "part_terms", "doc_count"
    )


def _extract_candidate_excerpts(
    documents: DataFrame, suffixes: DataFrame, max_terms: int
) -> DataFrame:
    """Return the distinct corpus excerpts, as ``run``, that could have the longest common prefix with a suffix.

    Excerpts are occurrences of a suffix's first few terms. A prefix of ``MAX_PREFIX_TERMS`` terms is extended with
    the following text, up to the length of the longest suffix with that prefix. Extra or longer excerpts do not
    affect the result, so prefixes too numerous to broadcast are only checked against an approximate filter, with
    the excerpt length rounded up to a power of two.
    """
    prefix_df = suffixes.selectExpr(
        "tail",
        f"explode(sequence(1, least(size(tail), {MAX_PREFIX_TERMS}))) AS seed_terms",
    )
    prefixes = PhraseSet.of_many(
        prefix_df,
        expr("concat_ws(' ', slice(tail, 1, seed_terms))"),
        expr(
            f"max(IF(seed_terms = {MAX_PREFIX_TERMS}, size(tail) - seed_terms, 0)) AS lookahead"
        ),
    )
    length_sql = "IF(lookahead = 0, size(terms), shiftleft(1, length(bin(size(terms) + lookahead - 1))))"
    prefix_filter = (
        None
        if prefixes.table.is_small
        else PhraseFilter.of(prefixes.table.rows, f"least({length_sql}, {max_terms})")
    )
    if prefix_filter:
        candidates = prefix_filter.runs(
            split_into_passages(documents.select("body"), max_terms - 1),
            passage_stride(max_terms - 1),
        )
        return candidates.selectExpr(
            "concat_ws(' ', slice(words, index + 1, length)) AS run"
        ).distinct()
    matches = find_matches(
        documents, prefixes, lookahead=max(max_terms - MAX_PREFIX_TERMS, 0)
    )
    return matches.selectExpr(
        "concat_ws(' ', phrase, slice(following, 1, lookahead)) AS run"
    ).distinct()
