"""Word and phrase search over postings, independent of the storage format.

The query terms' postings are grouped by document in a single shuffle, so each posting is shuffled once no
matter how many queries use it. Each phrase is then matched locally against the documents that contain its
anchor term. Postings may be duplicated or unsorted, but must have a non-null document id and non-null
positions, as returned by :func:`get_valid_postings`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, expr

from wordspan.functions import text
from wordspan.operators.indexing import merge_postings, get_valid_postings
from wordspan.operators.phrase_set import PhraseSet
from wordspan.scaling.joins import Lookup, share_out
from wordspan.schemas import document_key_columns

# SQL template that concatenates one word's positions across the postings in ``held``.
_MERGED_POSITIONS_SQL = "flatten(filter(held, posting -> posting.word = {}).positions)"


def lookup_words(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """Filter index entries or postings to a small set of words, using a predicate that can be pushed down."""
    return index.filter(text.is_one_of("word", words))


def lookup_terms(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the index entries for all query terms, with the number of queries using each term (``searches``)."""
    return (
        get_query_terms(queries).join(index, "word").select(*index.columns, "searches")
    )


def get_query_terms(queries: DataFrame) -> Lookup:
    """Return each distinct query term (``word``) with the number of queries that contain it (``searches``)."""
    terms = queries.select(
        explode(array_distinct(text.terms("query_text"))).alias("word")
    )
    return Lookup.of(terms.groupBy("word").agg(expr("count(*) AS searches")))


def prune_by_rarest_term(index: DataFrame, phrase: str) -> DataFrame:
    """Return the valid postings of only the documents that contain the phrase's rarest term.

    This costs a document frequency lookup and a scan of one posting list. In a large index it avoids shuffling
    the postings of a common word like ``the``. An incorrect stored frequency affects performance, but not results.
    """
    counts = (
        lookup_words(index, text.parse_query_terms(phrase))
        .groupBy("word")
        .agg(F.sum("doc_frequency").alias("docs"))
    )
    rarest = [row.word for row in counts.orderBy("docs", "word").take(1)]
    candidate_docs = Lookup.of(
        get_valid_postings(lookup_words(index, rarest)).select(
            *document_key_columns(index)
        )
    )
    return candidate_docs.join(
        get_valid_postings(index), document_key_columns(index), "left_semi"
    )


def search_term(postings: DataFrame, term: str) -> DataFrame:
    """Return the documents that contain a word, with all of its ``positions``."""
    return search_phrase(postings, "".join(text.parse_query_terms(term)))


def search_phrase(postings: DataFrame, phrase: str) -> DataFrame:
    """Return the documents that contain a phrase, with its start ``positions``."""
    terms = text.parse_query_terms(phrase)
    starts_sql = _phrase_starts_sql(
        f"split('{' '.join(terms)}', ' ')", _MERGED_POSITIONS_SQL
    )
    candidates = _group_postings_by_document(lookup_words(postings, terms)).filter(
        f"size(held) >= {len(set(terms))}"
    )
    return candidates.selectExpr(*document_key_columns(postings), starts_sql)


def search_phrases(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the hits for each query: query id, document key and start ``positions`` in ascending order."""
    phrases = PhraseSet.of(queries)
    return phrases.answer(find_phrase_hits(phrases.keep_wanted(postings), phrases))


def find_phrase_hits(postings: DataFrame, phrases: PhraseSet) -> DataFrame:
    """Return the hits for each distinct ``phrase``."""
    return match_grouped_postings(
        _group_postings_by_document(postings), phrases, document_key_columns(postings)
    )


def match_grouped_postings(
    documents: DataFrame, phrases: PhraseSet, key_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`find_phrase_hits`, for postings already grouped by ``key_cols`` into the ``held`` array."""
    candidates = match_documents_with_all_terms(
        _merge_positions_by_word(documents, key_cols), phrases, key_cols
    )
    return candidates.selectExpr(
        "phrase",
        *key_cols,
        _phrase_starts_sql("terms", "lists[array_position(words, {}) - 1]"),
    )


def match_documents_with_all_terms(
    documents: DataFrame, phrases: PhraseSet, key_cols: Sequence[str]
) -> DataFrame:
    """Join each document to the phrases whose terms all appear in its distinct ``words``."""
    anchors = documents.selectExpr("*", "explode_outer(words) AS anchor")
    return (
        phrases.anchored()
        .join_exploded(anchors, "anchor", documents, key_cols)
        .filter(
            "array_contains(words, runner_up) AND (size(terms) <= 2 OR size(array_except(terms, words)) = 0)"
        )
    )


def gather_terms(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query, return the documents that contain any of its terms, with the matched ``term_positions``."""
    term_sets = PhraseSet.of(queries, text.term_set("query_text"))
    key_cols = document_key_columns(postings)
    # Partition by document first, so postings fan out to their queries after the shuffle rather than before it.
    term_postings = merge_postings(
        share_out(term_sets.keep_wanted(postings), *key_cols)
    )
    term_positions = expr(
        "sort_array(collect_list(struct(word, positions))) AS term_positions"
    )
    return term_sets.answer(
        term_sets.uses.join(term_postings, "word")
        .groupBy(*key_cols, "phrase")
        .agg(term_positions)
    )


def find_all_terms_hits(postings: DataFrame, term_sets: PhraseSet) -> DataFrame:
    """Return the documents with all terms of each ``phrase``, with ``term_positions``. Expects merged postings."""
    key_cols = document_key_columns(postings)
    documents = _group_postings_by_document(postings).selectExpr(
        "*", "held.word AS words"
    )
    return match_documents_with_all_terms(documents, term_sets, key_cols).selectExpr(
        "phrase",
        *key_cols,
        "sort_array(filter(held, posting -> array_contains(terms, posting.word))) AS term_positions",
    )


def group_postings(postings: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group postings by ``key_cols`` into the ``held`` array."""
    return postings.groupBy(*key_cols).agg(
        expr("collect_set(struct(word, positions)) AS held")
    )


def _group_postings_by_document(postings: DataFrame) -> DataFrame:
    return group_postings(postings, document_key_columns(postings))


def _merge_positions_by_word(
    documents: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Replace ``held`` with its distinct ``words`` and their position ``lists``, merging duplicate words."""
    merged_lists_sql = (
        f"transform(words, word -> {_MERGED_POSITIONS_SQL.format('word')})"
    )
    return documents.selectExpr("*", "array_distinct(held.word) AS words").selectExpr(
        *key_cols,
        "words",
        f"IF(size(words) = size(held), held.positions, {merged_lists_sql}) AS lists",
    )


def _phrase_starts_sql(terms_sql: str, positions_template: str) -> str:
    """Build SQL that emits one row with the start ``positions`` of the ``terms_sql`` array, or no row if none match.

    ``positions_template`` is the SQL template for a word's positions. Partial matches advance one position per term.
    """
    return f"""explode(filter(array(aggregate(
        slice({terms_sql}, 2, size({terms_sql})),
        {positions_template.format(f"{terms_sql}[0]")},
        (ends, term) -> IF(size(ends) = 0,
                           ends,
                           array_intersect({positions_template.format("term")}, transform(ends, pos -> try_add(pos, 1)))),
        ends -> sort_array(IF(size({terms_sql}) = 1,
                              array_distinct(ends),
                              transform(ends, pos -> pos - (size({terms_sql}) - 1))))
    )), starts -> size(starts) > 0)) AS positions"""
