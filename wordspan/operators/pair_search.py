"""Phrase search that uses the word-pair index to avoid reading the longest posting lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wordspan.functions import text
from wordspan.operators.index_search import find_phrase_hits
from wordspan.operators.phrase_set import PhraseSet

# Each term's lookup key is the pair starting at that term if the pair is indexed, and otherwise the term itself.
# The last term needs no lookup if it is already covered by an indexed pair.
_LOOKUP_KEYS_SQL = """concat_ws(' ', transform(terms, (term, i) -> CASE
    WHEN i < size(terms) - 1 THEN IF(arrays_overlap(slice(terms, i + 1, 2), common), term || '_' || terms[i + 1], term)
    WHEN i = 0 THEN term
    WHEN NOT arrays_overlap(slice(terms, i, 2), common) THEN term END))"""


def search_with_pairs(
    postings: DataFrame, pairs: DataFrame, common_words: list[str], queries: DataFrame
) -> DataFrame:
    """Return the hits for each query, using a common word's own postings only for single-word queries.

    ``pairs`` is the word-pair index for ``common_words``, built from the same documents as ``postings``.
    """
    common_words_col = lit(common_words).cast("array<string>")
    rewritten_queries = (
        queries.withColumns(
            {"terms": text.terms("query_text"), "common": common_words_col}
        )
        .withColumn("query_text", expr(_LOOKUP_KEYS_SQL))
        .drop("terms", "common")
    )
    phrases = PhraseSet.of(rewritten_queries, col("query_text"))
    if phrases.words is not None:
        # Filters on the two word columns can be pushed down, but a filter on their concatenation cannot.
        pair_words = sorted(
            {word for key in phrases.words if "_" in key for word in key.split("_")}
        )
        pairs = pairs.filter(
            text.is_one_of("first_word", pair_words)
            & text.is_one_of("second_word", pair_words)
        )
    pair_postings = pairs.selectExpr(
        "first_word || '_' || second_word AS word", "doc_id", "positions"
    )
    return phrases.answer(
        find_phrase_hits(
            phrases.keep_wanted(postings.unionByName(pair_postings)), phrases
        )
    )
