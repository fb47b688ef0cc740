"""Queries for document search and result presentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordspan.functions import utc
from wordspan.operators import (
    estimates,
    evaluation,
    query_modes,
    result_pages,
    text_search,
)
from wordspan.sources import tables


def search_phrase(
    spark: SparkSession, data_dir: str, phrase: str = "of the"
) -> DataFrame:
    """Return every start position of a phrase in the ``documents`` table."""
    return text_search.search_phrase(
        tables.read_documents_table(spark, data_dir), phrase
    )


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the ``documents`` table for every passage in the ``benchmark`` table."""
    return text_search.search_phrases(
        tables.read_documents_table(spark, data_dir), _passages(spark, data_dir)
    )


def match_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that contain all terms of a saved query, at any position and in any order."""
    return query_modes.match_all_terms(*_read_corpus_and_queries(spark, data_dir))


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries as boolean searches, with ``OR`` for alternatives and a leading ``-`` for exclusion."""
    return query_modes.search_boolean(*_read_corpus_and_queries(spark, data_dir))


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files where all terms of a saved query occur close together, with the shortest matching span."""
    return query_modes.search_proximity(*_read_corpus_and_queries(spark, data_dir))


def search_phrase_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries, treating numbers and symbols inside them as single-word wildcards."""
    return query_modes.search_phrase_with_gaps(
        *_read_corpus_and_queries(spark, data_dir)
    )


def search_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries that have a ``*`` wildcard in a term."""
    return query_modes.search_wildcard(*_read_corpus_and_queries(spark, data_dir))


def hit_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original text and file position of each saved query match."""
    return result_pages.hit_snippets(*_read_corpus_and_queries(spark, data_dir))


def top_phrase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten files by hit count for each saved query, with the total number of matching files."""
    return result_pages.top_phrase_hits(*_read_corpus_and_queries(spark, data_dir))


def suggest_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that most often follow each saved query."""
    return result_pages.suggest_next_word(*_read_corpus_and_queries(spark, data_dir))


def facet_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet each saved query's hits by provider, subject and year."""
    corpus = tables.read_corpus_table(
        spark, data_dir, "provider", "subject", "modified_at"
    )
    facets = {
        "provider": col("provider"),
        "subject": col("subject"),
        "year": utc.year("modified_at"),
    }
    return result_pages.facet_hits(
        corpus, tables.read_saved_queries(spark, data_dir), facets
    )


def estimate_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of matching files for each saved query."""
    return estimates.estimate_hit_counts(*_read_corpus_and_queries(spark, data_dir))


def evaluate_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of phrase search and all-terms search against the relevance labels."""
    labels = tables.read_table(spark, data_dir, "relevance_labels")
    return evaluation.evaluate_search(
        *_read_corpus_and_queries(spark, data_dir), labels
    )


def _read_corpus_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read_corpus_table(spark, data_dir), tables.read_saved_queries(
        spark, data_dir
    )


def _passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "benchmark").toDF(
        "query_id", "query_text"
    )
