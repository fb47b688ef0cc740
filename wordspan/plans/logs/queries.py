"""Queries on the search log."""

from pyspark.sql import DataFrame, SparkSession

from wordspan.operators import search_log, spelling, tokens
from wordspan.sources import tables


def prepare_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search with its normalized text, terms and validity flag."""
    return tokens.prepare_queries(tables.searches(spark, data_dir))


def replay_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search against the corpus and return its file and match counts."""
    return search_log.replay_searches(
        tables.read_corpus_table(spark, data_dir), tables.searches(spark, data_dir)
    )


def explain_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zero-result phrase with its search count and the reason it has no matches."""
    return search_log.explain_misses(
        tables.read_corpus_table(spark, data_dir), tables.searches(spark, data_dir)
    )


def longest_partial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest matching subphrase of each zero-result phrase."""
    return search_log.longest_partial_match(
        tables.read_corpus_table(spark, data_dir), tables.searches(spark, data_dir)
    )


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed word for each out-of-vocabulary search term."""
    return spelling.suggest_spelling(
        tables.read_corpus_table(spark, data_dir), tables.searches(spark, data_dir)
    )


def store_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles by store and query length."""
    return search_log.store_latency_percentiles(
        tables.searches(spark, data_dir, "store", "elapsed_ms")
    )
