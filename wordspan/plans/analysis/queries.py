"""Queries that analyze the words, phrases and links in the corpus."""

from pyspark.sql import DataFrame, SparkSession

from wordspan.operators import (
    estimates,
    mentions,
    shared_phrases,
    spelling,
    word_statistics,
)
from wordspan.sources.tables import read_corpus_table


def normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spellings that normalize to each indexed word."""
    return word_statistics.normalization_report(read_corpus_table(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the association between adjacent words by lift."""
    return word_statistics.collocations(read_corpus_table(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of index entries and postings, per provider and overall."""
    return estimates.approx_vocabulary_size(
        read_corpus_table(spark, data_dir, "provider"), "provider"
    )


def approx_common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent trigrams using sketches."""
    return estimates.approx_common_phrases(read_corpus_table(spark, data_dir))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest phrases that occur in many files."""
    return shared_phrases.frequent_phrases(read_corpus_table(spark, data_dir))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the long words in the corpus that are connected by single-character edits."""
    return spelling.spelling_families(read_corpus_table(spark, data_dir))


def rank_files_by_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's PageRank in the graph of mentions between files."""
    return mentions.rank_by_mentions(read_corpus_table(spark, data_dir))
