"""Queries that train and apply a model. Supervised models hold out a fifth of the data for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wordspan.learning import clusters, related_words, relevance, search_time, subjects
from wordspan.sources import tables


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus into 12 clusters by vocabulary."""
    return clusters.cluster_documents(tables.read_corpus_table(spark, data_dir))


def learn_to_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the labeled files for every fifth query with a model trained on the other queries' relevance labels."""
    return relevance.learn_to_rank(
        tables.read_corpus_table(spark, data_dir),
        tables.read_saved_queries(spark, data_dir),
        tables.read_table(spark, data_dir, "relevance_labels"),
        held_out=expr("query_id % 5 = 0"),
    )


def predict_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subject of each unlabeled file and each labeled file in the holdout set."""
    corpus = tables.read_corpus_table(spark, data_dir, "subject")
    needs_prediction = expr("subject IS NULL OR length(doc_id) % 5 = 0")
    return subjects.predict_subjects(
        corpus.filter(~needs_prediction), corpus.filter(needs_prediction)
    )


def predict_search_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both stores' latency for every fifth search with a model trained on the other searches."""
    searches = tables.searches(spark, data_dir, "store", "elapsed_ms")
    return search_time.predict_search_time(
        tables.read_corpus_table(spark, data_dir), searches, expr("search_id % 5 = 0")
    )


def learn_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five words used in similar contexts for each word that co-occurs with another."""
    return related_words.learn_related_words(tables.read_corpus_table(spark, data_dir))
