"""Queries that stream all available rows of a source table and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from wordspan.plans import archive
from wordspan.scaling.workspace import new_temp_path
from wordspan.sources import filesystem
from wordspan.sources.tables import read_corpus_table, read_saved_queries, stream_table
from wordspan.sources.text_files import publish_corpus
from wordspan.streaming.live_index import LiveIndex
from wordspan.streaming.searches import (
    DailyPhraseCountsTable,
    SearchResultsTable,
    StoreTimingsTable,
)
from wordspan.streaming.standing_queries import PhraseAlertsTable, TokenMatchesTable


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live index from the file change stream."""
    index = LiveIndex(spark, new_temp_path(spark, "live-index"))
    index.start(stream_table(spark, data_dir, "file_changes")).awaitTermination()
    return index.read()


def stream_phrase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every file save that matches a saved query."""
    alerts = PhraseAlertsTable(spark, new_temp_path(spark, "alerts"))
    alerts.start(
        stream_table(spark, data_dir, "file_changes"),
        read_saved_queries(spark, data_dir),
    ).awaitTermination()
    return alerts.read()


def stream_token_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the saved queries against the token feed."""
    matches = TokenMatchesTable(spark, new_temp_path(spark, "token-matches"))
    matches.start(
        stream_table(spark, data_dir, "token_feed"), read_saved_queries(spark, data_dir)
    ).awaitTermination()
    return matches.read()


def stream_answer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged search against the collection."""
    results = SearchResultsTable(spark, new_temp_path(spark, "answers"))
    searches = stream_table(spark, data_dir, "search_log")
    results.start(searches, archive.collection(spark, data_dir)).awaitTermination()
    return results.read()


def stream_store_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load and query times per store and hour."""
    timings = StoreTimingsTable(spark, new_temp_path(spark, "timings"))
    timings.start(stream_table(spark, data_dir, "search_log")).awaitTermination()
    return timings.read()


def stream_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most searched phrases per day."""
    phrase_counts = DailyPhraseCountsTable(spark, new_temp_path(spark, "daily-phrases"))
    phrase_counts.start(stream_table(spark, data_dir, "search_log")).awaitTermination()
    return phrase_counts.top()
