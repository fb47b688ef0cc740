"""Streaming jobs that run incoming searches and track search load and phrase popularity.

Searches are deduplicated by ``search_id``, and late events are never dropped. This keeps every ``search_id`` in the
state store unless ``remember_for`` limits retention; see :func:`sinks.without_repeats`.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from wordspan.functions import text, utc
from wordspan.operators.indexing import get_valid_postings, unnest_positions
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.search_log import valid_elapsed_ms
from wordspan.operators.text_search import count_hits
from wordspan.operators.token_search import find_token_matches
from wordspan.scaling.joins import share_out
from wordspan.scaling.ordering import top_n_per_group
from wordspan.schemas import document_key_columns
from wordspan.sources.collection import Collection
from wordspan.sources.folders import BatchTable, VersionedTable
from wordspan.streaming import sinks


@dataclass(frozen=True)
class SearchResultsTable:
    """A table at ``location`` with the hit counts of every search."""

    spark: SparkSession
    location: str
    remember_for: str | None = None

    def start(
        self,
        searches: DataFrame,
        collection: Collection,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start running each micro-batch of searches against the collection's contents at that time."""

        def append_results(batch_df: DataFrame, batch_id: int) -> None:
            phrases = PhraseSet.of(
                batch_df.withColumn("is_valid", text.is_valid_query("query_text"))
            )
            postings = get_valid_postings(phrases.keep_wanted(collection.read()))
            matches = find_token_matches(
                unnest_positions(share_out(postings, *document_key_columns(postings))),
                phrases,
            )
            counts = count_hits(matches).withColumnRenamed("doc_count", "hit_count")
            self._table.add(phrases.answer_counts(counts), batch_id)

        unique_searches = sinks.without_repeats(
            searches, "search_id", self.remember_for
        ).select("search_id", "query_text")
        return sinks.start_batches(
            unique_searches, self.location, append_results, trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the search results. ``hit_count`` is the number of matching documents across all segments."""
        return self._table.read()

    @cached_property
    def _table(self) -> BatchTable:
        schema = (
            "search_id bigint, is_valid boolean, hit_count bigint, match_count bigint"
        )
        return BatchTable(self.spark, self.location, schema)


@dataclass(frozen=True)
class StoreTimingsTable:
    """A table at ``location`` with search volume and latency per store and UTC hour."""

    spark: SparkSession
    location: str
    remember_for: str | None = None

    def start(
        self, searches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting the hourly aggregates affected by each micro-batch of searches."""
        hourly_stats = (
            sinks.without_repeats(searches, "search_id", self.remember_for)
            .withColumn("ms", valid_elapsed_ms())
            .groupBy(utc.hour_start("searched_at").alias("hour_start"), "store")
            .agg(
                expr("count(*) AS searches"),
                expr("count(ms) AS timed_searches"),
                expr("avg(ms) AS mean_ms"),
                expr("max(ms) AS max_ms"),
            )
        )
        return sinks.start_upserts(
            hourly_stats, self._table, ["hour_start", "store"], trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the hourly aggregates. Only searches with a finite, non-negative latency count as timed."""
        return self._table.read()

    @cached_property
    def _table(self) -> VersionedTable:
        schema = (
            "hour_start timestamp, store string, searches bigint, timed_searches bigint,"
            " mean_ms double, max_ms double"
        )
        return VersionedTable(self.spark, self.location, schema)


@dataclass(frozen=True)
class DailyPhraseCountsTable:
    """A table at ``location`` with search counts per phrase and UTC day."""

    spark: SparkSession
    location: str
    remember_for: str | None = None

    def start(
        self, searches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting the daily counts affected by each micro-batch of searches."""
        day = utc.day("searched_at").alias("search_day")
        phrase = text.phrase("query_text").alias("phrase")
        counts = (
            sinks.without_repeats(
                searches.filter(text.has_terms("query_text")),
                "search_id",
                self.remember_for,
            )
            .groupBy(day, phrase)
            .agg(expr("count(*) AS searches"))
        )
        return sinks.start_upserts(
            counts, self._table, ["search_day", "phrase"], trigger_interval
        )

    def read(self) -> DataFrame:
        """Read all daily phrase counts."""
        return self._table.read()

    def top(self, limit: int = 10) -> DataFrame:
        """Return the ``limit`` most searched phrases per day, ranked by ``phrase_rank``."""
        top_phrases = top_n_per_group(
            self.read(),
            ["search_day"],
            [desc("searches"), "phrase"],
            limit,
            "phrase_rank",
        )
        return top_phrases.select("search_day", "phrase_rank", "phrase", "searches")

    @cached_property
    def _table(self) -> VersionedTable:
        schema = "search_day date, phrase string, searches bigint"
        return VersionedTable(self.spark, self.location, schema)
