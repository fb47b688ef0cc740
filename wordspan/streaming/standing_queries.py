"""Standing phrase queries, matched against text as it arrives."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import matches_to_hits, find_matches
from wordspan.operators.token_search import group_readings, match_readings
from wordspan.operators.tokens import normalize_words
from wordspan.scaling.joins import Lookup
from wordspan.sources.folders import BatchTable
from wordspan.streaming import sinks


@dataclass(frozen=True)
class PhraseAlertsTable:
    """A table at ``location`` with an alert for each document upsert that matches a standing query.

    ``remember_for`` limits how long deduplication state is retained; see :func:`sinks.without_repeats`.
    """

    spark: SparkSession
    location: str
    remember_for: str | None = None

    def start(
        self,
        changes: DataFrame,
        queries: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start matching ``queries`` against the upserts in a change stream, deduplicated by ``change_id``."""
        phrases = PhraseSet.of(queries)
        change_columns = ["change_id", "doc_id", "changed_at"]

        def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
            hits = matches_to_hits(
                find_matches(batch_df, phrases, ["change_id"]), change_columns
            )
            self._table.add(phrases.answer(hits), batch_id)

        upserts = sinks.without_repeats(
            changes.filter("NOT is_deleted"), "change_id", self.remember_for
        )
        return sinks.start_batches(
            upserts.select(*change_columns, "body"),
            self.location,
            append_alerts,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read all alerts."""
        return self._table.read()

    @cached_property
    def _table(self) -> BatchTable:
        schema = "change_id bigint, query_id bigint, doc_id string, changed_at timestamp, positions array<int>"
        return BatchTable(self.spark, self.location, schema)


@dataclass(frozen=True)
class TokenMatchesTable:
    """A table at ``location`` of phrase matches in documents that arrive token by token, in any order.

    The state store holds the tokens relevant to any query, keyed by document and passage. Each micro-batch
    searches only the passages it updated. The state depends on the queries, so a different query set requires
    a new location.

    By default state is retained indefinitely, so late tokens are never lost. With ``remember_seconds``, it is
    kept in sliding windows that expire, and a match is found if its tokens arrive within that many seconds of one
    another. Arrival time is the stream's ``received_at`` column if present, otherwise processing time.
    """

    spark: SparkSession
    location: str
    remember_seconds: int | None = None

    def start(
        self, tokens: DataFrame, queries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a ``doc_id, pos, token`` stream, appending each match once all its tokens have arrived."""
        phrases = PhraseSet.of(queries)

        def append_new_matches(updated_passages: DataFrame, batch_id: int) -> None:
            matches = phrases.answer(
                match_readings(updated_passages, phrases, ["doc_id", "period"])
            ).drop("offset", "period")
            existing_matches = Lookup.of(
                updated_passages.select("doc_id").distinct()
            ).join(self.read(), "doc_id", "left_semi")
            self._table.add(
                matches.subtract(existing_matches.select(matches.columns)), batch_id
            )

        passages = self._passages(normalize_words(tokens), phrases)
        return sinks.start_batches(
            passages, self.location, append_new_matches, trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the distinct matches as ``query_id, doc_id, pos``."""
        return self._table.read()

    def _passages(self, words: DataFrame, phrases: PhraseSet) -> DataFrame:
        if self.remember_seconds is None:
            return group_readings(words, phrases).selectExpr("*", "0L AS period")
        if "received_at" not in words.columns:
            words = words.withColumn("received_at", current_timestamp())
        slide_duration = f"{self.remember_seconds} seconds"
        sliding_window = window(
            "received_at", f"{2 * self.remember_seconds} seconds", slide_duration
        )
        passages = group_readings(
            words.withWatermark("received_at", slide_duration), phrases, sliding_window
        )
        return passages.withColumn("period", unix_seconds("window.start"))

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.spark, self.location, "query_id bigint, doc_id string, pos int"
        )
