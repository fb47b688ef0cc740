"""A live index maintained incrementally from a stream of document upserts and deletes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordspan import schemas
from wordspan.operators.changes import latest_changes
from wordspan.operators.indexing import build_document_postings
from wordspan.scaling.workspace import materialize
from wordspan.sources.folders import VersionedTable
from wordspan.streaming import sinks


@dataclass(frozen=True)
class LiveIndex:
    """A postings table at ``location`` that reflects the latest change to each document.

    In addition to its postings, each document has a version row with a null word that records its latest change.
    That row remains as a tombstone after a delete, so a late-arriving older change never overwrites a newer one.
    """

    spark: SparkSession
    location: str

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start applying a stream of changes, resuming from the last checkpoint."""
        return sinks.start_batches(
            changes,
            self.location,
            lambda batch_df, _: self.apply(batch_df),
            trigger_interval,
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch of changes, ignoring any that are not newer than the stored version."""
        stored_versions = (
            self._table.read()
            .filter("is_version")
            .selectExpr("doc_id", "(changed_at, change_id) AS stored")
        )
        newer_changes = materialize(
            latest_changes(changes)
            .join(stored_versions, "doc_id", "left")
            .filter("stored IS NULL OR (changed_at, change_id) > stored")
        )
        version_columns = ["doc_id", "changed_at", "change_id"]
        postings = build_document_postings(
            newer_changes.filter("NOT is_deleted").selectExpr(
                *version_columns, "false AS is_version", "body"
            )
        )
        version_rows = newer_changes.selectExpr(*version_columns, "true AS is_version")
        sinks.upsert(
            self._table,
            postings.unionByName(version_rows, allowMissingColumns=True),
            newer_changes.select("doc_id"),
        )

    def read(self) -> DataFrame:
        """Read the current postings, each with the ``change_id`` that produced it."""
        return (
            self._table.read()
            .filter("NOT is_version")
            .select("word", "doc_id", "positions", "change_id")
        )

    @cached_property
    def _table(self) -> VersionedTable:
        schema = f"{schemas.POSTINGS_SCHEMA}, changed_at timestamp, change_id bigint, is_version boolean"
        return VersionedTable(
            self.spark, self.location, schema, partition_by=["is_version"]
        )
