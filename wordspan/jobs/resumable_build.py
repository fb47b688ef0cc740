"""An index build that can be interrupted at any point and resumed without recomputing committed shards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordspan import schemas
from wordspan.operators.indexing import build_document_postings
from wordspan.sources import folders
from wordspan.sources.folders import BatchTable, VersionedTable


class UnfinishedBuildError(RuntimeError):
    """Raised when the index is read before all of its shards have been written."""


@dataclass(frozen=True)
class ResumableBuild:
    """Builds flat postings at ``location``, one document shard at a time.

    The first run writes a snapshot of the documents, partitioned by shard. Each shard can then be read without
    rescanning the corpus, and later runs index the same snapshot even if the source has changed.
    """

    spark: SparkSession
    location: str

    def run(
        self, documents: DataFrame, shard_count: int, max_shards: int | None = None
    ) -> list[int]:
        """Index the missing shards and return their shard numbers.

        ``max_shards`` limits the shards processed per run, to fit a build into maintenance windows. ``documents``
        and ``shard_count`` are ignored once the snapshot exists.
        """
        if not self._documents.exists():
            shard = f"int(pmod(xxhash64(doc_id), {shard_count})) AS shard"
            self._documents.replace(documents.selectExpr("doc_id", "body", shard))
        shards_to_index = self._missing_shards()[:max_shards]
        snapshot = self._documents.read()
        for shard in shards_to_index:
            postings = build_document_postings(
                snapshot.filter(f"shard = {shard}").drop("shard")
            )
            self._postings.add(postings.sortWithinPartitions("word"), batch=shard)
        return shards_to_index

    def is_complete(self) -> bool:
        """Return whether every shard has been written."""
        return self._documents.exists() and not self._missing_shards()

    def read(self) -> DataFrame:
        """Return the postings, or raise :class:`UnfinishedBuildError` if the build is incomplete."""
        if not self.is_complete():
            raise UnfinishedBuildError(
                f"The index at {self.location} is unfinished; run the build again."
            )
        return self._postings.read()

    def _missing_shards(self) -> list[int]:
        shards = folders.list_partition_numbers(
            self.spark, f"{self._documents.folder()}/shard"
        )
        return [shard for shard in shards if not self._postings.has(shard)]

    @property
    def _documents(self) -> VersionedTable:
        schema = f"{schemas.DOCUMENTS_SCHEMA}, shard int"
        return VersionedTable(
            self.spark, f"{self.location}/documents", schema, partition_by=["shard"]
        )

    @property
    def _postings(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.location}/postings", schemas.POSTINGS_SCHEMA
        )
