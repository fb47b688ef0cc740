"""Persistent storage for an impact index, so it can be built once and searched across Spark sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from wordspan.llm.impact_index import DOC_ID, ImpactIndex
from wordspan.llm.ranked_search import add_pair_lists
from wordspan.sources import filesystem, folders


@dataclass(frozen=True)
class StoredIndex:
    """An index stored at ``location`` as the Parquet tables ``postings``, ``shards`` and ``pairs=N``.

    Reads use the latest committed ``pairs=N`` partition.
    """

    spark: SparkSession
    location: str

    def write(self, index: ImpactIndex) -> None:
        """Write a possibly empty index and its pair lists, if any. Fails if the location already exists."""
        filesystem.create_directory(self.spark, self.location)
        folders.write_folder(
            index.postings, f"{self.location}/postings", compression="zstd"
        )
        if index.pairs is not None:
            self._write_pairs(index.pairs)
        folders.write_folder(
            index.shards, f"{self.location}/shards", compression="zstd"
        )

    def read(self) -> ImpactIndex:
        """Load the index for searching. Raises ``FileNotFoundError`` if no write has been committed."""
        if not folders.is_committed(self.spark, f"{self.location}/shards"):
            raise FileNotFoundError(f"No write to {self.location} has finished.")
        shards, postings = (
            self.spark.read.parquet(f"{self.location}/{table}")
            for table in ("shards", "postings")
        )
        doc_id_bytes = shards.agg(F.sum(length("doc_ids"))).first()[0] or 0
        pair_paths = folders.list_committed_partitions(
            self.spark, f"{self.location}/pairs"
        )
        latest_pairs = self.spark.read.parquet(pair_paths[-1]) if pair_paths else None
        return ImpactIndex(
            doc_id_bytes // DOC_ID.itemsize, shards, postings, latest_pairs
        )

    def tune(self, workload: DataFrame, pairs_per_term: int = 2) -> None:
        """Rebuild the pair lists for a new workload; see :func:`add_pair_lists`.

        Uses the stored postings without reindexing. Concurrent searches are safe, as pair lists never change results.
        """
        self._write_pairs(add_pair_lists(self.read(), workload, pairs_per_term).pairs)

    def _write_pairs(self, pairs: DataFrame) -> None:
        folders.write_folder(
            pairs,
            folders.next_partition_path(self.spark, f"{self.location}/pairs"),
            compression="zstd",
        )
