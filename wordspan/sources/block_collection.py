"""The block store: an index with one document per word and posting block, partitioned by document range."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wordspan import schemas
from wordspan.operators.layouts import BLOCK_DIRECTORY_SCHEMA, build_block_directory
from wordspan.sources import folders
from wordspan.sources.collection import FILE_FORMATS, STORED_POSTINGS_TYPE
from wordspan.sources.database import DatabaseTable
from wordspan.sources.folders import VersionedTable

# Schema of a stored block. ``docRanges`` holds each posting's document range, and ``homeRange`` that of the first.
STORED_BLOCK_SCHEMA = (
    "_id struct<word:string, blockNo:int>, firstDocId string, lastDocId string,"
    f" docFrequency int, postings {STORED_POSTINGS_TYPE}, docRanges array<int>, homeRange int"
)


@dataclass(frozen=True)
class BlockCollection:
    """A blocked index stored in files or in a database; see :class:`Collection` for the arguments.

    Files are partitioned by document range as ``homeRange=N``. A block directory stored alongside them maps each
    word to its partitions, so a search can prune the others without listing them or reading their file footers.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, blocks: DataFrame) -> None:
        """Overwrite the collection with ``blocks``, which must have a ``doc_ranges`` column."""
        with_home_range = blocks.selectExpr("*", "doc_ranges[0] AS homeRange")
        if self.format in FILE_FORMATS:
            # Rare words skew toward the first ranges; rebalancing splits those partitions across several tasks.
            with_home_range = with_home_range.hint(
                "rebalance", "homeRange"
            ).sortWithinPartitions("homeRange", "word", "block_no")
        self._table.replace(
            with_home_range.selectExpr(
                "struct(word, block_no AS blockNo) AS _id",
                "first_doc_id AS firstDocId",
                "last_doc_id AS lastDocId",
                "doc_frequency AS docFrequency",
                f"CAST(postings AS {STORED_POSTINGS_TYPE}) AS postings",
                "doc_ranges AS docRanges",
                "homeRange",
            )
        )
        if self.format in FILE_FORMATS:
            folders.write_folder(
                build_block_directory(self.read()).sortWithinPartitions("word"),
                self._directory_folder,
            )

    def read_documents(self) -> DataFrame:
        """Read the documents as stored, using an explicit schema."""
        return self._table.read_existing()

    def read(self) -> DataFrame:
        """Read the stored blocks. Filters on ``word`` and ``home_range`` are pushed down to the store."""
        return self.read_documents().selectExpr(
            "_id.word AS word",
            "_id.blockNo AS block_no",
            "firstDocId AS first_doc_id",
            "lastDocId AS last_doc_id",
            "docFrequency AS doc_frequency",
            f"CAST(postings AS {schemas.POSTING_LIST_TYPE}) AS postings",
            "docRanges AS doc_ranges",
            "homeRange AS home_range",
        )

    def directory(self) -> DataFrame:
        """Read the stored :func:`build_block_directory` output, or derive it from block metadata if there is none."""
        if self.format in FILE_FORMATS and folders.is_committed(
            self.spark, self._directory_folder
        ):
            return self.spark.read.schema(BLOCK_DIRECTORY_SCHEMA).parquet(
                self._directory_folder
            )
        return build_block_directory(self.read())

    @property
    def _directory_folder(self) -> str:
        return f"{self._table.folder()}/_summary/directory"

    @property
    def _table(self) -> VersionedTable | DatabaseTable:
        if self.format in FILE_FORMATS:
            return VersionedTable(
                self.spark,
                self.location,
                STORED_BLOCK_SCHEMA,
                ["homeRange"],
                self.format,
                self.options,
            )
        return DatabaseTable(
            self.spark, self.location, STORED_BLOCK_SCHEMA, self.format, self.options
        )
