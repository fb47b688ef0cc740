"""Collection store that persists an index as one nested document per word, keyed by ``_id``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordspan import schemas
from wordspan.scaling.joins import Lookup
from wordspan.sources import filesystem, folders
from wordspan.sources.database import DatabaseTable
from wordspan.sources.folders import VersionedTable

# Schemas of the stored documents.
STORED_POSTINGS_TYPE = "array<struct<docId:string, positions:array<int>>>"
STORED_DOCUMENT_SCHEMA = (
    f"_id string, docFrequency int, postings {STORED_POSTINGS_TYPE}"
)
STORED_SEGMENT_DOCUMENT_SCHEMA = f"_id struct<word:string, segmentId:bigint>, docFrequency int, postings {STORED_POSTINGS_TYPE}"

FILE_FORMATS = ("parquet", "orc", "json")


def to_index_documents(index: DataFrame) -> DataFrame:
    """Convert index entries to the stored document schema."""
    return index.selectExpr(
        *schemas.segment_key_columns(index),
        "word AS _id",
        "doc_frequency AS docFrequency",
        f"CAST(postings AS {STORED_POSTINGS_TYPE}) AS postings",
    )


def from_index_documents(documents: DataFrame) -> DataFrame:
    """Convert stored documents to the index entry schema."""
    return documents.selectExpr(
        *schemas.segment_key_columns(documents),
        "_id AS word",
        "docFrequency AS doc_frequency",
        f"CAST(postings AS {schemas.POSTING_LIST_TYPE}) AS postings",
    )


@dataclass(frozen=True)
class Collection:
    """An index collection backed by files or a database.

    For file formats, ``location`` is a directory, and a ``segmented`` collection is partitioned by
    segment. Any other format names a Spark connector, such as ``mongodb``; ``location`` is then
    ``database.collection``, ``options`` holds the connection settings, and the ``_id`` of a segmented collection
    is ``{word, segmentId}``. Set ``entry_names`` if the store's fields are named ``word, doc_frequency,
    doc_id`` instead of ``_id, docFrequency, docId``.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    segmented: bool = False
    entry_names: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the stored index. Filters on ``word`` are pushed down to the store's key."""
        documents = self.read_documents()
        if self._has_compound_key:
            documents = documents.selectExpr(
                "_id.segmentId AS segment_id",
                "_id.word AS _id",
                "docFrequency",
                "postings",
            )
        return documents if self.entry_names else from_index_documents(documents)

    def read_documents(self) -> DataFrame:
        """Read the raw documents with an explicit schema. Also supports unversioned files written by other tools."""
        if self.segmented and self.format in FILE_FORMATS:
            base_dir = self._table.folder()
            if load_dirs := folders.list_committed_partitions(
                self.spark, f"{base_dir}/load"
            ):
                return self._read_segments([base_dir, *load_dirs])
        return self._table.read_existing()

    def replace(self, index: DataFrame, is_sorted: bool = False) -> None:
        """Overwrite the collection with ``index``. Set ``is_sorted`` if it is already clustered by segment."""
        self._table.replace(
            self._stored_form(
                self._sorted(index, is_sorted) if self.format in FILE_FORMATS else index
            )
        )

    def replace_segments(self, index: DataFrame) -> None:
        """Upsert the segments present in ``index``.

        File formats write them to a new ``load=N`` directory and leave other segments untouched. Connectors cannot
        delete individual documents, so they also rewrite the other segments unchanged.
        """
        if not self.segmented:
            raise ValueError(f"The collection {self.location} has no segments.")
        if self.format not in FILE_FORMATS:
            segment_lookup = Lookup.of(index.select(schemas.SEGMENT_COLUMN).distinct())
            self.replace(
                segment_lookup.join(
                    self.read(), schemas.SEGMENT_COLUMN, "left_anti"
                ).unionByName(index)
            )
        elif not filesystem.exists(self.spark, self.location):
            self.replace(index)
        else:
            load_dir = folders.next_partition_path(
                self.spark, f"{self._table.folder()}/load"
            )
            documents = self._stored_form(self._sorted(index))
            folders.write_folder(
                documents, load_dir, self.format, self._segment, **self.options
            )

    def remove_replaced(self) -> list[str]:
        """Delete superseded versions written by this instance and return the paths of the remaining superseded ones."""
        return self._table.remove_replaced() if self.format in FILE_FORMATS else []

    def _read_segments(self, directories: list[str]) -> DataFrame:
        """Read each segment from the latest directory that contains it."""
        segment_dfs, seen_segments = [], set()
        for directory in reversed(directories):
            if segments := folders.list_partition_numbers(
                self.spark, f"{directory}/{schemas.SEGMENT_COLUMN}"
            ):
                reader = self.spark.read.options(basePath=directory, **self.options)
                documents = reader.load(
                    f"{directory}/{schemas.SEGMENT_COLUMN}=*", self.format, self._schema
                )
                segment_dfs.append(
                    documents.filter(
                        ~col(schemas.SEGMENT_COLUMN).isin(
                            seen_segments.intersection(segments)
                        )
                    )
                )
                seen_segments.update(segments)
        return (
            reduce(DataFrame.union, segment_dfs)
            if segment_dfs
            else self.spark.createDataFrame([], self._schema)
        )

    def _sorted(self, index: DataFrame, is_sorted: bool = False) -> DataFrame:
        """Sort by word to enable data skipping on lookups, and cluster by segment to reduce the file count."""
        sort = (
            index.orderBy
            if self.segmented and not is_sorted
            else index.sortWithinPartitions
        )
        return sort(*self._segment, "word")

    def _stored_form(self, index: DataFrame) -> DataFrame:
        documents = index if self.entry_names else to_index_documents(index)
        if self._has_compound_key:
            return documents.selectExpr(
                "struct(_id AS word, segment_id AS segmentId) AS _id",
                "docFrequency",
                "postings",
            )
        return documents

    @property
    def _has_compound_key(self) -> bool:
        return (
            self.segmented and not self.entry_names and self.format not in FILE_FORMATS
        )

    @property
    def _segment(self) -> list[str]:
        return [schemas.SEGMENT_COLUMN] if self.segmented else []

    @property
    def _schema(self) -> str:
        if self._has_compound_key:
            return STORED_SEGMENT_DOCUMENT_SCHEMA
        fields = schemas.INDEX_SCHEMA if self.entry_names else STORED_DOCUMENT_SCHEMA
        return f"segment_id bigint, {fields}" if self.segmented else fields

    @cached_property
    def _table(self) -> VersionedTable | DatabaseTable:
        if self.format in FILE_FORMATS:
            return VersionedTable(
                self.spark,
                self.location,
                self._schema,
                self._segment,
                self.format,
                self.options,
            )
        return DatabaseTable(
            self.spark, self.location, self._schema, self.format, self.options
        )
