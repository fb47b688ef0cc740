"""An index bucketed by word, for lookups with too many terms to broadcast.

Such a lookup is a sort-merge join that shuffles only the terms: the entries are already bucketed by the join key.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, lit

from wordspan import schemas
from wordspan.functions import text
from wordspan.scaling.joins import Lookup, get_parallelism
from wordspan.sources import filesystem, folders


@dataclass(frozen=True)
class BucketedIndex:
    """Index entries stored at ``location`` as a bucketed table ``buckets=N`` and an unbucketed table ``common``.

    Each bucket is read by a single task, so the N most frequent words are stored separately to avoid skew. No
    remaining word can exceed the average bucket size, and lookup terms among those N can always be broadcast.
    """

    spark: SparkSession
    location: str
    segmented: bool = False

    def write(self, index: DataFrame, buckets: int | None = None) -> None:
        """Write the index, by default with one bucket per shuffle partition. Fails if the location already exists."""
        buckets = buckets or get_parallelism(self.spark)
        filesystem.create_directory(self.spark, self.location)
        word_frequencies = (
            index.groupBy("word")
            .agg(F.sum("doc_frequency").alias("weight"))
            .filter("word IS NOT NULL")
        )
        common_words = [
            row.word
            for row in word_frequencies.orderBy(desc("weight"), "word").take(buckets)
        ]
        is_common = coalesce(text.is_one_of("word", common_words), lit(False))
        folders.write_folder(index.filter(is_common), self._common_folder)
        writer = (
            index.filter(~is_common)
            .repartition(buckets, "word")
            .write.bucketBy(buckets, "word")
            .sortBy("word")
        )
        table_name, uri = self._table_at(f"{self.location}/buckets={buckets}")
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).saveAsTable(
            table_name, "parquet", path=uri
        )

    def read(self) -> DataFrame:
        """Read all index entries."""
        return self._bucketed()[0].unionByName(self._common())

    def lookup(self, terms: Lookup) -> DataFrame:
        """Return the entries for a table of distinct words, with that table's other columns appended."""
        (bucketed, buckets), common = self._bucketed(), self._common()
        columns = [*bucketed.columns, *schemas.columns_except(terms.rows, "word")]
        if terms.is_small:
            return terms.join(bucketed.unionByName(common), "word").select(*columns)
        common_terms = terms.rows.join(
            broadcast(common.select("word").distinct()), "word", "left_semi"
        )
        bucketed_matches = bucketed.join(
            terms.rows.repartition(buckets, "word").hint("merge"), "word"
        )
        return bucketed_matches.unionByName(
            common.join(broadcast(common_terms), "word")
        ).select(*columns)

    def _bucketed(self) -> tuple[DataFrame, int]:
        """Return the table and its bucket count, registering it if needed since only the catalog tracks bucketing."""
        committed_paths = folders.list_committed_partitions(
            self.spark, f"{self.location}/buckets"
        )
        if not committed_paths:
            raise FileNotFoundError(f"No write to {self.location} has finished.")
        (table_name, uri), buckets = self._table_at(committed_paths[0]), int(
            committed_paths[0].rsplit("=", 1)[1]
        )
        layout_ddl = f"CLUSTERED BY (word) SORTED BY (word) INTO {buckets} BUCKETS LOCATION {text.quoted(uri)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._schema}) USING parquet {layout_ddl}"
        )
        return self.spark.table(table_name), buckets

    def _table_at(self, path: str) -> tuple[str, str]:
        uri = filesystem.qualify_path(self.spark, path)
        return f"wordspan_{hashlib.sha1(uri.encode()).hexdigest()}", uri

    def _common(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self._common_folder)

    @property
    def _common_folder(self) -> str:
        return f"{self.location}/common"

    @property
    def _schema(self) -> str:
        return (
            f"segment_id bigint, {schemas.INDEX_SCHEMA}"
            if self.segmented
            else schemas.INDEX_SCHEMA
        )
