"""Read and write document database collections through a Spark connector such as ``mongodb``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordspan.scaling.workspace import stage


@dataclass(frozen=True)
class DatabaseTable:
    """A collection whose ``location`` is ``database.collection``; ``options`` holds the connection settings."""

    spark: SparkSession
    location: str
    schema: str
    format: str
    options: Mapping[str, str]

    def read_existing(self) -> DataFrame:
        """Read the documents with an explicit schema, so the connector does not sample them to infer one."""
        return self.spark.read.load(
            format=self.format, schema=self.schema, **self._target
        )

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the collection with ``documents``.

        The connector drops the collection before writing, so the documents are staged first: they may be derived
        from this same collection, and a failure while computing them must not leave it empty.
        """
        stage(documents).write.save(
            format=self.format, mode="overwrite", **self._target
        )

    @property
    def _target(self) -> dict[str, str]:
        database, _, collection = self.location.partition(".")
        return {"database": database, "collection": collection, **self.options}
