"""Quarantine table for invalid input, so that no records are silently dropped."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wordspan.schemas import SEGMENT_COLUMN, segment_key_columns

QUARANTINE_SCHEMA = "segment_id bigint, value string, reason string"


@dataclass(frozen=True)
class Quarantine:
    """A Parquet log of rejected values, each with a rejection reason and an optional segment ID."""

    spark: SparkSession
    location: str

    def add(self, rejected_df: DataFrame, value_column: str, reason: Column) -> None:
        """Append the ``value_column`` and rejection reason of every row in ``rejected_df``."""
        segment_id = (
            col(SEGMENT_COLUMN)
            if segment_key_columns(rejected_df)
            else lit(None).cast("bigint")
        )
        records = rejected_df.select(segment_id, value_column, reason).toDF(
            SEGMENT_COLUMN, "value", "reason"
        )
        records.write.mode("append").parquet(self.location)

    def read(self) -> DataFrame:
        """Read all quarantined records."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.location)
