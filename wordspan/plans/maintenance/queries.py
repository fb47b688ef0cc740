"""Queries that apply changes to stored corpora and indexes."""

from pyspark.sql import DataFrame, SparkSession
from wordspan.operators import indexing
from wordspan.plans import archive, scratch
from wordspan.scaling.workspace import materialize, new_temp_path
from wordspan.sources import tables, text_files


def _read_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "file_changes")
