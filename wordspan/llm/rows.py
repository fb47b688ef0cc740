"""Helpers for identifying, filtering and deduplicating rows by key, without column name collisions.

Operators work on narrow key tables and apply the result to the input rows at the end, which minimizes
shuffling of the text column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from wordspan.scaling.joins import Lookup


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null 128-bit key that is equal for rows with the same ``doc_id`` and content."""
    return struct(
        xxhash64("doc_id").alias("id"), xxhash64(*content_cols).alias("content")
    )


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``excluded_keys``."""
    key_name = unique_column_name(df, "key")
    lookup = Lookup.of(excluded_keys.toDF(key_name).distinct())
    return lookup.join_sparse(df.withColumn(key_name, key), key_name, "left_anti").drop(
        key_name
    )


def deduplicate_by_key(
    df: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Keep one row per key in the single-column DataFrame ``duplicate_keys``, leaving all other rows unchanged."""
    key_name = unique_column_name(df, "key")
    lookup = Lookup.of(duplicate_keys.toDF(key_name))
    if lookup.rows.isEmpty():
        return df
    keyed = df.withColumn(key_name, key)
    deduplicated = lookup.join_sparse(keyed, key_name, "left_semi").dropDuplicates(
        [key_name]
    )
    return (
        lookup.join_sparse(keyed, key_name, "left_anti")
        .union(deduplicated)
        .drop(key_name)
    )
