"""Joins that choose a strategy from the measured size of the lookup table.

The table is broadcast only if it fits within ``spark.wordspan.broadcastBytes``. Larger tables fall back to
shuffle joins, with hot keys salted or split by adaptive query execution (AQE).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from wordspan.functions.arrays import evaluate_once
from wordspan.scaling.bloom import BloomFilter
from wordspan.scaling.workspace import materialize
from wordspan.schemas import columns_except

BROADCAST_BYTES_CONF = "spark.wordspan.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """The lookup side of a join, with a flag for whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize the table and check its size against the broadcast threshold."""
        rows = materialize(table)
        return cls(
            rows,
            fits_broadcast(
                rows.sparkSession, rows.agg(estimate_total_bytes(rows)).first()[0]
            ),
        )

    def derive(self, rows: DataFrame) -> "Lookup":
        """Create a lookup for a derived table with at most one similarly sized row per row of this one.

        If this table is broadcastable, so is the derived one. Otherwise the derived table is measured, which also
        materializes it: Spark splits a skewed join only if neither side is the direct output of an aggregate.
        """
        return Lookup(rows, is_small=True) if self.is_small else Lookup.of(rows)

    def join(
        self, frame: DataFrame, on: str | list[str] | Column, how: str = "inner"
    ) -> DataFrame:
        """Join ``frame`` (the left side) to this table."""
        if self.is_small:
            return frame.join(broadcast(self.rows), on, how)
        joined = frame.join(self.rows.hint("merge"), on, how)
        return hide_partitioning(joined, on) if isinstance(on, str) else joined

    def join_sparse(self, frame: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Like :meth:`join`, but for wide rows, such as document text, that mostly have no match in this table.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
        pass it are shuffled. ``left`` and ``left_anti`` joins scan ``frame`` a second time for the remaining rows.
        """
        if self.is_small or dict(frame.dtypes)[on] != dict(self.rows.dtypes)[on]:
            return self.join(frame, on, how)
        key_hash = xxhash64(on)
        bloom_filter = BloomFilter.of(self.rows, key_hash)
        if bloom_filter.is_crowded:
            return self.join(frame, on, how)
        bloom_filter = bloom_filter.stored()
        joined = self.join(bloom_filter.likely_members(frame, key_hash), on, how)
        if how in ("left", "left_anti"):
            return joined.unionByName(
                bloom_filter.certain_others(frame, key_hash), allowMissingColumns=True
            )
        return joined

    def join_exploded(
        self, exploded: DataFrame, on: str, parents: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Join rows exploded from ``parents`` to this table without shuffling the parent columns once per row.

        A broadcast join reads the parent columns in place. Otherwise only the parent's ``key`` is shuffled
        with each row, and matched rows are joined back to ``parents`` for the remaining columns.
        """
        matched = self.join(exploded, on)
        if self.is_small:
            return matched
        return matched.drop(*columns_except(parents, *key)).join(
            parents.hint("merge"), list(key)
        )


def hide_partitioning(frame: DataFrame, key: str) -> DataFrame:
    """Return the same rows with their partitioning by ``key`` hidden from the planner.

    Spark does not split a skewed join key if an adjacent aggregate shares the join's partitioning.
    Passing the key through a generator forces a shuffle between the two.
    """
    return frame.withColumn(key, evaluate_once(col(key)))


def estimate_total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's size in bytes as a hash table."""
    return coalesce(F.sum(estimate_row_bytes(frame)), lit(0))


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate a row's size in a hash table. Supports scalars, strings, flat arrays and flat structs."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(frame.columns)}L"]
    for name, dtype in frame.dtypes:
        if dtype.startswith("array"):
            size_exprs.append(f"greatest(size(`{name}`), 0) * {_FIELD_BYTES}L")
        if dtype.startswith("struct"):
            size_exprs.append(
                f"{_FIELD_BYTES * (1 + len(frame.schema[name].dataType))}L"
            )
        if dtype in ("string", "binary", "array<string>"):
            size_exprs.append(f"octet_length(concat_ws('', `{name}`))")
    return expr(" + ".join(size_exprs))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= get_broadcast_threshold(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def join_skewed(
    frame: DataFrame, lookup: Lookup, on: str, weight: str, spread_by: str
) -> DataFrame:
    """Join a DataFrame with hot keys to a lookup with one row per key, such as postings to a term dictionary.

    The lookup's ``weight`` column holds each key's row count in ``frame``. If the lookup is too large to
    broadcast, keys that exceed a quarter of a partition are salted with a hash of ``spread_by``. There are at
    most four such keys per shuffle partition, which bounds the size of the broadcast hot key list.
    """
    if lookup.is_small:
        return lookup.join(frame, on)
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_parallelism(frame.sparkSession)
    rows_per_bucket = max(
        1.0, (lookup.rows.agg(F.sum(weight)).first()[0] or 0) / num_buckets
    )
    hot_keys = (
        lookup.rows.filter(col(weight) > rows_per_bucket)
        .groupBy(xxhash64(on).alias("key_hash"))
        .agg(ceil(F.max(weight) / rows_per_bucket).alias("salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("key_hash", xxhash64(on)).join(
            broadcast(hot_keys), "key_hash", "left"
        )
        return with_salt_counts.fillna({"salts": 1}).select(
            *df.columns, salt.alias("salt")
        )

    salted = with_salt(frame, pmod(xxhash64(spread_by), col("salts")))
    replicated_lookup = with_salt(lookup.rows, explode(expr("sequence(0, salts - 1)")))
    return salted.join(replicated_lookup.hint("merge"), [on, "salt"]).drop("salt")


def share_out(frame: DataFrame, *key: str, tasks: float = 0) -> DataFrame:
    """Repartition by ``key`` before a step with high row fan-out.

    AQE sizes partitions by input bytes, so it would give such a step too few tasks. ``tasks`` sets the minimum
    partition count: pass the step's total work divided by the target work per task.
    """
    return frame.repartition(
        max(get_parallelism(frame.sparkSession), math.ceil(tasks)), *key
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a full-sized stage: the shuffle partitions if set, and at least the core count."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions", str(cores))))
