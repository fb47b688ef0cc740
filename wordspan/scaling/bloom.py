"""A blocked Bloom filter implemented with built-in expressions, for pre-filtering a large table before a join."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
)

from wordspan.scaling.workspace import materialize

# Each value sets five bits of one 64-bit block. At one block per value, the false positive rate is below 1 in 10,000.
_BITS_PER_VALUE = 5
_BLOCKS_PER_PAGE = 1024
PAGE_BYTES = 8 * _BLOCKS_PER_PAGE

# 32 MiB. Having more values than blocks only raises the false positive rate.
_MAX_PAGES = 4096

# At this many values per block, the false positive rate is about 20%.
_BLOCK_SATURATION_THRESHOLD = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes. It is always small enough to broadcast, so probing needs no shuffle."""

    pages: DataFrame
    blocks: int
    is_crowded: bool

    @classmethod
    def of(
        cls,
        members: DataFrame,
        hash_col: Column,
        max_bytes: int = _MAX_PAGES * PAGE_BYTES,
    ) -> "BloomFilter":
        """Build a filter from the hash of every row in ``members``. ``max_bytes`` must fit at least one page."""
        member_count = members.count()
        num_blocks = (
            min(
                member_count // _BLOCKS_PER_PAGE + 1,
                _MAX_PAGES,
                max_bytes // PAGE_BYTES,
            )
            * _BLOCKS_PER_PAGE
        )
        pages = (
            members.select(
                pmod(hash_col, lit(num_blocks)).alias("block"),
                _mask(hash_col).alias("bits"),
            )
            .union(members.sparkSession.range(num_blocks).selectExpr("id", "0L"))
            .groupBy("block")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(expr(f"block div {_BLOCKS_PER_PAGE} AS bloom_page"))
            .agg(expr("sort_array(collect_list((block, bits))).bits AS bloom_bits"))
        )
        return cls(
            pages,
            num_blocks,
            is_crowded=member_count > _BLOCK_SATURATION_THRESHOLD * num_blocks,
        )

    def stored(self) -> "BloomFilter":
        """Return a materialized copy of the filter for reuse."""
        return replace(self, pages=materialize(self.pages))

    def likely_members(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return all rows whose hash is in the filter, including false positives."""
        return df.join(
            broadcast(self.pages.alias("bloom")), self._is_set(hash_col), "left_semi"
        )

    def certain_others(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows that are definitely not members: the complement of :meth:`likely_members`."""
        return df.join(
            broadcast(self.pages.alias("bloom")), self._is_set(hash_col), "left_anti"
        )

    def mark(self, df: DataFrame, hash_col: Column, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether :meth:`likely_members` would keep each row."""
        joined = df.join(
            broadcast(self.pages.alias("bloom")), self._is_set(hash_col), "left"
        )
        return joined.select(
            df["*"], self.pages["bloom_page"].isNotNull().alias(output_col)
        )

    def _is_set(self, hash_col: Column) -> Column:
        block_index = pmod(hash_col, lit(self.blocks))
        block_bits = col("bloom.bloom_bits")[
            (block_index % _BLOCKS_PER_PAGE).cast("int")
        ]
        all_bits_set = bitwise_not(block_bits).bitwiseAND(_mask(hash_col)) == 0
        return (
            col("bloom.bloom_page") == floor(block_index / _BLOCKS_PER_PAGE)
        ) & all_bits_set


def _mask(hash_col: Column) -> Column:
    bit_positions = (
        shiftright(hash_col, 22 + 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_VALUE)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
