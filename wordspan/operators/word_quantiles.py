"""Range partitioning of postings by word without an extra sampling pass.

``repartitionByRange`` scans its entire input just to choose partition boundaries. These quantiles are instead
observed while the postings are built. They only affect partition balance: regardless of their values, every word
maps to exactly one range and the ranges are in ascending order.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    conv,
    expr,
    get,
    lit,
    percentile_approx,
    rpad,
    when,
    xxhash64,
)

_NUM_QUANTILES = 1024
_MAX_RANGES = _NUM_QUANTILES // 4
_POSTING_SAMPLE_INTERVAL = 32

# Spark only computes quantiles of numeric values. A prefix of this length, parsed as base 36, preserves
# sort order and is exactly representable as a double.
_PREFIX_LENGTH = 10


def quantiles(condition: Column) -> Column:
    """Return a fixed-size aggregate of word quantiles over a sample of the postings that match ``condition``.

    Pass the result to :func:`compute_range_boundaries`. Words must contain only the letters a to z.
    """
    encoded_prefix = conv(rpad("word", _PREFIX_LENGTH, "0"), 36, 10).cast("bigint")
    is_sampled = condition & (
        xxhash64("word", "doc_id") % _POSTING_SAMPLE_INTERVAL == 0
    )
    probabilities_sql = ", ".join(
        f"{n / _NUM_QUANTILES}D" for n in range(_NUM_QUANTILES)
    )
    return percentile_approx(
        when(is_sampled, encoded_prefix),
        expr(f"array({probabilities_sql})"),
        _NUM_QUANTILES,
    )


def compute_range_boundaries(
    observed_quantiles: Sequence[int] | None, num_ranges: int
) -> list[str] | None:
    """Return the lower bound of each range after the first, or ``None`` if the quantiles are missing or too coarse."""
    if not observed_quantiles or num_ranges > _MAX_RANGES:
        return None
    boundaries = [
        np.base_repr(observed_quantiles[n * _NUM_QUANTILES // num_ranges], 36)
        .lower()
        .rstrip("0")
        for n in range(1, num_ranges)
    ]
    # A frequent word can produce duplicate boundaries, but a duplicate full-length prefix could cover
    # many distinct words that should be split across partitions.
    return (
        None
        if any(
            lower == upper and len(lower) == _PREFIX_LENGTH
            for lower, upper in pairwise(boundaries)
        )
        else boundaries
    )


def range_partition_id(boundaries: list[str]) -> Column:
    """Return the partition ID of ``word``: the number of sorted ``boundaries`` <= it, found by binary search."""
    if not boundaries:
        return lit(0)
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lit(boundaries), index + step - 1) <= col("word"), index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
