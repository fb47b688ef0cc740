"""A Bloom prefilter that finds candidate matches without a shuffle, for phrase sets too large to broadcast.

A phrase's prefix (hashed as ``seed``) is its first four terms, or all of them if it is shorter. The filter holds every
prefix and, for longer phrases, also the (prefix, length) pair and the whole phrase. There are no false negatives.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from wordspan.functions.arrays import evaluate_once
from wordspan.scaling.bloom import PAGE_BYTES, BloomFilter
from wordspan.scaling.joins import get_broadcast_threshold

MAX_PREFIX_TERMS = 4


@dataclass(frozen=True)
class PhraseFilter:
    """A Bloom filter of phrase keys, with the distinct ``lengths`` of phrases that have a full-length prefix."""

    keys: BloomFilter
    lengths: tuple[int, ...]

    @classmethod
    def of(
        cls, phrases: DataFrame, length_sql: str = "size(terms)"
    ) -> "PhraseFilter | None":
        """Build a filter from materialized ``phrase, terms`` rows.

        Returns None if a filter small enough to broadcast would have too many false positives.
        ``length_sql`` is the SQL for the word count that :meth:`runs` should return where a row's prefix matches.
        """
        max_bytes = get_broadcast_threshold(phrases.sparkSession)
        if max_bytes < PAGE_BYTES:
            return None
        prefix_hash_sql = f"element_at({_prefix_hashes_sql('terms', '0')}, least(size(terms), {MAX_PREFIX_TERMS}))"
        prefixes = phrases.selectExpr(
            "phrase", f"{prefix_hash_sql} AS seed", f"int({length_sql}) AS length"
        )
        keys_sql = f"IF(length < {MAX_PREFIX_TERMS}, array(seed), array(seed, xxhash64(seed, length), xxhash64(phrase)))"
        bloom_filter = BloomFilter.of(
            prefixes.selectExpr(f"explode({keys_sql}) AS key"), col("key"), max_bytes
        )
        if bloom_filter.is_crowded:
            return None
        lengths = (
            prefixes.filter(f"length > {MAX_PREFIX_TERMS}")
            .agg(collect_set("length"))
            .first()[0]
        )
        return cls(bloom_filter.stored(), (MAX_PREFIX_TERMS, *sorted(lengths)))

    def runs(self, passages: DataFrame, stride: int) -> DataFrame:
        """Return a passage row for each ``index`` (below ``stride``) and ``length`` that may match a phrase prefix."""
        probes = (
            passages.selectExpr("*", "posexplode_outer(words) AS (index, word)")
            .filter(f"word != '' AND index < {stride}")
            .selectExpr(
                *passages.columns,
                "index",
                f"posexplode({_prefix_hashes_sql('words', 'index')}) AS (further, seed)",
            )
        )
        lengths_sql = f"IF(further + 1 < {MAX_PREFIX_TERMS}, array(further + 1), array({', '.join(map(str, self.lengths))}))"
        candidates = self.keys.likely_members(probes, col("seed")).selectExpr(
            "*", f"explode({lengths_sql}) AS length"
        )
        return self._likely(candidates, "xxhash64(seed, length)").drop("further")

    def matches(self, passages: DataFrame, stride: int) -> DataFrame:
        """Return the :meth:`runs` that may match a whole ``phrase``: all true matches plus a few false positives."""
        in_bounds = self.runs(passages, stride).filter("index + length <= size(words)")
        candidates = in_bounds.withColumn(
            "phrase",
            evaluate_once(expr("concat_ws(' ', slice(words, index + 1, length))")),
        )
        return self._likely(candidates, "xxhash64(phrase)").drop("seed")

    def _likely(self, candidates: DataFrame, long_key_sql: str) -> DataFrame:
        keyed = candidates.withColumn(
            "run_key",
            evaluate_once(
                expr(f"IF(length < {MAX_PREFIX_TERMS}, seed, {long_key_sql})")
            ),
        )
        return self.keys.likely_members(keyed, col("run_key")).drop("run_key")


def _prefix_hashes_sql(words_sql: str, start_sql: str) -> str:
    """Build SQL that hashes the one- to four-word prefixes of an array, starting at index ``start_sql``."""
    word_exprs = [
        f"get({words_sql}, {start_sql} + {offset})"
        for offset in range(MAX_PREFIX_TERMS)
    ]
    hashes = (
        f"xxhash64({count}, {', '.join(word_exprs[:count])})"
        for count in range(1, MAX_PREFIX_TERMS + 1)
    )
    return f"array({', '.join(hashes)})"
