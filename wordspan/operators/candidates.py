"""Pruning the postings of common words before a search shuffles them.

A document can match a phrase only if it contains the phrase's anchor. When store statistics are used to pick the
rarest term as anchor, few documents are candidates, and postings of ``the`` in all others are dropped at scan time.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from wordspan.operators.indexing import get_valid_postings
from wordspan.operators.phrase_set import PhraseSet, WordSet
from wordspan.scaling.bloom import BloomFilter
from wordspan.scaling.joins import Lookup
from wordspan.schemas import document_key_columns

# Below this threshold, shuffling a word's postings is cheaper than the extra pass over its anchors.
COMMON_WORD_POSTINGS = 10_000


class PruningPlan(NamedTuple):
    """The common ``words`` worth pruning, their ``anchors``, and the (word, anchor) pairs in ``needs``."""

    words: WordSet
    needs: Lookup
    anchors: WordSet


def plan_pruning(phrases: PhraseSet) -> PruningPlan | None:
    """Build a store-independent pruning plan for the phrases, or return ``None`` if no term is known to be common."""
    if phrases.statistics is None or phrases.statistics.highest < COMMON_WORD_POSTINGS:
        return None
    prunable_words = phrases.word_set(_worth_narrowing(phrases))
    word_anchor_pairs = Lookup.of(
        prunable_words.mark(phrases.needs(), "is_narrowed").filter("is_narrowed")
    )
    return PruningPlan(
        prunable_words,
        word_anchor_pairs,
        phrases.word_set(word_anchor_pairs.rows.selectExpr("anchor AS word")),
    )


def get_candidate_postings(
    index: DataFrame, phrases: PhraseSet, plan: PruningPlan | None = None
) -> DataFrame:
    """Return the postings of the phrases' terms, pruning those of common words in documents that cannot match.

    Statistics only determine which words are pruned. Inaccurate statistics may slow a search but never lose a match.
    When searching several stores, call :func:`plan_pruning` once and pass the same plan for each.
    """
    postings = get_valid_postings(
        phrases.wanted.mark(index, "is_wanted").filter("is_wanted")
    )
    plan = plan or plan_pruning(phrases)
    if plan is None:
        return postings
    prunable_words, word_anchor_pairs, anchors = plan

    # Postings of prunable words join on a hash of document and word. All others use sentinel key 0, which always matches.
    posting_key = xxhash64(*document_key_columns(index), "word")
    sentinel_key_df = index.sparkSession.range(1)
    anchor_postings = get_valid_postings(
        anchors.mark(index, "is_anchor").filter("is_anchor")
    ).withColumnRenamed("word", "anchor")
    candidate_keys = Lookup.of(
        word_anchor_pairs.join(anchor_postings, "anchor")
        .select(posting_key.alias("ticket"))
        .union(sentinel_key_df)
        .distinct()
    )
    keyed_postings = prunable_words.mark(postings, "is_narrowed").select(
        *postings.columns,
        when(col("is_narrowed"), posting_key).otherwise(0).alias("ticket"),
    )
    if candidate_keys.is_small:
        return candidate_keys.join(keyed_postings, "ticket", "left_semi").drop("ticket")
    # The matcher verifies every document anyway, so Bloom filter false positives are harmless.
    return (
        BloomFilter.of(candidate_keys.rows, col("ticket"))
        .likely_members(keyed_postings, col("ticket"))
        .drop("ticket")
    )


def _worth_narrowing(phrases: PhraseSet) -> DataFrame:
    """Return the common words whose document frequency is at least twice that of their phrases' anchors combined."""
    frequencies = phrases.statistics.frequencies
    word_anchor_pairs = phrases.needs().selectExpr("word AS needed", "anchor AS word")
    anchor_totals = (
        frequencies.join(word_anchor_pairs, "word")
        .groupBy("needed")
        .agg(F.sum("frequency"))
        .toDF("word", "reach")
    )
    common_words = frequencies.rows.filter(col("frequency") >= COMMON_WORD_POSTINGS)
    return (
        frequencies.derive(anchor_totals)
        .join(common_words, "word", "left")
        .filter("frequency >= 2 * coalesce(reach, 0)")
    )
