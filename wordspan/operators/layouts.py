"""Skew-resistant index layouts, in which no single row or task holds all the postings of a common word."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, row_number, sort_array

from wordspan.functions import text
from wordspan.operators.document_counts import aggregate_per_document
from wordspan.operators.indexing import repartition_by_word
from wordspan.operators.tokens import passage_ngrams
from wordspan.scaling.joins import Lookup, get_parallelism, estimate_total_bytes
from wordspan.scaling.ordering import (
    add_row_numbers,
    rank_in_group,
    compute_running_totals,
)
from wordspan.scaling.workspace import materialize

BLOCK_DIRECTORY_SCHEMA = "word string, home_range int, first_doc_id string, last_doc_id string, doc_frequency int, doc_ranges array<int>"

# Approximate limit on the postings that one task ranks and aggregates, small enough to sort in memory.
_RANKED_BYTES = 16 * 1024 * 1024


def build_word_dictionary(postings: DataFrame) -> DataFrame:
    """Compute each word's offset in the postings sorted by word: ``word, word_rank, doc_frequency, first_posting``."""
    counts = postings.groupBy("word").agg(expr("count(*) AS doc_frequency"))
    counts = counts.selectExpr(
        "*", "1 AS words_so_far", "doc_frequency AS postings_so_far"
    )
    return compute_running_totals(
        counts, ["word"], ["words_so_far", "postings_so_far"]
    ).selectExpr(
        "word",
        "words_so_far - 1 AS word_rank",
        "int(doc_frequency) AS doc_frequency",
        "postings_so_far - doc_frequency AS first_posting",
    )


def build_posting_blocks(
    postings: DataFrame, block_size: int = 128, in_order: bool = True
) -> DataFrame:
    """Split each word's postings into blocks in document order. The output is sorted by word and block number.

    If the postings have a ``doc_range``, each block collects those values into ``doc_ranges``. With ``in_order=False``
    the same blocks are returned unordered, and words that fit in one task have their postings shuffled only once.
    """
    if in_order:
        return _build_blocks_across_tasks(postings, block_size).sortWithinPartitions(
            "word", "block_no"
        )
    postings = postings.filter("word IS NOT NULL")
    sizes = materialize(
        postings.groupBy("word").agg(estimate_total_bytes(postings).alias("bytes"))
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(get_parallelism(postings.sparkSession), total_bytes / _RANKED_BYTES)
    # A skewed word exceeds the average bytes per task, so there are fewer skewed words than tasks.
    is_skewed = text.is_one_of(
        "word",
        [
            row.word
            for row in sizes.filter(col("bytes") > total_bytes / tasks).collect()
        ],
    )
    non_skewed_blocks = _build_blocks_within_tasks(
        postings.filter(~is_skewed), block_size, tasks
    )
    return non_skewed_blocks.union(
        _build_blocks_across_tasks(postings.filter(is_skewed), block_size)
    )


def assign_doc_ranges(
    documents: DataFrame, block_size: int = 128, range_size: int | None = None
) -> DataFrame:
    """Add a ``doc_range`` column that buckets documents, in ``doc_id`` order, into ranges of ``range_size``.

    By default, a word that occurs in every document has as many blocks per range as there are ranges. This keeps both
    the store's directory count and the data scanned for a rare phrase near the square root of the corpus size.
    """
    numbered = add_row_numbers(documents.select("doc_id"), ["doc_id"], "number")
    range_size = range_size or max(
        block_size, math.isqrt(block_size * numbered.count())
    )
    ranges = Lookup.of(
        numbered.selectExpr("doc_id", f"int(number DIV {range_size}) AS doc_range")
    )
    return ranges.join(documents, "doc_id")


def build_block_directory(blocks: DataFrame) -> DataFrame:
    """Summarize blocks per word and ``home_range``: min and max document id, document count and distinct ranges."""
    block_stats = blocks.selectExpr(
        "*", "size(doc_ranges) AS documents", "array_distinct(doc_ranges) AS ranges"
    )
    return block_stats.groupBy("word", "home_range").agg(
        expr("min(first_doc_id) AS first_doc_id"),
        expr("max(last_doc_id) AS last_doc_id"),
        expr("int(sum(documents)) AS doc_frequency"),
        expr("sort_array(array_distinct(flatten(collect_set(ranges)))) AS doc_ranges"),
    )


def build_word_pair_postings(
    documents: DataFrame, common_words: list[str]
) -> DataFrame:
    """Return ``first_word, second_word, doc_id, positions`` for bigrams that contain at least one common word.

    Each partition is sorted by word pair.
    """
    first_word_sql = "substring_index(phrase, ' ', 1)"
    second_word_sql = "substring_index(phrase, ' ', -1)"

    def aggregate_pairs(passages: DataFrame) -> DataFrame:
        return (
            passage_ngrams(passages, 2, one_of=common_words)
            .groupBy("phrase", "doc_id")
            .agg(expr("sort_array(collect_list(pos)) AS positions"))
            .sortWithinPartitions("phrase")
            .selectExpr(
                f"{first_word_sql} AS first_word",
                f"{second_word_sql} AS second_word",
                "doc_id",
                "positions",
            )
        )

    return aggregate_per_document(
        documents.select("doc_id", "body"), 1, aggregate_pairs
    )


def _build_blocks_across_tasks(postings: DataFrame, block_size: int) -> DataFrame:
    """Build blocks for posting lists of any size, with one shuffle to rank postings and another to aggregate them."""
    ranked = rank_in_group(
        postings, "word", ["doc_id"], rank="place", size="doc_frequency"
    )
    return _collect_blocks(
        _with_block_no(ranked, block_size).repartitionByRange("word", "block_no")
    )


def _build_blocks_within_tasks(
    postings: DataFrame, block_size: int, tasks: float
) -> DataFrame:
    """Build blocks for posting lists that fit in one task, which both ranks and aggregates them."""
    word_window = Window.partitionBy("word").orderBy("doc_id")
    unbounded_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "place": row_number().over(word_window) - 1,
        "doc_frequency": count("*").over(unbounded_window),
    }
    return _collect_blocks(
        _with_block_no(
            repartition_by_word(postings, tasks).withColumns(rank_cols), block_size
        )
    )


def _with_block_no(ranked: DataFrame, block_size: int) -> DataFrame:
    return ranked.selectExpr("*", f"int(place DIV {block_size}) AS block_no")


def _collect_blocks(postings: DataFrame) -> DataFrame:
    range_cols = ["doc_ranges"] if "doc_range" in postings.columns else []
    return (
        postings.groupBy("word", "block_no", "doc_frequency")
        .agg(
            expr("sort_array(collect_list(struct(doc_id, positions))) AS postings"),
            *(sort_array(collect_list("doc_range")).alias(name) for name in range_cols),
        )
        .selectExpr(
            "word",
            "block_no",
            "postings[0].doc_id AS first_doc_id",
            "element_at(postings, -1).doc_id AS last_doc_id",
            "int(doc_frequency) AS doc_frequency",
            "postings",
            *range_cols,
        )
    )
