"""Operations on the segments of an archive: assignment, merging, document deletion and query routing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit

from wordspan.functions import text
from wordspan.operators.indexing import (
    collect_postings,
    merge_postings,
    get_valid_postings,
)
from wordspan.operators.phrase_set import PhraseSet
from wordspan.scaling.joins import Lookup

# Each segment has a blocked Bloom filter: each word sets seven bits of one 64-bit block. With at most four words
# per block it uses two to four bytes per word, and the false positive rate is below 0.5%.
_WORDS_PER_BLOCK = 4
_BITS_PER_WORD = 7
_BLOCKS_PER_PAGE = 1 << 16
_BLOOM_BLOCK_SQL = "pmod(xxhash64(word), block_count)"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(word, 1), {6 * bit}) & 63))"
    for bit in range(_BITS_PER_WORD)
)


def assign_segments(df: DataFrame, segments: int) -> DataFrame:
    """Assign documents or postings to the given number of segments by hashing ``doc_id``.

    An index built from the result has one entry per ``segment_id`` and word, so segment size bounds entry size.
    """
    return df.selectExpr(f"pmod(xxhash64(doc_id), {segments}) AS segment_id", "*")


def get_latest_postings(index: DataFrame) -> DataFrame:
    """Return ``word, doc_id, segment_id, positions`` from the highest-numbered segment containing each document."""
    postings = get_valid_postings(index)
    latest_segments = Lookup.of(
        postings.groupBy("doc_id").agg(expr("max(segment_id) AS segment_id"))
    )
    latest_postings = merge_postings(
        latest_segments.join(postings, ["doc_id", "segment_id"], "left_semi")
    )
    return latest_postings.select("word", "doc_id", "segment_id", "positions")


def delete_documents(index: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the index with every ``doc_id`` in ``deletions`` removed from all segments."""
    deleted_ids = Lookup.of(deletions.select("doc_id").distinct())
    return collect_postings(
        merge_postings(
            deleted_ids.join(get_valid_postings(index), "doc_id", "left_anti")
        )
    )


def build_segment_bloom_filters(index: DataFrame) -> DataFrame:
    """Build a Bloom filter of each segment's words, sized per segment: ``segment_id, block_count, page, blocks``.

    Each filter is a single row, unless the segment has enough words to need multiple pages.
    """
    words = index.select("segment_id", "word")
    block_count_sql = (
        f"shiftleft(1L, int(ceil(log2(greatest(count(*) / {_WORDS_PER_BLOCK}, 1)))))"
    )
    filter_sizes = Lookup.of(
        words.groupBy("segment_id").agg(expr(f"{block_count_sql} AS block_count"))
    )
    word_masks = filter_sizes.join(words, "segment_id").selectExpr(
        *filter_sizes.rows.columns, _BLOOM_BLOCK_SQL, _BLOOM_MASK_SQL
    )
    empty_blocks = (
        filter_sizes.rows.selectExpr(
            "*", f"explode(sequence(0, block_count - 1, {_BLOCKS_PER_PAGE})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_BLOCKS_PER_PAGE}, block_count) - 1))",
            "0L",
        )
        .drop("first")
    )
    return (
        word_masks.union(empty_blocks)
        .toDF("segment_id", "block_count", "block", "bits")
        .groupBy("segment_id", "block_count", "block")
        .agg(expr("bit_or(bits) AS bits"))
        .groupBy(
            "segment_id", "block_count", expr(f"block DIV {_BLOCKS_PER_PAGE} AS page")
        )
        .agg(expr("sort_array(collect_list(struct(block, bits))).bits AS blocks"))
    )


def route_queries(bloom_filters: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the segments to search for each query: all that contain every term, plus rare false positives."""
    term_sets = PhraseSet.of(queries, text.term_set("query_text"))
    # Block counts are powers of two, so there are at most 63 distinct values to collect.
    block_counts = bloom_filters.agg(collect_set("block_count")).first()[0]
    probes = (
        term_sets.word_uses()
        .withColumn("block_count", explode(lit(block_counts).cast("array<bigint>")))
        .selectExpr(
            "phrase",
            "size(terms) AS needed",
            "block_count",
            f"{_BLOOM_BLOCK_SQL} AS block",
            f"{_BLOOM_MASK_SQL} AS mask",
        )
    )
    blocks = bloom_filters.selectExpr(
        "*", "posexplode(blocks) AS (index, bits)"
    ).selectExpr(
        "segment_id",
        "block_count",
        f"page * {_BLOCKS_PER_PAGE} + index AS block",
        "bits",
    )
    probe_hits = (
        Lookup.of(probes)
        .join(blocks, ["block_count", "block"])
        .filter("bits & mask = mask")
    )
    candidate_segments = (
        probe_hits.groupBy("phrase", "needed", "segment_id")
        .count()
        .filter("count = needed")
    )
    return term_sets.answer(candidate_segments.select("phrase", "segment_id"))
