"""Inspect a stored index: run integrity checks, compute statistics and reconstruct documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wordspan.operators.indexing import (
    clean_postings,
    get_valid_postings,
    unnest_positions,
)
from wordspan.scaling.joins import share_out

# Failure conditions for a single entry; ``ids`` and ``lists`` are its postings' document ids and position lists.
ENTRY_CHECKS = {
    "bad_word": "word RLIKE '[^a-z]'",
    "no_postings": "size(ids) = 0",
    "wrong_frequency": "doc_frequency != size(array_distinct(ids))",
    "repeated_document": "size(ids) != size(array_distinct(ids))",
    "unsorted_documents": "ids != sort_array(ids)",
    "no_positions": "exists(lists, list -> size(list) = 0)",
    "bad_positions": "exists(lists, list -> array_min(list) < 0 OR list != sort_array(array_distinct(list)))",
}


def audit_collection(index: DataFrame) -> DataFrame:
    """Return ``segment_id, word, fault`` for each check that an entry fails, ignoring nulls in postings.

    In addition to :data:`ENTRY_CHECKS`, ``position_clash`` flags words that share a position in the same document.
    """
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in ENTRY_CHECKS.items()
    )
    entry_violations = (
        index.withColumn(
            "postings", expr("filter(postings, posting -> posting.doc_id IS NOT NULL)")
        )
        .selectExpr(
            "*",
            "postings.doc_id AS ids",
            "transform(postings, posting -> coalesce(array_compact(posting.positions), array())) AS lists",
        )
        .selectExpr(
            "segment_id",
            "word",
            f"explode(array_compact(array({checks_sql}))) AS fault",
        )
    )
    position_conflicts = (
        unnest_positions(share_out(get_valid_postings(index), "segment_id", "doc_id"))
        .groupBy("segment_id", "doc_id", "pos")
        .agg(expr("collect_set(word) AS words"))
        .filter("size(words) > 1")
        .selectExpr("segment_id", "explode(words) AS word", "'position_clash' AS fault")
    )
    return entry_violations.unionByName(position_conflicts.distinct())


def index_statistics(index: DataFrame) -> DataFrame:
    """Return each segment's entry, document, posting and position counts, and its most frequent word."""
    postings = clean_postings(index).selectExpr(
        "segment_id", "word", "0 AS entries", "1 AS docs", "size(positions)"
    )
    entries = index.selectExpr(
        "segment_id", "word", "1 AS entries", "0 AS docs", "0 AS positions"
    )
    totals = (
        entries.union(postings)
        .groupBy("segment_id", "word")
        .agg(*(F.sum(name).alias(name) for name in ("entries", "docs", "positions")))
        .groupBy("segment_id")
        .agg(
            expr("sum(entries) AS entry_count"),
            expr("sum(docs) AS posting_count"),
            expr("sum(positions) AS position_count"),
            expr("count_if(docs = 1) AS single_doc_words"),
            expr("min(struct(-positions, word)).word AS heaviest_word"),
            expr("max(positions) AS heaviest_positions"),
        )
    )
    doc_counts = (
        get_valid_postings(index)
        .groupBy("segment_id")
        .agg(expr("count(DISTINCT doc_id) AS doc_count"))
    )
    return totals.join(doc_counts, "segment_id", "left").selectExpr(
        *totals.columns[:2], "coalesce(doc_count, 0) AS doc_count", *totals.columns[2:]
    )


def recover_documents(index: DataFrame) -> DataFrame:
    """Reconstruct each document's normalized text from the index, with counts of missing and conflicting positions.

    If several words share a position, the first in code-point order is used.
    """
    tokens = (
        unnest_positions(share_out(get_valid_postings(index), "segment_id", "doc_id"))
        .filter("pos >= 0")
        .groupBy("segment_id", "doc_id", "pos")
        .agg(expr("min(word) AS word"), expr("min(word) != max(word) AS is_clash"))
    )
    return tokens.groupBy("segment_id", "doc_id").agg(
        expr(
            "array_join(sort_array(collect_list(struct(pos, word))).word, ' ') AS recovered_text"
        ),
        expr("int(count(*)) AS token_count"),
        expr("int(max(pos) - count(*) + 1) AS missing_count"),
        expr("int(count_if(is_clash)) AS clash_count"),
    )
