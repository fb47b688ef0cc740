"""Per-document counts, computed in tasks whose size does not grow with the corpus."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wordspan.operators.phrase_filter import PhraseFilter
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import (
    split_into_passages,
    match_passages,
    passage_stride,
)
from wordspan.scaling.joins import share_out
from wordspan.schemas import document_key_columns, columns_except

# A task that stores a few numbers per position needs about 200 MB of memory for this much text.
TASK_TEXT_BYTES = 4 * 1024 * 1024


def aggregate_per_document(
    documents: DataFrame,
    overlap: int,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``key``, to the documents' passages.

    Each task gets a bounded amount of text. Documents are partitioned by ``key``, so grouping needs no further shuffle.
    Documents larger than ``TASK_TEXT_BYTES`` are partitioned by passage instead; there are fewer of them than tasks.
    """
    key_hash_sql = f"xxhash64({', '.join(key)})"
    doc_sizes = documents.groupBy(*key).agg(
        expr(f"sum(octet_length(body)) / {TASK_TEXT_BYTES} AS shares")
    )
    short_doc_tasks, long_doc_tasks, long_doc_hashes = doc_sizes.selectExpr(
        "sum(IF(shares <= 1, shares, 0))",
        "sum(IF(shares > 1, shares, 0))",
        f"collect_list(IF(shares > 1, {key_hash_sql} || 'L', NULL))",
    ).first()
    is_long = expr(
        f"{key_hash_sql} IN ({', '.join(long_doc_hashes)})"
        if long_doc_hashes
        else "false"
    )
    short_doc_results = aggregate(
        split_into_passages(
            share_out(documents.filter(~is_long), *key, tasks=short_doc_tasks or 0),
            overlap,
        )
    )
    if not long_doc_hashes:
        return short_doc_results
    long_doc_passages = split_into_passages(documents.filter(is_long), overlap)
    return short_doc_results.union(
        aggregate(share_out(long_doc_passages, *key, "offset", tasks=long_doc_tasks))
    )


def count_candidate_phrases(
    documents: DataFrame, phrases: PhraseSet, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's columns except ``body``, with each ``phrase`` it contains and its exact ``count``.

    If there are too many phrases to broadcast, a few false-positive n-grams are counted too. The caller's join on
    ``phrase`` drops them after aggregation, which avoids shuffling one row per position.
    """
    overlap = phrases.longest - 1
    stride = passage_stride(overlap)
    phrase_filter = (
        None if phrases.table.is_small else PhraseFilter.of(phrases.table.rows)
    )

    def count_matches(passages: DataFrame) -> DataFrame:
        matches = (
            phrase_filter.matches(passages, stride)
            if phrase_filter
            else match_passages(passages, phrases, key, stride)
        )
        return matches.groupBy(*columns_except(documents, "body"), "phrase").count()

    return aggregate_per_document(documents, overlap, count_matches, key)


def count_query_hits(documents: DataFrame, phrases: PhraseSet) -> DataFrame:
    """Return every query with its ``doc_count`` and ``match_count``, both zero if it has no matches."""
    key = document_key_columns(documents)
    counts_by_phrase = count_candidate_phrases(
        documents.select(*key, "body"), phrases, key
    ).groupBy("phrase")
    return phrases.answer_counts(
        counts_by_phrase.agg(
            expr("count(*) AS doc_count"), expr("sum(count) AS match_count")
        )
    )
