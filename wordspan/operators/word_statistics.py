"""Exact word and bigram statistics for a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, when

from wordspan.functions import text
from wordspan.operators.document_counts import aggregate_per_document
from wordspan.operators.tokens import normalize_words, passage_ngrams, tokenize
from wordspan.scaling.joins import Lookup
from wordspan.scaling.workspace import materialize


def get_most_common_words(
    documents: DataFrame, limit: int, min_count: int = 1
) -> list[str]:
    """Return the top ``limit`` non-empty words by descending frequency, breaking ties alphabetically."""
    word_counts = (
        documents.select(explode(text.terms("body")).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        word_counts.filter(f"count >= {min_count}")
        .orderBy(desc("count"), "word")
        .limit(limit)
    )
    return [row.word for row in top_words.collect()]


def normalization_report(documents: DataFrame) -> DataFrame:
    """Summarize the raw spellings that normalize to each word, and count the tokens that lost a digit or accent."""
    spellings = normalize_words(tokenize(documents).groupBy("token").count())
    is_lossy = col("token").rlike(r"\d|\P{ASCII}")
    return spellings.groupBy("word").agg(
        expr("sum(count) AS occurrences"),
        expr("count(*) AS spelling_count"),
        expr("min(struct(-count, token)).token AS top_spelling"),
        F.sum(when(is_lossy, col("count")).otherwise(0)).alias("lossy_count"),
    )


def count_word_pairs(documents: DataFrame) -> DataFrame:
    """Return ``phrase, occurrences, doc_count`` for each bigram."""
    texts = documents.select("doc_id", "body")
    counts = aggregate_per_document(
        texts,
        1,
        lambda passages: passage_ngrams(passages, 2)
        .groupBy("doc_id", "phrase")
        .count(),
    )
    return counts.groupBy("phrase").agg(
        expr("sum(count) AS occurrences"), expr("count(*) AS doc_count")
    )


def collocations(documents: DataFrame, min_docs: int = 5) -> DataFrame:
    """Return the bigrams in at least ``min_docs`` documents with their ``lift`` (observed / expected frequency)."""
    pairs = materialize(count_word_pairs(documents)).selectExpr(
        "substring_index(phrase, ' ', 1) AS first_word",
        "substring_index(phrase, ' ', -1) AS second_word",
        "occurrences",
        "doc_count",
    )
    marginals = Lookup.of(
        pairs.selectExpr(
            "stack(2, first_word, occurrences, 0L, second_word, 0L, occurrences) AS (word, a, b)"
        )
        .groupBy("word")
        .agg(expr("sum(a) AS as_first"), expr("sum(b) AS as_second"))
    )
    total = marginals.rows.agg(F.sum("as_first")).first()[0] or 0
    first_word_counts = marginals.derive(
        marginals.rows.selectExpr("word AS first_word", "as_first")
    )
    second_word_counts = marginals.derive(
        marginals.rows.selectExpr("word AS second_word", "as_second")
    )
    frequent_pairs = second_word_counts.join(
        first_word_counts.join(pairs.filter(f"doc_count >= {min_docs}"), "first_word"),
        "second_word",
    )
    return frequent_pairs.selectExpr(
        *pairs.columns, f"double(occurrences) * {total} / as_first / as_second AS lift"
    )
