"""Evaluate search quality against relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from wordspan.functions import text
from wordspan.functions.arrays import evaluate_once
from wordspan.scaling.joins import Lookup

MIN_RELEVANT_GRADE = 2


def compute_mean_grades(labels: DataFrame) -> DataFrame:
    """Return ``query_id, doc_id, mean_grade`` for each query-document pair with at least one grade."""
    return (
        labels.filter("grade IS NOT NULL")
        .groupBy("query_id", "doc_id")
        .agg(expr("avg(grade) AS mean_grade"))
    )


def evaluate_search(
    documents: DataFrame, queries: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute per-query precision and recall for the ``phrase`` and ``all_terms`` search modes.

    Only judged documents count, so each judged pair is tested directly instead of running a search. Judgments
    are aggregated to one row per document before the join, and only judged documents are normalized.
    """
    phrases = queries.select("query_id", text.phrase("query_text").alias("phrase"))
    judgments_by_doc = Lookup.of(
        compute_mean_grades(labels)
        .join(phrases, "query_id")
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(query_id, mean_grade, phrase)) AS judgments"))
        .select(
            "doc_id", "judgments.query_id", "judgments.mean_grade", "judgments.phrase"
        )
    )
    distinct_words = expr(
        "' ' || concat_ws(' ', array_distinct(split(words, ' '))) || ' '"
    )
    has_all_terms = expr(
        "phrase != '' AND forall(split(phrase, ' '), term -> contains(distinct_words, ' ' || term || ' '))"
    )
    outcomes = (
        judgments_by_doc.join_sparse(documents, "doc_id")
        .withColumn(
            "words", evaluate_once(concat(lit(" "), text.normalize("body"), lit(" ")))
        )
        .withColumn("distinct_words", evaluate_once(distinct_words))
        .selectExpr(
            "words",
            "distinct_words",
            "inline(arrays_zip(query_id, mean_grade, phrase))",
        )
        .withColumn("has_all_terms", has_all_terms)
        .selectExpr(
            "*", "has_all_terms AND contains(words, ' ' || phrase || ' ') AS has_phrase"
        )
        .selectExpr(
            "query_id",
            f"mean_grade >= {MIN_RELEVANT_GRADE} AS is_relevant",
            "stack(2, 'phrase', has_phrase, 'all_terms', has_all_terms) AS (search_mode, is_found)",
        )
    )
    return outcomes.groupBy("query_id", "search_mode").agg(
        expr("count_if(is_found) AS found_count"),
        expr("count_if(is_relevant) AS relevant_count"),
        expr(
            "try_divide(count_if(is_found AND is_relevant), count_if(is_found)) AS precision_share"
        ),
        expr(
            "try_divide(count_if(is_found AND is_relevant), count_if(is_relevant)) AS recall_share"
        ),
    )
