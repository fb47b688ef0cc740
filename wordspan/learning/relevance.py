"""Pointwise learning to rank from graded relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wordspan.learning.regression import fit_predictor
from wordspan.operators.evaluation import compute_mean_grades
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import find_matches
from wordspan.operators.weighting import (
    bm25_idf,
    bm25_saturation,
    corpus_size,
    term_counts,
)
from wordspan.scaling.ordering import rank_in_group
from wordspan.scaling.workspace import materialize

MIDDLE_GRADE = 1.5

# Features of a query-document pair. ``coverage`` is the fraction of query terms found in the document,
# ``density`` is the fraction of its words that are query terms, and ``matches`` counts exact phrase matches.
FEATURES = {
    "term_coverage": "coverage",
    "squared_coverage": "coverage * coverage",
    "has_all_terms": "coverage = 1",
    "rare_term_coverage": "idf_coverage",
    "relative_bm25": "bm25",
    "has_phrase": "matches > 0",
    "log_matches": "log1p(matches)",
    "term_density": "density",
    "log_terms": "log1p(term_count)",
}


def learn_to_rank(
    documents: DataFrame, queries: DataFrame, labels: DataFrame, held_out: Column
) -> DataFrame:
    """Train on the graded pairs not matching ``held_out``, and rank the held-out pairs by predicted grade.

    Returns ``query_id, doc_id, mean_grade, score, hit_rank``.
    """
    pairs = materialize(
        add_pair_features(documents, queries, compute_mean_grades(labels))
    )
    score = fit_predictor(
        pairs.filter(~held_out), list(FEATURES), "mean_grade", MIDDLE_GRADE
    )
    scored = pairs.filter(held_out).select(
        "query_id", "doc_id", "mean_grade", score.alias("score")
    )
    ranked = rank_in_group(
        scored, "query_id", [desc("score"), "doc_id"], rank="place", size="judged"
    )
    return ranked.selectExpr(*scored.columns, "int(place + 1) AS hit_rank")


def add_pair_features(
    documents: DataFrame, queries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add :data:`FEATURES` to each ``query_id, doc_id`` pair whose query and document exist."""
    phrases = PhraseSet.of(queries)
    doc_count, mean_length = corpus_size(documents)
    counts = materialize(term_counts(documents, phrases))
    doc_frequencies = counts.groupBy("word").agg(F.expr("count(*) AS doc_frequency"))
    terms = phrases.uses.rows.join(doc_frequencies, "word", "left").fillna(
        {"doc_frequency": 0}
    )
    pairs_with_phrase = pairs.join(phrases.queries, "query_id")

    # Round to nine decimals so that identical documents tie regardless of floating-point summation order.
    term_features = (
        phrases.uses.derive(
            terms.select("phrase", "word", bm25_idf(doc_count).alias("idf"))
        )
        .join(pairs_with_phrase, "phrase")
        .join(counts.hint("merge"), ["doc_id", "word"], "left")
        .withColumn("saturation", bm25_saturation(mean_length))
        .groupBy("query_id", "doc_id")
        .agg(
            F.expr("count(*) AS term_count"),
            F.expr("sum(occurrences) / max(length) AS density"),
            F.expr("count(occurrences) / count(*) AS coverage"),
            F.expr(
                "round(sum(IF(occurrences > 0, idf, 0)) / sum(idf), 9) AS idf_coverage"
            ),
            F.expr("round(sum(idf * saturation) / sum(idf), 9) AS bm25"),
        )
    )
    match_counts = (
        find_matches(documents, phrases)
        .groupBy("doc_id", "phrase")
        .agg(F.expr("count(*) AS matches"))
    )
    return (
        pairs_with_phrase.join(documents.select("doc_id"), "doc_id")
        .join(match_counts.hint("merge"), ["doc_id", "phrase"], "left")
        .join(term_features, ["query_id", "doc_id"], "left")
        .selectExpr(
            *pairs.columns,
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in FEATURES.items()
            ),
        )
    )
