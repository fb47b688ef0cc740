"""Query latency prediction per store, for routing each search to the faster one."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, ln

from wordspan.functions import text
from wordspan.learning.regression import fit_predictor
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.search_log import valid_elapsed_ms
from wordspan.scaling.workspace import materialize
from wordspan.schemas import columns_except

STORES = ("text", "collection")

_DEFAULT_PREDICTION_MS = 100.0

# Latency is a fixed overhead plus a cost that grows with the number of term ``positions``. This is nonlinear
# on a log scale, so hinge features give the linear model a piecewise linear fit.
FEATURES = {
    "has_terms": "term_count > 0",
    "log_terms": "log1p(term_count)",
    "log_rarest": "log1p(rarest)",
    **{
        f"log_positions_over_{knot}": f"greatest(log1p(positions) - {knot}, 0)"
        for knot in range(0, 30, 2)
    },
}


def predict_search_time(
    documents: DataFrame, searches: DataFrame, held_out: Column
) -> DataFrame:
    """Train on the timed searches not matching ``held_out``, and predict each store's latency for the held-out ones.

    Returns ``search_id, store, elapsed_ms, text_ms, collection_ms``. The model is fitted on log latency to
    limit the influence of outliers.
    """
    timed_searches = searches.filter(
        col("store").isin(*STORES) & (valid_elapsed_ms() > 0)
    )
    features_df = materialize(
        extract_query_features(documents, timed_searches).withColumn(
            "log_ms", ln("elapsed_ms")
        )
    )

    def predict_latency_ms(store: str) -> Column:
        train_df = features_df.filter(~held_out & (col("store") == store))
        return exp(
            fit_predictor(
                train_df, list(FEATURES), "log_ms", math.log(_DEFAULT_PREDICTION_MS)
            )
        )

    predictions = [predict_latency_ms(store).alias(f"{store}_ms") for store in STORES]
    return features_df.filter(held_out).select(
        "search_id", "store", "elapsed_ms", *predictions
    )


def extract_query_features(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Replace ``query_text`` with :data:`FEATURES`, computed from each term's frequency in the corpus."""
    phrases = PhraseSet.of_many(queries)
    words = phrases.keep_wanted(
        documents.select(explode(text.terms("body")).alias("word"))
    )
    phrase_stats = (
        phrases.vocabulary.derive(words.groupBy("word").count())
        .join(
            phrases.table.rows.selectExpr("phrase", "explode(terms) AS word"),
            "word",
            "left",
        )
        .fillna({"count": 0})
        .groupBy("phrase")
        .agg(
            F.expr("count(*) AS term_count"),
            F.expr("sum(count) AS positions"),
            F.expr("min(count) AS rarest"),
        )
    )
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in FEATURES.items())
    return phrases.answer_counts(phrase_stats).selectExpr(
        *columns_except(queries, "query_text"), *feature_exprs
    )
