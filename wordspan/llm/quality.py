"""Quality filtering with hierarchical empirical Bayes.

A classifier scores each text independently. Its predictions, or the labels where available, are then pooled by path,
by host and across the corpus. Each host's rate is shrunk toward the corpus rate, and each path's toward its host's,
with the shrinkage estimated from the between-site variance at that level. The path's rate is the document's prior,
which is updated with the classifier's likelihood ratio. The prior therefore dominates for ambiguous texts, and the
classifier dominates when it is confident.

All pooling uses grouped aggregations over one narrow row per document, so cost stays linear even for very large hosts.
"""

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from wordspan.llm.rows import row_key, exclude_keys
from wordspan.llm.text_classifier import fit_classifier
from wordspan.scaling.joins import Lookup
from wordspan.scaling.workspace import stage

# Maps each label column to the value required to keep a document.
DEFAULT_CRITERIA = {"quality": 1, "toxic": 0}

# Bounds on the weight of a parent's rate, as a pseudo-count of documents. The maximum applies when its children
# show no variance beyond chance.
_MIN_PRIOR_WEIGHT = 2.0
_MAX_PRIOR_WEIGHT = 1e9
_PROBABILITY_EPSILON = 1e-6


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercased host, without ``www.``, and its first path directory; both are null if malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    criteria: Mapping[str, int] = DEFAULT_CRITERIA,
    threshold: float = 0.5,
    max_examples: int = 100_000,
) -> DataFrame:
    """Score each ``doc_id, text`` row, training on ``labels``: a ``doc_id`` and a 0/1 column per criterion.

    Returns ``doc_id, keep`` and, for each criterion, the probabilities ``<name>_score`` (the posterior),
    ``<name>_text`` (the classifier alone) and ``<name>_site`` (the leave-one-out site prior). A document is
    kept if, for every criterion, the probability of the required value is at least ``threshold``. The
    classifier's weights are fitted on at most ``max_examples`` labelled rows; all counts use the full dataset.

    Null texts and texts with no words are never kept. A null host or path is treated as a separate site. Null
    labels and labels for unknown or null ids are ignored. Conflicting labels are resolved by majority vote, with
    ties resolved to 1. A criterion without examples of both classes rejects nothing. Texts are never truncated.
    Duplicate input rows each produce an output row, other columns are ignored, and empty input returns no rows.
    """
    return _score_documents(
        documents, labels, host, path, criteria, threshold, max_examples
    ).drop("key")


def filter_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    criteria: Mapping[str, int] = DEFAULT_CRITERIA,
    threshold: float = 0.5,
    max_examples: int = 100_000,
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, preserving all columns and duplicate rows."""
    scored = _score_documents(
        documents, labels, host, path, criteria, threshold, max_examples
    )
    return exclude_keys(
        documents, row_key("text", host, path), scored.filter("NOT keep").select("key")
    )


def add_site_priors(df: DataFrame, evidence: Mapping[str, Column]) -> DataFrame:
    """Add a column with the leave-one-out expected rate at each row's site for every entry in ``evidence``.

    ``evidence`` maps output column names to per-row values from 0 to 1. ``df`` must have non-null ``host`` and
    ``path`` keys, and ``path`` must be unique across hosts.
    """
    names = list(evidence)
    sums = [F.sum(value).alias(f"{name}_sum") for name, value in evidence.items()]
    path_stats = stage(df.groupBy("host", "path").agg(F.count("*").alias("n"), *sums))
    host_stats = Lookup.of(
        path_stats.groupBy("host").agg(
            *(F.sum(name).alias(f"host_{name}") for name in path_stats.columns[2:])
        )
    )
    site_stats = Lookup.of(host_stats.join(path_stats, "host"))

    moments = (
        site_stats.rows.agg(
            F.sum("n").alias("rows"),
            F.count("*").alias("paths"),
            expr("sum(n / host_n) AS hosts"),
            expr("sum(double(n) * host_n) AS host_squares"),
            expr("sum(double(n) * n / host_n) AS path_squares"),
            *(expr(f"sum({name}_sum) AS {name}_total") for name in names),
            *(
                expr(f"sum(n * pow(host_{name}_sum / host_n, 2)) AS {name}_by_host")
                for name in names
            ),
            *(expr(f"sum(pow({name}_sum, 2) / n) AS {name}_by_path") for name in names),
        )
        .fillna(0)
        .first()
    )

    priors = {}
    for name, row_value in evidence.items():
        count = max(moments.rows, 1)
        total = moments[f"{name}_total"]
        corpus_sum_sq = total * total / count
        host_sum_sq = moments[f"{name}_by_host"]
        path_sum_sq = moments[f"{name}_by_path"]
        host_weight = _estimate_prior_weight(
            host_sum_sq - corpus_sum_sq,
            (total - corpus_sum_sq) / count,
            moments.hosts - 1,
            count - moments.host_squares / count,
        )
        path_weight = _estimate_prior_weight(
            path_sum_sq - host_sum_sq,
            (total - host_sum_sq) / max(count - moments.hosts, 1),
            moments.paths - moments.hosts,
            count - moments.path_squares,
        )
        corpus_rate = (total + 1 - row_value) / (count + 1)
        host_rate = (
            host_weight * corpus_rate + col(f"host_{name}_sum") - row_value
        ) / (host_weight + col("host_n") - 1)
        priors[name] = (path_weight * host_rate + col(f"{name}_sum") - row_value) / (
            path_weight + col("n") - 1
        )
    return (
        site_stats.join(df, ["host", "path"])
        .withColumns(priors)
        .select(*df.columns, *priors)
    )


def _estimate_prior_weight(
    between_sum_sq: float,
    variance: float,
    degrees_of_freedom: float,
    effective_rows: float,
) -> float:
    """Estimate the pseudo-count for a parent's rate with the beta-binomial method of moments (Kleinman, 1973).

    With no site effect, the expected between-site sum of squares is ``variance`` per degree of freedom. The excess
    gives the intraclass correlation between documents from the same site.
    """
    scale = variance * (effective_rows - degrees_of_freedom)
    correlation = (
        (between_sum_sq - variance * degrees_of_freedom) / scale
        if scale > _PROBABILITY_EPSILON
        else 0.0
    )
    return (
        min(max(1 / correlation - 1, _MIN_PRIOR_WEIGHT), _MAX_PRIOR_WEIGHT)
        if correlation > 0
        else _MAX_PRIOR_WEIGHT
    )


def _score_documents(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    criteria: Mapping[str, int],
    threshold: float,
    max_examples: int,
) -> DataFrame:
    names = list(criteria)
    keyed_docs = documents.select(
        row_key("text", host, path).alias("key"),
        "doc_id",
        xxhash64(host).alias("host"),
        xxhash64(xxhash64(host), path).alias("path"),
        "text",
    )
    majority_votes = [F.round(avg(col(name).cast("int"))).alias(name) for name in names]
    label_lookup = Lookup.of(labels.groupBy("doc_id").agg(*majority_votes))
    classifier = fit_classifier(
        label_lookup.join_sparse(keyed_docs, "doc_id"), names, max_examples
    )
    scored = stage(label_lookup.join(classifier.score(keyed_docs), "doc_id", "left"))

    log_odds = {name: col("log_odds")[i] for i, name in enumerate(names)}
    with_priors = add_site_priors(
        scored,
        {f"{name}_site": coalesce(name, _sigmoid(log_odds[name])) for name in names},
    )

    score_columns = []
    keep_conditions = [col("has_words")]
    for name, base_rate, weights in zip(
        names, classifier.base_rates, classifier.weights
    ):
        prior = least(
            greatest(f"{name}_site", lit(_PROBABILITY_EPSILON)),
            lit(1 - _PROBABILITY_EPSILON),
        )
        posterior = _sigmoid(
            log_odds[name]
            - math.log(base_rate / (1 - base_rate))
            + log(prior / (1 - prior))
        )
        text_score = _sigmoid(log_odds[name])
        score_columns += [
            posterior.alias(f"{name}_score"),
            text_score.alias(f"{name}_text"),
            f"{name}_site",
        ]
        if weights[1:].any():
            keep_conditions.append(
                (posterior if criteria[name] else 1 - posterior) >= threshold
            )
    return with_priors.select(
        "key", "doc_id", reduce(and_, keep_conditions).alias("keep"), *score_columns
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
