"""Approximate index size, frequent phrases and hit counts, with known error bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wordspan.functions import text
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import count_hits, find_matches
from wordspan.operators.tokens import word_ngrams
from wordspan.scaling.workspace import materialize

# 2^14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14

# A frequent-items sketch with M counters has an error of at most 3.5 / M of all items. For each reportable phrase,
# 28 counters keep that error within 1/8 of the threshold, and 8 top-k candidates do the same for truncation error.
_COUNTERS_PER_REPORTED_PHRASE = 28
_CANDIDATES_PER_REPORTED_PHRASE = 8
_SKETCHES_PER_MERGE = 16

_SAMPLE_RESOLUTION = 1 << 40


def approx_vocabulary_size(documents: DataFrame, group_col: str) -> DataFrame:
    """Estimate the index size per value of ``group_col`` and for the whole corpus (``is_total``).

    Distinct words are counted with mergeable sketches, so only one sketch per task and group is shuffled.
    Posting counts are exact, because each document's distinct words are counted within its row.
    """
    words = (
        documents.select(group_col, text.terms("body").alias("words"))
        .selectExpr(
            group_col, "size(words) AS length", "array_distinct(words) AS words"
        )
        .selectExpr(group_col, "length", "posexplode_outer(words) AS (index, word)")
    )
    per_group = words.groupBy(group_col).agg(
        expr("count_if(coalesce(index, 0) = 0) AS files"),
        expr("sum(IF(index = 0, length, 0)) AS words"),
        expr("count(word) AS postings"),
        expr(f"hll_sketch_agg(word, {_REGISTER_BITS}) AS sketch"),
    )
    aggs = [
        expr("coalesce(sum(files), 0) AS file_count"),
        expr("coalesce(sum(words), 0) AS word_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS entry_estimate"),
        expr("coalesce(sum(postings), 0) AS posting_estimate"),
    ]
    group_totals = per_group.groupBy(lit(False).alias("is_total"), group_col).agg(*aggs)
    return group_totals.unionByName(
        per_group.agg(lit(True).alias("is_total"), *aggs), allowMissingColumns=True
    )


def approx_common_phrases(
    documents: DataFrame, length: int = 3, inverse_support: int = 5000
) -> DataFrame:
    """Find the phrases of ``length`` words with a relative frequency of at least ``1 / inverse_support``.

    There are no false negatives, no phrase below half the threshold is reported, and the error in
    ``occurrence_estimate`` is at most a quarter of the threshold. Each task keeps one fixed-size sketch.
    The sketches are merged in fixed-size groups, and the groups' top-k counts are summed.
    """
    top_k = inverse_support * _CANDIDATES_PER_REPORTED_PHRASE
    counters = inverse_support * _COUNTERS_PER_REPORTED_PHRASE
    top_k_per_group = materialize(
        word_ngrams(documents, length)
        .groupBy(expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS merge_group"))
        .agg(
            expr(f"approx_top_k(phrase, {top_k}, {counters}) AS leaders"),
            expr("count(*) AS seen"),
        )
    )
    total = top_k_per_group.agg(F.sum("seen")).first()[0] or 0
    return (
        top_k_per_group.selectExpr("inline(leaders) AS (phrase, estimate)")
        .groupBy("phrase")
        .agg(
            expr("sum(estimate) AS occurrence_estimate"),
            expr(f"{total}L AS total_occurrences"),
        )
        .filter(f"occurrence_estimate >= {0.75 * total / inverse_support}D")
    )


def compute_sample_fraction(
    file_count: int, relative_error: float, corpus_error: float, z_score: float
) -> float:
    """Return the sampling fraction that keeps ``z_score`` standard errors within the error tolerance.

    A count c estimated from a fraction p has variance ``c * (1 - p) / p``. Its tolerance is ``relative_error
    * c + corpus_error * file_count``, minus one document for rounding. The worst-case c determines the fraction.
    """
    absolute_tolerance = max(corpus_error * file_count - 1, 0)
    return 1 / (1 + 4 * relative_error * absolute_tolerance / z_score**2)


def estimate_hit_counts(
    documents: DataFrame,
    queries: DataFrame,
    relative_error: float = 0.1,
    corpus_error: float = 0.001,
    z_score: float = 3.0,
) -> DataFrame:
    """Estimate each query's matching documents (``doc_estimate``) out of ``file_count`` by searching a sample.

    :func:`compute_sample_fraction` sizes the sample, which approaches 22,500 documents as the corpus grows with the
    default tolerances. Sampling hashes the document ids, so it is deterministic. A phrase with no matches gets 0.
    """
    file_count = documents.count()
    fraction = compute_sample_fraction(
        file_count, relative_error, corpus_error, z_score
    )
    sample = documents.filter(
        f"pmod(xxhash64(doc_id), {_SAMPLE_RESOLUTION}) < {int(fraction * _SAMPLE_RESOLUTION)}"
    )
    sample_size = sample.count()
    phrases = PhraseSet.of(queries)
    estimates = count_hits(find_matches(sample, phrases)).selectExpr(
        "phrase",
        f"bigint(rint(doc_count / {max(sample_size, 1)} * {file_count})) AS doc_estimate",
    )
    return phrases.answer_counts(estimates).withColumn(
        "file_count", lit(file_count).cast("bigint")
    )
