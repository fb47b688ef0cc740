"""Mine maximal frequent phrases of any length across documents.

1. A frequent phrase consists of frequent word pairs, so each document is reduced to its *runs* of such
   pairs. Documents with identical runs, typically duplicates, are then deduplicated and processed once.
2. From every position in a run, candidate lengths are probed: short ones in steps of one, long ones by doubling.
   Each further round splits the gap between the longest frequent length and the next probe into sixteen, so a
   shared passage of thousands of words takes only a few rounds.
3. All occurrences of a maximal phrase fall in the same gap, so it is found with exact counts. Every other
   candidate is contained in a maximal phrase and is filtered out at the end.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import find_matches
from wordspan.operators.tokens import word_ngrams
from wordspan.operators.word_statistics import count_word_pairs
from wordspan.scaling.joins import Lookup, share_out
from wordspan.scaling.workspace import materialize

_LENGTHS_PER_ROUND = 16
_PAIRS_PER_TASK = 1 << 18
_RUN_KEY = ["doc_id", "stretch"]


def frequent_phrases(
    documents: DataFrame, min_docs: int = 3, min_support: float = 0.005
) -> DataFrame:
    """Return ``phrase, word_count, doc_count, occurrences`` for the maximal frequent phrases.

    A phrase is frequent if it occurs in at least ``min_docs`` documents and at least a ``min_support`` fraction
    of all documents. It is maximal if no longer frequent phrase contains it.
    """
    threshold = max(min_docs, math.ceil(Fraction(str(min_support)) * documents.count()))
    pairs = Lookup.of(count_word_pairs(documents).filter(f"doc_count >= {threshold}"))
    num_tasks = (pairs.rows.agg(F.sum("occurrences")).first()[0] or 0) / _PAIRS_PER_TASK
    runs = _find_frequent_pair_runs(
        share_out(documents, "doc_id", tasks=num_tasks), pairs
    )
    longer_phrases = _find_longest_phrase_per_position(
        materialize(share_out(runs, *_RUN_KEY, tasks=num_tasks)), threshold
    )
    return _filter_maximal_phrases(longer_phrases.unionByName(pairs.rows))


def _find_frequent_pair_runs(documents: DataFrame, pairs: Lookup) -> DataFrame:
    """Return ``doc_id, copies, stretch, words`` for each run of two or more overlapping frequent pairs."""
    run_parts_sql = """transform(pairs, (p, i) -> IF(get(pairs, i - 1).pos = p.pos - 1,
                                               ' ' || substring_index(p.phrase, ' ', -1),
                                               '|' || p.phrase))"""
    return (
        pairs.join(word_ngrams(documents, 2), "phrase", "left_semi")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(pos, phrase))) AS pairs"))
        .selectExpr(
            "doc_id",
            f"filter(split(concat_ws('', {run_parts_sql}), '[|]'), run -> run LIKE '% % %') AS runs",
        )
        .groupBy("runs")
        .agg(expr("min(doc_id) AS doc_id"), expr("count(*) AS copies"))
        .selectExpr("doc_id", "copies", "posexplode(runs) AS (stretch, run)")
        .selectExpr("doc_id", "copies", "stretch", "split(run, ' ') AS words")
    )


def _find_longest_phrase_per_position(runs: DataFrame, threshold: int) -> DataFrame:
    """Return ``phrase, doc_count, occurrences`` for frequent phrases of 3+ words, including all maximal ones."""
    max_length_sql = "size(words) - start + 1"
    probes = (
        runs.selectExpr("*", "explode(sequence(1, size(words) - 2)) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(3, IF({max_length_sql} <= {_LENGTHS_PER_ROUND}, {max_length_sql}, {_LENGTHS_PER_ROUND + 1} + int(log2({max_length_sql}))))) AS rung",
        )
        .selectExpr(
            "*",
            f"IF(rung <= {_LENGTHS_PER_ROUND}, rung, shiftleft({_LENGTHS_PER_ROUND}L, rung - {_LENGTHS_PER_ROUND})) AS length",
        )
        .selectExpr("*", f"IF(length < {_LENGTHS_PER_ROUND}, 1, length) AS gap")
    )
    converged_dfs = []
    while True:
        longest_probes = materialize(
            _select_longest_frequent_probe(
                probes.filter(f"length <= {max_length_sql}"), threshold
            )
        )
        converged_dfs.append(longest_probes.filter("gap = 1"))
        pending = longest_probes.filter("gap > 1")
        if pending.isEmpty():
            break
        next_gap_sql = f"greatest(gap DIV {_LENGTHS_PER_ROUND}, 1)"
        probes = pending.selectExpr(
            *_RUN_KEY,
            "start",
            f"{next_gap_sql} AS gap",
            f"explode(sequence(length, length + gap - 1, {next_gap_sql})) AS length",
        ).join(runs, _RUN_KEY)

    preceding_window = (
        Window.partitionBy(*_RUN_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reduce(DataFrame.union, converged_dfs)
        .withColumn("covered_to", F.max(expr("start + length")).over(preceding_window))
        .filter("covered_to IS NULL OR covered_to < start + length")
        .join(runs.hint("merge"), _RUN_KEY)
        .selectExpr(
            "concat_ws(' ', slice(words, start, int(length))) AS phrase",
            "doc_count",
            "occurrences",
        )
    )


def _select_longest_frequent_probe(probes: DataFrame, threshold: int) -> DataFrame:
    """Select the longest frequent probe at each position, with its ``gap`` and counts.

    Phrases are shuffled as 96-bit fingerprints. A position is dropped if its phrase is always preceded by the
    same word, since every phrase starting there can then be extended to the left.
    """
    fingerprint_cols = ["high", "low"]
    hashed_probes = probes.selectExpr(
        "*", "slice(words, start, int(length)) AS tested"
    ).selectExpr(
        *_RUN_KEY,
        "copies",
        "start",
        "length",
        "gap",
        "xxhash64(tested) AS high",
        "hash(tested) AS low",
        "IF(start > 1, xxhash64(words[start - 2]), 0) AS before",
    )
    frequent = (
        hashed_probes.groupBy(*fingerprint_cols, "doc_id", "copies")
        .agg(
            expr("count(*) AS starts"),
            expr("min(before) AS least"),
            expr("max(before) AS most"),
        )
        .groupBy(*fingerprint_cols)
        .agg(
            expr("sum(copies) AS doc_count"),
            expr("sum(copies * starts) AS occurrences"),
            expr("min(least) = max(most) AND min(least) != 0 AS extends_left"),
        )
        .filter(f"doc_count >= {threshold}")
    )
    return (
        Lookup.of(frequent)
        .join(hashed_probes, fingerprint_cols)
        .groupBy(*_RUN_KEY, "start")
        .agg(
            *(
                max_by(name, "length").alias(name)
                for name in ("length", "gap", *frequent.columns[2:])
            )
        )
        .filter("NOT extends_left")
    )


def _filter_maximal_phrases(candidates: DataFrame) -> DataFrame:
    """Drop candidates contained in another candidate, by running a phrase search over the candidates themselves."""
    count_aggs = [F.max(name).alias(name) for name in ("doc_count", "occurrences")]
    phrases = PhraseSet.of_many(candidates, col("phrase"), *count_aggs)
    phrase_docs = phrases.table.rows.filter("size(terms) > 2").selectExpr(
        "phrase AS doc_id", "phrase AS body"
    )
    subphrases = (
        find_matches(phrase_docs, phrases)
        .filter("phrase != doc_id")
        .select("phrase")
        .distinct()
    )
    return (
        phrases.table.derive(subphrases)
        .join(phrases.table.rows, "phrase", "left_anti")
        .selectExpr("phrase", "size(terms) AS word_count", "doc_count", "occurrences")
    )
