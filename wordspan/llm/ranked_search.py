"""Exact top-k BM25 search using MaxScore with term-pair upper bounds.

Queries are hash-partitioned into blocks of bounded size. A join collects the posting lists that a block needs from a
shard, and a task ranks that shard for the block's queries. Shards are searched in waves of increasing size, and each
wave uses the score thresholds from earlier waves. As a result, most posting lists are pruned in most shards and few
rows are returned.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from wordspan.llm.batches import map_rows
from wordspan.llm.impact_index import DOC_ID, IMPACT, NUMBER, ImpactIndex, extract_terms
from wordspan.llm.maxscore import PairList, PostingList, intersect, find_top_documents
from wordspan.scaling.joins import Lookup, share_out
from wordspan.scaling.ordering import top_n_per_group
from wordspan.scaling.workspace import stage

_BLOCK_TERMS = 1 << 15
_WAVE_GROWTH_FACTOR = 16


def add_pair_lists(
    index: ImpactIndex, workload: DataFrame, pairs_per_term: int = 2
) -> ImpactIndex:
    """Return the index with precomputed term-pair intersections for the sample queries in the workload's ``text``.

    A pair tightens the upper bound most when its terms are about equally rare, so each query term is paired with the
    next ``pairs_per_term`` terms in order of rarity. The pair lists therefore grow linearly with the workload rather
    than quadratically. Any later query containing both terms can use them, and they never change search results.
    """
    queries = _deduplicate_term_sets(
        workload.select(array_distinct(extract_terms("text")).alias("terms"))
    )
    query_terms = queries.select("request", explode("terms").alias("term"))
    weights = Lookup.of(index.weights(query_terms))
    pairs = (
        weights.join(query_terms, "term")
        .groupBy("request")
        .agg(expr("sort_array(collect_list(struct(weight, term))).term AS terms"))
        .selectExpr(
            f"inline(transform(terms, (term, i) -> struct(term, slice(terms, i + 2, {pairs_per_term}) AS others)))"
        )
        .selectExpr("term", "explode(others) AS other")
        .selectExpr("array(term, other) AS terms")
    )
    blocks = _Blocks.of(_deduplicate_term_sets(pairs), weights)

    def compute_intersections(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, encoded_postings, term_pairs in rows:
            postings = _decode_posting_lists(encoded_postings)
            for term, other in (term_pair.split(" ") for term_pair in term_pairs):
                if term in postings and other in postings:
                    joint_max, docs = intersect(postings[term], postings[other])
                    yield shard, term, other, joint_max, docs.tobytes()

    inputs = blocks.visits(replace(index, pairs=None), lit(True)).select(
        "shard", "lists", "term_sets"
    )
    pair_lists = map_rows(
        inputs,
        compute_intersections,
        "shard long, term string, other string, joint_max long, docs binary",
    )
    return replace(index, pairs=stage(pair_lists))


def search(index: ImpactIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` positive-scoring documents per ``item_id, text`` query as ``item_id, rank, doc_id, score``.

    Results are identical to exhaustive scoring. A score is the sum of weight times impact over the query's distinct
    terms, and ties are broken by ascending ``doc_id``. Rows with the same id, including null, are merged into one query
    with the union of their terms. Queries are never truncated. A query whose text is null, empty or has no indexed
    terms returns no rows. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    query_terms = queries.select(
        "item_id", explode(extract_terms("text")).alias("term")
    )
    term_sets = stage(
        query_terms.groupBy("item_id").agg(
            expr("sort_array(collect_set(term)) AS terms")
        )
    )
    blocks = _Blocks.of(
        _deduplicate_term_sets(term_sets), Lookup.of(index.weights(query_terms))
    )

    def rank_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for encoded_ids, encoded_postings, encoded_pairs, *request_arrays in rows:
            doc_ids, postings, pairs = (
                np.frombuffer(encoded_ids, DOC_ID),
                _decode_posting_lists(encoded_postings),
                defaultdict(dict),
            )
            for term, other, joint_max, docs in map(dict.values, encoded_pairs):
                pairs[term][other] = pairs[other][term] = PairList(
                    joint_max, np.frombuffer(docs, NUMBER)
                )
            for request_id, term_set, threshold in zip(*request_arrays):
                query_postings = {
                    term: postings[term]
                    for term in term_set.split(" ")
                    if term in postings
                }
                docs, scores, _ = find_top_documents(
                    query_postings, pairs, len(doc_ids), k, threshold
                )
                yield from (
                    (request_id, *hit)
                    for hit in zip(doc_ids[docs].tolist(), scores.tolist())
                )

    top_k = None
    for wave_filter in _build_wave_filters(index.shards.count()):
        thresholds = top_k and top_k.filter(col("rank") == k).selectExpr(
            "request", "score AS floor"
        )
        inputs = blocks.visits(index, wave_filter, thresholds).drop("block", "shard")
        hits = map_rows(inputs, rank_shards, "request long, doc_id long, score long")
        candidates = hits.union(top_k.drop("rank")) if top_k else hits
        top_k = stage(
            top_n_per_group(
                candidates, ["request"], [desc("score"), "doc_id"], k, "rank"
            )
        )
    item_requests = term_sets.select("item_id", xxhash64("terms").alias("request"))
    return item_requests.join(top_k, "request").select(
        "item_id", "rank", "doc_id", "score"
    )


@dataclass(frozen=True)
class _Blocks:
    """``request, terms`` rows hash-partitioned into ``count`` blocks, with a ``block, term, weight`` lookup."""

    requests: DataFrame
    count: int
    needs: Lookup

    @classmethod
    def of(cls, requests: DataFrame, weights: Lookup) -> "_Blocks":
        num_blocks = math.ceil(
            (requests.agg(F.sum(size("terms"))).first()[0] or 1) / _BLOCK_TERMS
        )
        assigned = requests.withColumn("block", pmod("request", lit(num_blocks)))
        block_terms = weights.join(
            assigned.select("block", explode("terms").alias("term")).distinct(), "term"
        )
        return cls(assigned, num_blocks, Lookup.of(block_terms))

    def visits(
        self,
        index: ImpactIndex,
        shard_filter: Column,
        thresholds: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per block and shard with a term in common, containing the shard data the block needs."""
        postings = self.needs.join(index.postings.filter(shard_filter), "term").select(
            "shard",
            "block",
            struct("term", "weight", "max_impact", "docs", "impacts").alias("list"),
        )
        block_ids = expr(f"explode(sequence(0L, {self.count - 1}L))")
        combined = postings.unionByName(
            index.shards.filter(shard_filter).withColumn("block", block_ids), True
        )
        pairs = array().cast("array<string>")
        if index.pairs is not None:
            other_terms = replace(
                self.needs, rows=self.needs.rows.selectExpr("block", "term AS other")
            )
            matched_pairs = other_terms.join(
                self.needs.join(index.pairs.filter(shard_filter), "term"),
                ["block", "other"],
                "left_semi",
            )
            pair = struct("term", "other", "joint_max", "docs").alias("pair")
            combined = combined.unionByName(
                matched_pairs.select("shard", "block", pair), True
            )
            pairs = collect_list("pair")
        grouped = (
            share_out(combined, "shard", "block")
            .groupBy("shard", "block")
            .agg(
                F.max("doc_ids").alias("doc_ids"),
                collect_list("list").alias("lists"),
                pairs.alias("pairs"),
            )
            .filter("size(lists) > 0")
        )
        return self._listed(thresholds).join(grouped, "block")

    def _listed(self, thresholds: DataFrame | None) -> Lookup:
        """Build a ``block, requests, term_sets, floors`` lookup. Without a threshold, any positive score qualifies."""
        requests = (
            self.requests.join(thresholds, "request", "left")
            if thresholds
            else self.requests
        )
        threshold = coalesce("floor", lit(1)) if thresholds else lit(1)
        request_struct = struct(
            "request",
            concat_ws(" ", "terms").alias("term_set"),
            threshold.alias("floor"),
        )
        blocks = requests.groupBy("block").agg(
            collect_list(request_struct).alias("all")
        )
        array_exprs = (
            f"all.{field} AS {field}s" for field in ("request", "term_set", "floor")
        )
        return Lookup.of(blocks.selectExpr("block", *array_exprs))


def _deduplicate_term_sets(term_sets: DataFrame) -> DataFrame:
    """Return distinct non-empty term sets as ``request, terms``, so repeated queries are searched only once."""
    return stage(
        term_sets.filter("size(terms) > 0")
        .select(xxhash64("terms").alias("request"), "terms")
        .distinct()
    )


def _build_wave_filters(num_shards: int) -> list[Column]:
    """Build disjoint filters covering all shards: a small hash-based sample first, then increasingly large ones."""
    strides = [
        _WAVE_GROWTH_FACTOR**power
        for power in range(
            int(math.log(max(num_shards, 1), _WAVE_GROWTH_FACTOR)), -1, -1
        )
    ]
    cumulative_filters = [
        pmod(xxhash64("shard"), lit(stride)) == 0 for stride in strides
    ]
    return [
        current & ~previous
        for previous, current in zip(
            [lit(False), *cumulative_filters], cumulative_filters
        )
    ]


def _decode_posting_lists(encoded_postings: list[dict]) -> dict[str, PostingList]:
    return {
        term: PostingList(
            weight,
            weight * max_impact,
            np.frombuffer(docs, NUMBER),
            np.frombuffer(impacts, IMPACT),
        )
        for term, weight, max_impact, docs, impacts in map(
            dict.values, encoded_postings
        )
    }
