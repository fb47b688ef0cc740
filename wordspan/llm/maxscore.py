"""MaxScore top-k retrieval over one shard's posting lists, using term pairs to tighten the upper bounds.

MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995) sorts query terms by their
maximum score contribution. Once the remaining terms' combined upper bound falls below the threshold, their lists
are non-essential: they are probed for the remaining candidates instead of scanned. Summing per-term maxima is a
loose bound because it assumes one document attains them all. A pair's joint maximum is the highest combined score
of any document that contains both terms.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class PostingList(NamedTuple):
    """A term's postings, sorted by document ID. Each scores ``weight * impact``, which is at most ``bound``."""

    weight: int
    bound: int
    docs: np.ndarray
    impacts: np.ndarray

    def scores(self) -> np.ndarray:
        """Return the term's score contribution for each document in the list."""
        return self.impacts * np.int64(self.weight)

    def probe(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the term's score for each of the sorted ``doc_ids``, using binary search on the longer array."""
        if len(self.docs) < len(doc_ids):
            term_scores = np.zeros(len(doc_ids), np.int64)
            indices = np.minimum(doc_ids.searchsorted(self.docs), len(doc_ids) - 1)
            is_match = doc_ids[indices] == self.docs
            term_scores[indices[is_match]] = self.scores()[is_match]
            return term_scores
        indices = np.minimum(self.docs.searchsorted(doc_ids), len(self.docs) - 1)
        return (
            self.impacts[indices]
            * (self.docs[indices] == doc_ids)
            * np.int64(self.weight)
        )


class PairList(NamedTuple):
    """The documents containing both terms of a pair, sorted by descending joint score, and the maximum joint score."""

    joint_max: int
    docs: np.ndarray


class Ranking(NamedTuple):
    """The top documents in rank order, and the number of postings scanned or probed to find them."""

    docs: np.ndarray
    scores: np.ndarray
    postings_used: int


# Maps term -> paired term -> their pair list.
PairLists = Mapping[str, Mapping[str, PairList]]


def intersect(first: PostingList, second: PostingList) -> PairList:
    """Intersect two posting lists to build their pair list."""
    shorter, longer = sorted((first, second), key=lambda postings: len(postings.docs))
    probed_scores = longer.probe(shorter.docs)
    match_indices = probed_scores.nonzero()[0]
    joint_scores = shorter.scores()[match_indices] + probed_scores[match_indices]
    return PairList(
        int(joint_scores.max(initial=0)),
        shorter.docs[match_indices[np.argsort(-joint_scores, kind="stable")]],
    )


def compute_suffix_bounds(
    terms: Sequence[str],
    posting_lists: Mapping[str, PostingList],
    pair_lists: PairLists,
) -> list[int]:
    """Return an upper bound on a document's score for each suffix of ``terms``, including the empty suffix.

    Any set of disjoint pairs gives a valid bound. Terms are matched greedily in reverse order: each is paired with
    the term that reduces the bound most, which may break up an existing pair with a smaller reduction.
    """
    bounds, reductions, paired_with = [0], {}, {}
    for term in reversed(terms):
        best_gain = 0
        best_partner = None
        term_pairs = pair_lists.get(term, {})
        for other in sorted(term_pairs.keys() & reductions.keys()):
            term_bounds = posting_lists[term].bound, posting_lists[other].bound
            gain = (
                sum(term_bounds)
                - max(*term_bounds, term_pairs[other].joint_max)
                - reductions[other]
            )
            if gain > best_gain:
                best_gain, best_partner = gain, other
        reductions[term] = 0
        if best_partner is not None:
            reductions[term] = reductions[best_partner] = (
                reductions[best_partner] + best_gain
            )
            if best_partner in paired_with:
                reductions[paired_with[best_partner]] = 0
                del paired_with[paired_with[best_partner]]
            paired_with[term], paired_with[best_partner] = best_partner, term
        bounds.append(bounds[-1] + posting_lists[term].bound - best_gain)
    return bounds[::-1]


def find_top_documents(
    posting_lists: Mapping[str, PostingList],
    pair_lists: PairLists,
    num_docs: int,
    k: int,
    floor: int = 1,
) -> Ranking:
    """Return the top ``k`` of ``num_docs`` documents that score at least ``floor`` for the terms in ``posting_lists``.

    The result is identical to exhaustive scoring. Ties are broken by ascending document ID.
    """
    terms = sorted(posting_lists, key=lambda term: (-posting_lists[term].bound, term))
    bounds = compute_suffix_bounds(terms, posting_lists, pair_lists)
    threshold, postings_used = floor, 0
    if (
        floor <= 1
        and len(seed_docs := _select_seed_documents(posting_lists, pair_lists, k)) >= k
    ):
        threshold = max(
            floor,
            _get_kth_best_score(
                sum(postings.probe(seed_docs) for postings in posting_lists.values()), k
            ),
        )
        postings_used += len(seed_docs) * len(posting_lists)

    accumulators = np.zeros(num_docs, np.int64)
    num_essential = 0
    while bounds[num_essential] >= threshold:
        postings = posting_lists[terms[num_essential]]
        accumulators[postings.docs] = partial_scores = (
            accumulators[postings.docs] + postings.scores()
        )
        threshold = max(threshold, _get_kth_best_score(partial_scores, k))
        num_essential = num_essential + 1
        postings_used = postings_used + len(partial_scores)

    candidates = np.flatnonzero(
        accumulators >= threshold - bounds[num_essential]
    ).astype(np.uint16)
    scores = accumulators[candidates]
    for term, remaining_bound in zip(
        terms[num_essential:], bounds[num_essential + 1 :]
    ):
        if not len(candidates):
            break
        scores = scores + posting_lists[term].probe(candidates)
        postings_used = postings_used + min(
            len(candidates), len(posting_lists[term].docs)
        )
        threshold = max(threshold, _get_kth_best_score(scores, k))
        can_reach_threshold = scores >= threshold - remaining_bound
        candidates = candidates[can_reach_threshold]
        scores = scores[can_reach_threshold]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return Ranking(candidates[top_indices], scores[top_indices], postings_used)


def _select_seed_documents(
    posting_lists: Mapping[str, PostingList], pair_lists: PairLists, k: int
) -> np.ndarray:
    """Return the top documents of the query's highest-scoring pair lists, used to seed an unknown threshold."""
    query_pairs = (
        pair_lists[term][other]
        for term in posting_lists
        for other in pair_lists.get(term, {}).keys() & posting_lists.keys()
        if term < other
    )
    seed_docs: set[int] = set()
    for pair in sorted(query_pairs, key=lambda pair: -pair.joint_max):
        if len(seed_docs) >= k:
            break
        seed_docs.update(pair.docs[:k].tolist())
    return np.array(sorted(seed_docs), np.uint16)


def _get_kth_best_score(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
