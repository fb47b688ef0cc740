"""Set containment joins that find term sets contained in a document, for many sets or documents with many words."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from wordspan.scaling.blocks import index_ranges
from wordspan.scaling.joins import share_out

_BLOCK_WORDS = 1 << 22
_MAX_CHECKS_PER_STEP = 1 << 20


def find_contained_by_witness(term_sets: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Return each ``term_set`` whose ``terms`` are a subset of the ``words`` of its ``witness`` document.

    Joining on individual words avoids copying or scanning a document once per set when most sets share that witness.
    """
    required_terms = term_sets.selectExpr(
        "term_set", "witness", "size(terms) AS wanted", "explode(terms) AS word"
    )
    # Rows with the same doc_id are still treated as separate documents.
    numbered_docs = word_sets.selectExpr(
        "xxhash64(doc_id) AS witness",
        "monotonically_increasing_id() AS holder",
        "words",
    )
    doc_words = numbered_docs.selectExpr("witness", "holder", "explode(words) AS word")
    match_counts = (
        required_terms.join(doc_words.hint("merge"), ["witness", "word"])
        .groupBy("term_set", "wanted", "holder")
        .count()
    )
    return match_counts.filter("count = wanted").select("term_set")


def find_contained_blockwise(term_sets: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Return each ``term_set`` whose ``terms`` (ordered rarest first) are a subset of some document's ``words``.

    Every bounded block of sets is cogrouped with every bounded block of documents, so (set, document) pairs are never
    materialized as rows. The result may contain duplicates.
    """
    total_terms = term_sets.agg(F.sum(size("terms"))).first()[0]
    total_words = word_sets.agg(F.sum(size("words"))).first()[0]
    if not total_terms or not total_words:
        return term_sets.select("term_set").limit(0)
    num_set_blocks = math.ceil(total_terms / _BLOCK_WORDS)
    num_doc_blocks = max(
        math.ceil(total_words / _BLOCK_WORDS),
        word_sets.sparkSession.sparkContext.defaultParallelism,
    )
    sets = term_sets.selectExpr(
        "term_set",
        "terms",
        f"int(pmod(xxhash64(term_set), {num_set_blocks})) AS set_block",
        f"explode(sequence(0, {num_doc_blocks - 1})) AS doc_block",
    )
    documents = word_sets.selectExpr(
        "words",
        f"explode(sequence(0, {num_set_blocks - 1})) AS set_block",
        f"int(pmod(xxhash64(doc_id), {num_doc_blocks})) AS doc_block",
    )
    block_keys = ["set_block", "doc_block"]
    num_tasks = num_set_blocks * num_doc_blocks
    left, right = (
        share_out(df, *block_keys, tasks=num_tasks).groupBy(*block_keys)
        for df in (sets, documents)
    )
    return left.cogroup(right).applyInArrow(_find_contained_in_block, "term_set string")


def _find_contained_in_block(sets: pa.Table, documents: pa.Table) -> pa.Table:
    """For each set, check the documents containing its first term in batches until one contains all its terms."""
    if not len(sets) or not len(documents):
        return pa.table({"term_set": pa.array([], pa.string())})
    words = documents["words"].combine_chunks()
    terms = sets["terms"].combine_chunks()
    num_docs = len(documents)
    encoded_words = words.flatten().dictionary_encode()
    postings = np.sort(
        encoded_words.indices.to_numpy().astype(np.int64) * num_docs
        + pc.list_parent_indices(words).to_numpy()
    )
    term_keys = (
        pc.index_in(terms.flatten(), encoded_words.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        * num_docs
    )
    set_sizes = terms.value_lengths().to_numpy()
    set_offsets = set_sizes.cumsum() - set_sizes
    cursors = postings.searchsorted(term_keys[set_offsets])
    ends = postings.searchsorted(term_keys[set_offsets] + num_docs)
    is_contained = np.zeros(len(sets), bool)
    while len(pending_sets := np.flatnonzero((cursors < ends) & ~is_contained)):
        batch_sizes = np.minimum(
            ends[pending_sets] - cursors[pending_sets],
            _MAX_CHECKS_PER_STEP // len(pending_sets) + 1,
        )
        set_indices = pending_sets.repeat(batch_sizes)
        doc_indices = (
            postings[index_ranges(cursors[pending_sets], batch_sizes)] % num_docs
        )
        cursors[pending_sets] += batch_sizes
        term_index = 1
        while len(set_indices):
            has_more_terms = set_sizes[set_indices] > term_index
            is_contained[set_indices[~has_more_terms]] = True
            set_indices = set_indices[has_more_terms]
            doc_indices = doc_indices[has_more_terms]
            probe_keys = term_keys[set_offsets[set_indices] + term_index] + doc_indices
            is_match = (
                postings.take(postings.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            set_indices = set_indices[is_match]
            doc_indices = doc_indices[is_match]
            term_index = term_index + 1
    return sets.select(["term_set"]).filter(is_contained)
