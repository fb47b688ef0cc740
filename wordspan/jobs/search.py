"""Phrase search and term lookups against the index stores."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordspan.functions import text
from wordspan.operators import comparison, index_lines
from wordspan.operators.block_search import prune_blocks, lookup_blocks
from wordspan.operators.candidates import (
    PruningPlan,
    get_candidate_postings,
    plan_pruning,
)
from wordspan.operators.index_search import (
    prune_by_rarest_term,
    find_phrase_hits,
    search_phrase,
)
from wordspan.operators.indexing import clean_postings, get_valid_postings
from wordspan.operators.phrase_set import PhraseSet
from wordspan.scaling.joins import Lookup, share_out
from wordspan.scaling.workspace import materialize
from wordspan.schemas import document_key_columns
from wordspan.sources.block_collection import BlockCollection
from wordspan.sources.collection import Collection
from wordspan.sources.quarantine import Quarantine
from wordspan.sources.text_index import TextIndex


class Searcher:
    """Open a store once and run repeated word or phrase searches against it.

    Set ``rarest_first`` when frequent words have very large posting lists; see :func:`prune_by_rarest_term`.
    """

    def __init__(
        self, store: TextIndex | Collection, rarest_first: bool = False
    ) -> None:
        self._index = store.read()
        self._postings = get_valid_postings(self._index)
        self._ranges = (
            store.word_ranges(self._index) if isinstance(store, TextIndex) else None
        )
        self._rarest_first = rarest_first
        self._resident: DataFrame | None = None

    def search(self, phrase: str) -> DataFrame:
        """Return the documents that contain the phrase, with the start ``positions`` of each match."""
        if self._resident is not None:
            return search_phrase(self._resident, phrase)
        index = self._index if self._rarest_first else self._postings
        if self._ranges:
            index = index.filter(self._ranges.holding(text.parse_query_terms(phrase)))
        return search_phrase(
            prune_by_rarest_term(index, phrase) if self._rarest_first else index, phrase
        )

    @contextmanager
    def resident(self) -> Iterator["Searcher"]:
        """Cache the parsed postings on the executors, partitioned by document, for repeated searches.

        The whole store is read and shuffled once. Searches then need no shuffle, and the postings of a frequent
        word are spread across all tasks. Partitions lost with an executor are recomputed from the store.
        """
        postings = (
            share_out(self._postings, *document_key_columns(self._postings))
            .sortWithinPartitions("word")
            .persist()
        )
        try:
            postings.count()
            self._resident = postings
            yield self
        finally:
            self._resident = None
            postings.unpersist()


def search_text_index(
    text_index: TextIndex, queries: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return query hits from a text index. Only lines for query terms are parsed; malformed ones are quarantined."""
    phrases = PhraseSet.of(queries)
    lines = text_index.read_lines(_get_terms(phrases))
    parsed = phrases.keep_wanted(index_lines.parse_lines(lines))
    counts = index_lines.stated_counts(lines)
    if quarantine:
        parsed = counts = materialize(parsed)
        quarantine.add(index_lines.bad_lines(parsed), "line_text", col("fault"))
    return _find_hits(index_lines.good_entries(parsed), phrases.with_statistics(counts))


def lookup_text_index(text_index: TextIndex, queries: DataFrame) -> DataFrame:
    """Return one posting per query term and document, skipping files that cannot contain the terms."""
    phrases = PhraseSet.of(queries)
    return clean_postings(phrases.keep_wanted(text_index.read(_get_terms(phrases))))


def search_collection(collection: Collection, queries: DataFrame) -> DataFrame:
    """Return query hits from a collection."""
    (hits,) = search_indexes([collection.read()], queries)
    return hits


def search_block_collection(
    collection: BlockCollection, queries: DataFrame
) -> DataFrame:
    """Return query hits from a block collection, pruning blocks that cannot contain a match."""
    phrases = PhraseSet.of(queries)
    directory = materialize(phrases.keep_wanted(collection.directory()))
    phrases = phrases.with_statistics(directory)
    return phrases.answer(
        find_phrase_hits(
            get_valid_postings(prune_blocks(collection.read(), directory, phrases)),
            phrases,
        )
    )


def lookup_block_collection(
    collection: BlockCollection,
    words: Sequence[str],
    first_doc_id: str = "",
    last_doc_id: str | None = None,
) -> DataFrame:
    """Return the blocks for a small set of words, optionally only those that overlap a document ID range."""
    return lookup_blocks(
        collection.read(), collection.directory(), words, first_doc_id, last_doc_id
    )


def search_indexes(indexes: list[DataFrame], queries: DataFrame) -> list[DataFrame]:
    """Return query hits from each of several similar indexes, choosing anchor terms from the last one's statistics."""
    phrases = PhraseSet.of(queries).with_statistics(indexes[-1])
    return [_find_hits(index, phrases) for index in indexes]


def search_both_stores(
    text_index: TextIndex, collection: Collection, queries: DataFrame
) -> DataFrame:
    """Return query hits from both stores, with ``store`` set to ``text`` or ``collection``."""
    entries = collection.read()
    phrases = PhraseSet.of(queries).with_statistics(entries).with_stored_anchors()
    pruning_plan = plan_pruning(phrases)
    text_hits = _find_hits(text_index.read(_get_terms(phrases)), phrases, pruning_plan)
    collection_hits = _find_hits(entries, phrases, pruning_plan)
    return text_hits.selectExpr("'text' AS store", "*").union(
        collection_hits.selectExpr("'collection'", "*")
    )


def compare_stores(
    text_index: TextIndex,
    collection: Collection,
    queries: DataFrame,
    segments: Lookup | None = None,
) -> DataFrame:
    """Return each query with its ``text_result``, its ``collection_result`` and whether they ``agree``.

    Segmented stores are compared per segment; ``segments`` defaults to those present in both stores. Invalid
    queries are included in the report but not searched.
    """
    lines, entries = text_index.read_lines(), collection.read()
    report_rows = queries
    if text_index.segmented:
        segments = segments or comparison.shared_segments(lines, entries)
        lines, entries = (
            segments.join(store, "segment_id", "left_semi")
            for store in (lines, entries)
        )
        report_rows = comparison.for_each_segment(queries, segments.rows)
    valid_queries = queries.filter(text.is_valid_query("query_text"))
    text_hits, collection_hits = search_indexes(
        [index_lines.read_entries(lines), entries], valid_queries
    )
    report = comparison.search_report(
        report_rows, text_result=text_hits, collection_result=collection_hits
    )
    return report.selectExpr("*", "text_result = collection_result AS agree")


def _get_terms(phrases: PhraseSet) -> Sequence[str] | DataFrame:
    return phrases.vocabulary.rows if phrases.words is None else phrases.words


def _find_hits(
    index: DataFrame, phrases: PhraseSet, pruning_plan: PruningPlan | None = None
) -> DataFrame:
    return phrases.answer(
        find_phrase_hits(get_candidate_postings(index, phrases, pruning_plan), phrases)
    )
