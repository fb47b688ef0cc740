"""Deduplicate a table of queries into distinct phrases, prepared once and shared by all matchers."""

from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from wordspan.functions import text
from wordspan.scaling.bloom import BloomFilter
from wordspan.scaling.joins import (
    Lookup,
    fits_broadcast,
    estimate_row_bytes,
    estimate_total_bytes,
)
from wordspan.scaling.workspace import materialize
from wordspan.schemas import columns_except

# Up to this many queries, their terms are inlined as an IN-list predicate that can be pushed down to the store.
MAX_IN_LIST_SIZE = 1000

# Estimated bytes per row of ``uses``, excluding the phrase. It is the largest table built from a small query set.
_BYTES_PER_TERM_USE = 64


class TermStatistics(NamedTuple):
    """Term statistics from a store: the document ``frequency`` of each ``word``, and the maximum frequency."""

    frequencies: Lookup
    highest: int


@dataclass(frozen=True)
class WordSet:
    """A set of words, held as an IN-list for predicate pushdown when small and as a lookup table otherwise."""

    words: tuple[str, ...] | Lookup

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``word`` is in this set."""
        if isinstance(self.words, Lookup):
            return self.words.join(df, "word", "left_semi")
        return df.filter(text.is_one_of("word", self.words))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a flag column that is true where ``word`` is in this set, without shuffling ``df``.

        A set too large to broadcast uses a Bloom filter, which gives a few deterministic false positives.
        """
        if not isinstance(self.words, Lookup):
            return df.withColumn(flag_col, text.is_one_of("word", self.words))
        if self.words.is_small:
            flags = self.words.derive(
                self.words.rows.select("word", lit(True).alias(flag_col))
            )
            return flags.join(df, "word", "left")
        return BloomFilter.of(self.words.rows, xxhash64("word")).mark(
            df, xxhash64("word"), flag_col
        )


@dataclass(frozen=True)
class PhraseSet:
    """Queries deduplicated by phrase, so that each distinct phrase is searched only once.

    ``queries`` has each query's own columns and its ``phrase``. ``table`` has one row per non-empty phrase,
    with its ``terms`` and its query count, ``askers``. ``longest`` is the maximum number of terms in a phrase.
    ``words`` lists the distinct terms if the query set is small enough for an IN-list.
    """

    queries: DataFrame
    table: Lookup
    longest: int
    words: tuple[str, ...] | None = None
    statistics: TermStatistics | None = None
    stored_anchors: Lookup | None = None

    @classmethod
    def of(cls, queries: DataFrame, phrase: Column | None = None) -> "PhraseSet":
        """Build a phrase set from any number of queries.

        ``phrase`` is an expression for each query's space-separated terms, by default those of ``query_text``.
        """
        spark = queries.sparkSession
        query_df = _with_phrase(queries, phrase)
        head_rows = query_df.select(
            "phrase", estimate_row_bytes(query_df).alias("size")
        ).take(MAX_IN_LIST_SIZE + 1)
        query_counts = Counter(row.phrase for row in head_rows if row.phrase)
        size_bytes = sum(
            len(p.split()) * (len(p) + _BYTES_PER_TERM_USE) for p in query_counts
        )
        size_bytes = max(size_bytes, sum(row.size for row in head_rows))
        if (
            len(head_rows) > MAX_IN_LIST_SIZE
            or not query_counts
            or not fits_broadcast(spark, size_bytes)
        ):
            return cls.of_many(queries, phrase)
        phrase_df = spark.createDataFrame(
            pa.table(
                {"phrase": list(query_counts), "askers": list(query_counts.values())}
            )
        )
        words = tuple(sorted({word for p in query_counts for word in p.split()}))
        max_terms = max(p.count(" ") + 1 for p in query_counts)
        return cls(
            query_df, Lookup(_with_terms(phrase_df), is_small=True), max_terms, words
        )

    @classmethod
    def of_many(
        cls, queries: DataFrame, phrase: Column | None = None, *extra_aggs: Column
    ) -> "PhraseSet":
        """Build a phrase set like :meth:`of`, for a table that is expected to be large, such as a search log.

        ``extra_aggs`` are additional aggregates over each phrase's queries, added as columns of ``table``.
        """
        query_df = _with_phrase(queries, phrase)
        phrase_df = _with_terms(
            materialize(
                query_df.groupBy("phrase").agg(expr("count(*) AS askers"), *extra_aggs)
            )
        )
        size_bytes, max_terms = phrase_df.agg(
            estimate_total_bytes(phrase_df), expr("max(size(terms))")
        ).first()
        table = Lookup(
            phrase_df.filter("phrase != ''"),
            fits_broadcast(phrase_df.sparkSession, size_bytes),
        )
        return cls(query_df, table, max_terms or 1)

    def with_statistics(self, term_counts: DataFrame) -> "PhraseSet":
        """Return a copy that anchors each phrase on its rarest term, given a store's ``word, doc_frequency`` rows."""
        totals = (
            self.keep_wanted(term_counts)
            .groupBy("word")
            .agg(expr("sum(greatest(doc_frequency, 1)) AS frequency"))
        )
        if self.words is None:
            frequencies = Lookup.of(totals)
            max_frequency = frequencies.rows.agg(F.max("frequency")).first()[0] or 0
        else:
            arrow_table = totals.toArrow()
            frequencies = Lookup(
                term_counts.sparkSession.createDataFrame(arrow_table), is_small=True
            )
            max_frequency = max(arrow_table["frequency"].to_pylist(), default=0)
        return replace(
            self,
            statistics=TermStatistics(frequencies, max_frequency),
            stored_anchors=None,
        )

    def with_stored_anchors(self) -> "PhraseSet":
        """Return a copy with the result of :meth:`anchored` materialized, for jobs that reuse it many times."""
        anchors = self.anchored()
        # A table too large to broadcast was already materialized when its size was estimated.
        return replace(
            self,
            stored_anchors=(
                Lookup(materialize(anchors.rows), True)
                if self.table.is_small
                else anchors
            ),
        )

    @cached_property
    def uses(self) -> Lookup:
        """One ``phrase, word`` row for each distinct term of each phrase."""
        return self._measured(self.word_uses().select("phrase", "word"))

    @cached_property
    def vocabulary(self) -> Lookup:
        """Each distinct term as ``word``, with its ``phrase_count``."""
        return self._measured(
            self.word_uses().groupBy("word").agg(expr("count(*) AS phrase_count"))
        )

    @property
    def wanted(self) -> WordSet:
        """The set of terms across all phrases."""
        return WordSet(self.vocabulary if self.words is None else self.words)

    def keep_wanted(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``word`` is a term of any phrase."""
        return self.wanted.keep(df)

    def word_set(self, terms: DataFrame) -> WordSet:
        """Build a word set from the ``word`` column of ``terms``, which must contain only terms of these phrases.

        The result is an IN-list if this phrase set uses one.
        """
        words_df = terms.select("word").distinct()
        return WordSet(
            Lookup.of(words_df)
            if self.words is None
            else tuple(sorted(w for (w,) in words_df.collect()))
        )

    def word_uses(self) -> DataFrame:
        """Explode ``table`` to one row per distinct ``word`` of each phrase."""
        return self.table.rows.selectExpr(
            "*", "explode(array_distinct(array_remove(terms, ''))) AS word"
        )

    def anchored(self) -> Lookup:
        """Return ``phrase, terms, anchor, runner_up``, choosing one anchor term per phrase as its join key.

        The anchor is the rarest term, which keeps a word like ``the`` from joining every document to most of
        the phrases. Without store statistics, fall back to the term used by the fewest phrases, then the longest.
        """
        if self.stored_anchors:
            return self.stored_anchors
        term_counts = (
            self.statistics.frequencies if self.statistics else self.vocabulary
        )
        (count_col,) = columns_except(term_counts.rows, "word")
        anchors = (
            term_counts.join(self.word_uses(), "word", "left")
            .groupBy("phrase")
            .agg(
                expr(
                    f"sort_array(collect_list(struct({count_col}, -length(word), word))).word AS ranked"
                )
            )
            .selectExpr(
                "phrase",
                "ranked[0] AS anchor",
                "coalesce(get(ranked, 1), ranked[0]) AS runner_up",
            )
        )
        return self.table.derive(_with_terms(anchors))

    def needs(self) -> DataFrame:
        """Return ``anchor, word`` for the terms whose postings are needed in documents that contain the anchor."""
        return (
            self.anchored()
            .rows.selectExpr("anchor", "explode(terms) AS word")
            .distinct()
        )

    def answer(self, phrase_results: DataFrame) -> DataFrame:
        """Join per-phrase results back to the original queries on ``phrase``."""
        columns = [
            *columns_except(self.queries, "phrase"),
            *columns_except(phrase_results, "phrase"),
        ]
        return (
            Lookup(self.queries, is_small=self.words is not None)
            .join(phrase_results, "phrase")
            .selectExpr(*columns)
        )

    def answer_counts(self, counts: DataFrame) -> DataFrame:
        """Left join the queries to ``counts``, which has one row per ``phrase``, and fill missing counts with zero."""
        joined = self.table.derive(counts).join(self.queries, "phrase", "left")
        return joined.fillna(0, columns_except(counts, "phrase")).drop("phrase")

    def _measured(self, df: DataFrame) -> Lookup:
        return Lookup.of(df) if self.words is None else Lookup(df, is_small=True)


def _with_phrase(queries: DataFrame, phrase: Column | None) -> DataFrame:
    return queries.withColumn(
        "phrase", text.phrase("query_text") if phrase is None else phrase
    ).drop("query_text")


def _with_terms(phrases: DataFrame) -> DataFrame:
    return phrases.selectExpr("*", "split(phrase, ' ') AS terms")
