"""Exact phrase search over unindexed documents.

A table of phrases is matched with two lookups per position. The first joins on a hash of the next one to three
words (``head``) to get the lengths of the phrases with that prefix; the second joins on the full text of each
candidate length. A position is never joined to every phrase that shares a word, so cost grows with the sum of the
corpus and phrase table sizes rather than their product. The corpus is not shuffled if the phrases can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, split

from wordspan.functions import text
from wordspan.functions.arrays import select_non_empty, evaluate_once
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.tokens import with_words
from wordspan.schemas import document_key_columns, columns_except

MIN_PASSAGE_WORDS = 512

_PHRASE_PREFIX_HASH_SQL = (
    "xxhash64(least(size(terms), 3), terms[0], get(terms, 1), get(terms, 2))"
)
_PREFIX_HASHES_AT_INDEX_SQL = """array(xxhash64(1, word),
                           xxhash64(2, word, get(words, index + 1)),
                           xxhash64(3, word, get(words, index + 1), get(words, index + 2)))"""


def search_phrase(documents: DataFrame, phrase: str) -> DataFrame:
    """Return ``doc_id, positions`` for the documents containing ``phrase``, in a single pass with no shuffle."""
    normalized_phrase = " ".join(text.parse_query_terms(phrase))
    start_positions = expr(
        """filter(sequence(0, size(words) - 1),
                  i -> words[i] = terms[0] AND slice(words, i + 1, size(terms)) = terms)"""
    )
    return (
        documents.select(
            "doc_id", evaluate_once(text.normalize("body")).alias("normalized")
        )
        .filter(
            col("normalized").contains(normalized_phrase)
            if normalized_phrase
            else lit(False)
        )
        .select(
            "doc_id",
            split("normalized", " ").alias("words"),
            split(lit(normalized_phrase), " ").alias("terms"),
        )
        .select("doc_id", select_non_empty(start_positions).alias("positions"))
    )


def search_phrases(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the hits for each query: the query ID, ``doc_id`` and the sorted start ``positions``."""
    phrases = PhraseSet.of(queries)
    return phrases.answer(matches_to_hits(find_matches(documents, phrases)))


def matches_to_hits(matches: DataFrame, key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Aggregate matches into a sorted ``positions`` array per document and ``phrase``."""
    return matches.groupBy(*key, "phrase").agg(
        expr("sort_array(collect_list(pos)) AS positions")
    )


def count_hits(matches: DataFrame) -> DataFrame:
    """Return ``phrase, doc_count, match_count`` for each phrase with at least one match."""
    per_document = matches.groupBy(*document_key_columns(matches), "phrase").count()
    return per_document.groupBy("phrase").agg(
        expr("count(*) AS doc_count"), expr("sum(count) AS match_count")
    )


def find_matches(
    documents: DataFrame,
    phrases: PhraseSet,
    key: Sequence[str] = ("doc_id",),
    lookahead: int = 0,
) -> DataFrame:
    """Return one row per match with the document columns except ``body``, the phrase columns and the start ``pos``.

    ``key`` uniquely identifies a document. ``length`` is the match length in words, and the ``following`` array
    holds the next ``lookahead`` words, truncated at the end of the document. An optional ``lookahead`` column
    in the phrase table can request fewer words per phrase.
    """
    overlap = phrases.longest - 1 + lookahead
    return match_passages(
        split_into_passages(documents, overlap),
        phrases,
        key,
        passage_stride(overlap),
        lookahead,
    )


def passage_stride(overlap: int) -> int:
    """Return the distance between passage starts, large enough that each word is in at most two passages."""
    return max(MIN_PASSAGE_WORDS, overlap)


def split_into_passages(documents: DataFrame, overlap: int) -> DataFrame:
    """Split ``body`` into overlapping passages, each holding the ``words`` that start at position ``offset``.

    This keeps row size bounded for very long documents.
    """
    stride = passage_stride(overlap)
    return (
        with_words(documents)
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - 1, 0), {stride})) AS offset",
        )
        .withColumn("words", expr(f"slice(words, offset + 1, {stride + overlap})"))
    )


def match_passages(
    passages: DataFrame,
    phrases: PhraseSet,
    key: Sequence[str],
    stride: int,
    lookahead: int = 0,
) -> DataFrame:
    """Return the matches that start within the first ``stride`` words of a passage; see :func:`find_matches`."""
    phrase_lookup = phrases.table
    max_lookahead = (
        "max(lookahead)" if "lookahead" in phrase_lookup.rows.columns else lookahead
    )
    prefixes = phrase_lookup.rows.groupBy(
        expr(f"{_PHRASE_PREFIX_HASH_SQL} AS head")
    ).agg(
        expr("collect_set(size(terms)) AS lengths"), expr(f"{max_lookahead} AS reach")
    )
    probes = (
        passages.selectExpr("*", "posexplode_outer(words) AS (index, word)")
        .filter(f"word != '' AND index < {stride}")
        .selectExpr(
            *passages.columns,
            "index",
            f"explode({_PREFIX_HASHES_AT_INDEX_SQL}) AS head",
        )
    )
    candidates = (
        phrase_lookup.derive(prefixes)
        .join_exploded(probes, "head", passages, [*key, "offset"])
        .selectExpr(
            *passages.columns, "index", "reach", "explode_outer(lengths) AS length"
        )
        .filter("index + length <= size(words)")
        .selectExpr(
            *columns_except(passages, "words"),
            "concat_ws(' ', slice(words, index + 1, length)) AS phrase",
            "int(offset + index) AS pos",
            "length",
            "slice(words, index + length + 1, reach) AS following",
        )
    )
    return phrase_lookup.join(candidates, "phrase")
