"""Edit-distance operators: spelling suggestions for search terms and clustering of spelling variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
    when,
    xxhash64,
)

from wordspan.functions import text
from wordspan.operators.indexing import vocabulary
from wordspan.scaling.graphs import connected_components
from wordspan.scaling.joins import Lookup, join_skewed, share_out
from wordspan.scaling.workspace import materialize

MAX_EDIT_DISTANCE = 2

# A word has about length^2 / 2 two-character deletions, so longer terms use segment signatures instead.
_MAX_SHORT_TERM_LENGTH = 20

_MAX_UNHASHED_LENGTH = 64


def suggest_spelling(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Suggest the closest word within two edits, if any, for each out-of-vocabulary search ``term``.

    Ties are broken by highest document frequency, then alphabetically. Signatures act as blocking keys: a term
    is only compared with words that share one, and any two words within two edits are guaranteed to do so.
    """
    words = materialize(share_out(vocabulary(documents), "word"))
    search_terms = searches.select(
        explode(array_distinct(text.terms("query_text"))).alias("word")
    )
    unknown_terms = materialize(
        search_terms.groupBy("word")
        .agg(expr("count(*) AS searches"))
        .join(words.hint("merge"), "word", "left_anti")
    )
    hot_signatures = Lookup.of(
        _segment_signatures(words, MAX_EDIT_DISTANCE)
        .groupBy("signature", "letters")
        .count()
        .filter("count > bigint(letters) * letters")
    )
    term_signatures = Lookup.of(
        _add_signatures(unknown_terms, hot_signatures, margin=0).selectExpr(
            "word AS term", "signature"
        )
    )
    # Words with the same signature and derivation reach a term by the same edits, so keep only the top-ranked one.
    candidates = (
        term_signatures.join(
            _add_signatures(words, hot_signatures, margin=MAX_EDIT_DISTANCE),
            "signature",
            "left_semi",
        )
        .groupBy("signature", "way")
        .agg(expr("min(struct(-doc_frequency, word, doc_frequency)) AS best"))
        .select("signature", "best.word", "best.doc_frequency")
    )
    best_matches = (
        term_signatures.join(candidates, "signature")
        .selectExpr("*", f"levenshtein(term, word, {MAX_EDIT_DISTANCE}) AS edits")
        .filter("edits > 0")
        .groupBy("term")
        .agg(expr("min(struct(edits, -doc_frequency, word, doc_frequency)) AS best"))
    )
    return (
        unknown_terms.withColumnRenamed("word", "term")
        .join(best_matches, "term", "left")
        .selectExpr(
            "term",
            "searches",
            "best.word AS suggestion",
            "best.edits AS edit_distance",
            "int(best.doc_frequency) AS doc_frequency",
        )
    )


def _add_signatures(words: DataFrame, hot_signatures: Lookup, margin: int) -> DataFrame:
    """Return one row per ``signature`` of each ``word``, with ``way`` identifying how it was derived.

    Use a ``margin`` of 0 for search terms and the maximum edit distance for vocabulary words. Long words use
    segment signatures, unless a segment is so common that enumerating deletions is cheaper than comparing
    all the words that share it.
    """
    segments = _segment_signatures(words, margin)
    hot_segment_words = (
        hot_signatures.join(segments, "signature", "left_semi")
        .select(*words.columns)
        .distinct()
    )
    by_deletion = _deletion_signatures(
        words.filter(f"length(word) <= {_MAX_SHORT_TERM_LENGTH + margin}").union(
            hot_segment_words
        )
    )
    by_segment = hot_signatures.join(segments, "signature", "left_anti").withColumn(
        "way", xxhash64("word")
    )
    return by_deletion.union(by_segment.select(*by_deletion.columns))


def _deletion_signatures(words: DataFrame) -> DataFrame:
    """Generate symmetric-delete signatures by hashing each word with up to two characters removed.

    A term and its correction always have one of these variants in common.
    """
    return (
        words.selectExpr("*", "explode(sequence(0, length(word))) AS i")
        .selectExpr(
            "*", "explode(sequence(least(i + 1, length(word)), length(word))) AS j"
        )
        .selectExpr(
            *words.columns,
            "xxhash64(left(word, i) || substr(word, i + 2, j - i - 1) || substr(word, j + 2)) AS signature",
            "xxhash64(length(word), i, j) AS way",
        )
    )


def _segment_signatures(words: DataFrame, margin: int) -> DataFrame:
    """Generate signatures from three segments of each long word, for each possible term length (``letters``).

    Two edits leave at least one of the three segments intact and shift it by at most two characters.
    """
    return (
        words.selectExpr(
            "*",
            f"explode(sequence(length(word) - {margin}, length(word) + {margin})) AS letters",
        )
        .filter(f"letters > {_MAX_SHORT_TERM_LENGTH}")
        .selectExpr(
            "*", "int(letters / 3) AS width", "explode(array(0, 1, 2)) AS third"
        )
        .selectExpr("*", f"explode(sequence({-margin}, {margin})) AS shift")
        .selectExpr(
            "*",
            "xxhash64(letters, third, substr(word, third * width + shift + 1, width)) AS signature",
        )
    )


def spelling_families(documents: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster words of at least ``min_length`` letters into connected components of the single-edit graph.

    Returns ``word, doc_frequency, head_word, family_size``, where ``head_word`` is the member with the highest
    document frequency.
    """
    words = materialize(
        vocabulary(documents)
        .filter(f"length(word) >= {min_length}")
        .transform(share_out, "word")
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(
        words.join(
            connected_components(_build_single_edit_edges(words)), "node", "left"
        ).selectExpr(
            "word",
            "int(doc_frequency) AS doc_frequency",
            "coalesce(component, node) AS family",
        )
    )
    families = members.groupBy("family").agg(
        expr("min(struct(-doc_frequency, word)).word AS head_word"),
        expr("count(*) AS family_size"),
    )
    return join_skewed(
        members, Lookup.of(families), "family", "family_size", spread_by="word"
    ).drop("family")


def _build_single_edit_edges(words: DataFrame) -> DataFrame:
    """Build enough ``source, target`` edges to connect all words at edit distance 1.

    Words are partitioned by ``stem``, the result of deleting one character; the alphabet size bounds the rows
    per stem. If the stem is itself a word, all of them link to it. Otherwise, words with the same deletion
    position link to the smallest node ID among them.
    """
    stems = words.selectExpr(
        "node", "word", "explode(sequence(0, length(word))) AS place"
    ).select(
        "node",
        "place",
        _hash_if_long(expr("left(word, place - 1) || substr(word, place + 1)")).alias(
            "stem"
        ),
    )
    stem_node = F.max(expr("IF(place = 0, node, NULL)")).over(
        Window.partitionBy("stem")
    )
    min_sibling_node = F.min("node").over(Window.partitionBy("stem", "place"))
    edges = stems.select(
        col("node").alias("source"),
        coalesce(stem_node, min_sibling_node).alias("target"),
    )
    return edges.filter("source != target")


def _hash_if_long(value: Column) -> Column:
    """Replace long strings with their SHA-256 digest to limit shuffle size."""
    return when(length(value) < _MAX_UNHASHED_LENGTH, value).otherwise(sha2(value, 256))
