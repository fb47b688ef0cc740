"""DataFrame-level tokenization and text normalization."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from wordspan.functions import text
from wordspan.schemas import columns_except


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id, pos, token`` row per raw token."""
    return documents.select(
        "doc_id", posexplode(text.tokens("body")).alias("pos", "token")
    )


def word_positions(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id, pos, word`` row per normalized token.

    Equivalent to :func:`tokenize` followed by :func:`normalize_words`, but normalizes each body in a single pass.
    """
    return documents.select(
        "doc_id", posexplode(text.words("body")).alias("pos", "word")
    )


def with_words(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``words`` array indexed by token position."""
    return documents.select(
        *columns_except(documents, "body"), text.words("body").alias("words")
    )


def word_ngrams(
    documents: DataFrame, n: int, one_of: Sequence[str] | None = None
) -> DataFrame:
    """Return ``doc_id, pos, phrase`` for each n-gram of ``n`` consecutive non-empty words, joined by spaces.

    If ``one_of`` is given, keep only the n-grams that contain at least one of those words.
    """
    return passage_ngrams(with_words(documents).withColumn("offset", lit(0)), n, one_of)


def passage_ngrams(
    passages: DataFrame, n: int, one_of: Sequence[str] | None = None
) -> DataFrame:
    """Return n-grams like :func:`word_ngrams`, for passages whose ``words`` start at position ``offset``."""
    slices_sql = ", ".join(f"slice(words, {i + 1}, size(words))" for i in range(n))
    word_fields = [f"ngram.`{i}`" for i in range(n)]
    ngrams = passages.selectExpr(
        "doc_id", "offset", f"posexplode(arrays_zip({slices_sql})) AS (index, ngram)"
    )
    ngrams = ngrams.filter(" AND ".join(f"{field} != ''" for field in word_fields))
    if one_of is not None:
        ngrams = ngrams.filter(
            reduce(
                operator.or_, (text.is_one_of(field, one_of) for field in word_fields)
            )
        )
    return ngrams.selectExpr(
        "doc_id",
        "offset + index AS pos",
        f"concat_ws(' ', {', '.join(word_fields)}) AS phrase",
    )


def normalize_words(tokens: DataFrame) -> DataFrame:
    """Add the normalized ``word`` for each ``token``. Tokens with no letters are kept, with an empty ``word``."""
    return tokens.withColumn("word", text.normalize_word("token"))


def normalize_text(df: DataFrame, column: str = "body") -> DataFrame:
    """Replace a text column with ``normalized``, applying the same normalization as the index."""
    return df.select(
        *columns_except(df, column), text.normalize(column).alias("normalized")
    )


def prepare_queries(queries: DataFrame) -> DataFrame:
    """Replace ``query_text`` with its ``normalized`` form, its ordered ``terms`` and an ``is_valid`` flag."""
    return queries.select(
        *columns_except(queries, "query_text"),
        text.normalize("query_text").alias("normalized"),
        text.terms("query_text").alias("terms"),
        text.is_valid_query("query_text").alias("is_valid"),
    )
