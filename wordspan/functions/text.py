"""Tokenization and normalization of text into tokens, words and query terms.

A *token* is a whitespace-delimited substring. Leading whitespace or an empty string produces one empty
token; trailing whitespace and whitespace-only or null text produce none. A token's *word* is its ASCII
letters in lower case. A token with no letters normalizes to the empty word, which still occupies a
position. The *terms* of a query are its non-empty words.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    when,
)

# Token delimiters; the same set as \s in Spark's regular expressions.
WHITESPACE = " \t\n\x0b\f\r"

# \p{Alpha} is exactly a-z and A-Z, and the JVM matches it several times faster than the two ranges.
_NON_ALPHA_NON_SPACE_PATTERN = r"[^\p{Alpha}\s]+"
_HAS_TOKENS_PATTERN = r"\S|\A\z"

# Matches any run of whitespace except a single space, which avoids most replacements.
_IRREGULAR_SPACING_PATTERN = r"\s(?:\s+|(?<! ))"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_word(token: Column | str) -> Column:
    """Remove everything except ASCII letters and whitespace, then lowercase: ``Don't`` becomes ``dont``."""
    return lower(regexp_replace(token, _NON_ALPHA_NON_SPACE_PATTERN, ""))


def normalize(text: Column | str) -> Column:
    """Return the words joined by single spaces, or null for null input. An empty word leaves an extra space."""
    return normalize_word(_collapse_whitespace(text))


def tokens(text: Column | str) -> Column:
    """Split the text into an array of raw tokens, indexed by position. Never null."""
    return _split_tokens(_collapse_whitespace(text), original=text)


def words(text: Column | str) -> Column:
    """Split the text into an array of words, including empty ones, indexed by position. Never null."""
    return _split_tokens(normalize(text), original=text)


def space_delimited_words(text: Column | str) -> Column:
    """Return :func:`words` as a space-delimited string, or null if the text has no tokens."""
    return when(regexp_like(text, lit(_HAS_TOKENS_PATTERN)), normalize(text))


def pieces(text: Column | str, length: int) -> Column:
    """Split the text at token boundaries into chunks of about ``length`` characters, preserving the token sequence.

    Empty or whitespace-only text produces no chunks.
    """
    # Use possessive quantifiers and anchor to the previous match, so that the JVM neither recurses nor backtracks.
    return regexp_extract_all(text, lit(rf"(?s)\G\s*+.{{1,{length}}}+\S*+\s*+"), 0)


def terms(text: Column | str) -> Column:
    """Return the non-empty words in order, including duplicates. Never null."""
    return array_remove(words(text), "")


def phrase(text: Column | str) -> Column:
    """Return the terms joined by single spaces: the canonical form shared by equivalent queries."""
    return array_join(terms(text), " ")


def term_set(text: Column | str) -> Column:
    """Return the distinct terms, sorted alphabetically and joined by single spaces."""
    return array_join(sort_array(array_distinct(terms(text))), " ")


def has_terms(text: Column | str) -> Column:
    """Check whether the text contains a non-empty word. Returns null for null input."""
    return regexp_like(text, lit(r"\p{Alpha}"))


def is_valid_query(text: Column | str) -> Column:
    """Check that the normalized text is non-empty: ``42`` is invalid, while ``4 2`` leaves a space and is valid."""
    return coalesce(regexp_like(text, lit(r"\p{Alpha}|\s\S")), lit(False))


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate as one SQL expression, much faster to construct than ``isin`` for hundreds of words."""
    literals = ", ".join(map(quoted, values))
    return expr(f"{column} IN ({literals})" if literals else "false")


def quoted(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"


def parse_query_terms(query_text: str | None) -> list[str]:
    """Compute :func:`terms` for a Python string, so that a single query can be pushed down to a scan as literals."""
    return re.sub(r"[^a-zA-Z\s]", "", query_text or "", flags=re.ASCII).lower().split()


def _collapse_whitespace(text: Column | str) -> Column:
    return rtrim(regexp_replace(text, _IRREGULAR_SPACING_PATTERN, " "))


def _split_tokens(single_spaced: Column, original: Column | str) -> Column:
    has_tokens = regexp_like(original, lit(_HAS_TOKENS_PATTERN))
    return when(has_tokens, split(single_spaced, " ")).otherwise(array())
