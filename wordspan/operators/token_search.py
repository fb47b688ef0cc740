"""Phrase search over ``doc_id, pos, word`` rows, which may have gaps, duplicates and alternative words per position.

Tokens are reassembled into passages of bounded size and scanned like text. This suits tokens that arrive
individually. It is also the preferred way to query an index with a very large number of phrases, since checking
each phrase against each document that contains its anchor word would cost O(phrases * documents).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wordspan.operators.index_search import match_grouped_postings
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import match_passages, passage_stride
from wordspan.scaling.workspace import materialize
from wordspan.schemas import document_key_columns

# A passage with up to this many alternative words is scanned once per combination of alternatives.
_MAX_SCANNED_ALTERNATIVES = 4

# True if element i of `readings` (sorted by index) has the same position as the previous element.
_IS_ALTERNATIVE_SQL = "reading.index <=> get(readings, i - 1).index"

# Build a dense array of the first word at each position: prefix each word with one space per position
# since the previous word, then concatenate and split, so that gaps become empty strings.
_FIRST_READINGS_SQL = f"""split(concat_ws('', transform(readings, (reading, i) -> IF(
    {_IS_ALTERNATIVE_SQL}, '', repeat(' ', reading.index - coalesce(get(readings, i - 1).index, 0)) || reading.word
))), ' ')"""


def find_token_matches(tokens: DataFrame, phrases: PhraseSet) -> DataFrame:
    """Return one row per match with ``phrase``, the document key and the start ``pos``."""
    key = document_key_columns(tokens)
    return match_readings(
        materialize(group_readings(tokens, phrases)), phrases, key
    ).drop("offset")


def group_readings(
    tokens: DataFrame, phrases: PhraseSet, *extra_group_cols: Column
) -> DataFrame:
    """Group the tokens relevant to ``phrases`` by document and passage ``offset``.

    ``readings`` is a sorted, deduplicated array of ``(index, word)`` structs. Supports streaming DataFrames.
    """
    overlap = phrases.longest - 1
    stride = passage_stride(overlap)
    base_offset_sql = f"bigint(pos) - pmod(pos, {stride})"
    offsets_sql = f"IF(pmod(pos, {stride}) < {overlap}, array({base_offset_sql}, {base_offset_sql} - {stride}), array({base_offset_sql}))"
    return (
        phrases.keep_wanted(tokens)
        .selectExpr("*", f"explode({offsets_sql}) AS offset")
        .groupBy(*document_key_columns(tokens), "offset", *extra_group_cols)
        .agg(
            expr(
                "sort_array(collect_set(struct(int(pos - offset) AS index, word))) AS readings"
            )
        )
    )


def match_readings(
    passages: DataFrame, phrases: PhraseSet, key: Sequence[str]
) -> DataFrame:
    """Return the matches that start in each passage from :func:`group_readings`, using any word at a position."""
    stride = passage_stride(phrases.longest - 1)
    passages = passages.filter(f"readings[0].index < {stride}")
    has_few_alternatives = expr(
        f"size(readings) - size(array_distinct(readings.index)) <= {_MAX_SCANNED_ALTERNATIVES}"
    )
    scan_matches = _scan_variants(
        passages.filter(has_few_alternatives), phrases, key, stride
    )
    return scan_matches.union(
        _match_as_postings(passages.filter(~has_few_alternatives), phrases, key, stride)
    )


def _scan_variants(
    passages: DataFrame, phrases: PhraseSet, key: Sequence[str], stride: int
) -> DataFrame:
    """Scan one variant of each passage per combination of alternative words.

    To avoid duplicates, a match is only kept if it spans every alternative substituted into its variant.
    """
    variants = (
        passages.selectExpr(
            *key,
            "offset",
            f"{_FIRST_READINGS_SQL} AS words",
            f"filter(readings, (reading, i) -> {_IS_ALTERNATIVE_SQL}) AS rivals",
        )
        .selectExpr(
            "*", "explode(sequence(0, shiftleft(1, size(rivals)) - 1)) AS variant"
        )
        .selectExpr(
            "*", "filter(rivals, (rival, i) -> getbit(variant, i) = 1) AS chosen"
        )
        .filter("size(array_distinct(chosen.index)) = size(chosen)")
        .selectExpr(
            *key,
            "offset",
            "variant",
            "offset + array_min(chosen.index) AS first_rival",
            "offset + array_max(chosen.index) AS last_rival",
            """aggregate(chosen, words, (read, rival) ->
                   transform(read, (word, i) -> IF(i = rival.index, rival.word, word))) AS words""",
        )
    )
    return (
        match_passages(variants, phrases, [*key, "variant"], stride)
        .filter("variant = 0 OR (pos <= first_rival AND last_rival - pos < length)")
        .select("phrase", *key, "offset", "pos")
    )


def _match_as_postings(
    passages: DataFrame, phrases: PhraseSet, key: Sequence[str], stride: int
) -> DataFrame:
    """Search passages as postings, so that cost does not depend on the number of alternatives per position."""
    postings = passages.selectExpr(
        *key,
        "offset",
        "transform(readings, r -> struct(r.word AS word, array(r.index) AS positions)) AS held",
    )
    return (
        match_grouped_postings(postings, phrases, [*key, "offset"])
        .selectExpr("*", "explode_outer(positions) AS index")
        .filter(f"index < {stride}")
        .selectExpr("phrase", *key, "offset", "int(offset + index) AS pos")
    )
