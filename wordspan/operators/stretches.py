"""Indexing and search for documents that are too large for a single row.

These documents are read as pieces (``file_name, first_pos, body``) and indexed in stretches, which are chunks
with a fixed number of tokens. Positions are 64-bit offsets from the start of the document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, expr, posexplode

from wordspan.functions import text
from wordspan.functions.arrays import select_non_empty
from wordspan.operators.index_search import group_postings, match_grouped_postings
from wordspan.operators.indexing import build_postings_from_words
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.tokens import with_words
from wordspan.scaling.joins import Lookup, share_out

TOKENS_PER_STRETCH = 100_000
STRETCH_POSTINGS_SCHEMA = (
    "word string, file_name string, stretch_no bigint, positions array<bigint>"
)

_STRETCH_KEY = ["file_name", "stretch_no"]


def tokenize_pieces(pieces: DataFrame) -> DataFrame:
    """Return one ``file_name, pos, token`` row per raw token, with positions relative to the whole file."""
    piece_tokens = pieces.select(
        "file_name", "first_pos", posexplode(text.tokens("body")).alias("pos", "token")
    )
    return piece_tokens.selectExpr("file_name", "first_pos + pos AS pos", "token")


def build_stretch_postings(
    pieces: DataFrame, stretch_tokens: int = TOKENS_PER_STRETCH
) -> DataFrame:
    """Build one ``word, file_name, stretch_no, positions`` posting per word and stretch.

    The words of each stretch are shuffled as plain text to minimize shuffle size. Its postings are then
    computed within a single row.
    """
    if stretch_tokens < 1:
        raise ValueError("stretch_tokens must be positive.")
    stretch_range_sql = f"sequence(first_pos DIV {stretch_tokens}, (first_pos + size(words) - 1) DIV {stretch_tokens})"
    start_sql = f"greatest(number * {stretch_tokens}, first_pos)"
    end_sql = f"(number + 1) * {stretch_tokens}"
    fragment_sql = f"array_join(slice(words, int({start_sql} - first_pos) + 1, int({end_sql} - {start_sql})), ' ')"
    fragments = with_words(pieces).selectExpr(
        "file_name",
        "first_pos",
        f"inline(transform({stretch_range_sql}, number -> struct(number AS stretch_no, {fragment_sql} AS run)))",
    )
    stretches = (
        share_out(fragments, *_STRETCH_KEY)
        .groupBy(*_STRETCH_KEY)
        .agg(
            expr(
                "split(array_join(sort_array(collect_list(struct(first_pos, run))).run, ' '), ' ') AS words"
            )
        )
    )
    absolute_positions_sql = (
        f"transform(positions, pos -> stretch_no * {stretch_tokens} + pos)"
    )
    return build_postings_from_words(stretches).withColumn(
        "positions", expr(absolute_positions_sql)
    )


def find_changed_stretches(
    old_pieces: DataFrame,
    new_pieces: DataFrame,
    stretch_tokens: int = TOKENS_PER_STRETCH,
) -> Lookup:
    """Return ``file_name, stretch_no`` for each stretch that overlaps a piece found in only one of the inputs.

    Both inputs list pieces as ``file_name, first_pos, last_pos, checksum``. All other stretches have the same
    tokens at the same positions in both.
    """
    piece_key = ["file_name", "first_pos", "last_pos", "checksum"]
    signed_pieces = old_pieces.selectExpr(*piece_key, "-1 AS side").union(
        new_pieces.selectExpr(*piece_key, "1 AS side")
    )
    changed_pieces = (
        signed_pieces.groupBy(*piece_key)
        .agg(F.sum("side").alias("balance"))
        .filter("balance != 0")
    )
    return Lookup.of(
        _explode_stretches(changed_pieces, stretch_tokens)
        .select(*_STRETCH_KEY)
        .distinct()
    )


def find_pieces_in_stretches(
    piece_ranges: DataFrame, stretches: Lookup, stretch_tokens: int = TOKENS_PER_STRETCH
) -> DataFrame:
    """Return the distinct ``file_name, first_pos, last_pos`` rows that overlap any of the given stretches."""
    return (
        stretches.join(
            _explode_stretches(piece_ranges, stretch_tokens), _STRETCH_KEY, "left_semi"
        )
        .select(*piece_ranges.columns)
        .distinct()
    )


def replace_stretches(
    postings: DataFrame,
    stretches: Lookup,
    pieces: DataFrame,
    stretch_tokens: int = TOKENS_PER_STRETCH,
) -> DataFrame:
    """Return ``postings`` with the given stretches rebuilt from ``pieces``.

    ``pieces`` must include every piece that overlaps those stretches. Evaluation fails if the existing postings
    were built with a different stretch size.
    """
    bounds_checks = (
        f"{pos} DIV {stretch_tokens} = stretch_no"
        for pos in ("positions[0]", "element_at(positions, -1)")
    )
    error_message = f"The index was not built in stretches of {stretch_tokens} tokens."
    validated_postings = postings.filter(
        assert_true(expr(" AND ".join(bounds_checks)), error_message).isNull()
    )
    rebuilt_postings = stretches.join(
        build_stretch_postings(pieces, stretch_tokens), _STRETCH_KEY, "left_semi"
    )
    return (
        stretches.join(validated_postings, _STRETCH_KEY, "left_anti")
        .unionByName(rebuilt_postings)
        .select(*postings.columns)
    )


def search_stretches(
    postings: DataFrame, queries: DataFrame, stretch_tokens: int = TOKENS_PER_STRETCH
) -> DataFrame:
    """Return each query's ID and hits (``file_name, stretch_no, positions``), grouped by the stretch they start in.

    Each stretch is searched in its own task, with enough overlap to find matches that cross its end boundary.
    The postings may have been stored with a different stretch size.
    """
    phrases = PhraseSet.of(queries)
    overlap = phrases.longest - 1
    start_sql = f"stretch_no * {stretch_tokens}"
    first_stretch_sql = f"greatest(positions[0] - {overlap}, 0) DIV {stretch_tokens}"
    last_stretch_sql = f"element_at(positions, -1) DIV {stretch_tokens}"

    def filter_positions(num_tokens: int) -> Column:
        return select_non_empty(
            expr(
                f"filter(positions, pos -> pos - {start_sql} BETWEEN 0 AND {num_tokens - 1})"
            )
        )

    candidate_postings = (
        phrases.keep_wanted(postings)
        .withColumn(
            "stretch_no",
            expr(f"explode(sequence({first_stretch_sql}, {last_stretch_sql}))"),
        )
        .withColumn("positions", filter_positions(stretch_tokens + overlap))
    )
    hits = match_grouped_postings(
        group_postings(candidate_postings, _STRETCH_KEY), phrases, _STRETCH_KEY
    )
    return phrases.answer(
        hits.withColumn("positions", filter_positions(stretch_tokens))
    )


def _explode_stretches(piece_ranges: DataFrame, stretch_tokens: int) -> DataFrame:
    stretch_range_sql = (
        f"sequence(first_pos DIV {stretch_tokens}, last_pos DIV {stretch_tokens})"
    )
    return piece_ranges.selectExpr("*", f"explode({stretch_range_sql}) AS stretch_no")
