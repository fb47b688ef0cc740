"""Extract passages from documents too large for one row, using only the pieces that overlap them.

A span is ``file_name, from_pos, to_pos``: an inclusive range of token positions in a file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wordspan.functions import text

SPAN_COLUMNS = ["file_name", "from_pos", "to_pos"]


def find_overlapping_pieces(
    piece_ranges: DataFrame, spans: DataFrame, bin_size: int
) -> DataFrame:
    """Return the ``file_name, first_pos, last_pos`` rows that overlap a span, each with its distinct ``spans``.

    The range join is keyed by file and bin of ``bin_size`` tokens, so one file's spans are distributed across
    all tasks. Duplicate spans count once.
    """

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins_sql = f"sequence({start_col} DIV {bin_size}, {end_col} DIV {bin_size})"
        return df.select(
            "file_name", start_col, end_col, expr(f"explode({bins_sql}) AS stretch_no")
        )

    span_bins = explode_bins(spans, "from_pos", "to_pos")
    piece_bins = explode_bins(piece_ranges, "first_pos", "last_pos")
    overlaps = span_bins.join(piece_bins, ["file_name", "stretch_no"]).filter(
        "from_pos <= last_pos AND first_pos <= to_pos"
    )
    piece_spans = overlaps.groupBy("file_name", "first_pos").agg(
        expr("collect_set(struct(from_pos, to_pos)) AS spans")
    )
    return piece_ranges.join(piece_spans.hint("merge"), ["file_name", "first_pos"])


def extract_passages(pieces: DataFrame) -> DataFrame:
    """Extract each span's ``passage`` from ``file_name, first_pos, body, spans`` rows.

    A passage is the span's raw tokens joined by single spaces, omitting an empty leading token.
    """
    start_sql = "greatest(span.from_pos - first_pos, 0)"
    stop_sql = "least(span.to_pos - first_pos + 1, size(tokens))"
    part_sql = f"array_join(slice(tokens, int({start_sql}) + 1, int({stop_sql} - {start_sql})), ' ') AS part"
    parts = pieces.select(
        "file_name", "first_pos", "spans", text.tokens("body").alias("tokens")
    ).selectExpr(
        "file_name",
        "first_pos",
        f"inline(transform(spans, span -> struct(span.from_pos, span.to_pos, {part_sql})))",
    )
    sorted_parts_sql = "sort_array(collect_list(struct(first_pos, part))).part"
    return parts.groupBy(*SPAN_COLUMNS).agg(
        expr(f"ltrim(array_join({sorted_parts_sql}, ' ')) AS passage")
    )
