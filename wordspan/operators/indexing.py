"""Build the positional inverted index and convert between its flat and nested forms.

Processing uses flat postings: each row is bounded by one document, so a common word is distributed across many
tasks. The text and collection stores use the nested form, with one row per word. Its largest row grows with the
corpus, so a very large corpus should be indexed in segments or blocks (see :mod:`layouts`).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from wordspan.functions import text
from wordspan.operators.tokens import with_words
from wordspan.scaling.joins import Lookup, join_skewed, share_out
from wordspan.schemas import columns_except, segment_key_columns

# Target amount of source text per aggregation task, small enough to sort its postings in memory.
_GATHERED_TEXT_BYTES = 32 * 1024 * 1024

# Sampling units per task when estimating the task count from text size. The error is about 3% at ten tasks.
_UNITS_PER_TASK = 128

# Building postings takes many times the text's size in memory, so longer texts are split into pieces of this size.
_PIECE_BYTES = 1024 * 1024
_PIECES_PER_TASK = 4
_PIECE_KEY = ["row_id", "piece_no"]

_BATCH_POSTINGS = 50_000


def build_document_postings(
    documents: DataFrame, in_batches: bool = False
) -> DataFrame:
    """Build postings for whole documents without a shuffle. Extra columns are passed through.

    ``in_batches`` produces the same rows by sorting the words of many documents at once in Arrow. This is faster when
    all postings are written, but it requires Python workers and prevents filter pushdown to the documents.
    """
    return (
        _build_postings_in_batches(documents)
        if in_batches
        else build_postings_from_words(with_words(documents))
    )


def build_postings_from_words(tokenized: DataFrame) -> DataFrame:
    """Like :func:`build_document_postings`, for rows already tokenized into a ``words`` array."""
    passthrough_cols = columns_except(tokenized, "words")
    items_sql = (
        "sort_array(transform(words, (word, pos) -> struct(word, pos))) AS items"
    )
    positions_sql = "slice(items, cuts[k] + 1, stop - cuts[k]).pos AS positions"
    runs = _aggregate_word_runs(
        tokenized.selectExpr(*passthrough_cols, items_sql),
        "get(items, {}).word",
        positions_sql,
    )
    return runs.select("word", *passthrough_cols, "positions")


def split_long_documents(documents: DataFrame) -> DataFrame:
    """Split long documents into one row per piece, leaving the others intact. Extra columns are passed through.

    Pieces have a ``piece_no`` and a ``row_id`` that distinguishes documents with the same name; both are null for
    unsplit documents. ``row_id`` is nondeterministic, so materialize the result before reading it more than once.
    """
    passthrough_cols = columns_except(documents, "body")
    is_long = octet_length("body") > _PIECE_BYTES
    bodies = when(is_long, text.pieces("body", _PIECE_BYTES)).otherwise(array("body"))
    return (
        documents.withColumn("row_id", when(is_long, monotonically_increasing_id()))
        .select(
            *passthrough_cols, "row_id", posexplode(bodies).alias("piece_no", "body")
        )
        .withColumn("piece_no", expr("IF(row_id IS NULL, NULL, piece_no)"))
    )


def build_piece_postings(pieces: DataFrame, piece_count: int) -> DataFrame:
    """Like :func:`build_document_postings`, for documents split into pieces by :func:`split_long_documents`.

    Each task indexes a few pieces. A running total of token counts gives each piece's position offset.
    """
    partitioned = share_out(
        pieces.select(*_PIECE_KEY, "doc_id", "body"),
        *_PIECE_KEY,
        tasks=piece_count / _PIECES_PER_TASK,
    )
    token_counts = partitioned.select(
        *_PIECE_KEY, size(text.tokens("body")).alias("tokens")
    )
    first_pos = F.sum("tokens").over(
        Window.partitionBy("row_id").orderBy("piece_no")
    ) - col("tokens")
    offsets = token_counts.select(*_PIECE_KEY, first_pos.cast("int").alias("first_pos"))
    postings = build_document_postings(
        partitioned.join(offsets.hint("merge"), _PIECE_KEY), in_batches=True
    ).selectExpr(
        "word",
        "doc_id",
        "row_id",
        "transform(positions, pos -> first_pos + pos) AS positions",
    )
    return (
        share_out(
            postings,
            "word",
            "row_id",
            tasks=piece_count * _PIECE_BYTES / _GATHERED_TEXT_BYTES,
        )
        .groupBy("word", "doc_id", "row_id")
        .agg(expr("flatten(sort_array(collect_list(positions))) AS positions"))
        .drop("row_id")
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, word, occurrences`` for each document's non-empty words, without a shuffle."""
    sorted_terms = documents.select(
        "doc_id", sort_array(text.terms("body")).alias("items")
    )
    return _aggregate_word_runs(
        sorted_terms, "get(items, {})", "stop - cuts[k] AS occurrences"
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return ``word, doc_frequency`` for every non-empty word in the documents."""
    doc_words = documents.select(
        explode(array_distinct(text.terms("body"))).alias("word")
    )
    return doc_words.groupBy("word").agg(count("*").alias("doc_frequency"))


def collect_positions(tokens: DataFrame) -> DataFrame:
    """Aggregate ``doc_id, pos, word`` rows into postings. The input may be unordered and contain duplicates."""
    return (
        tokens.filter("word IS NOT NULL")
        .groupBy(*segment_key_columns(tokens), "word", "doc_id")
        .agg(expr("sort_array(collect_set(pos)) AS positions"))
    )


def document_frequency(tokens: DataFrame) -> DataFrame:
    """Count each word's distinct documents (``doc_frequency``) and document-position pairs (``occurrences``)."""
    distinct_tokens = (
        tokens.filter("word IS NOT NULL").select("word", "doc_id", "pos").distinct()
    )
    return (
        distinct_tokens.groupBy("word", "doc_id")
        .count()
        .groupBy("word")
        .agg(expr("int(count(*)) AS doc_frequency"), expr("sum(count) AS occurrences"))
    )


def collect_postings(postings: DataFrame) -> DataFrame:
    """Nest postings into index entries, sorted by ``doc_id`` in code-point order."""
    segment_cols = segment_key_columns(postings)
    return (
        postings.groupBy(*segment_cols, "word")
        .agg(expr("collect_list(struct(doc_id, positions)) AS postings"))
        .selectExpr(
            *segment_cols,
            "word",
            "size(postings) AS doc_frequency",
            "sort_array(postings) AS postings",
        )
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Build the positional inverted index, or one index per segment if the documents have a ``segment_id``."""
    # Repartition first: map-side aggregation would not shrink the shuffle and would sort every task's postings on disk.
    return collect_postings(
        repartition_by_word(
            build_document_postings(documents), _estimate_task_count(documents)
        )
    )


def repartition_by_word(postings: DataFrame, tasks: float) -> DataFrame:
    """Repartition postings by segment and word; see :func:`share_out` for ``tasks``.

    Most words occur only once in a document, so a single position is shuffled as a scalar, which is smaller than an array.
    """
    compact_postings = postings.selectExpr(
        *columns_except(postings, "word", "positions"),
        "IF(size(positions) = 1 AND positions[0] IS NOT NULL, NULL, positions) AS positions",
        "IF(size(positions) = 1, positions[0], NULL) AS only_pos",
        "word",
    )
    return (
        share_out(compact_postings, *segment_key_columns(postings), "word", tasks=tasks)
        .withColumn(
            "positions", expr("IF(only_pos IS NULL, positions, array(only_pos))")
        )
        .select(*postings.columns)
    )


def sort_index(index: DataFrame) -> DataFrame:
    """Globally sort index entries by segment and word, in code-point order."""
    return index.orderBy(*segment_key_columns(index), "word")


def unnest_postings(index: DataFrame) -> DataFrame:
    """Explode the index into one row per non-null posting, leaving the stored values unchanged."""
    return (
        index.withColumn("posting", explode("postings"))
        .filter("posting IS NOT NULL")
        .select(
            *segment_key_columns(index), "word", "posting.doc_id", "posting.positions"
        )
    )


def get_valid_postings(index: DataFrame) -> DataFrame:
    """Return the stored postings that have a document id and at least one position. Documents are not deduplicated."""
    # array_contains is false only for an array without nulls, so that array does not need to be copied.
    non_null_positions_sql = "IF(NOT array_contains(positions, -1), positions, array_except(positions, array(NULL)))"
    return (
        unnest_postings(index)
        .filter("doc_id IS NOT NULL AND array_max(positions) IS NOT NULL")
        .withColumn("positions", expr(non_null_positions_sql))
    )


def unnest_positions(postings: DataFrame) -> DataFrame:
    """Explode ``positions`` into one row per ``pos``."""
    return postings.select(
        *columns_except(postings, "positions"), explode("positions").alias("pos")
    )


def merge_postings(postings: DataFrame) -> DataFrame:
    """Merge postings into one row per word and document, with positions deduplicated and sorted ascending."""
    merged_positions = expr(
        "sort_array(array_distinct(flatten(collect_set(positions)))) AS positions"
    )
    return postings.groupBy(*segment_key_columns(postings), "word", "doc_id").agg(
        merged_positions
    )


def clean_postings(index: DataFrame) -> DataFrame:
    """Return one valid posting per word and document, with sorted positions, from a possibly malformed index."""
    return merge_postings(get_valid_postings(index))


def with_doc_frequency(postings: DataFrame) -> DataFrame:
    """Add a ``doc_frequency`` column with the number of postings for each word. Reads ``postings`` twice."""
    doc_frequencies = Lookup.of(
        postings.groupBy("word").agg(expr("int(count(*)) AS doc_frequency"))
    )
    joined = join_skewed(
        postings, doc_frequencies, "word", weight="doc_frequency", spread_by="doc_id"
    )
    return joined.select(*postings.columns, "doc_frequency")


def _estimate_task_count(documents: DataFrame) -> float:
    """Estimate the number of tasks needed for the documents' postings. This affects performance only.

    If the input is repartitioned, summing document lengths would shuffle all the text. Instead, lengths below one unit
    are stochastically rounded, preserving the expected total, by a filter that Spark pushes below any shuffle.
    """
    body_bytes = octet_length("body")
    unit_bytes = lit(math.ceil(_GATHERED_TEXT_BYTES / _UNITS_PER_TASK))
    sample = documents.filter(body_bytes > pmod(xxhash64("doc_id", "body"), unit_bytes))
    return (
        sample.agg(F.sum(greatest(body_bytes, unit_bytes))).first()[0] or 0
    ) / _GATHERED_TEXT_BYTES


def _build_postings_in_batches(documents: DataFrame) -> DataFrame:
    passthrough_cols = columns_except(documents, "body")
    batch_size = _BATCH_POSTINGS

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_lists = pc.split_pattern(batch["body"], " ")
            words = word_lists.flatten().dictionary_encode()
            lengths = word_lists.value_lengths().fill_null(0).to_numpy()
            # Pack the word id (high bits) and token index (low bits) so one sort orders by word, document and position.
            keys = np.sort(
                words.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(words))
            )
            token_idx = keys & 0xFFFFFFFF
            row_idx = np.repeat(np.arange(len(batch)), lengths)[token_idx]
            starts = np.flatnonzero(np.diff(keys - token_idx + row_idx, prepend=-1))
            flat_positions = (
                token_idx - (np.cumsum(lengths) - lengths)[row_idx]
            ).astype(np.int32)
            positions = pa.ListArray.from_arrays(
                np.append(starts, len(keys)).astype(np.int32), flat_positions
            )
            for offset in range(0, len(starts), batch_size):
                batch_starts = starts[offset : offset + batch_size]
                postings = (
                    batch.select(passthrough_cols)
                    .take(row_idx[batch_starts])
                    .append_column("positions", positions.slice(offset, batch_size))
                )
                yield postings.add_column(
                    0, "word", words.dictionary.take(keys[batch_starts] >> 32)
                )

    fields = [
        f"`{name}` {dtype}"
        for name, dtype in documents.dtypes
        if name in passthrough_cols
    ]
    normalized = documents.select(
        *passthrough_cols, text.space_delimited_words("body").alias("body")
    )
    return normalized.mapInArrow(
        invert_batches, ", ".join(["word string", *fields, "positions array<int>"])
    )


def _aggregate_word_runs(df: DataFrame, word_template: str, agg_sql: str) -> DataFrame:
    """Split the sorted ``items`` array into runs of equal words and return each run's ``word`` and ``agg_sql`` value.

    ``word_template`` is the SQL template for the word at an index. Run ``k`` covers the range ``[cuts[k], stop)``.
    """
    same_as_previous = (
        f"{word_template.format('i')} <=> {word_template.format('i - 1')}"
    )
    run_sql = f"struct({word_template.format('cuts[k]')} AS word, {agg_sql})"
    return df.selectExpr(
        "*", f"filter(sequence(0, size(items)), i -> NOT ({same_as_previous})) AS cuts"
    ).selectExpr(
        *columns_except(df, "items"),
        f"inline(transform(slice(cuts, 2, size(cuts)), (stop, k) -> {run_sql}))",
    )
