"""Word co-occurrence counts, stored as a tiled sparse word-by-context matrix.

Words are hash-partitioned into blocks, and each tile holds the counts for one word block and one context block as a
single compressed row of bounded size. To multiply the matrix by the word vectors, each tile is joined to the vectors
of its context block. This avoids creating a row, or shuffling a vector, for each word pair.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, octet_length, struct

from wordspan.operators.text_search import split_into_passages, passage_stride
from wordspan.scaling.blocks import index_ranges
from wordspan.scaling.joins import Lookup, share_out
from wordspan.scaling.workspace import stage

# Lower bound on PMI weights, so a word whose contexts are no likelier than chance still has a nonzero vector.
MIN_AFFINITY = 1e-3

_TILE_SCHEMA = "word_block int, context_block int, cells binary"
_BATCH_WORDS = 1 << 19
_PASSAGES_PER_SLICE = 128

# Target tile size, as text bytes times window size. For prose this is about eight million word pairs.
_TILE_SPAN = 24 * 1024 * 1024


@dataclass(frozen=True)
class Contexts:
    """A co-occurrence matrix: staged ``tiles``, the marginal count (``margin``) per ``word``, and the grand ``total``."""

    tiles: DataFrame
    blocks: int
    margins: Lookup
    total: int

    @classmethod
    def of(cls, documents: DataFrame, window: int) -> "Contexts":
        """Count symmetric co-occurrences of distinct words within ``window`` positions of each other."""
        text_bytes = documents.agg(F.sum(octet_length("body"))).first()[0] or 0
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            math.sqrt(max(text_bytes * window / _TILE_SPAN, parallelism))
        )
        stride = passage_stride(window)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _count_pairs(passages, window, stride, num_blocks)
                for passages in _rebatch_passages(batches)
            )

        partial_tiles = (
            split_into_passages(documents.select("body"), window)
            .select("words")
            .mapInArrow(count_partition, _TILE_SCHEMA)
        )
        tile_keys = ["word_block", "context_block"]
        tiles = stage(
            share_out(partial_tiles, *tile_keys, tasks=num_blocks**2)
            .groupBy(*tile_keys)
            .applyInArrow(_merge_partial_tiles, _TILE_SCHEMA)
        )
        row_sums = tiles.select("cells").mapInArrow(
            _compute_row_sums, "word string, margin long"
        )
        marginals = Lookup.of(
            row_sums.groupBy("word").agg(expr("sum(margin) AS margin"))
        )
        return cls(
            tiles,
            num_blocks,
            marginals,
            marginals.rows.agg(F.sum("margin")).first()[0] or 0,
        )

    def multiply(self, vectors: DataFrame, dimensions: int) -> DataFrame:
        """Replace each word's vector with the weighted sum of its context vectors.

        Input and output are ``word, margin, vector``. Weights are positive pointwise mutual information (PPMI).
        """
        total = self.total

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cells, words, contexts in zip(*batch.columns):
                    yield _multiply_tile(
                        _deserialize_cells(cells), words.values, contexts.values, total
                    )

        words = Lookup(
            self._in_blocks(self.margins.rows, "word_block", "words"),
            self.margins.is_small,
        )
        contexts = self._in_blocks(vectors, "context_block", "contexts")
        tiles = share_out(
            words.join(self.tiles, "word_block"), "context_block", tasks=2 * self.blocks
        )
        joined = tiles.join(contexts.hint("shuffle_hash"), "context_block").select(
            "cells", "words", "contexts"
        )
        products = joined.mapInArrow(
            multiply_tiles, "word string, margin long, vector array<double>"
        )
        sums_sql = ", ".join(f"sum(vector[{dim}])" for dim in range(dimensions))
        return stage(
            products.groupBy("word").agg(
                expr("sum(margin) AS margin"), expr(f"array({sums_sql}) AS vector")
            )
        )

    def _in_blocks(
        self, words: DataFrame, block_col: str, output_col: str
    ) -> DataFrame:
        bucketed = words.withColumn(
            block_col, expr(f"int(crc32(word) % {self.blocks})")
        )
        collect_expr = collect_list(struct(*words.columns)).alias(output_col)
        return (
            share_out(bucketed, block_col, tasks=2 * self.blocks)
            .groupBy(block_col)
            .agg(collect_expr)
        )


def _rebatch_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Yield passages in batches of about ``_BATCH_WORDS`` words."""
    buffer, word_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), _PASSAGES_PER_SLICE):
            buffer.append(batch["words"].slice(start, _PASSAGES_PER_SLICE))
            word_count += len(buffer[-1].flatten())
            if word_count >= _BATCH_WORDS:
                yield pa.concat_arrays(buffer)
                buffer, word_count = [], 0
    if word_count:
        yield pa.concat_arrays(buffer)


def _count_pairs(
    passages: pa.ListArray, window: int, stride: int, num_blocks: int
) -> pa.RecordBatch:
    """Return partial tiles counting the word pairs that start in the first ``stride`` words of each passage."""
    encoded = passages.flatten().dictionary_encode()
    lengths = passages.value_lengths().to_numpy()
    vocab = encoded.dictionary
    ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    block_ids = np.array(
        [zlib.crc32(term.encode()) % num_blocks for term in vocab.to_pylist()], np.int64
    )
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[ids]
    positions = index_ranges(0, lengths)
    remaining = np.where(
        is_word & (positions < stride), lengths.repeat(lengths) - positions, 0
    )
    keys = [np.empty(0, np.int64)]
    for offset in range(1, window + 1):
        left = np.flatnonzero(remaining > offset)
        left = left[is_word[left + offset] & (ids[left] != ids[left + offset])]
        for word, context in (ids[left], ids[left + offset]), (
            ids[left + offset],
            ids[left],
        ):
            keys.append(
                (
                    (block_ids[word] * num_blocks + block_ids[context]) * vocab_size
                    + word
                )
                * vocab_size
                + context
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    tile_ids, tile_starts = np.unique(keys // vocab_size**2, return_index=True)
    cells = []
    for start, end in zip(tile_starts, [*tile_starts[1:], len(keys)]):
        axes = (
            pa.array(axis).dictionary_encode()
            for axis in np.divmod(keys[start:end] % vocab_size**2, vocab_size)
        )
        cells.append(
            _serialize_cells(
                *((axis.indices, vocab.take(axis.dictionary)) for axis in axes),
                counts[start:end],
            )
        )
    columns = [
        *np.divmod(tile_ids.astype(np.int32), np.int32(num_blocks)),
        pa.array(cells, pa.binary()),
    ]
    return pa.record_batch(columns, names=["word_block", "context_block", "cells"])


def _merge_partial_tiles(pieces: pa.Table) -> pa.Table:
    """Sum the partial counts of one tile. Output cells are sorted by their index in the word dictionary."""
    cells = pa.Table.from_batches(
        map(_deserialize_cells, pieces["cells"])
    ).unify_dictionaries()
    words = cells["word"].combine_chunks()
    contexts = cells["context"].combine_chunks()
    num_contexts = np.int64(len(contexts.dictionary))
    keys = (
        words.indices.to_numpy().astype(np.int64) * num_contexts
        + contexts.indices.to_numpy()
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    rows, columns = (axis.astype(np.int32) for axis in np.divmod(keys, num_contexts))
    counts = np.bincount(inverse, cells["count"].to_numpy()).astype(np.int64)
    serialized = _serialize_cells(
        (rows, words.dictionary), (columns, contexts.dictionary), counts
    )
    return (
        pieces.slice(0, 1)
        .drop_columns("cells")
        .append_column("cells", pa.array([serialized], pa.binary()))
    )


def _compute_row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _compute_marginals(_deserialize_cells(cells))
        for batch in batches
        for cells in batch["cells"]
    )


def _compute_marginals(cells: pa.RecordBatch) -> pa.RecordBatch:
    sums = np.bincount(
        cells["word"].indices.to_numpy(), cells["count"].to_numpy()
    ).astype(np.int64)
    return pa.record_batch({"word": cells["word"].dictionary, "margin": sums})


def _multiply_tile(
    cells: pa.RecordBatch, words: pa.StructArray, contexts: pa.StructArray, total: int
) -> pa.RecordBatch:
    """Compute one tile's partial ``margin`` and ``vector`` for each of its words."""
    rows, columns = (
        pc.index_in(cells[col_name].dictionary, block.field("word")).to_numpy()[
            cells[col_name].indices.to_numpy()
        ]
        for col_name, block in (("word", words), ("context", contexts))
    )
    ratios = (
        cells["count"].to_numpy()
        * float(total)
        / words.field("margin").to_numpy()[rows]
    )
    ppmi = np.maximum(
        np.log(ratios / contexts.field("margin").to_numpy()[columns]), MIN_AFFINITY
    )
    components = (
        contexts.field("vector")
        .flatten()
        .to_numpy()
        .reshape(len(contexts), -1)
        .T.copy()
    )
    row_starts, columns = np.flatnonzero(np.diff(rows, prepend=-1)), columns.astype(
        np.intp
    )
    sums = np.stack(
        [
            np.add.reduceat(ppmi * component[columns], row_starts)
            for component in components
        ],
        axis=1,
    )
    vectors = pa.FixedSizeListArray.from_arrays(sums.ravel(), len(components)).cast(
        pa.list_(pa.float64())
    )
    return _compute_marginals(cells).append_column("vector", vectors)


def _serialize_cells(words: tuple, contexts: tuple, counts: np.ndarray) -> bytes:
    """Serialize cells as compressed Arrow IPC. ``words`` and ``contexts`` are ``(indices, dictionary)`` pairs."""
    axes = (pa.DictionaryArray.from_arrays(*axis) for axis in (words, contexts))
    cells = pa.record_batch([*axes, counts], names=["word", "context", "count"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, cells.schema, options=options) as writer:
        writer.write_batch(cells)
    return sink.getvalue().to_pybytes()


def _deserialize_cells(cells: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        cells.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
