"""Binary shards of token ids in training order, which a trainer can read sequentially and resume at any step.

Documents are tokenized in id order and concatenated, each followed by an end-of-text token. The resulting stream
is split into fixed-length sequences, and a keyed Feistel permutation maps each sequence to its slot in the
training order. Slot ``s`` is record ``s % shard_sequences`` of shard ``s // shard_sequences``, so lookups need
no index. A dataset directory contains:

``shard-NNNNNN.bin``  little-endian token ids, without a header
``documents/``        a Parquet table of ``doc_id, start, n_tokens``: each document's token ranges in the stream
``manifest.json``     the :class:`ShardLayout`; written last, so a dataset without it is incomplete
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, islice

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from wordspan.llm.batches import map_rows
from wordspan.llm.feistel import FeistelPermutation
from wordspan.llm.files import new_file, open_file
from wordspan.llm.vocabulary import encode_document
from wordspan.scaling.joins import get_parallelism
from wordspan.scaling.workspace import stage
from wordspan.sources import filesystem

MANIFEST_FILE = "manifest.json"

_PIECES_PER_PERMUTATION_CALL = 1024


@dataclass(frozen=True)
class ShardLayout:
    """The dataset metadata a reader needs to locate any slot."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_token_shards(
    documents: DataFrame,
    location: str,
    vocabulary: tiktoken.Encoding,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    waves: int = 2,
) -> ShardLayout:
    """Tokenize all ``doc_id, text`` rows into a new dataset. Shard contents do not depend on input partitioning.

    Shards are written in ``waves`` batches to limit how many tokens are in shuffle files at once.
    The last sequence of the stream is padded with end-of-text tokens, and a null or empty text produces only that
    token. Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are preserved.
    Long texts are encoded in chunks and can span multiple sequences. Other columns are ignored,
    and empty input produces a dataset with no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive.")
    folder = filesystem.create_directory(documents.sparkSession, location)
    dtype = "<u2" if vocabulary.n_vocab <= 1 << 16 else "<u4"
    stream, num_tokens = _build_token_stream(documents, vocabulary, dtype)
    layout = ShardLayout(
        num_tokens, sequence_length, shard_sequences, dtype, vocabulary.eot_token, key
    )

    shards_per_wave = max(1, -(-layout.shards // waves))
    for first_shard in range(0, layout.shards, shards_per_wave):
        _write_wave(
            stream,
            folder,
            layout,
            range(first_shard, min(first_shard + shards_per_wave, layout.shards)),
        )
    stream.select("doc_id", "start", "n_tokens").write.parquet(f"{location}/documents")
    with new_file(folder, MANIFEST_FILE) as manifest:
        manifest.write(json.dumps(asdict(layout)).encode())
    return layout


def read_layout(spark: SparkSession, location: str) -> ShardLayout:
    """Read the layout from the manifest of a complete dataset."""
    with open_file(f"{filesystem.uri(spark, location)}/{MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_token_shards(
    spark: SparkSession, location: str, first_slot: int = 0
) -> DataFrame:
    """Return ``slot, shard, byte_offset, sequence, n_tokens, data`` for each slot starting at ``first_slot``.

    ``sequence`` is the sequence's index in the stream, ``n_tokens`` excludes padding, and ``data`` is the stored
    record. Data before ``first_slot`` is not read.
    """
    folder = filesystem.uri(spark, location)
    layout = read_layout(spark, location)
    sequence_length = layout.sequence_length
    shard_sequences = layout.shard_sequences

    def read_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (shard,) in rows:
            slots = np.arange(
                max(first_slot, shard * shard_sequences),
                min(layout.sequences, (shard + 1) * shard_sequences),
            )
            with open_file(f"{folder}/{shard_file_name(shard)}") as file:
                if file.size() != _shard_size_bytes(layout, shard):
                    raise ValueError(
                        f"{shard_file_name(shard)} does not have the size that the manifest implies."
                    )
                records = file.read_at(
                    len(slots) * layout.stride, file.size() - len(slots) * layout.stride
                )
            for i, (slot, sequence) in enumerate(
                zip(slots.tolist(), layout.order.backward(slots).tolist())
            ):
                data = records[i * layout.stride : (i + 1) * layout.stride]
                n_tokens = min(
                    sequence_length, layout.tokens - sequence * sequence_length
                )
                yield slot, shard, slot % shard_sequences * layout.stride, sequence, n_tokens, data

    shard_ids = spark.range(
        min(first_slot // shard_sequences, layout.shards),
        layout.shards,
        numPartitions=get_parallelism(spark),
    )
    return map_rows(
        shard_ids,
        read_shards,
        "slot long, shard int, byte_offset long, sequence long, n_tokens int, data binary",
    )


def shard_file_name(shard: int) -> str:
    """Return a shard's file name within the dataset directory."""
    return f"shard-{shard:06}.bin"


def _build_token_stream(
    documents: DataFrame, vocabulary: tiktoken.Encoding, dtype: str
) -> tuple[DataFrame, int]:
    """Return the token stream as ``doc_id, start, n_tokens, data`` chunks, along with its total token count.

    Each range partition computes local offsets, and a prefix sum of partition totals converts them to global offsets.
    """
    spark = documents.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_id, text in rows:
            for token_ids in encode_document(
                broadcast_vocabulary.value, (text or b"").decode(errors="replace")
            ):
                yield doc_id, partition_id, offset, len(token_ids), token_ids.astype(
                    dtype
                ).tobytes()
                offset += len(token_ids)

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = documents.selectExpr("doc_id", "binary(text) AS text")
    sorted_texts = texts.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    chunks = stage(
        map_rows(
            sorted_texts,
            tokenize,
            f"doc_id {id_type}, part int, start long, n_tokens int, data binary",
        )
    )

    partition_totals = dict(chunks.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets = list(
        accumulate(
            (
                partition_totals.get(i, 0)
                for i in range(max(partition_totals, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    )
    return (
        chunks.withColumn("start", partition_offset + col("start")).drop("part"),
        offsets[-1],
    )


def _write_wave(
    stream: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    """Shuffle the sequence pieces for the given shards into one partition per shard and write them in slot order."""
    shard_sequences = layout.shard_sequences

    def assign_slots(chunks: Iterator[tuple]) -> Iterator[tuple]:
        pieces = _split_at_sequence_boundaries(chunks, layout)
        permutation = layout.order
        while batch := list(islice(pieces, _PIECES_PER_PERMUTATION_CALL)):
            slots = permutation.forward([sequence for sequence, _, _ in batch]).tolist()
            yield from (
                (slot, offset, data)
                for slot, (_, offset, data) in zip(slots, batch)
                if slot // shard_sequences in shards
            )

    def write_shards(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_pieces in groupby(
            pieces, lambda piece: piece[0] // shard_sequences
        ):
            with new_file(folder, shard_file_name(shard)) as file:
                if sum(
                    file.write(data) for _, _, data in shard_pieces
                ) != _shard_size_bytes(layout, shard):
                    raise RuntimeError(
                        f"Pieces of {shard_file_name(shard)} are missing."
                    )
            yield (shard,)

    assigned = map_rows(
        stream.select("start", "data"), assign_slots, "slot long, at int, data binary"
    )
    partitioned = assigned.repartitionById(
        len(shards), expr(f"int(slot div {shard_sequences}) - {shards.start}")
    )
    stage(
        map_rows(
            partitioned.sortWithinPartitions("slot", "at"), write_shards, "shard int"
        )
    )


def _split_at_sequence_boundaries(
    chunks: Iterator[tuple], layout: ShardLayout
) -> Iterator[tuple[int, int, bytes]]:
    """Split chunks at sequence boundaries, yielding each piece's sequence index, byte offset within it, and data."""
    stride = layout.stride
    itemsize = np.dtype(layout.dtype).itemsize
    for start, data in chunks:
        start_byte = start * itemsize
        if start_byte + len(data) == layout.tokens * itemsize:
            data += np.full(
                -layout.tokens % layout.sequence_length, layout.end_id, layout.dtype
            ).tobytes()
        for sequence in range(
            start_byte // stride, (start_byte + len(data) - 1) // stride + 1
        ):
            offset_in_chunk = sequence * stride - start_byte
            yield sequence, max(-offset_in_chunk, 0), data[
                max(offset_in_chunk, 0) : offset_in_chunk + stride
            ]


def _shard_size_bytes(layout: ShardLayout, shard: int) -> int:
    return (
        min(layout.shard_sequences, layout.sequences - shard * layout.shard_sequences)
        * layout.stride
    )
