"""Read text files of any size in parallel by splitting them into byte ranges.

Each token is assigned to the range in which it starts, so every range yields a chunk of whole tokens even if its
boundary falls inside a token, a multibyte character or whitespace. The first pass only counts the tokens per chunk;
a cumulative sum of those counts gives the second pass each chunk's starting token position in its file. No text is
persisted or shuffled to compute the positions.
"""

import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordspan.scaling.joins import share_out
from wordspan.scaling.workspace import materialize
from wordspan.sources.text_files import list_files

DEFAULT_CHUNK_BYTES = 4 * 1024 * 1024

# Tokens ``first_pos`` through ``last_pos`` of a file start within the byte range ``[start, end)``.
CHUNK_METADATA_SCHEMA = (
    "file_name string, first_pos bigint, last_pos bigint,"
    " uri string, start bigint, end bigint, length bigint, checksum bigint"
)

_BYTE_RANGE_COLUMNS = ["uri", "start", "end", "length", "checksum"]
_TOKEN_REMAINDER_PATTERN = re.compile(rb"\S*")
_READ_AHEAD_BYTES = 64 * 1024

# Pickle the reader functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_chunks(
    spark: SparkSession,
    pattern: str,
    piece_bytes: int = DEFAULT_CHUNK_BYTES,
    full_paths: bool = False,
) -> DataFrame:
    """Read the same files as :func:`read_corpus` as ``file_name, first_pos, body`` chunks of about ``piece_bytes``.

    Each body contains its file's tokens starting at position ``first_pos``, and every token appears in exactly one
    body. A task holds one chunk in memory at a time, and a chunk exceeds its byte range only to complete its last
    token. Files are read up to their length at planning time, from any file system that Arrow supports.
    """
    return fetch_pieces(plan_chunks(spark, pattern, piece_bytes, full_paths))


def plan_chunks(
    spark: SparkSession,
    pattern: str,
    piece_bytes: int = DEFAULT_CHUNK_BYTES,
    full_paths: bool = False,
) -> DataFrame:
    """Return a ``CHUNK_METADATA_SCHEMA`` row for each byte range in which a token starts (first pass)."""
    if piece_bytes < 1:
        raise ValueError("piece_bytes must be positive.")
    byte_ranges = (
        list_files(spark, pattern, full_paths)
        .selectExpr("*", f"explode(sequence(0L, length - 1, {piece_bytes}L)) AS start")
        .selectExpr(
            "doc_id AS file_name",
            "uri",
            "start",
            f"least(start + {piece_bytes}, length) AS end",
            "length",
        )
    )
    counts_schema = f"{byte_ranges.schema.toDDL()}, tokens bigint, is_indented boolean, checksum bigint"
    counts_df = share_out(byte_ranges, "uri", "start").mapInArrow(
        _count_tokens, counts_schema
    )

    # These windows only aggregate two numbers per range. A file with leading whitespace has an empty first token,
    # unless it contains only whitespace.
    file_window = Window.partitionBy("uri")
    token_count = col("tokens") + (
        col("is_indented") & (F.sum("tokens").over(file_window) > 0)
    ).cast("bigint")
    first_pos = F.sum("held").over(file_window.orderBy("start")) - col("held")
    chunks = (
        counts_df.withColumn("held", token_count)
        .withColumn("first_pos", first_pos)
        .filter("held > 0")
    )
    return materialize(
        chunks.selectExpr(
            "file_name",
            "first_pos",
            "first_pos + held - 1 AS last_pos",
            *_BYTE_RANGE_COLUMNS,
        )
    )


def fetch_pieces(chunk_metadata: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``file_name, first_pos, body`` and ``extra_columns`` for any subset of the planned chunks (second pass).

    Only the requested chunks are read. A file may have grown since planning, but a modified chunk raises an error
    because its token positions would be wrong.
    """
    chunks = share_out(chunk_metadata, "uri", "start").mapInArrow(
        _read_chunk_batches, f"{chunk_metadata.schema.toDDL()}, body binary"
    )
    return chunks.selectExpr(
        "file_name",
        "first_pos",
        "make_valid_utf8(string(body)) AS body",
        *extra_columns,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        stats = [
            (len(chunk.split()), chunk[:1].isspace(), zlib.crc32(chunk))
            for chunk in map(_read_chunk_bytes, batch.to_pylist())
        ]
        for name, values in zip(["tokens", "is_indented", "checksum"], zip(*stats)):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _read_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, byte_range in enumerate(
            batch.select(_BYTE_RANGE_COLUMNS).to_pylist()
        ):
            chunk = _read_chunk_bytes(byte_range)
            if zlib.crc32(chunk) != byte_range["checksum"]:
                raise OSError(
                    f"{byte_range['uri']} has changed near byte {byte_range['start']} since its tokens were counted."
                )
            yield batch.slice(row_index, 1).append_column(
                "body", pa.array([chunk.rstrip()], pa.binary())
            )


def _read_chunk_bytes(byte_range: dict) -> bytes:
    """Read the tokens that start in a byte range. Only a file's first chunk keeps its leading whitespace."""
    start = byte_range["start"]
    end = byte_range["end"]
    length = byte_range["length"]
    fs, path = FileSystem.from_uri(byte_range["uri"])
    with fs.open_input_file(path) as file:
        if start == 0:
            chunk = file.read_at(end, 0)
        else:
            with_previous_byte = file.read_at(end - start + 1, start - 1)
            chunk = with_previous_byte[
                _TOKEN_REMAINDER_PATTERN.match(with_previous_byte).end() :
            ].lstrip()
        parts, is_in_token = [chunk], bool(chunk[-1:].strip())
        while is_in_token and end < length:
            read_size = min(_READ_AHEAD_BYTES, length - end)
            parts.append(
                _TOKEN_REMAINDER_PATTERN.match(file.read_at(read_size, end))[0]
            )
            is_in_token, end = len(parts[-1]) == read_size, end + read_size
    return b"".join(parts)
