"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_ROWS = 512
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 * 1024 * 1024


def map_texts(
    df: DataFrame, func: Callable[[bytes], tuple], schema_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``schema_ddl`` columns that ``func`` computes from its UTF-8 bytes (empty if null)."""
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_schema = df.drop("text").schema
    output_names = [*passthrough_schema.names, *added_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                *passthrough_columns, texts = batch.slice(start, _SLICE_ROWS).columns
                added_columns = zip(*(func(text.as_py() or b"") for text in texts))
                yield pa.record_batch(
                    [*passthrough_columns, *map(pa.array, added_columns, arrow_types)],
                    names=output_names,
                )

    binary_df = df.select(*passthrough_schema.names, col("text").cast("binary"))
    return binary_df.mapInArrow(
        process_batches, StructType([*passthrough_schema, *added_schema])
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes rows as tuples and yields rows matching ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(_iter_tuples(batches))):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), schema.types)), schema=schema
            )

    return df.mapInArrow(process_batches, schema_ddl)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _SLICE_ROWS).columns
                )
            )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
