"""WARC archives: a writer that deduplicates payloads, and a reader that splits files across tasks.

A task that starts in the middle of a file cannot distinguish a record from a false match inside a payload, such as
a nested archive. Tasks therefore only emit candidates, each with the offset at which its successor would start.
The real records are those on the successor chain from offset 0, which pointer jumping finds in a number
of joins that is logarithmic in the number of splits per file.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote, unquote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    expr,
    length,
    lpad,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
)

from wordspan.functions.arrays import evaluate_once
from wordspan.llm.batches import map_rows
from wordspan.llm.files import new_file, open_file
from wordspan.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Reader,
    format_record,
    parse_record,
)
from wordspan.scaling.joins import Lookup, share_out
from wordspan.scaling.workspace import stage
from wordspan.sources import filesystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps output columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
}


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in WARC's upper-case base32. Ten hex digits encode to eight characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*parts),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return transform(array(sha1(payload)), hex_to_base32)[0]


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new directory, and return ``file, records`` for each file.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id is written as a response, and the others as revisit records that refer to it and have no payload.
    Each partition becomes one file. The id is stored in the ``WARC-Page-ID`` field, and ``date`` defaults to now.

    A null html becomes an empty payload, and pages and URLs are never truncated. URLs are percent-encoded where the
    header requires it; a null or empty URL becomes ``about:blank``. Null ids sort last. Duplicate rows are each
    written with the same record id. Other columns are ignored, and an empty DataFrame produces no files.
    """
    output_dir = filesystem.create_directory(pages.sparkSession, location)
    written_at = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", evaluate_once(payload_digest(col("payload"))))
    duplicate_digests = Lookup.of(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    original_page_id = expr(
        "CASE WHEN NOT first_id <=> page_id THEN string(first_id) END"
    )
    records = duplicate_digests.join_sparse(payloads, "digest", "left").select(
        col("page_id").cast("string"),
        col("url").cast("binary"),
        "digest",
        original_page_id,
        length("payload"),
        when(original_page_id.isNull(), col("payload")),
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(rows, None)
        if first_row is None:
            return
        file_name = (
            f"part-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
        )
        with new_file(output_dir, file_name) as file:
            for count, row in enumerate(chain([first_row], rows), 1):
                file.write(
                    format_record(*_build_page_record(*row, written_at), compress)
                )
        yield f"{output_dir}/{file_name}", count

    return stage(map_rows(records, write_partition, "file string, records long"))


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the WARC files in a directory or glob pattern, either uncompressed or with one gzip member per record.

    Returns ``file, offset, record_type, record_id, refers_to, url, date, stated_digest, page_id, payload``;
    missing fields are null. Files are read in splits of ``split_bytes``, and a record may span any number of
    splits. A corrupt record fails the read if ``strict`` is set; otherwise that file's records are returned up to
    the corruption. Empty files and directories produce no records.
    """
    files = stage(
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr("_metadata.file_path AS file", "length")
        .filter("length > 0")
    )
    splits = files.selectExpr(
        "file", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )

    def scan_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, start in rows:
            yield from (
                (file, *candidate)
                for candidate in _scan_candidate_records(
                    file, start, start + split_bytes
                )
            )

    def read_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, entry_offset in rows:
            yield from _read_split_records(
                file,
                entry_offset,
                (entry_offset // split_bytes + 1) * split_bytes,
                strict,
            )

    candidate_schema = "file string, offset long, successor long, exit long"
    candidates = map_rows(
        share_out(splits, "file", "start"), scan_splits, candidate_schema
    )
    max_splits = -(-(files.agg(F.max("length")).first()[0] or 1) // split_bytes)
    entry_offsets = _find_split_entry_offsets(
        files, stage(candidates), jumps=(max_splits - 1).bit_length()
    )
    header_schema = ", ".join(
        f"{name} string" for name in [*_HEADER_COLUMNS, "page_id"]
    )
    return map_rows(
        share_out(entry_offsets, "file", "offset"),
        read_splits,
        f"file string, offset long, {header_schema}, payload binary",
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the referenced record, or null if there is none.

    The input is staged, so select only the required columns before calling this.
    """
    records = stage(records)
    originals = stage(
        records.filter("record_type != 'revisit'")
        .dropDuplicates(["record_id"])
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
    )
    resolved = records.filter("refers_to IS NOT NULL").join(
        originals, "refers_to", "left"
    )
    return records.filter("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _build_page_record(
    page_id: str | None,
    url: bytes | None,
    digest: str,
    original_page_id: str | None,
    size: int,
    payload: bytes,
    date: str,
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id and quote(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_page_id, digest),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return fields, http_header.encode() + (payload or b"")


def _make_record_id(page_id: str | None, digest: str) -> str:
    """Build a deterministic record id, so that a task can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id!r}').urn}>"


@contextmanager
def _open_split(file: str, start: int, end: int) -> Iterator[tuple[bytes, Reader, int]]:
    """Yield the split's bytes, a reader that only accesses the file for ranges outside them, and the file size."""
    with open_file(file) as handle:
        file_size = handle.size()
        data = handle.read_at(min(end, file_size) - start, start)

        def read(size: int, offset: int) -> bytes:
            size = max(0, min(size, file_size - offset))
            if size and not start <= offset <= end - size:
                return handle.read_at(size, offset)
            return data[offset - start : offset - start + size]

        yield data, read, file_size


def _scan_candidate_records(
    file: str, start: int, end: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield ``offset, successor, exit`` for each position in the split that parses as a record.

    ``exit`` is the offset where the candidate's chain enters a later split, or null if it breaks or reaches EOF first.
    """
    with _open_split(file, start, end + len(PLAIN_MAGIC)) as (data, read, file_size):
        magic = GZIP_MAGIC if read(len(GZIP_MAGIC), 0) == GZIP_MAGIC else PLAIN_MAGIC
        offsets = [
            start + match.start() for match in re.finditer(re.escape(magic), data)
        ]
        exit_offsets = {}
        for offset in reversed(offsets):
            if offset < end and (
                record := parse_record(read, offset, with_block=False)
            ):
                exit_offsets[offset] = (
                    record.successor
                    if end <= record.successor < file_size
                    else exit_offsets.get(record.successor)
                )
                yield offset, record.successor, exit_offsets[offset]


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, jumps: int
) -> DataFrame:
    """Return each ``file, offset`` at which the record chain from the start of a file enters a split.

    Each pointer-jumping round marks the targets of reached offsets and doubles the distance every pointer spans.
    """
    join_keys = ["file", "offset"]
    candidate_entries = (
        candidates.filter("exit IS NOT NULL")
        .selectExpr("file", "exit AS offset")
        .distinct()
    )
    pointers = stage(
        candidate_entries.union(files.selectExpr("file", "0L"))
        .join(candidates, join_keys, "left")
        .selectExpr("file", "offset", "exit", "offset = 0 AS is_reached")
    )
    for _ in range(jumps):
        reached_targets = pointers.filter("is_reached").selectExpr(
            "file", "exit AS offset", "true AS is_marked"
        )
        next_hops = pointers.selectExpr("file", "offset AS exit", "exit AS onward")
        pointers = stage(
            pointers.join(reached_targets, join_keys, "left")
            .join(next_hops, ["file", "exit"], "left")
            .selectExpr(
                "file",
                "offset",
                "onward AS exit",
                "is_reached OR is_marked IS NOT NULL AS is_reached",
            )
        )
    return pointers.filter("is_reached").select(*join_keys)


def _read_split_records(
    file: str, offset: int, end: int, strict: bool
) -> Iterator[tuple]:
    with _open_split(file, offset, end) as (_, read, file_size):
        while offset < min(end, file_size):
            record = parse_record(read, offset, with_block=True)
            if record is None:
                if strict:
                    raise ValueError(f"{file} has no valid record at offset {offset}.")
                return
            page_id = record.fields.get("warc-page-id")
            header_values = map(record.fields.get, _HEADER_COLUMNS.values())
            yield file, offset, *header_values, page_id and unquote(
                page_id
            ), record.payload
            offset = record.successor
