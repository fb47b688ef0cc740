"""Read a directory of text files as a batch or streaming DataFrame, and export documents as text files."""

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    isnotnull,
    make_valid_utf8,
    substring_index,
)

from wordspan.sources import filesystem

_WILDCARDS = frozenset("*?[{")
_HIDDEN_FILE_PATTERN = r"\A[._]"
_GLOB_METACHAR_PATTERN = r"[*?\[\]{}\\]"
_INVALID_FILE_NAME_PATTERN = r"[/:\x00]|\A\.{0,2}\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BATCH_BYTES = 8 * 1024 * 1024
_MAX_LISTINGS_PER_BATCH = 100_000

# By default Spark skips files over a week older than the newest one, such as files restored from a backup.
_UNLIMITED_FILE_AGE = "100000d"

# Balance tasks by bytes, with at most a few thousand files each. Spark's defaults start a task per few dozen files.
_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "2k",
}


def read_corpus(
    spark: SparkSession, pattern: str, full_paths: bool = False
) -> DataFrame:
    """Read each file in a directory, or each match of ``directory/name-pattern``, as one ``doc_id, body`` row.

    The document ID is the file's base name; set ``full_paths`` if the pattern spans directories whose file
    names may collide. Line endings and byte order marks are preserved. Empty files and names starting
    with ``.`` or ``_`` are skipped. Raises an error if the directory does not exist.
    """
    return _read_with_scan_settings(
        spark,
        lambda session: _load_files(session, session.read, pattern).select(
            _doc_id_column(full_paths), _body_column()
        ),
    )


def stream_corpus(
    spark: SparkSession, pattern: str, full_paths: bool = False
) -> DataFrame:
    """Stream the same files as :func:`read_corpus`, emitting each once regardless of its arrival time or age.

    Files must be complete when they appear under their final name, and are not reread if they change.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, uri in enumerate(batch["uri"].to_pylist(), 1):
                fs, path = FileSystem.from_uri(uri)
                with fs.open_input_stream(path, compression=None) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    doc_ids = batch.select(["doc_id"]).slice(
                        files_read - len(contents), len(contents)
                    )
                    yield doc_ids.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # Spark's file source relists every file in the micro-batch for each name that looks like a glob. To limit the
    # cost, deduplicate the paths before reading any content, and use smaller batches when such names are common.
    glob_name_ratio = (
        list_files(spark, pattern, True)
        .agg(avg(col("doc_id").rlike(_GLOB_METACHAR_PATTERN).cast("int")))
        .first()[0]
    )
    max_files_per_trigger = math.isqrt(
        int(
            _MAX_LISTINGS_PER_BATCH
            / max(glob_name_ratio or 0, 1 / _MAX_LISTINGS_PER_BATCH)
        )
    )

    def stream_file_paths(session: SparkSession) -> DataFrame:
        # Each micro-batch lists its files again, by default with one task per file, up to 10,000 tasks.
        session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            session.sparkContext.defaultParallelism,
        )
        reader = session.readStream.options(
            maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=max_files_per_trigger
        )
        return _load_files(session, reader, pattern).select(
            _doc_id_column(full_paths), _uri_column()
        )

    file_paths = _read_with_scan_settings(spark, stream_file_paths).dropDuplicates(
        ["uri"]
    )
    return file_paths.mapInArrow(read_files, "doc_id string, content binary").select(
        "doc_id", _body_column()
    )


def list_files(
    spark: SparkSession, pattern: str, full_paths: bool = False
) -> DataFrame:
    """List the files of :func:`read_corpus` as ``doc_id, uri, length``. They are not opened, so any size works."""
    return _read_with_scan_settings(
        spark,
        lambda session: _load_files(session, session.read, pattern).select(
            _doc_id_column(full_paths), _uri_column(), "length"
        ),
    )


def write_corpus(documents: DataFrame, output_dir: str) -> None:
    """Export each document as a UTF-8 file named after its ID. ``output_dir`` must not already exist.

    Documents are skipped if the body is null or the ID is not a valid file name (e.g. contains a slash or a colon).
    """
    _write_files(
        documents,
        filesystem.create_directory(documents.sparkSession, output_dir),
        is_watched=False,
    )


def publish_corpus(documents: DataFrame, output_dir: str) -> None:
    """Export documents like :func:`write_corpus`, but to an existing directory that a stream may be watching.

    Each file is written under a temporary name and renamed once complete. Existing files are left unchanged.
    """
    _write_files(
        documents, filesystem.uri(documents.sparkSession, output_dir), is_watched=True
    )


def _read_with_scan_settings(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the DataFrame built by ``read_fn``, using scan settings tuned for many small files.

    A scan uses the configuration of the session that defined it. Defining it in a separate session and exposing it
    through a global temp view leaves the caller's configuration unchanged.
    """
    scan_session = spark.newSession()
    view_name = f"wordspan_files_{uuid.uuid4().hex}"
    for name, value in (
        spark.conf.getAll | _SCAN_SETTINGS
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _load_files(spark: SparkSession, reader, pattern: str) -> DataFrame:
    if _WILDCARDS.isdisjoint(pattern) and not filesystem.exists(spark, pattern):
        raise FileNotFoundError(f"{pattern} does not exist.")
    # Filter names during the listing to avoid a separate status call for each of potentially millions of files.
    directory, _, name_glob = (
        f"{pattern}/*" if filesystem.is_directory(spark, pattern) else pattern
    ).rpartition("/")
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", name_glob)
        .load(directory or ".")
    )
    return files.filter(
        (col("length") > 0)
        & ~_doc_id_column(full_paths=False).rlike(_HIDDEN_FILE_PATTERN)
    )


def _doc_id_column(full_paths: bool) -> Column:
    return (col("path") if full_paths else substring_index("path", "/", -1)).alias(
        "doc_id"
    )


def _uri_column() -> Column:
    """Return the file URI with non-ASCII characters percent-encoded; Hadoop leaves them, but other readers reject them."""
    path_parts_expr = "regexp_extract_all(_metadata.file_path, '[ -~]+|[^ -~]+', 0)"
    return expr(
        f"concat_ws('', transform({path_parts_expr}, run -> IF(ascii(run) < 128, run, url_encode(run)))) AS uri"
    )


def _body_column() -> Column:
    return make_valid_utf8(col("content").cast("string")).alias("body")


def _write_files(documents: DataFrame, uri: str, is_watched: bool) -> None:
    def write_partition(rows: Iterator[Row]) -> None:
        fs, root = FileSystem.from_uri(uri)
        for doc_id, content in rows:
            path = f"{root}/{doc_id}"
            if is_watched and fs.get_file_info(path).is_file:
                continue
            write_path = f"{root}/_{uuid.uuid4().hex}" if is_watched else path
            with fs.open_output_stream(write_path, compression=None) as file:
                file.write(content)
            if is_watched:
                fs.move(write_path, path)

    valid_df = documents.filter(
        isnotnull("body") & ~col("doc_id").rlike(_INVALID_FILE_NAME_PATTERN)
    )
    valid_df.select("doc_id", col("body").cast("binary")).foreachPartition(
        write_partition
    )
