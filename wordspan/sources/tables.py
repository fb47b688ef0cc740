"""Parquet table I/O. Each input is stored as ``<name>.parquet`` in a data directory and has an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from wordspan import schemas
from wordspan.sources import filesystem

TABLE_SCHEMAS = {
    "corpus_files": "doc_id string, body string, provider string, subject string, modified_at timestamp",
    "file_changes": (
        "change_id bigint, doc_id string, is_deleted boolean, body string,"
        " changed_at timestamp, received_at timestamp"
    ),
    "token_feed": "doc_id string, pos int, token string",
    "index_lines": "segment_id bigint, line_text string",
    "index_entries": f"segment_id bigint, {schemas.INDEX_SCHEMA}",
    "phrase_queries": "query_id bigint, query_text string",
    "search_log": (
        "search_id bigint, query_text string, store string, elapsed_ms double,"
        " searched_at timestamp, received_at timestamp"
    ),
    "relevance_labels": "label_id bigint, query_id bigint, doc_id string, grade int",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

# Default Parquet row group size. A row group is the smallest split that a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_balanced(
    spark: SparkSession, data_dir: str, name: str, *unique_key: str
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it across all cores if it is small."""
    return _repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name), *unique_key
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, in micro-batches of at most one row group per core."""
    # The file source accepts a directory or a glob but not a single file, so the braces turn the path into a glob.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES,
        )
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def write_table(
    df: DataFrame, location: str, compression: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if ``location`` exists."""
    df.write.parquet(location, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_corpus_table(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read ``corpus_files`` as ``doc_id, body`` plus any ``extra_columns``."""
    return read_table_balanced(spark, data_dir, "corpus_files", "doc_id").select(
        "doc_id", "body", *extra_columns
    )


def read_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table as ``doc_id, body``, casting its numeric IDs to strings."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "string(doc_id) AS doc_id", "text AS body"
    )
    return _repartition_if_small(documents, table_path(data_dir, "documents"), "doc_id")


def read_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved queries from ``phrase_queries``."""
    return read_table(spark, data_dir, "phrase_queries")


def searches(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``search_log`` as deduplicated rows of ``search_id, query_text`` plus any ``extra_columns``."""
    return (
        read_table(spark, data_dir, "search_log")
        .select("search_id", "query_text", *extra_columns)
        .distinct()
    )


def _repartition_if_small(df: DataFrame, location: str, *unique_key: str) -> DataFrame:
    """Repartition a table across all cores if it is too small for one split per core. Large tables are not shuffled.

    Hash partitioning on a unique key is as balanced as round-robin, and avoids later shuffles on that key.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if filesystem.size(spark, location) >= num_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(num_cores, *unique_key)
