"""Jobs that build an index from documents and write it to storage."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from wordspan.functions import line_format
from wordspan.operators import indexing, layouts, word_quantiles
from wordspan.operators.segments import assign_segments
from wordspan.scaling.joins import share_out, get_parallelism
from wordspan.scaling.workspace import materialize, stage
from wordspan.schemas import SEGMENT_COLUMN, segment_key_columns
from wordspan.sources.block_collection import BlockCollection
from wordspan.sources.collection import Collection
from wordspan.sources.quarantine import Quarantine
from wordspan.sources.tables import write_table
from wordspan.sources.text_files import read_corpus
from wordspan.sources.text_index import TextIndex

# At this size, a word making up an eighth of all tokens yields records of a few MB, well under the
# typical 16 MB database limit.
SEGMENT_BYTES = 32 * 1024 * 1024

# Input text size whose postings one task can sort in memory.
_SORTED_TEXT_BYTES = 16 * 1024 * 1024

# Target input text size per word range partition. One task aggregates each partition, and one writes it to each store.
_RANGE_TEXT_BYTES = 8 * 1024 * 1024

# Below this input size, let adaptive query execution (AQE) coalesce the output instead of writing a small file per task.
_SMALL_TEXT_BYTES = 256 * 1024


@dataclass(frozen=True)
class BuildReport:
    """Input and output metrics of a build, collected during the job without an extra scan."""

    documents: int = 0
    quarantined: int = 0
    text_bytes: int = 0
    tokens: int = 0
    postings: int = 0
    segments: int = 1
    entries: int = 0
    longest_posting_list: int = 0


def index_files(
    pattern: str,
    text_index: TextIndex,
    collection: Collection,
    quarantine: Quarantine,
    segment_bytes: int = SEGMENT_BYTES,
    allow_empty: bool = False,
) -> BuildReport:
    """Index the text files in a folder or glob pattern into both stores; see :func:`index_documents`.

    Raises if no non-empty file matches, unless ``allow_empty`` is set, so that a typo cannot wipe a collection.
    """
    documents = read_corpus(text_index.spark, pattern)
    if not allow_empty and documents.isEmpty():
        raise FileNotFoundError(f"No file with content matches {pattern}.")
    return index_documents(documents, text_index, collection, quarantine, segment_bytes)


def index_documents(
    documents: DataFrame,
    text_index: TextIndex,
    collection: Collection,
    quarantine: Quarantine,
    segment_bytes: int = SEGMENT_BYTES,
) -> BuildReport:
    """Build the index, write it as a new text index, and overwrite the collection with it.

    Documents are read once, and long ones are split into chunks and indexed in parallel. A single shuffle, range
    partitioned by word, groups and sorts the postings for both stores. If the text index exists, the job fails before
    writing anything. Documents whose IDs cannot be serialized in the line format are quarantined and excluded from
    both stores, which keeps the two consistent.

    In segmented stores, a record covers about ``segment_bytes`` of text regardless of corpus size. An
    unsegmented store holds all postings of a word in one record, and suits a corpus of a few GB at most.
    """
    _require_writable(text_index, collection)
    postings, rejected, metrics, quantiles = _scan_documents(
        documents, with_quantiles=text_index.segmented
    )
    quarantine.add(rejected, "doc_id", lit("unwritable_doc_id"))
    return _write_stores(
        postings, metrics, text_index, collection, segment_bytes, quantiles
    )


def index_postings(
    postings: DataFrame,
    text_index: TextIndex,
    collection: Collection,
    quarantine: Quarantine,
    segment_bytes: int = SEGMENT_BYTES,
) -> BuildReport:
    """Like :func:`index_documents`, but from a stored ``word, doc_id, positions`` table, such as a watched folder's.

    The source files are not read and need not exist. Text size is estimated as the word lengths plus one space each,
    and documents with no tokens are not counted. Raises on empty input, which would otherwise wipe the collection.
    """
    _require_writable(text_index, collection)
    is_accepted = line_format.can_write_doc_id("doc_id")
    metric_exprs = {
        "text_bytes": "size(positions) * (length(word) + 1L)",
        "tokens": "size(positions)",
        "postings": "1",
    }
    doc_totals = postings.groupBy("doc_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items())
    )
    doc_stats = materialize(doc_totals.withColumn("is_accepted", is_accepted))
    total_exprs = (
        f"coalesce(sum(IF(is_accepted, {name}, 0)), 0) AS {name}"
        for name in metric_exprs
    )
    metrics = doc_stats.selectExpr(
        "count(*) AS documents",
        "count_if(NOT is_accepted) AS quarantined",
        *total_exprs,
    ).first()
    if not metrics.documents:
        raise ValueError("There are no postings to store.")
    quarantine.add(
        doc_stats.filter("NOT is_accepted"), "doc_id", lit("unwritable_doc_id")
    )
    return _write_stores(
        postings.filter(is_accepted),
        metrics.asDict(),
        text_index,
        collection,
        segment_bytes,
    )


def _require_writable(text_index: TextIndex, collection: Collection) -> None:
    if text_index.segmented != collection.segmented:
        raise ValueError("Either both stores are segmented or neither is.")
    text_index.require_absent()


def _write_stores(
    postings: DataFrame,
    metrics: dict[str, int],
    text_index: TextIndex,
    collection: Collection,
    segment_bytes: int,
    quantiles: list[int] | None = None,
) -> BuildReport:
    segments = (
        max(math.ceil(metrics["text_bytes"] / segment_bytes), 1)
        if text_index.segmented
        else 1
    )
    if text_index.segmented:
        postings = assign_segments(postings, segments)
    observation = Observation()
    entries = _build_range_partitioned_entries(
        postings, metrics["text_bytes"], segments, quantiles
    )
    max_doc_frequency = F.expr(
        "coalesce(max(doc_frequency), 0) AS longest_posting_list"
    )
    index = materialize(
        entries.observe(observation, F.expr("count(*) AS entries"), max_doc_frequency)
    )
    text_index.write(index, is_sorted=True)
    collection.replace(index, is_sorted=True)
    return BuildReport(**metrics, **observation.get, segments=segments)


def _build_range_partitioned_entries(
    postings: DataFrame, text_bytes: int, segments: int, quantiles: list[int] | None
) -> DataFrame:
    """Build index entries range partitioned by segment and word. Without quantiles, the postings are read twice.

    Documents are assigned to segments by hash, so the same word boundaries split every segment evenly.
    """
    ranges_per_segment = math.ceil(
        max(text_bytes / _RANGE_TEXT_BYTES, get_parallelism(postings.sparkSession))
        / segments
    )
    boundaries = word_quantiles.compute_range_boundaries(quantiles, ranges_per_segment)
    if boundaries is None or text_bytes < _SMALL_TEXT_BYTES:
        return indexing.collect_postings(
            _repartition_by_word_range(postings, text_bytes)
        )
    # The segment column holds the partition ID during aggregation and is restored afterwards.
    partition_id = (
        col(SEGMENT_COLUMN) * ranges_per_segment
        + word_quantiles.range_partition_id(boundaries)
    ).cast("int")
    partitioned = postings.withColumn(SEGMENT_COLUMN, partition_id).repartitionById(
        segments * ranges_per_segment, SEGMENT_COLUMN
    )
    return indexing.collect_postings(partitioned).withColumn(
        SEGMENT_COLUMN, F.expr(f"{SEGMENT_COLUMN} DIV {ranges_per_segment}")
    )


def _repartition_by_word_range(postings: DataFrame, text_bytes: int) -> DataFrame:
    """Range partition postings, scaling the partition count with input size. AQE coalesces small inputs into few files."""
    partition_cols = [*segment_key_columns(postings), "word"]
    num_partitions = math.ceil(text_bytes / _RANGE_TEXT_BYTES)
    if num_partitions <= postings.sparkSession.sparkContext.defaultParallelism:
        return postings.repartitionByRange(*partition_cols)
    return postings.repartitionByRange(num_partitions, *partition_cols)


def _scan_documents(
    documents: DataFrame, with_quantiles: bool
) -> tuple[DataFrame, DataFrame, dict[str, int], list[int] | None]:
    """Return the postings, rejected document IDs, metrics and word quantiles from a single scan of the documents."""
    input_observation = Observation()
    output_observation = Observation()
    is_accepted = line_format.can_write_doc_id("doc_id")
    observed = documents.select(
        "doc_id", "body", is_accepted.alias("is_accepted")
    ).observe(
        input_observation,
        F.expr("count(*) AS documents"),
        F.expr("count_if(NOT is_accepted) AS quarantined"),
        F.expr(
            "coalesce(sum(octet_length(doc_id) + octet_length(body)), 0) AS text_bytes"
        ),
    )
    # An empty body yields exactly one posting, used as a placeholder row for a rejected ID or a chunk of a long document.
    chunked = indexing.split_long_documents(
        observed.withColumn("body", F.expr("IF(is_accepted, body, '')"))
    )
    deferred_chunk_cols = {
        "piece": F.expr("IF(piece_no IS NULL, NULL, body)"),
        "body": F.expr("IF(piece_no IS NULL, body, '')"),
    }
    is_posting = "is_accepted AND piece_no IS NULL"
    first_pass = indexing.build_document_postings(
        chunked.withColumns(deferred_chunk_cols), in_batches=True
    )
    sketch = word_quantiles.quantiles(lit(with_quantiles) & F.expr(is_posting)).alias(
        "quantiles"
    )
    staged = stage(
        first_pass.observe(
            output_observation,
            *_build_total_aggregates(is_posting),
            sketch,
            F.expr("count(piece_no) AS pieces"),
        )
    )
    postings, metrics = (
        staged.filter(is_posting).select("word", "doc_id", "positions"),
        input_observation.get | output_observation.get,
    )
    quantiles = metrics.pop("quantiles")
    if chunk_count := metrics.pop("pieces"):
        chunks = staged.filter("piece_no IS NOT NULL").withColumn("body", col("piece"))
        chunk_observation = Observation()
        aggregates = *_build_total_aggregates(), word_quantiles.quantiles(
            lit(with_quantiles)
        ).alias("quantiles")
        postings = postings.union(
            stage(
                indexing.build_piece_postings(chunks, chunk_count).observe(
                    chunk_observation, *aggregates
                )
            )
        )
        if chunk_observation.get["postings"] > metrics["postings"]:
            quantiles = chunk_observation.get["quantiles"]
        metrics |= {
            name: metrics[name] + chunk_observation.get[name]
            for name in ("tokens", "postings")
        }
    return postings, staged.filter("NOT is_accepted"), metrics, quantiles


def _build_total_aggregates(is_posting: str = "true") -> list[Column]:
    return [
        F.expr(f"coalesce(sum(IF({is_posting}, size(positions), 0)), 0) AS tokens"),
        F.expr(f"count_if({is_posting}) AS postings"),
    ]


def read_both_stores(text_index: TextIndex, collection: Collection) -> DataFrame:
    """Full outer join each word's collection entry with its ``line_text`` from the text index."""
    lines = text_index.read_lines().withColumn(
        "word", line_format.line_word("line_text")
    )
    return collection.read().join(lines, lines.drop("line_text").columns, "full")


def write_sorted_index(documents: DataFrame, location: str) -> DataFrame:
    """Write flat ``postings`` sorted by word and document, and a ``dictionary`` of each word's start offset.

    Returns the written dictionary. Files are range partitioned by word and document, so a common word spans several.
    """
    postings = write_table(
        _materialize_postings(documents).orderBy("word", "doc_id"),
        f"{location}/postings",
    )
    return write_table(
        layouts.build_word_dictionary(postings), f"{location}/dictionary"
    )


def write_blocked_index(
    documents: DataFrame, location: str, block_size: int = 128
) -> DataFrame:
    """Write the index in blocks of at most ``block_size`` postings and return the written blocks."""
    return write_table(
        layouts.build_posting_blocks(_materialize_postings(documents), block_size),
        location,
    )


def write_block_collection(
    documents: DataFrame,
    collection: BlockCollection,
    block_size: int = 128,
    range_size: int | None = None,
) -> None:
    """Overwrite the collection with the index in blocks of ``block_size`` postings; see :func:`assign_doc_ranges`."""
    documents_with_ranges = layouts.assign_doc_ranges(documents, block_size, range_size)
    collection.replace(
        layouts.build_posting_blocks(
            _materialize_postings(documents_with_ranges), block_size, in_order=False
        )
    )


def write_postings(documents: DataFrame, location: str) -> DataFrame:
    """Write and return flat postings. Each file covers a bounded amount of text and is sorted by word."""
    text_bytes = documents.agg(F.sum(octet_length("body"))).first()[0] or 0
    partitioned = share_out(documents, "doc_id", tasks=text_bytes / _SORTED_TEXT_BYTES)
    return write_table(
        indexing.build_document_postings(partitioned).sortWithinPartitions("word"),
        location,
    )


def write_pair_index(
    documents: DataFrame, common_words: list[str], location: str
) -> DataFrame:
    """Write and return the postings of the word pairs (bigrams) that contain a common word."""
    return write_table(
        layouts.build_word_pair_postings(documents, common_words), location
    )


def _materialize_postings(documents: DataFrame) -> DataFrame:
    """Build and materialize postings to avoid recomputation: a global sort reads its input twice, first to sample it."""
    return materialize(indexing.build_document_postings(documents))
