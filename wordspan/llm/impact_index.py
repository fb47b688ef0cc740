"""An inverted index of BM25 impact scores, stored in bounded-size shards that each task builds from its partition.

Building the index shuffles neither texts nor postings, and the shard size bounds the posting list of even the most
frequent term.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, translate

from wordspan.llm.batches import map_texts
from wordspan.scaling.joins import Lookup
from wordspan.scaling.workspace import stage

# Storage dtypes for a shard-local document number, an impact score and a document ID.
NUMBER = np.dtype("<u2")
IMPACT = np.dtype("<u4")
DOC_ID = np.dtype("<i8")

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATOR_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_STORED_INDEX_SCHEMA = "shard long, term string, frequency long, max_impact long, docs binary, impacts binary"
_MAX_SHARD_DOCUMENTS = np.iinfo(NUMBER).max
_LISTS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, stored as integers so that scores are exact: k1 in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be between 0 and 100."
            )

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Convert term frequencies to impact scores, in millionths.

        ``relative_lengths`` is scaled so that an average-length document has the value ``b_percent``.
        """
        return (
            10**9
            * term_freqs
            // (
                1000 * term_freqs
                + self.k1_tenths * (100 - self.b_percent + relative_lengths)
            )
        )


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded inverted index, where ``documents`` is the number of indexed documents.

    ``shards`` has ``shard, doc_ids``, and ``postings`` has ``shard, term, frequency, max_impact, docs, impacts``.
    The optional ``pairs`` has ``shard, term, other, joint_max, docs`` for selected term pairs.
    """

    documents: int
    shards: DataFrame
    postings: DataFrame
    pairs: DataFrame | None = None

    def weights(self, terms: DataFrame) -> DataFrame:
        """Return ``term, weight`` for the given terms that have a positive weight (IDF, in thousandths)."""
        postings_df = Lookup.of(terms.select("term").distinct()).join(
            self.postings.select("term", "frequency"), "term"
        )
        idf_sql = f"floor(1000 * ln({2 * self.documents + 2}D / (2 * sum(frequency) + 1))) AS weight"
        return postings_df.groupBy("term").agg(expr(idf_sql)).filter("weight > 0")


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into terms, lowercasing ASCII letters only."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_TERM_PATTERN),
        0,
    )


def build_index(
    documents: DataFrame, bm25: Bm25 = Bm25(), shard_bytes: int = 16 << 20
) -> ImpactIndex:
    """Index all ``doc_id, text`` rows, in shards of about ``shard_bytes`` of text.

    Rows with a null ID or no terms are excluded from both the index and the corpus statistics. Duplicate rows are
    indexed as separate documents. Long texts are never truncated. Other columns are ignored, and empty input
    produces an empty index.
    """
    texts_df = documents.select(
        col("doc_id").cast("long"), col("text").cast("binary")
    ).dropna()
    lengths_df = map_texts(
        texts_df.select("text"),
        lambda text: (len(_normalize_text(text).split()),),
        "length long",
    )
    num_docs, total_tokens = stage(
        lengths_df.selectExpr("count_if(length > 0) AS count", "sum(length) AS total")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for shard_id, shard_docs in enumerate(
            _split_into_shards(rows, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _build_inverted_shard(
                shard_id, shard_docs, bm25, num_docs, total_tokens
            ).to_batches(_LISTS_PER_BATCH)

    index_df = stage(texts_df.mapInArrow(index_partition, _STORED_INDEX_SCHEMA))
    shards_df = index_df.filter("term IS NULL").select(
        "shard", col("docs").alias("doc_ids")
    )
    return ImpactIndex(num_docs, stage(shards_df), index_df.filter("term IS NOT NULL"))


def _normalize_text(text: bytes) -> bytes:
    return text.translate(_SEPARATOR_TRANSLATION_TABLE).strip()


def _split_into_shards(
    rows: Iterable[tuple[int, bytes]], shard_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield shards of normalized documents, each sorted by ID, skipping documents with no terms."""
    buffer, buffered_bytes = [], 0
    for doc_id, text in rows:
        if normalized := _normalize_text(text):
            buffer.append((doc_id, normalized))
            buffered_bytes += len(normalized)
            if buffered_bytes >= shard_bytes or len(buffer) == _MAX_SHARD_DOCUMENTS:
                yield sorted(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield sorted(buffer)


def _build_inverted_shard(
    shard_id: int,
    documents: list[tuple[int, bytes]],
    bm25: Bm25,
    num_docs: int,
    total_tokens: int,
) -> pa.Table:
    """Return one posting list row per term, plus a null-term row whose ``docs`` holds the shard's document IDs."""
    doc_ids, texts = zip(*documents)
    token_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    lengths = token_lists.value_lengths().to_numpy()
    tokens = token_lists.flatten().dictionary_encode()
    term_doc_keys = tokens.indices.to_numpy() * np.int64(len(texts)) + np.repeat(
        np.arange(len(texts)), lengths
    )
    postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_numbers = np.divmod(postings, len(texts))
    relative_lengths = np.array(
        [
            bm25.b_percent * length * num_docs // total_tokens
            for length in lengths.tolist()
        ]
    )
    impacts = bm25.impacts(term_freqs, relative_lengths[doc_numbers])
    offsets = np.append(0, np.bincount(term_ids).cumsum())

    posting_lists = pa.table(
        {
            "shard": np.full(len(tokens.dictionary), shard_id),
            "term": tokens.dictionary.cast(pa.string()),
            "frequency": np.diff(offsets),
            "max_impact": np.maximum.reduceat(impacts, offsets[:-1]),
            "docs": _split_into_binary_array(doc_numbers.astype(NUMBER), offsets),
            "impacts": _split_into_binary_array(impacts.astype(IMPACT), offsets),
        }
    )
    doc_ids_row = pa.Table.from_pylist(
        [{"shard": shard_id, "docs": np.array(doc_ids, DOC_ID).tobytes()}],
        posting_lists.schema,
    )
    return pa.concat_tables([doc_ids_row, posting_lists])


def _split_into_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )
