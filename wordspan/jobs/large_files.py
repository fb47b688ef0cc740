"""Indexing for text files that are too large to read whole, such as archive dumps."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from wordspan.functions import text
from wordspan.operators import passages, stretches
from wordspan.scaling.workspace import materialize
from wordspan.sources import folders
from wordspan.sources.file_pieces import (
    DEFAULT_CHUNK_BYTES,
    CHUNK_METADATA_SCHEMA,
    fetch_pieces,
    plan_chunks,
)


@dataclass(frozen=True)
class LargeFileIndex:
    """Postings stored at ``location``, with one row per word and stretch (a range of ``stretch_tokens`` tokens).

    A chunk metadata table maps token positions to byte ranges, so snippets can be extracted without a full file scan.
    """

    spark: SparkSession
    location: str
    stretch_tokens: int = stretches.TOKENS_PER_STRETCH

    def build(
        self,
        pattern: str,
        piece_bytes: int = DEFAULT_CHUNK_BYTES,
        full_paths: bool = False,
    ) -> None:
        """Index the files in a folder or glob pattern, splitting each across tasks. Fails if the location exists."""
        chunk_metadata = plan_chunks(self.spark, pattern, piece_bytes, full_paths)
        self._write(
            stretches.build_stretch_postings(
                fetch_pieces(chunk_metadata), self.stretch_tokens
            ),
            chunk_metadata,
        )

    def refresh(
        self,
        pattern: str,
        location: str,
        piece_bytes: int = DEFAULT_CHUNK_BYTES,
        full_paths: bool = False,
    ) -> "LargeFileIndex":
        """Incrementally reindex the current files into a new location, leaving this index unchanged.

        The result matches :meth:`build` whether files were resized, modified, moved, added or deleted. Files are read
        once to compute checksums. Only stretches in which a chunk's content or position changed are fetched,
        tokenized and shuffled; all other postings are copied. If ``piece_bytes`` differs from the value this
        index was built with, the chunk boundaries change and little can be reused.
        """
        postings = self.read()
        previous_metadata = self._read(self._places_folder, CHUNK_METADATA_SCHEMA)
        chunk_metadata = plan_chunks(self.spark, pattern, piece_bytes, full_paths)
        changed_stretches = stretches.find_changed_stretches(
            previous_metadata, chunk_metadata, self.stretch_tokens
        )
        chunks = fetch_pieces(
            stretches.find_pieces_in_stretches(
                chunk_metadata, changed_stretches, self.stretch_tokens
            )
        )
        refreshed = replace(self, location=location)
        refreshed._write(
            stretches.replace_stretches(
                postings, changed_stretches, chunks, self.stretch_tokens
            ),
            chunk_metadata,
        )
        return refreshed

    def read(self) -> DataFrame:
        """Return ``word, file_name, stretch_no, positions``, with positions relative to the start of the file."""
        return self._read(self.location, stretches.STRETCH_POSTINGS_SCHEMA)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's hits, grouped by file and by the stretch in which they start."""
        return stretches.search_stretches(self.read(), queries, self.stretch_tokens)

    def quote(self, queries: DataFrame, context: int = 5) -> DataFrame:
        """Return ``query_id, file_name, pos, snippet``: each match's original text with ``context`` tokens on each side.

        Only chunks that overlap a snippet are read, once each. They must not have changed since they were indexed.
        """
        if context < 0:
            raise ValueError("context must not be negative.")
        queries_with_counts = queries.select(
            "query_id", "query_text", size(text.terms("query_text")).alias("term_count")
        )
        matches = self.search(queries_with_counts).selectExpr(
            "query_id", "file_name", "term_count", "explode(positions) AS pos"
        )
        span_bounds = (
            f"greatest(pos - {context}, 0) AS from_pos",
            f"pos + term_count - 1 + {context} AS to_pos",
        )
        spans = materialize(
            matches.selectExpr("query_id", "file_name", "pos", *span_bounds)
        )
        overlapping_chunks = passages.find_overlapping_pieces(
            self._read(self._places_folder, CHUNK_METADATA_SCHEMA),
            spans,
            self.stretch_tokens,
        )
        snippets = spans.join(
            passages.extract_passages(fetch_pieces(overlapping_chunks, "spans")).hint(
                "merge"
            ),
            passages.SPAN_COLUMNS,
        )
        return snippets.selectExpr("query_id", "file_name", "pos", "passage AS snippet")

    def _write(self, postings: DataFrame, chunk_metadata: DataFrame) -> None:
        folders.write_folder(postings.sortWithinPartitions("word"), self.location)
        folders.write_folder(chunk_metadata, self._places_folder)

    def _read(self, folder: str, schema: str) -> DataFrame:
        if not folders.is_committed(self.spark, folder):
            raise FileNotFoundError(f"No write to {folder} has finished.")
        return self.spark.read.schema(schema).parquet(folder)

    @property
    def _places_folder(self) -> str:
        return f"{self.location}/_summary/pieces"
