"""Queries that build a stored index from raw text, both end to end and as individual stages."""

from pyspark.sql import DataFrame, SparkSession

from wordspan.jobs import build, search
from wordspan.jobs.resumable_build import ResumableBuild
from wordspan.operators import indexing, layouts, tokens
from wordspan.operators.pair_search import search_with_pairs
from wordspan.operators.word_statistics import get_most_common_words
from wordspan.plans import scratch
from wordspan.scaling.workspace import materialize, new_temp_path
from wordspan.sources import tables, text_files

NUM_COMMON_WORDS = 20


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to a directory and load each ``.txt`` file as one document."""
    return text_files.read_corpus(
        spark, scratch.export_text_files(tables.read_corpus_table(spark, data_dir))
    )


def build_and_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus's ``.txt`` files into both stores and return each word's entry from both."""
    text_index = scratch.text_index(spark)
    collection = scratch.collection(spark)
    glob_pattern = scratch.export_text_files(tables.read_corpus_table(spark, data_dir))
    build.index_files(
        glob_pattern,
        text_index,
        collection,
        scratch.quarantine(spark),
        allow_empty=True,
    )
    return build.read_both_stores(text_index, collection)


def index_and_search(
    spark: SparkSession, data_dir: str, segment_bytes: int = build.SEGMENT_BYTES
) -> DataFrame:
    """Index the corpus into both stores, segmented to limit record size, and run the saved queries."""
    stores = scratch.text_index(spark, segmented=True), scratch.collection(
        spark, segmented=True
    )
    build.index_documents(
        tables.read_corpus_table(spark, data_dir),
        *stores,
        scratch.quarantine(spark),
        segment_bytes
    )
    return search.search_both_stores(
        *stores, tables.read_saved_queries(spark, data_dir)
    ).drop("segment_id")


def index_and_search_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`index_and_search` with 2 MiB segments, for stores with a 1 MB record size limit."""
    return index_and_search(spark, data_dir, segment_bytes=2 * 1024 * 1024)


def resume_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings in two runs, with the second resuming from the shards the first completed."""
    corpus = tables.read_corpus_table(spark, data_dir)
    index = ResumableBuild(spark, new_temp_path(spark, "resumable-index"))
    index.run(corpus, shard_count=3, max_shards=1)
    index.run(corpus, shard_count=3)
    return index.read()


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw token in the corpus with its position."""
    return tokens.tokenize(tables.read_corpus_table(spark, data_dir))


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the normalized word to each row of the token feed."""
    return tokens.normalize_words(tables.read_table(spark, data_dir, "token_feed"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's text, normalized for indexing."""
    return tokens.normalize_text(tables.read_corpus_table(spark, data_dir))


def collect_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the sorted positions for each word and document in the token feed."""
    return indexing.collect_positions(_read_normalized_token_feed(spark, data_dir))


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each word's posting list from the token feed, sorted by document and split into blocks of 128."""
    return layouts.build_posting_blocks(materialize(collect_positions(spark, data_dir)))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and occurrence count of each word in the token feed."""
    return indexing.document_frequency(_read_normalized_token_feed(spark, data_dir))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the positional inverted index of the ``documents`` table."""
    return indexing.build_index(tables.read_documents_table(spark, data_dir))


def sort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus postings sorted by word and return the term dictionary of start offsets."""
    return build.write_sorted_index(
        tables.read_corpus_table(spark, data_dir), new_temp_path(spark, "sorted-index")
    )


def build_blocked_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus posting lists in blocks of 128 to stay within the store's record size limit."""
    return build.write_blocked_index(
        tables.read_corpus_table(spark, data_dir), new_temp_path(spark, "blocked-index")
    )


def search_blocked_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a blocked index of the corpus and run the saved queries, reading only the required blocks."""
    collection = scratch.new_block_collection(spark)
    build.write_block_collection(tables.read_corpus_table(spark, data_dir), collection)
    return search.search_block_collection(
        collection, tables.read_saved_queries(spark, data_dir)
    )


def build_word_pair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings for word pairs that contain one of the 20 most frequent words."""
    corpus = tables.read_corpus_table(spark, data_dir)
    return build.write_pair_index(
        corpus,
        get_most_common_words(corpus, NUM_COMMON_WORDS),
        new_temp_path(spark, "pair-index"),
    )


def search_word_pair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings and the word pair index, then run the saved queries using both."""
    corpus = tables.read_corpus_table(spark, data_dir)
    common_words = get_most_common_words(corpus, NUM_COMMON_WORDS)
    pair_index = build.write_pair_index(
        corpus, common_words, new_temp_path(spark, "pair-index")
    )
    postings = build.write_postings(corpus, new_temp_path(spark, "postings"))
    return search_with_pairs(
        postings, pair_index, common_words, tables.read_saved_queries(spark, data_dir)
    )


def _read_normalized_token_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.normalize_words(tables.read_table(spark, data_dir, "token_feed"))
