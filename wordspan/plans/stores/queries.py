"""Queries on a segmented archive index, stored both as text files and as a collection."""

from pyspark.sql import DataFrame, SparkSession
from wordspan.jobs import build, migration, search
from wordspan.operators import index_search, indexing, inspection, segments
from wordspan.plans import archive, scratch
from wordspan.scaling.joins import Lookup
from wordspan.scaling.workspace import new_temp_path
from wordspan.sources import collection, tables
from wordspan.sources.bucketed_index import BucketedIndex


def search_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against each segment of the text index."""
    quarantine = scratch.quarantine(spark)
    text_index = archive.text_index(spark, data_dir, quarantine)
    return search.search_text_index(
        text_index, tables.read_saved_queries(spark, data_dir), quarantine
    )


def search_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against each segment of the collection."""
    return search.search_collection(
        archive.collection(spark, data_dir), tables.read_saved_queries(spark, data_dir)
    )


def search_term(spark: SparkSession, data_dir: str, term: str = "The") -> DataFrame:
    """Return every document and position where a term occurs in the collection."""
    return index_search.search_term(
        indexing.get_valid_postings(archive.collection(spark, data_dir).read()), term
    )


def gather_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved query, return the collection's documents that contain any of its terms, with term positions."""
    postings = indexing.get_valid_postings(archive.collection(spark, data_dir).read())
    return index_search.gather_terms(
        postings, tables.read_saved_queries(spark, data_dir)
    )


def compare_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both stores' results for every saved query, including invalid queries and those with no hits."""
    text_index = archive.text_index(spark, data_dir, scratch.quarantine(spark))
    queries = tables.read_saved_queries(spark, data_dir)
    shared_segments = archive.shared_segments(spark, data_dir)
    return search.compare_stores(
        text_index, archive.collection(spark, data_dir), queries, shared_segments
    )


def read_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each segment's text files into typed entries, quarantining malformed lines."""
    quarantine = scratch.quarantine(spark)
    return migration.import_lines(
        archive.text_index(spark, data_dir, quarantine).read_lines(), quarantine
    )


def to_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the collection's entries to the stored document schema, with the word as ``_id``."""
    return collection.to_index_documents(archive.collection(spark, data_dir).read())


def write_index_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus index as size-bounded JSON documents for database import, and read them back."""
    store = scratch.new_block_collection(spark, format="json")
    build.write_block_collection(tables.read_corpus_table(spark, data_dir), store)
    return store.read_documents().drop("docRanges", "homeRange")


def read_index_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON documents, and read them back as typed entries."""
    return archive.copy_collection(spark, data_dir, format="json").read()


def load_text_into_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the text index segments into a copy of the collection and return its entries."""
    store = archive.copy_collection(spark, data_dir)
    migration.load_lines(
        archive.read_segment_lines(spark, data_dir), store, scratch.quarantine(spark)
    )
    return store.read()


def unnest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the collection into one row per posting, exactly as stored."""
    return indexing.unnest_postings(archive.collection(spark, data_dir).read())


def lookup_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the postings for the saved queries' terms in each segment of the text index."""
    text_index = archive.text_index(spark, data_dir, scratch.quarantine(spark))
    return search.lookup_text_index(
        text_index, tables.read_saved_queries(spark, data_dir)
    )


def lookup_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection bucketed by word, and look up every search log term along with its search count."""
    index = BucketedIndex(spark, new_temp_path(spark, "bucketed-index"), segmented=True)
    index.write(archive.collection(spark, data_dir).read())
    return index.lookup(index_search.get_query_terms(tables.searches(spark, data_dir)))


def audit_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the collection's entries."""
    return inspection.audit_collection(archive.entries(spark, data_dir))


def index_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and the largest entry of each segment of the collection."""
    return inspection.index_statistics(archive.entries(spark, data_dir))


def recover_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each archived document's normalized text using only the collection."""
    return inspection.recover_documents(archive.collection(spark, data_dir).read())


def route_queries_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of each segment's words, and use them to find the segments each saved query must scan."""
    bloom_filters = segments.build_segment_bloom_filters(
        archive.collection(spark, data_dir).read()
    )
    stored_filters = tables.write_table(
        bloom_filters, new_temp_path(spark, "segment-summaries")
    )
    return segments.route_queries(
        stored_filters, tables.read_saved_queries(spark, data_dir)
    )
