"""Schemas of the DataFrames that operators accept and return.

documents   ``doc_id, body``: one row per document, ``doc_id`` unique and never null
queries     an id column of any name, and ``query_text``
postings    ``word, doc_id, positions``: one row per word and document
index       ``word, doc_frequency, postings``: one row per word
hits        ``doc_id, positions``, preceded by the query id when searching with a table of queries

An archive is indexed in independently built segments. Postings and index DataFrames that have a ``segment_id``
column are processed per segment.
"""

from pyspark.sql import DataFrame

SEGMENT_COLUMN = "segment_id"

DOCUMENTS_SCHEMA = "doc_id string, body string"
POSTINGS_SCHEMA = "word string, doc_id string, positions array<int>"
POSTING_LIST_TYPE = "array<struct<doc_id:string, positions:array<int>>>"
INDEX_SCHEMA = f"word string, doc_frequency int, postings {POSTING_LIST_TYPE}"


def segment_key_columns(df: DataFrame) -> list[str]:
    """Return the segment column as a list to prepend to other keys, or an empty list if it is absent."""
    return [SEGMENT_COLUMN] if SEGMENT_COLUMN in df.columns else []


def document_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a document in the DataFrame."""
    return [*segment_key_columns(df), "doc_id"]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the DataFrame's column names in order, omitting ``excluded``."""
    return [column for column in df.columns if column not in excluded]
