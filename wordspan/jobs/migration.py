"""Jobs that migrate index segments between the text store and the collection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wordspan.functions import line_format
from wordspan.operators import index_lines, indexing
from wordspan.schemas import segment_key_columns
from wordspan.sources.collection import Collection
from wordspan.sources.quarantine import Quarantine
from wordspan.sources.text_index import TextIndex


def export_index(
    index: DataFrame,
    text_index: TextIndex,
    quarantine: Quarantine,
    replace: bool = False,
) -> list[str]:
    """Export a stored index as text lines, merging its postings and recomputing document frequencies.

    Words and document IDs that cannot be serialized in the line format are quarantined. Fails if the text index
    exists, unless ``replace`` is set. Returns the paths of superseded data, which the caller must delete.
    """
    if not replace:
        text_index.require_absent()
    postings = indexing.get_valid_postings(index)
    is_word_writable = line_format.can_write_word("word")
    is_doc_id_writable = line_format.can_write_doc_id("doc_id")
    rejected = postings.filter(~(is_word_writable & is_doc_id_writable)).select(
        *segment_key_columns(index),
        when(is_word_writable, col("doc_id")).otherwise(col("word")).alias("value"),
        when(is_word_writable, "unwritable_doc_id")
        .otherwise("unwritable_word")
        .alias("reason"),
    )
    quarantine.add(rejected.distinct(), "value", col("reason"))
    writable_postings = indexing.merge_postings(
        postings.filter(is_word_writable & is_doc_id_writable)
    )
    return text_index.write(indexing.collect_postings(writable_postings), replace)


def store_lines(
    lines: DataFrame, text_index: TextIndex, quarantine: Quarantine
) -> None:
    """Write a table of index lines as a new text index, quarantining rows that cannot be stored as a line of text."""
    rejection_reason = line_format.storage_fault("line_text")
    text_index.write_lines(lines.filter(rejection_reason.isNull()))
    quarantine.add(
        lines.filter(rejection_reason.isNotNull()), "line_text", rejection_reason
    )


def import_lines(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Parse lines into index entries without cleaning them. Malformed lines are quarantined with the reason."""
    parsed = index_lines.parse_lines(lines)
    quarantine.add(index_lines.bad_lines(parsed), "line_text", col("fault"))
    return index_lines.good_entries(parsed)


def load_lines(
    lines: DataFrame, collection: Collection, quarantine: Quarantine
) -> None:
    """Upsert into the collection every segment that has at least one posting in ``lines``. Idempotent."""
    postings = indexing.clean_postings(import_lines(lines, quarantine))
    collection.replace_segments(indexing.collect_postings(postings))
