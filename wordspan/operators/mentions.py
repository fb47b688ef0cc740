"""Compute query-independent document scores from mentions in other documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr

from wordspan.functions import text
from wordspan.scaling.graphs import page_rank
from wordspan.scaling.joins import Lookup


def rank_by_mentions(documents: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return ``doc_id, in_links, out_links`` and the PageRank ``score``. A raw token equal to a ``doc_id`` is a link."""
    doc_ids = Lookup.of(documents.selectExpr("doc_id AS target"))
    tokens = documents.select(
        col("doc_id").alias("source"),
        explode(array_distinct(text.tokens("body"))).alias("target"),
    )
    if not doc_ids.is_small:
        # Few tokens share a suffix with a document id, so prefiltering by suffix avoids shuffling the whole corpus.
        suffixes = Lookup.of(
            doc_ids.rows.selectExpr("right(target, 4) AS ending").distinct()
        )
        tokens = suffixes.join(tokens, expr("right(target, 4) = ending"), "left_semi")
    links = doc_ids.join(tokens.filter("source != target"), "target", "left_semi")
    return page_rank(doc_ids.rows.toDF("node"), links, damping).withColumnRenamed(
        "node", "doc_id"
    )
