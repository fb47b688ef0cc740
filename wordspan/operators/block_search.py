"""Block pruning for searches over a blocked index.

Blocks are partitioned by document range, and a directory maps each word to its ranges (see :mod:`layouts`). Every
block scan is limited to the ranges listed in the directory, so a phrase with one rare term reads only a few ranges,
no matter how common its other terms are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc

from wordspan.functions import text
from wordspan.operators.phrase_set import PhraseSet
from wordspan.scaling.joins import Lookup
from wordspan.scaling.workspace import materialize


def lookup_blocks(
    blocks: DataFrame,
    directory: DataFrame,
    words: Sequence[str],
    first_doc_id: str = "",
    last_doc_id: str | None = None,
) -> DataFrame:
    """Return the blocks for a small list of words that overlap the given inclusive range of document ids."""
    predicate = text.is_one_of("word", words) & (col("last_doc_id") >= first_doc_id)
    if last_doc_id is not None:
        predicate &= col("first_doc_id") <= last_doc_id
    return _filter_by_home_range(blocks, directory.filter(predicate)).filter(predicate)


def prune_blocks(
    blocks: DataFrame, directory: DataFrame, phrases: PhraseSet
) -> DataFrame:
    """Return the blocks of each phrase's terms whose document id span covers a document containing its anchor.

    The first scan reads document ids from the anchor blocks only. The second reads the spans, but not the postings,
    of the other terms' blocks in those documents' ranges. The returned DataFrame is the third scan.
    """
    word_anchor_pairs = Lookup.of(phrases.needs())
    anchors = phrases.word_set(word_anchor_pairs.rows.selectExpr("anchor AS word"))
    anchor_docs = anchors.keep(
        _filter_by_home_range(blocks, anchors.keep(directory))
    ).selectExpr(
        "word AS anchor",
        "inline(arrays_zip(postings.doc_id, doc_ranges)) AS (doc_id, doc_range)",
    )
    probes = materialize(
        word_anchor_pairs.join(anchor_docs, "anchor")
        .select("word", "doc_range", "doc_id")
        .distinct()
    )

    word_ranges = directory.selectExpr(
        "word", "home_range", "explode(doc_ranges) AS doc_range"
    )
    probed_ranges = word_ranges.join(
        probes.select("word", "doc_range").distinct(),
        ["word", "doc_range"],
        "left_semi",
    )
    spans = phrases.keep_wanted(_filter_by_home_range(blocks, probed_ranges)).drop(
        "postings"
    )
    matched_blocks = Lookup.of(_find_blocks_containing_probes(spans, probes))
    return matched_blocks.join(
        phrases.keep_wanted(_filter_by_home_range(blocks, matched_blocks.rows)),
        ["word", "block_no"],
        "left_semi",
    )


def _filter_by_home_range(blocks: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Filter blocks to the ``home_range`` values in ``ranges_df``.

    Collecting the values is safe, as there are no more of them than the partition directories Spark already lists.
    """
    ranges = ranges_df.agg(collect_set("home_range")).first()[0]
    return blocks.filter(
        f"home_range IN ({', '.join(map(str, sorted(ranges)))})" if ranges else "false"
    )


def _find_blocks_containing_probes(spans: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``word, block_no, home_range`` for each block whose span contains a probe document for its word.

    Probes and block starts are sorted together per word and range, and each block is checked against the next probe.
    """
    block_starts = spans.selectExpr(
        "*",
        "first_doc_id AS doc_id",
        "explode(array_distinct(doc_ranges)) AS doc_range",
    )
    starts_and_probes = block_starts.drop("doc_ranges").unionByName(
        probes.selectExpr("*", "doc_id AS probe"), allowMissingColumns=True
    )
    descending_window = Window.partitionBy("word", "doc_range").orderBy(desc("doc_id"))
    return (
        starts_and_probes.withColumn(
            "next_probe", F.min("probe").over(descending_window)
        )
        .filter("next_probe <= last_doc_id")
        .select("word", "block_no", "home_range")
        .distinct()
    )
