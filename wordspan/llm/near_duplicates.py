"""Near-duplicate detection with MinHash, LSH banding and star-shaped candidate edges.

1. Compute a one-permutation MinHash signature for each text. Texts with identical shingle sets collapse into
   one node, so exact duplicates add no comparisons.
2. Nodes that match in a band share an LSH bucket. Each is compared only with the bucket's hub, so a bucket of
   n nodes needs n - 1 comparisons. Every candidate pair is verified on the full shingle sets.
3. A star misses nodes that are similar to each other but not to the hub. Buckets whose non-hub nodes still span
   several components therefore go through an exact prefix filter (Xiao et al., "Efficient similarity joins
   for near duplicate detection", 2008), which generates only pairs that could merge two components. A bitmap
   filter prunes most of those during the join, which avoids shuffling every pair of templated pages.

Bucket sizes are not capped. A similar pair is missed only if its texts share no bucket: with 40 bands of 6 rows,
the false negative rate is 5 in a million at a similarity of 0.8, and 6 in a billion at 0.85.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    size,
    struct,
    when,
)

from wordspan.functions.arrays import evaluate_once
from wordspan.llm.batches import map_texts
from wordspan.llm.minhash import MinHasher, hash_shingles
from wordspan.llm.rows import deduplicate_by_key, row_key, exclude_keys
from wordspan.scaling.graphs import connected_components
from wordspan.scaling.joins import Lookup, hide_partitioning
from wordspan.scaling.workspace import stage

_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. Texts with similarity s share no bucket with probability ``(1 - s ** rows) ** bands``, so a
    lower threshold needs fewer rows or more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes must be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms a single shingle.
    Null, empty and blank texts have no shingles. They never match, nor do rows with a null id, and both are kept.
    Texts are never truncated, and the threshold is inclusive. Duplicate input rows each produce an output row,
    other columns are ignored, and empty input returns no rows.
    """
    return _classify_documents(documents, similarity).drop("key")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns, deduplicated by id and text."""
    duplicate_keys = stage(
        _classify_documents(documents, similarity)
        .groupBy("key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    key = row_key("text")
    remaining = exclude_keys(
        documents, key, duplicate_keys.filter("NOT kept").select("key")
    )
    return deduplicate_by_key(
        remaining, key, duplicate_keys.filter("kept").select("key")
    )


def _classify_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select(row_key("text").alias("key"), "doc_id", "text")
    signatures = stage(_compute_signatures(texts, similarity))
    valid_signatures = signatures.filter("size > 0 AND doc_id IS NOT NULL")
    nodes = stage(
        valid_signatures.groupBy("fingerprint", "size").agg(
            F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        )
    )
    labels = _find_connected_components(nodes, texts, similarity)

    min_node_ids = hide_partitioning(
        labels.groupBy("component").agg(F.min("node").alias("smallest")), "component"
    )
    components = nodes.join(
        labels.join(min_node_ids, "component"), "node", "left"
    ).selectExpr("fingerprint", "coalesce(smallest, node) AS smallest")
    component_id = when(col("doc_id").isNotNull(), coalesce("smallest", "doc_id"))
    return signatures.join(components, "fingerprint", "left").select(
        "key",
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    hasher = MinHasher(similarity.bands, similarity.rows, similarity.seed)

    def compute_signature(text: bytes) -> tuple:
        shingles = hash_shingles(text, similarity.shingle_words, similarity.seed)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            hasher.buckets(shingles).view(np.int64),
        )

    return map_texts(
        texts, compute_signature, "size long, fingerprint binary, buckets array<long>"
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for every node with at least one match."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = stage(
        members.join(
            hide_partitioning(shared_buckets, "bucket").hint("merge"), "bucket"
        )
    )
    # Use the shortest text as the hub: among texts that share a passage, it has the least extra content and
    # is therefore the most similar to all the others.
    hubs = members.groupBy("bucket").agg(expr("min((size, node)).node AS hub"))
    spokes = members.join(hide_partitioning(hubs, "bucket"), "bucket").filter(
        "node != hub"
    )

    sets = stage(
        _build_shingle_sets(texts, members.select("node").distinct(), similarity)
    )
    star_pairs = spokes.selectExpr("hub", "node", "hub AS source", "node AS target")
    labels = stage(connected_components(_confirm(star_pairs, sets, similarity)))

    unresolved_nodes = (
        _filter_to_multi_component_groups(
            stage(_attach_component_labels(spokes, labels)), "bucket"
        )
        .select("node", "component")
        .distinct()
    )
    prefixes = stage(
        _build_prefixes(sets.join(stage(unresolved_nodes), "node"), similarity)
    )
    for generate_pairs in (_generate_star_pairs, _generate_remaining_pairs):
        prefixes = stage(_filter_to_multi_component_groups(prefixes, "shingle"))
        if prefixes.isEmpty():
            break
        merges = stage(
            connected_components(
                _confirm(generate_pairs(prefixes, similarity), sets, similarity)
            )
        )
        if not merges.isEmpty():
            labels = stage(
                _apply_component_merges(labels, merges).union(merges).distinct()
            )
            prefixes = _apply_component_merges(prefixes, merges)
    return labels


def _build_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, shingles, parity`` for the candidate nodes.

    Most texts share no bucket, so their shingle sets are never materialized. Each shingle flips one bit of
    ``parity``, so the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """

    def compute_shingles_and_parity(text: bytes) -> tuple:
        hashes = hash_shingles(text, similarity.shingle_words, similarity.seed).view(
            np.int64
        )
        num_bits = 64 * _PARITY_WORDS
        return hashes, np.packbits(
            np.bincount(hashes % num_bits, minlength=num_bits) % 2
        ).view(np.int64)

    candidate_texts = Lookup.of(candidate_nodes).join_sparse(
        texts.withColumnRenamed("doc_id", "node"), "node", "left_semi"
    )
    schema = "shingles array<long>, parity array<long>"
    return map_texts(
        candidate_texts.dropDuplicates(["key"]).select("node", "text"),
        compute_shingles_and_parity,
        schema,
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges ``source, target`` for ``hub, node`` pairs whose exact similarity meets the threshold."""
    numerator, denominator = similarity.ratio
    return (
        pairs.distinct()
        .join(
            sets.selectExpr("node AS hub", "shingles AS hub_shingles").hint("merge"),
            "hub",
        )
        .join(sets.hint("merge"), "node")
        .withColumn(
            "shared", evaluate_once(size(array_intersect("hub_shingles", "shingles")))
        )
        .filter(
            f"shared * {denominator}L >= (size(hub_shingles) + size(shingles) - shared) * {numerator}L"
        )
        .select("source", "target")
    )


def _attach_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _apply_component_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel each row with its merged component id, if its component was merged."""
    joined = rows.join(merges.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *rows.columns
    )


def _find_multi_component_groups(rows: DataFrame, group_col: str) -> DataFrame:
    """Return the groups that span more than one component, with their row count as ``frequency``."""
    is_multi_component = F.min("component") != F.max("component")
    group_stats = rows.groupBy(group_col).agg(
        count("*").alias("frequency"), is_multi_component.alias("is_mixed")
    )
    return hide_partitioning(
        group_stats.filter("is_mixed").drop("is_mixed"), group_col
    ).hint("merge")


def _filter_to_multi_component_groups(rows: DataFrame, group_col: str) -> DataFrame:
    return rows.join(
        _find_multi_component_groups(rows, group_col), group_col, "left_semi"
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, component, size, parity, shingle, reach`` for each shingle in a set's prefix.

    The prefix holds the shingles that could be the first one shared with a matching set. Shingles found in only
    one component come first and are skipped; the rest are ordered by frequency. If a shingle is the first shared
    one, the overlap is bounded by the remainder of the set, which limits a matching set to ``reach`` shingles.
    """
    numerator, denominator = similarity.ratio
    shingles = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    return (
        shingles.join(_find_multi_component_groups(shingles, "shingle"), "shingle")
        .groupBy("node", "component", "size")
        .agg(
            expr("sort_array(collect_list((frequency, shingle))).shingle AS shareable")
        )
        .withColumn(
            "spare",
            expr(
                f"size(shareable) - (size * {numerator}L + {denominator - 1}) div {denominator}"
            ),
        )
        .filter("spare >= 0")
        .join(
            sets.selectExpr("node", "size(shingles) AS size", "parity"),
            ["node", "size"],
        )
        .select(
            "*",
            expr("posexplode(slice(shareable, 1, int(spare) + 1)) AS (place, shingle)"),
        )
        .withColumn(
            "reach",
            expr(
                f"(size(shareable) - place) * {numerator + denominator}L div {numerator} - size"
            ),
        )
        .select("node", "component", "size", "parity", "shingle", "reach")
    )


def _generate_star_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate a star of candidate pairs per shingle, using the node with the largest ``reach - size`` as the hub."""
    hub = expr(
        "max(struct(reach - size AS room, node, component, size, reach, parity)) AS hub"
    )
    hubs = hide_partitioning(prefixes.groupBy("shingle").agg(hub), "shingle")
    return _generate_candidate_pairs(
        hubs.select("shingle", "hub.*"), prefixes, similarity
    )


def _generate_remaining_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate all candidate pairs that could still merge two components.

    In such a pair, the smaller node has ``reach >= size``, and at least one node is outside the shingle's largest
    component. This avoids a quadratic self-join on large near-duplicate clusters or texts that only share a passage.
    """
    can_be_smaller = col("reach") >= col("size")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("nodes"),
        F.min(when(can_be_smaller, col("size"))).alias("smallest_lead"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        expr("max((nodes, component)).component AS largest"),
        F.min("smallest_lead").alias("smallest_lead"),
    )
    candidates = stage(
        prefixes.join(hide_partitioning(shingle_stats, "shingle"), "shingle").filter(
            "reach >= smallest_lead"
        )
    )
    in_largest = candidates.filter("component = largest")
    outside_largest = candidates.filter("component != largest")
    outside_pairs = _generate_candidate_pairs(
        outside_largest.filter(can_be_smaller), candidates, similarity
    )
    return outside_pairs.union(
        _generate_candidate_pairs(
            outside_largest.filter(~can_be_smaller),
            in_largest.filter(can_be_smaller),
            similarity,
        )
    )


def _generate_candidate_pairs(
    hubs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    numerator, denominator = similarity.ratio
    hamming_distance = " + ".join(
        f"bit_count(hub.parity[{word}] ^ parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return (
        hubs.select(
            "shingle",
            struct("node", "component", "size", "reach", "parity").alias("hub"),
        )
        .join(candidates, "shingle")
        .filter(
            "hub.component != component AND hub.size <= reach AND size <= hub.reach"
        )
        .filter(
            f"({hamming_distance}) * {denominator + numerator}L <= (hub.size + size) * {denominator - numerator}L"
        )
        .selectExpr(
            "hub.node AS hub", "node", "hub.component AS source", "component AS target"
        )
    )
