"""Distributional word similarity for query expansion.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words. A
randomized SVD reduces these to low-dimensional embeddings, which removes most of the noise (Levy, Goldberg and
Dagan, "Improving distributional similarity", 2015). The full vocabulary is used for both words and contexts.
Embeddings stay distributed; only the Gram matrix and the cell centroids are collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr, xxhash64

from wordspan.learning.contexts import Contexts
from wordspan.scaling.blocks import as_matrix, meet_in_groups, take_best
from wordspan.scaling.ordering import top_n_per_group
from wordspan.scaling.workspace import materialize, release

SCHEMA = "word string, related_rank int, related_word string, similarity double"

# Each vector is shuffled once per block, so block size grows with the vocabulary up to what a task should hold.
_SMALL_BLOCK_COUNT = 4
_MIN_BLOCK_WORDS = 1 << 14
_MAX_BLOCK_WORDS = 1 << 17
_COSINES_PER_STEP = 1 << 20

# Centroids are sent to every task, so cap their total number of components.
_MAX_CENTROID_COMPONENTS = 1 << 22


def learn_related_words(
    documents: DataFrame,
    limit: int = 5,
    window: int = 4,
    dimensions: int = 32,
    probes: int | None = None,
) -> DataFrame:
    """Return ``word, related_rank, related_word, similarity``: the nearest neighbours of each word with a context.

    A word's context is the other words within ``window`` positions of it. Each word is assigned to one k-means
    cell and compared by cosine similarity with all words in its ``probes`` nearest cells. The default grows
    logarithmically with vocabulary size and gives over 90% recall. Probing all cells gives exact results.
    """
    contexts = Contexts.of(documents, window)
    if not contexts.total:
        return documents.sparkSession.createDataFrame([], SCHEMA)
    random_components = ", ".join(
        f"xxhash64(word, {dim}) / pow(2, 63)" for dim in range(dimensions)
    )
    sketch = contexts.multiply(
        contexts.margins.rows.selectExpr("*", f"array({random_components}) AS vector"),
        dimensions,
    )
    refined = contexts.multiply(sketch, dimensions)
    vectors = contexts.multiply(_orthonormalize(refined, dimensions), dimensions)
    release(contexts.tiles, sketch, refined)
    return _find_nearest_words(vectors, limit, dimensions, probes)


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Linearly transform the vectors so that the word-by-dimension matrix has orthonormal columns."""
    gram_matrix = (
        vectors.selectExpr("vector", "posexplode(vector) AS (axis, component)")
        .groupBy("axis")
        .agg(*(expr(f"sum(component * vector[{dim}])") for dim in range(dimensions)))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        [row[1:] for row in sorted(gram_matrix.collect())]
    )
    whitening_matrix = eigenvectors / np.sqrt(
        np.maximum(eigenvalues, eigenvalues.max() * 1e-12)
    )

    @arrow_udf("array<double>")
    def whiten(column: pa.Array) -> pa.Array:
        return pa.array(
            list(
                column.flatten().to_numpy().reshape(-1, dimensions) @ whitening_matrix
            ),
            pa.list_(pa.float64()),
        )

    return vectors.withColumn("vector", whiten("vector"))


def _find_nearest_words(
    vectors: DataFrame, limit: int, dimensions: int, probes: int | None
) -> DataFrame:
    """Find approximate nearest neighbours, sending each word once to every block-sized group of cells it probes."""
    vocab_size = vectors.count()
    num_cells = min(
        math.ceil(0.65 * vocab_size**0.6), _MAX_CENTROID_COMPONENTS // dimensions
    )
    centroids = _fit_centroids(vectors, num_cells, dimensions)
    probes = probes or math.ceil(4 * math.log2(vocab_size))
    assigned = materialize(
        vectors.select(
            "word", "vector", _find_nearest_cells(centroids, probes).alias("cells")
        )
    )

    block_size = min(
        max(vocab_size // _SMALL_BLOCK_COUNT + 1, _MIN_BLOCK_WORDS), _MAX_BLOCK_WORDS
    )
    num_groups = math.ceil(vocab_size / (0.8 * block_size))
    queries = assigned.selectExpr(
        "*",
        f"explode(array_distinct(transform(cells, cell -> cell % {num_groups}))) AS group",
    )
    queries = queries.withColumn(
        "cells", expr(f"filter(cells, cell -> cell % {num_groups} = `group`)")
    )
    members = assigned.selectExpr(
        "word", "vector", "cells[0] AS cell", f"cells[0] % {num_groups} AS group"
    )
    schema = "word string, related_word string, cosine double"
    candidates = meet_in_groups(
        queries,
        members,
        "word",
        block_size,
        lambda a, b: _select_top_candidates(a, b, limit),
        schema,
    )
    neighbours = top_n_per_group(
        candidates, ["word"], [desc("cosine"), "related_word"], limit, "related_rank"
    )
    return neighbours.selectExpr(
        "word", "related_rank", "related_word", "round(cosine, 6) AS similarity"
    )


def _fit_centroids(vectors: DataFrame, num_cells: int, dimensions: int) -> np.ndarray:
    """Seed centroids from random words and run one k-means iteration. More iterations add little recall."""
    seeds = _normalize_vectors(
        np.array(
            [row.vector for row in vectors.orderBy(xxhash64("word")).take(num_cells)]
        )
    )
    assigned = vectors.select(
        "vector", _find_nearest_cells(seeds, 1)[0].alias("cell")
    ).selectExpr(
        "*",
        "explode(array(greatest(sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x)), 1e-150))) AS length",
    )
    sums = assigned.groupBy("cell").agg(
        *(expr(f"sum(vector[{dim}] / length)") for dim in range(dimensions))
    )
    return _normalize_vectors(np.array([row[1:] for row in sorted(sums.collect())]))


def _find_nearest_cells(centroids: np.ndarray, count: int) -> Column:
    """Return the IDs of the ``count`` cells whose centroids are nearest to ``vector``, with its own cell first."""
    last_index = min(count, len(centroids)) - 1

    @arrow_udf("array<int>")
    def find_nearest(column: pa.Array) -> pa.Array:
        vectors = column.flatten().to_numpy().reshape(-1, centroids.shape[1])
        chunks = np.array_split(
            vectors, len(vectors) * len(centroids) // _COSINES_PER_STEP + 1
        )
        cells = np.concatenate(
            [
                np.argpartition(-chunk @ centroids.T, (0, last_index))[
                    :, : last_index + 1
                ]
                for chunk in chunks
            ]
        )
        return pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))

    return find_nearest("vector")


def _select_top_candidates(askers: pa.Table, members: pa.Table, limit: int) -> pa.Table:
    """For each query word in ``askers``, return the ``limit`` most similar members of the cells it probes."""
    query_vectors, member_vectors = (
        _normalize_vectors(as_matrix(block["vector"])) for block in (askers, members)
    )
    self_indices = pc.index_in(askers["word"], members["word"]).fill_null(-1).to_numpy()
    query_cells = askers["cells"].combine_chunks()
    member_cells = members["cell"].to_numpy()
    probed_cells = query_cells.flatten().to_numpy()
    parent_rows = pc.list_parent_indices(query_cells).to_numpy()
    top_indices = np.zeros((len(askers), limit), np.int64)
    cosines = np.full((len(askers), limit), -np.inf)
    for cell in np.unique(member_cells):
        query_rows = parent_rows[probed_cells == cell]
        member_rows = np.flatnonzero(member_cells == cell)
        for rows in np.array_split(
            query_rows, len(query_rows) * len(member_rows) // _COSINES_PER_STEP + 1
        ):
            scores = np.where(
                self_indices[rows, None] == member_rows,
                -np.inf,
                query_vectors[rows] @ member_vectors[member_rows].T,
            )
            columns, cosines[rows] = take_best(
                np.hstack([cosines[rows], scores]), limit
            )
            previous_indices = np.take_along_axis(
                top_indices[rows], np.minimum(columns, limit - 1), axis=1
            )
            top_indices[rows] = np.where(
                columns < limit,
                previous_indices,
                member_rows[np.maximum(columns - limit, 0)],
            )
    is_found = np.isfinite(cosines)
    words = askers["word"].take(is_found.nonzero()[0])
    related_words = members["word"].take(top_indices[is_found])
    return pa.table(
        {"word": words, "related_word": related_words, "cosine": cosines[is_found]}
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
