"""Approximate nearest neighbour search by cosine similarity, using an NN-descent graph and greedy beam search.

NN-descent (Dong, Charikar and Li, WWW 2011) assumes that a neighbour's neighbour is likely to be a neighbour too.
Each pass runs a local join on the neighbourhoods that gained a member, comparing their members pairwise, and every
node keeps its nearest candidates. The graph stores ids rather than vectors. Neighbourhoods and search beams are
partitioned into buckets of bounded size. Vectors are broadcast if they are small enough; otherwise a join sends
each bucket only the vectors it needs.

The graph uses distances between unit vectors quantized to 26-bit fixed point. That is more precise than the input
floats, so even tight clusters of nearly identical vectors are ordered. Result scores are exact cosine similarities.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    first,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from wordspan.functions.arrays import evaluate_once
from wordspan.llm.edge_lists import PACKED_EDGES_SCHEMA, EdgeLists, to_edge_array
from wordspan.scaling.joins import Lookup, share_out
from wordspan.scaling.ordering import top_n_per_group
from wordspan.scaling.workspace import release, stage

_BEAM_SCHEMA = "owner long, code array<int>, beam array<long>, distances array<double>, frontier array<long>"
_QUANTIZATION_SCALE = 1 << 26
_INITIAL_GROUPINGS = 6
_INITIAL_GROUP_SIZE = 192
_CANDIDATES_PER_LOCAL_JOIN = 8
_CONVERGENCE_THRESHOLD = 0.05
_ENTRY_NODES = 256
_BUCKET_COMPONENTS = 1 << 23

# Arguments: a bucket's groups, a table of their member nodes, and each group's row indices into that table.
_BucketFunction = Callable[[pa.Table, pa.Table, list[np.ndarray]], pa.Table]


@dataclass(frozen=True)
class NodeTable:
    """A lookup table with one value per ``node``, plus a broadcast copy if its measured size is small enough."""

    lookup: Lookup
    shared: Broadcast | None

    @classmethod
    def of(cls, lookup: Lookup) -> "NodeTable":
        """Wrap the lookup table, broadcasting it if it is small."""
        spark_context = lookup.rows.sparkSession.sparkContext
        return cls(
            lookup,
            spark_context.broadcast(lookup.rows.toArrow()) if lookup.is_small else None,
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest neighbour graph with one node per distinct normalized vector.

    ``rows`` has ``vec_id, vector, norm, node`` for every indexed row, and ``codes`` has ``node, code``.
    ``neighbourhoods`` has ``owner, members`` for every node, and ``degree`` is the graph's out-degree.
    Searches start from ``entry_nodes``.
    """

    dimensions: int
    rows: DataFrame
    codes: NodeTable
    neighbourhoods: DataFrame
    entry_nodes: list[int]
    degree: int


def build_index(
    vectors: DataFrame, degree: int = 32, passes: int = 3, seed: int = 0
) -> NeighbourIndex:
    """Index all ``vec_id, embedding`` rows, linking each to ``degree`` neighbours with NN-descent.

    Iteration stops after ``passes`` passes, or once a pass changes under 5% of the edges. A row is skipped if its id
    or vector is null, or if the vector is zero or contains a null or non-finite component. When vectors differ in
    length, the shorter one is zero-padded. Duplicate rows are indexed once, other columns are ignored, and empty
    input produces an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    most_common = (
        valid_vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else 0
    rows = stage(
        _quantize_vectors(valid_vectors, dimensions)
        .drop("code")
        .dropDuplicates(["vec_id", "node"])
    )
    nodes = Lookup.of(
        _quantize_vectors(rows.drop("node"), dimensions)
        .select("node", "code")
        .dropDuplicates(["node"])
    )
    codes = NodeTable.of(nodes)
    num_nodes = nodes.rows.count()

    num_buckets = _compute_bucket_count(rows, num_nodes * 2 * degree * dimensions)
    # A neighbourhood holds a node's nearest forward and reverse neighbours. The same size cap applies to hub nodes.
    knn_lists = EdgeLists(degree, num_buckets)
    neighbourhood_lists = EdgeLists(2 * degree, num_buckets)

    def generate_candidates(groups: DataFrame, *tables: NodeTable) -> DataFrame:
        return _apply_in_buckets(
            _partition_by_bucket(groups, num_buckets),
            tables,
            lambda *args: knn_lists.pack(_run_local_join(*args)),
            PACKED_EDGES_SCHEMA,
        )

    graph = stage(
        knn_lists.gather(
            generate_candidates(
                _build_initial_groups(nodes.rows, num_nodes, dimensions, seed), codes
            )
        )
    )
    neighbourhoods = stage(
        neighbourhood_lists.gather(
            neighbourhood_lists.packets_of(graph, both_ways=True)
        ).drop("distances")
    )
    for _ in range(passes):
        new_edge_fraction = graph.selectExpr(
            "try_divide(sum(size(array_remove(is_new, false))), sum(size(is_new)))"
        ).first()[0]
        if (new_edge_fraction or 0) < _CONVERGENCE_THRESHOLD:
            break
        max_distances = graph.selectExpr(
            "owner AS node", f"get(distances, {degree - 1}) AS reach"
        )
        changed = neighbourhoods.filter("array_contains(is_new, true)")
        candidate_edges = generate_candidates(
            changed, codes, NodeTable.of(nodes.derive(max_distances))
        )
        existing_edges = knn_lists.packets_of(
            graph.withColumn("is_new", array_repeat(lit(False), size("is_new")))
        )
        previous_dfs = (graph, neighbourhoods)
        graph = stage(knn_lists.gather(candidate_edges.union(existing_edges)))
        neighbourhoods = stage(
            neighbourhood_lists.gather(
                neighbourhood_lists.packets_of(graph, both_ways=True)
            ).drop("distances")
        )
        release(*previous_dfs)

    entry_rows = (
        nodes.rows.select("node")
        .orderBy(xxhash64(lit(seed), "node"))
        .take(_ENTRY_NODES)
    )
    release(graph)
    return NeighbourIndex(
        dimensions,
        rows,
        codes,
        neighbourhoods,
        [row.node for row in entry_rows],
        degree,
    )


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    exclude_self: bool = True,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows found for each ``vec_id, embedding`` query.

    Each query tracks the ``beam`` nearest nodes seen so far. It starts from the entry nodes, plus its own vector
    if that is indexed, and expands every node that enters the beam until the beam stops changing. A wider beam
    improves recall. The top candidates in the final beam are reranked by the double-precision cosine similarity
    of the original vectors, with ties broken by the smaller id. With ``exclude_self``, the row with the query's
    own id is excluded. Queries that :func:`build_index` would skip return no rows.
    """
    quantized = _quantize_vectors(
        _filter_valid_vectors(queries), index.dimensions
    ).withColumn("owner", xxhash64("vector"))
    unique_queries = stage(quantized.dropDuplicates(["vec_id", "owner"]))
    unique_vectors = stage(unique_queries.drop("vec_id").dropDuplicates(["owner"]))
    beams = _run_beam_search(index, unique_vectors, max(beam, k + 1))
    candidates = beams.selectExpr(
        "owner", f"explode(slice(beam, 1, {k + 1 + index.degree})) AS node"
    )

    # Rows with the same direction have equal scores, so only the first k + 1 per node can appear in the results.
    rows = top_n_per_group(index.rows, ["node"], ["vec_id"], k + 1, "rank")
    targets = unique_vectors.selectExpr("owner", "(vector, norm) AS target")
    scored = (
        Lookup.of(candidates)
        .join(rows, "node")
        .join(targets, "owner")
        .select("owner", "vec_id", _cosine_similarity())
    )
    rank_order = [desc("score"), "vec_id"]
    nearest = stage(top_n_per_group(scored, ["owner"], rank_order, k + 1, "rank"))
    matches = unique_queries.selectExpr("vec_id AS query_id", "owner").join(
        nearest, "owner"
    )
    filtered = matches.filter("query_id != vec_id") if exclude_self else matches
    return top_n_per_group(filtered, ["query_id"], rank_order, k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a positive, finite norm.

    This also drops null and NaN components: a null makes the norm null, and Spark orders NaN above infinity.
    """
    return (
        vectors.select("vec_id", col("embedding").cast("array<double>").alias("vector"))
        .withColumn(
            "norm", evaluate_once(sqrt(_dot_product(col("vector"), col("vector"))))
        )
        .filter(
            col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
        )
    )


def _quantize_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Add the quantized unit vector as ``code`` and its hash as ``node``.

    A code holds the first ``dimensions`` components, followed by the norm of any extra ones. This stops a few long
    vectors from widening every code, while preserving their distance to vectors of at most ``dimensions`` components.
    """
    direction = expr(
        f"transform(vector, component -> int(rint(component / norm * {_QUANTIZATION_SCALE})))"
    )
    padded_head = f"slice(direction, 1, {dimensions}) || array_repeat(0, {dimensions} - size(direction))"
    tail_norm = f"aggregate(slice(direction, {dimensions + 1}, size(direction)), 0D, (norm, part) -> hypot(norm, part))"
    new_columns = {
        "code": expr(f"{padded_head} || array(int(rint({tail_norm})))"),
        "node": xxhash64("direction"),
    }
    return (
        df.withColumn("direction", direction).withColumns(new_columns).drop("direction")
    )


def _build_initial_groups(
    nodes: DataFrame, num_nodes: int, dimensions: int, seed: int
) -> DataFrame:
    """Build the initial groups with random hyperplane LSH, splitting oversized cells at random.

    One grouping uses no hyperplanes, so a node that is alone in all its other cells still gets candidates.
    """
    num_planes = math.ceil(math.log2(max(num_nodes / _INITIAL_GROUP_SIZE, 1)))
    normals = np.random.default_rng(abs(seed)).standard_normal(
        (dimensions + 1, _INITIAL_GROUPINGS, num_planes)
    )
    normals[:, 0] = 0

    @arrow_udf("array<long>")
    def assign_cells(codes: pa.Array) -> pa.Array:
        cells = (np.tensordot(_to_matrix(codes), normals, 1) > 0) @ (
            1 << np.arange(num_planes)
        )
        return pa.array(cells.tolist(), pa.list_(pa.int64()))

    assignments = stage(
        nodes.select("node", posexplode(assign_cells("code")).alias("grouping", "cell"))
    )
    cell_sizes = Lookup.of(assignments.groupBy("grouping", "cell").count())
    salt = expr(
        f"pmod(xxhash64({seed}, grouping, node), 1 + count div {2 * _INITIAL_GROUP_SIZE})"
    )
    return (
        cell_sizes.join(assignments, ["grouping", "cell"])
        .groupBy(xxhash64("grouping", "cell", salt).alias("owner"))
        .agg(
            collect_list("node").alias("members"),
            collect_list(lit(True)).alias("is_new"),
        )
    )


def _run_local_join(
    groups: pa.Table, nodes: pa.Table, member_indices: list[np.ndarray]
) -> np.ndarray:
    """Return candidate edges from each group member to its nearest neighbours within the group.

    A candidate must be closer than the member's ``reach``, the distance to its farthest current neighbour. Pairs in
    which neither member is new are skipped, since they were compared in an earlier pass.
    """
    ids = nodes["node"].to_numpy()
    codes = _to_matrix(nodes["code"].combine_chunks())
    distance_bounds = (
        nodes["reach"].fill_null(math.inf).to_numpy()
        if "reach" in nodes.column_names
        else math.inf
    )
    max_distances = np.broadcast_to(distance_bounds, ids.shape)
    candidate_edges = []
    for members, is_new in zip(member_indices, _iter_arrays(groups["is_new"])):
        distances = _compute_squared_distances(codes[members], codes[members]).astype(
            np.float32
        )
        distances[~(is_new[:, None] | is_new)] = np.inf
        np.fill_diagonal(distances, np.inf)
        cutoff = np.sort(distances, axis=1)[
            :, min(_CANDIDATES_PER_LOCAL_JOIN, len(members)) - 1, None
        ]
        sources, targets = np.nonzero(
            (distances <= cutoff) & (distances < max_distances[members, None])
        )
        candidate_edges.append(
            (ids[members[sources]], ids[members[targets]], distances[sources, targets])
        )
    return to_edge_array(*map(np.concatenate, zip(*candidate_edges)), True)


def _run_beam_search(
    index: NeighbourIndex, queries: DataFrame, beam_width: int
) -> DataFrame:
    """Return the final ``owner, beam`` for each query.

    The search terminates because a node is only evicted from a beam by a strictly closer one.
    """

    def update_beams(
        groups: pa.Table, nodes: pa.Table, member_indices: list[np.ndarray]
    ) -> pa.Table:
        ids = nodes["node"].to_numpy()
        codes = _to_matrix(nodes["code"].combine_chunks())
        beams = []
        for members, code, beam, beam_distances in zip(
            member_indices,
            *(_iter_arrays(groups[name]) for name in ("code", "beam", "distances")),
        ):
            candidate_ids = np.append(beam, ids[members])
            distances = np.append(
                beam_distances, _compute_squared_distances(code[None], codes[members])
            )
            nearest = np.argsort(distances, kind="stable")[:beam_width]
            beams.append(
                (
                    candidate_ids[nearest],
                    distances[nearest],
                    candidate_ids[nearest[nearest >= len(beam)]],
                )
            )
        updated = groups.select(["owner", "code"])
        for name, arrays in zip(("beam", "distances", "frontier"), zip(*beams)):
            updated = updated.append_column(
                name, pa.array(arrays, pa.list_(pa.from_numpy_dtype(arrays[0].dtype)))
            )
        return updated

    empty_beam_exprs = (
        "CAST(array() AS array<long>) AS beam",
        "CAST(array() AS array<double>) AS distances",
    )
    active = queries.selectExpr(
        "owner", "code", *empty_beam_exprs, "array(node) AS frontier"
    )
    finished = active.select("owner", "beam").limit(0)
    entry_nodes_sql = ", ".join(f"{node}L" for node in index.entry_nodes)
    while frontier_size := active.agg(F.sum(size("frontier"))).first()[0]:
        expanded = active.selectExpr(
            "owner AS query", "explode(frontier) AS owner"
        ).join(index.neighbourhoods, "owner")
        query_state = active.withColumn(
            "members", expr(f"frontier || array({entry_nodes_sql})")
        ).drop("frontier")
        candidates = query_state.unionByName(
            expanded.selectExpr("query AS owner", "members"), allowMissingColumns=True
        )
        state_aggs = (
            first(name, ignorenulls=True).alias(name)
            for name in ("code", "beam", "distances")
        )
        max_members = frontier_size * (
            2 * index.degree + bool(entry_nodes_sql) * _ENTRY_NODES
        )
        groups = (
            _partition_by_bucket(
                candidates,
                _compute_bucket_count(candidates, max_members * index.dimensions),
            )
            .groupBy("bucket", "owner")
            .agg(flatten(collect_list("members")).alias("members"), *state_aggs)
            .withColumn("members", array_except("members", "beam"))
        )
        state = stage(
            _apply_in_buckets(groups, [index.codes], update_beams, _BEAM_SCHEMA)
        )
        entry_nodes_sql = ""
        active = state.filter("size(frontier) > 0")
        finished = finished.union(
            state.filter("size(frontier) = 0").select("owner", "beam")
        )
    return finished


def _compute_bucket_count(df: DataFrame, total_components: int) -> int:
    """Return the number of buckets needed for ``total_components`` vector components, with at least one per core."""
    return max(
        math.ceil(total_components / _BUCKET_COMPONENTS),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _partition_by_bucket(groups: DataFrame, num_buckets: int) -> DataFrame:
    return share_out(
        groups.withColumn("bucket", pmod("owner", lit(num_buckets))), "bucket"
    )


def _apply_in_buckets(
    groups: DataFrame, tables: Sequence[NodeTable], func: _BucketFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket of ``owner, members`` rows, along with the members' values from ``tables``."""

    def apply_with_nodes(bucket_groups: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        ids = np.append(nodes["node"].to_numpy(), np.iinfo(np.int64).max)
        search_results = (
            (members, ids.searchsorted(members))
            for members in _iter_arrays(bucket_groups["members"])
        )
        return func(
            bucket_groups,
            nodes,
            [indices[ids[indices] == members] for members, indices in search_results],
        )

    def apply_with_broadcasts(bucket_groups: pa.Table) -> pa.Table:
        nodes, *other_tables = (broadcast.value for broadcast in broadcasts)
        for other in other_tables:
            nodes = nodes.append_column(
                other.column_names[1],
                other[1].take(pc.index_in(nodes["node"], other["node"])),
            )
        return apply_with_nodes(bucket_groups, nodes)

    broadcasts = [table.shared for table in tables]
    if all(broadcasts):
        return groups.groupBy("bucket").applyInArrow(apply_with_broadcasts, schema)
    bucket_nodes = groups.selectExpr(
        "bucket AS needed_in", "explode_outer(members) AS node"
    ).distinct()
    for table in reversed(tables):
        bucket_nodes = table.lookup.join(bucket_nodes, "node")
    return (
        groups.groupBy("bucket")
        .cogroup(bucket_nodes.groupBy("needed_in"))
        .applyInArrow(apply_with_nodes, schema)
    )


def _to_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1 if len(column) else 0)


def _iter_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for chunk in column.chunks:
        values, offsets = (
            chunk.values.to_numpy(zero_copy_only=False),
            chunk.offsets.to_pylist(),
        )
        yield from (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _compute_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances. Dot products of codes are exact in float64, so results are deterministic."""
    left, right = left.astype(np.float64), right.astype(np.float64).reshape(
        -1, left.shape[1]
    )
    squared_norm_sums = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return (squared_norm_sums - 2 * (left @ right.T)) / _QUANTIZATION_SCALE**2


def _dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _cosine_similarity() -> Column:
    min_length = least(size("target.vector"), size("vector"))
    product = _dot_product(
        F.slice("target.vector", 1, min_length), F.slice("vector", 1, min_length)
    )
    return (product / (col("target.norm") * col("norm"))).alias("score")
