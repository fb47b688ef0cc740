"""Build nearest-neighbour adjacency lists from a graph's edges.

Edges far outnumber nodes, so each task packs its edges into one binary value per node bucket before the shuffle.
Both the map and reduce sides keep only each node's top-k edges, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordspan.llm.minhash import mix64
from wordspan.scaling.joins import share_out

EDGE_DTYPE = np.dtype(
    [("node", "<i8"), ("neighbour", "<i8"), ("distance", "<f4"), ("is_new", "?")]
)
PACKED_EDGES_SCHEMA = "bucket long, edges binary"

_ADJACENCY_LIST_SCHEMA = (
    "owner long, members array<long>, distances array<float>, is_new array<boolean>"
)


def to_edge_array(*fields: np.ndarray | bool) -> np.ndarray:
    """Build a structured edge array from field values given in ``EDGE_DTYPE`` order."""
    edges = np.empty(len(fields[0]), EDGE_DTYPE)
    for name, values in zip(EDGE_DTYPE.names, fields):
        edges[name] = values
    return edges


@dataclass(frozen=True)
class EdgeLists:
    """Builds adjacency lists of at most ``limit`` neighbours, with nodes partitioned into ``buckets`` buckets."""

    limit: int
    buckets: int

    def pack(self, edges: np.ndarray) -> pa.Table:
        """Keep each node's top ``limit`` edges and serialize them into one row per bucket."""
        top_edges = self._best(edges)
        top_edges = top_edges[np.argsort(top_edges["node"] % self.buckets)]
        bucket_ids, starts = np.unique(
            top_edges["node"] % self.buckets, return_index=True
        )
        packed_edges = [
            bucket_edges.tobytes() for bucket_edges in np.split(top_edges, starts)[1:]
        ]
        return pa.table(
            {"bucket": bucket_ids, "edges": pa.array(packed_edges, pa.binary())}
        )

    def packets_of(self, adjacency_df: DataFrame, both_ways: bool = False) -> DataFrame:
        """Convert adjacency lists to packed edges, including the reverse edges if ``both_ways`` is set."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = np.repeat(
                    batch["owner"].to_numpy(),
                    batch["members"].value_lengths().to_numpy(),
                )
                neighbours, *edge_attrs = (
                    column.flatten().to_numpy(zero_copy_only=False)
                    for column in batch.columns[1:]
                )
                directions = [(nodes, neighbours), (neighbours, nodes)][: 1 + both_ways]
                yield from self.pack(
                    np.concatenate(
                        [
                            to_edge_array(*endpoints, *edge_attrs)
                            for endpoints in directions
                        ]
                    )
                ).to_batches()

        return adjacency_df.mapInArrow(pack_batches, PACKED_EDGES_SCHEMA)

    def gather(self, packed_edges_df: DataFrame) -> DataFrame:
        """Merge packed edges into ``owner, members, distances, is_new`` adjacency lists, nearest first.

        A duplicated edge is marked new only if all of its copies are new.
        """

        def merge_bucket(bucket: pa.Table) -> pa.Table:
            edges = self._best(
                np.frombuffer(b"".join(bucket["edges"].to_pylist()), EDGE_DTYPE)
            )
            nodes, starts = np.unique(edges["node"], return_index=True)
            offsets = np.append(starts, len(edges)).astype(np.int32)
            list_columns = (
                pa.ListArray.from_arrays(offsets, edges[name].copy())
                for name in EDGE_DTYPE.names[1:]
            )
            return pa.table(
                [nodes, *list_columns],
                names=["owner", "members", "distances", "is_new"],
            )

        return (
            share_out(packed_edges_df, "bucket")
            .groupBy("bucket")
            .applyInArrow(merge_bucket, _ADJACENCY_LIST_SCHEMA)
        )

    def _best(self, edges: np.ndarray) -> np.ndarray:
        """Deduplicate edges and keep the ``limit`` nearest for each node.

        Ties are broken by a hash of both endpoints. Otherwise equidistant nodes would all link to the same few neighbours.
        """
        tiebreaker = mix64((edges["node"] ^ edges["neighbour"]).view(np.uint64))
        edges = edges[
            np.lexsort((edges["is_new"], tiebreaker, edges["distance"], edges["node"]))
        ]
        is_first = np.ones(len(edges), bool)
        is_first[1:] = (np.diff(edges["node"]) != 0) | (
            np.diff(edges["neighbour"]) != 0
        )
        nodes = edges["node"][is_first]
        return edges[is_first][
            np.arange(len(nodes)) - nodes.searchsorted(nodes) < self.limit
        ]
