"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of the graph's size rather than with its diameter,
and the number of edges never grows. Between iterations, path compression is applied locally to each
batch of edges, which saves the iterations that short paths would need.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from studytrail.functions.counts import row_count
from studytrail.operators.joins import skew_aware_left_join
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import materialize

register_pickle_by_value(__name__)


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find per batch, linking each node directly to the smallest node it can reach."""
    for batch in batches:
        parents = {}
        for link in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(_find_root(parents, node) for node in link)
            if min_root != max_root:
                parents[max_root] = min_root
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch([list(parents), roots], schema=batch.schema)


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _compact_edges(links: DataFrame) -> DataFrame:
    return materialize(links.distinct().mapInArrow(_compress_paths, links.schema))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        expr("least(node, min(neighbour)) AS lowest"), row_count("weight")
    )
    return skew_aware_left_join(links, min_neighbours, ["node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    larger_neighbours = _with_min_neighbour(symmetric).filter("neighbour > node")
    return larger_neighbours.selectExpr("neighbour AS node", "lowest AS neighbour")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(links).selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    flagged = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return flagged.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` is a two-column undirected edge list. Root nodes have no row of their own in the result.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    links = _compact_edges(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    while not _is_star_forest(links):
        links = _compact_edges(_small_star(_large_star(links)))
    return links.withColumnRenamed("neighbour", "root")
