"""Connected components of a link table, by alternating star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tickertide.llm.batches import rebatch_by_key
from tickertide.llm.skew import salted_join
from tickertide.sources.storage import materialize

LINK_SCHEMA = "node long, root long"
_LINK_BATCH_SIZE = 1 << 18


class UnionFind:
    """In-memory union-find over one batch of nodes within a task."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.place = np.unique(nodes, return_inverse=True)
        self.root = np.arange(len(self.nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self.root[self.place[left]]
        right = self.root[self.place[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents
            left, right = self.root[left], self.root[right]

    def links(self) -> pa.RecordBatch:
        """Return a link from each non-root node to its set's minimum, preserving connectivity."""
        non_roots = np.flatnonzero(self.root != np.arange(len(self.root)))
        return pa.record_batch(
            {"node": self.nodes[non_roots], "root": self.nodes[self.root[non_roots]]}
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node in its component, given links ``node > root``.

    The smallest node has no row of its own. The number of iterations is logarithmic in the longest
    path. Each one is materialized, so losing an executor recomputes at most one iteration.
    """
    while True:
        sorted_links = links.distinct().repartition("node").sortWithinPartitions("node")
        links = materialize(
            sorted_links.mapInArrow(_contract_links, LINK_SCHEMA), "links"
        )
        inner_nodes = materialize(_find_inner_nodes(links), "inner-nodes")
        if inner_nodes.isEmpty():
            return links
        joined = salted_join(links, inner_nodes, ["root"], "n_links", ["node"], "left")
        links = joined.select("node", coalesce("least", "root").alias("root"))


def _contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "node", _LINK_BATCH_SIZE):
        union_find = UnionFind(
            np.concatenate([table["node"].to_numpy(), table["root"].to_numpy()])
        )
        union_find.unite(np.arange(len(table)), np.arange(len(table)) + len(table))
        yield union_find.links()


def _find_inner_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbour."""
    reversed_links = links.select(
        col("node").alias("root"), col("root").alias("smaller")
    )
    endpoints = reversed_links.unionByName(
        links.select("root"), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("root").agg(
        F.min("smaller").alias("least"),
        F.max(coalesce("smaller", "root")).alias("most"),
        count("*").alias("n_links"),
    )
    return node_stats.filter("least < most").drop("most")
