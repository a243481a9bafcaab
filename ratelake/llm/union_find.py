"""Connected components using per-task union-find, merged across tasks until each node has one root."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from ratelake.llm.corpus import materialize
from ratelake.llm.tasks import map_arrow_batches

EDGE_SCHEMA = "node long, root long"
_BATCHES_PER_FOREST = 100


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Run union-find on the edges. Return each non-root ``node`` and its ``root``, the component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, len(left))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[parents] != nodes
    return pa.table({"node": nodes[is_child], "root": nodes[parents[is_child]]})


def find_roots(edges: DataFrame) -> DataFrame:
    """Run a distributed :func:`build_spanning_forest` on a table of (``node``, ``root``) edges of any size.

    Each task runs union-find on bounded groups of edges. If a node gets several roots, the next pass merges them,
    and a join halves paths that span tasks. No task ever needs to hold a whole component.
    """
    while True:
        forest = materialize(
            _merge_local_components(
                _merge_local_components(edges)
                .repartition("node")
                .sortWithinPartitions("node")
            ),
            "forest",
        )
        if _is_flat(forest):
            return forest
        parents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        with_grandparents = forest.join(materialize(parents, "parents"), "root", "left")
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )


def _merge_local_components(edges: DataFrame) -> DataFrame:
    def build_local_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_FOREST):
            edge_table = pa.Table.from_batches(batch_group)
            yield from build_spanning_forest(
                edge_table["node"].to_numpy(), edge_table["root"].to_numpy()
            ).to_batches()

    return map_arrow_batches(
        edges.select("node", "root"), build_local_forests, EDGE_SCHEMA
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every child has exactly one root and is not itself a root."""
    endpoints = forest.select(
        posexplode(array("root", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("n_links") > 1)).isEmpty()
