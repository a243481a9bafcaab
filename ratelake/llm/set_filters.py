"""Exact filters that prune candidate pairs for a set similarity join without shuffling the full sets for each pair.

They apply to nodes that share an LSH band with another component, and never drop a similar pair that shares a band:

- *Prefix filter* (Xiao et al., 2008). With shingles sorted by ascending frequency, similar sets have overlapping
  prefixes. Shingles that occur in exactly the same nodes form one *cell*, and nodes are paired only on prefix cells.
- *Positional filter*. Two sets cannot share more shingles than either has remaining from their first common cell on.
- *Parity bitmap filter* (Sandes et al., 2017). Each shingle flips one bit of a short bitmap, so the Hamming distance
  between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratelake.llm.arrays import from_binary_array
from ratelake.llm.corpus import materialize

_PAIRS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "other": pa.int64(),
        "prospect": pa.float64(),
        "has_deferred": pa.bool_(),
    }
)
# Split each cell into this many tiles for parallelism, subject to the minimum and maximum tile sizes.
_TILES_PER_CELL = 16
_MIN_TILE_NODES = 128
_MAX_TILE_NODES = 1536

# Checks whether an overlap meets the similarity threshold for two sets of the given sizes. Accepts columns or arrays.
ThresholdPredicate = Callable


def build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of 4 to 8 bits per shingle. Its power-of-two length allows XOR-folding to any shorter bitmap."""
    n_bits = max(512, 4 << (len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()


def build_prefix_index(
    shingle_sets: DataFrame, meets_threshold: ThresholdPredicate
) -> DataFrame:
    """Return one row per ``node`` and prefix ``cell``, with the shingle count from that cell onwards (``n_left``).

    Shingles that occur under only one ``root`` sort first and do not form a cell, so a document that shares only
    boilerplate with other components has no index entries.
    """
    postings = shingle_sets.select(
        "node",
        "root",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    node_aggs = [count("*").alias("n_holders"), bit_xor(xxhash64("node")).alias("cell")]
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("crosses"), *node_aggs
    )
    shared_shingles = materialize(
        shingle_stats.where("crosses").drop("crosses"), "crossing-shingles"
    )
    cell_counts = (
        postings.join(shared_shingles.hint("merge"), "shingle")
        .groupBy("node", "n_shingles", "n_holders", "cell")
        .count()
    )
    n_remaining = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("n_holders"), "cell")
    )
    is_prefix = meets_threshold(col("n_left"), col("n_shingles"), col("n_left"))
    return (
        cell_counts.withColumn("n_left", n_remaining)
        .where(is_prefix)
        .select("node", "cell", "n_left")
    )


def surviving_pairs(
    prefix_index: DataFrame,
    meets_threshold: ThresholdPredicate,
    shingles_per_tile: int,
    allow_deferral: bool,
) -> DataFrame:
    """Return the distinct pairs with different ``root`` values that share a cell and a band and pass the filters.

    ``prefix_index`` is the output of :func:`build_prefix_index` plus ``root``, ``n_shingles``, ``parity`` and ``bands``
    (two bytes of each band key). With ``allow_deferral``, tiles with more candidate pairs than nodes emit only each
    node's most likely matches, flagged ``has_deferred``. This connects a dense cluster without enumerating all its
    pairs; call again to get the remaining pairs.

    Nodes in a cell's largest component get dedicated tiles that are never compared with each other, so the cost is
    linear for a very large component with only a few outside nodes.
    """
    n_nodes = count("*")
    min_tiles = greatest(
        n_nodes / _MAX_TILE_NODES,
        F.sum(least(col("n_shingles") / shingles_per_tile, lit(1.0))),
    )
    components = prefix_index.groupBy("cell", "root").agg(
        n_nodes.alias("n_nodes"), min_tiles.alias("n_needed")
    )
    largest_component = F.max(struct("n_nodes", "n_needed", "root"))

    def get_num_tiles(n_nodes, min_tiles):
        return ceil(
            greatest(min_tiles, least(n_nodes / _MIN_TILE_NODES, lit(_TILES_PER_CELL)))
        )

    cells = components.groupBy("cell").agg(
        count("*").alias("n_components"),
        largest_component["root"].alias("core"),
        get_num_tiles(
            largest_component["n_nodes"], largest_component["n_needed"]
        ).alias("n_core"),
        get_num_tiles(
            F.sum("n_nodes") - largest_component["n_nodes"],
            F.sum("n_needed") - largest_component["n_needed"],
        ).alias("n_outer"),
    )
    in_largest = col("root") == col("core")
    node_hash = xxhash64("node")
    n_other_tiles = col("n_outer")
    tile = when(in_largest, n_other_tiles + pmod(node_hash, "n_core")).otherwise(
        pmod(node_hash, n_other_tiles)
    )
    n_paired_tiles = when(in_largest, n_other_tiles).otherwise(
        n_other_tiles + col("n_core")
    )
    return (
        prefix_index.join(materialize(cells.where("n_components > 1"), "cells"), "cell")
        .withColumns(
            {"tile": tile, "partner": explode(sequence(lit(0), n_paired_tiles - 1))}
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select(
            "cell",
            "low",
            "high",
            "tile",
            "node",
            "root",
            "n_shingles",
            "n_left",
            "parity",
            "bands",
        )
        # Without this, the groupBy would reuse the join's partitioning and process all tiles of a cell in one task.
        .repartition("cell", "low", "high")
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tiles: _filter_tile_pairs(tiles, meets_threshold, allow_deferral),
            from_arrow_schema(_PAIRS_SCHEMA),
        )
        .groupBy("node", "other", "prospect")
        .agg(bool_or("has_deferred").alias("has_deferred"))
    )


def select_top_candidates(pairs: DataFrame) -> DataFrame:
    """Select each node's pair from :func:`surviving_pairs` with the highest similarity upper bound (``prospect``)."""
    endpoints = pairs.select(
        explode(array("node", "other")).alias("end"), "prospect", "node", "other"
    )
    top_pairs = endpoints.groupBy("end").agg(
        F.max(struct("prospect", "node", "other")).alias("best")
    )
    return top_pairs.select("best.node", "best.other").distinct()


def _filter_tile_pairs(
    tiles: pa.Table, meets_threshold: ThresholdPredicate, allow_deferral: bool
) -> pa.Table:
    tiles, batches = tiles.sort_by("node"), []
    for left, right in product(
        _group_by_bitmap_length(tiles, "low"), _group_by_bitmap_length(tiles, "high")
    ):
        upper_bounds = _compute_similarity_upper_bounds(left, right, meets_threshold)
        rows, columns = np.nonzero(upper_bounds)
        if has_deferred := allow_deferral and len(rows) > len(left) + len(right):
            (left_indices, left_matches), (right_indices, right_matches) = (
                _select_best_and_first_columns(upper_bounds),
                _select_best_and_first_columns(upper_bounds.T),
            )
            rows = np.append(left_indices, right_matches)
            columns = np.append(left_matches, right_indices)
        other_ids, node_ids = np.sort(
            [left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]], axis=0
        )
        pairs = [
            node_ids,
            other_ids,
            upper_bounds[rows, columns],
            np.full(len(rows), has_deferred),
        ]
        batches.append(pa.record_batch(pairs, schema=_PAIRS_SCHEMA))
    return pa.Table.from_batches(batches, _PAIRS_SCHEMA)


def _select_best_and_first_columns(
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top-scoring column (the most likely match) and first nonzero column (shared by many rows)."""
    rows = np.flatnonzero(upper_bounds.any(axis=1))
    return np.tile(rows, 2), np.append(
        upper_bounds[rows].argmax(axis=1), (upper_bounds[rows] > 0).argmax(axis=1)
    )


def _group_by_bitmap_length(tiles: pa.Table, side: str) -> Iterator[pa.Table]:
    nodes = tiles.filter(pc.equal(tiles["tile"], tiles[side]))
    lengths = pc.binary_length(nodes["parity"])
    return (nodes.filter(pc.equal(lengths, length)) for length in pc.unique(lengths))


def _compute_similarity_upper_bounds(
    left: pa.Table, right: pa.Table, meets_threshold: ThresholdPredicate
) -> np.ndarray:
    """Return each pair's maximum possible overlap divided by the sum of its set sizes, or 0 if a filter prunes it."""

    def get_pairwise_operands(col_name: str) -> tuple[np.ndarray, np.ndarray]:
        return left[col_name].to_numpy()[:, None], right[col_name].to_numpy()

    is_candidate = np.not_equal(*get_pairwise_operands("root")) & meets_threshold(
        np.minimum(*get_pairwise_operands("n_left")),
        *get_pairwise_operands("n_shingles"),
    )
    if is_candidate.any():
        shares_band = np.zeros_like(is_candidate)
        for left_band, right_band in zip(
            *(_as_matrix(nodes["bands"]).view(np.uint16).T for nodes in (left, right))
        ):
            shares_band |= left_band[:, None] == right_band.copy()
        is_candidate &= shares_band
    if not is_candidate.any():
        return np.zeros(is_candidate.shape)
    n_bytes = min(len(nodes["parity"][0].as_buffer()) for nodes in (left, right))
    dot_products = (
        _to_sign_matrix(left["parity"], n_bytes)
        @ _to_sign_matrix(right["parity"], n_bytes).T
    )
    combined_size = np.add(*get_pairwise_operands("n_shingles"))
    hamming_distance = (8 * n_bytes - dot_products.astype(np.int64)) // 2
    max_overlap = (combined_size - hamming_distance) // 2
    return (
        (
            is_candidate
            & meets_threshold(max_overlap, *get_pairwise_operands("n_shingles"))
        )
        * max_overlap
        / combined_size
    )


def _as_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        from_binary_array(values.combine_chunks())[0], np.uint8
    ).reshape(len(values), -1)


def _to_sign_matrix(bitmaps: pa.ChunkedArray, n_bytes: int) -> np.ndarray:
    """XOR-fold bitmaps to ``n_bytes`` and return rows of +1/-1, using a float dtype wide enough for exact sums."""
    folded = np.bitwise_xor.reduce(
        _as_matrix(bitmaps).reshape(len(bitmaps), -1, n_bytes), axis=1
    )
    return 1 - 2 * np.unpackbits(folded, axis=1).astype(
        np.float32 if n_bytes <= 1 << 21 else np.float64
    )
