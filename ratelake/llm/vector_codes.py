"""Compress embeddings to one byte per subvector with product quantisation (Jégou et al., 2011).

Vectors are quantized to an integer grid and split into equal subvectors, and each subspace gets a codebook trained
by k-means over all rows. Rows are indexed once, without a shuffle: each block gets one ball tree per subspace, whose
nodes cache sums and counts. A k-means iteration traverses the stored trees and shuffles only per-centroid totals.
All sums use integers, so the result does not depend on block size or partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ratelake.llm.arrays import to_binary_array, run_start_mask, from_list_array
from ratelake.llm.ball_tree import (
    BallTree,
    build_tree,
    find_nearest_centroids,
    squared_norms,
    aggregate_by_centroid,
)
from ratelake.llm.blocks import BLOCK_WRITE_OPTIONS, serialize_batch, deserialize_batch
from ratelake.llm.corpus import materialize, alias_passthrough_columns
from ratelake.llm.tasks import map_arrow_batches


@dataclass(frozen=True)
class QuantizerConfig:
    """A component ``x`` becomes ``floor(scale * x)``. Each of ``n_parts`` codebooks has up to ``n_entries`` centroids.

    ``block_values``, the number of components in a block, bounds task memory and does not affect the result.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_steps: int = 2
    scale: int = 256
    block_values: int = 1 << 19

    def __post_init__(self):
        if self.n_parts < 1 or not 1 <= self.n_entries <= 256:
            raise ValueError(
                "a code needs at least one part, and a part from 1 to 256 entries"
            )


class CompressedVectors(NamedTuple):
    """Per-row ``codes`` and the integer ``codebooks``, indexed by subspace, centroid and component."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame,
    config: QuantizerConfig = QuantizerConfig(),
    carried: Sequence[str] = (),
) -> CompressedVectors:
    """Fit codebooks on ``embedding`` and encode rows as ``vec_id``, the ``carried`` columns, ``code`` and ``error``.

    A code has one byte per subvector: the index of the nearest centroid, with ties going to the lowest. The error is
    the squared distance to those centroids, in grid units. Codebooks are initialized from the rows with the smallest
    ids, or from all rows if there are too few. Each iteration sets a centroid to the floored mean of its assigned
    subvectors; a centroid with none is unchanged.

    Rows whose vector is null or has a null or non-finite component are dropped. Null ids sort last, equal ids are
    ordered by vector, and rows are not deduplicated. The expected dimension is the most common length divisible by
    ``n_parts``. Vectors that have another length, are empty, or are large enough for the error to overflow 64 bits
    are excluded from training and get a null code and error. Empty input produces empty codebooks.
    """
    quantized_df = _quantize_to_grid(vectors, config.scale, carried)
    length_counts = (
        quantized_df.filter((col("length") > 0) & (col("length") % config.n_parts == 0))
        .groupBy("length")
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dim = most_common.length if most_common else config.n_parts
    valid_df = quantized_df.filter(col("length") == dim)

    seeds = (
        valid_df.orderBy(asc_nulls_last("row.vec_id"), "grid")
        .select("grid")
        .take(config.n_entries)
    )
    codebooks = (
        np.array(seeds, np.int64)
        .reshape(-1, config.n_parts, dim // config.n_parts)
        .swapaxes(0, 1)
    )
    blocks = materialize(
        _build_indexed_blocks(quantized_df, dim, config), "trees", BLOCK_WRITE_OPTIONS
    )
    for _ in range(config.n_steps):
        codebooks = _update_centroids(blocks, codebooks)
    return CompressedVectors(
        _encode_rows(quantized_df, dim, blocks, codebooks), codebooks
    )


def encode_vectors(
    vectors: DataFrame,
    codebooks: np.ndarray,
    config: QuantizerConfig = QuantizerConfig(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Encode new vectors using the ``codebooks`` that :func:`compress_vectors` fitted with the same ``config``.

    Existing codes stay valid, and no shuffle is needed. Invalid rows are handled as in training, with the dimension
    taken from the codebooks. Raises ``ValueError`` if the codebooks are empty or do not match ``config``.
    """
    n_parts, n_centroids, subvector_dim = codebooks.shape
    if n_parts != config.n_parts or not 1 <= n_centroids <= config.n_entries:
        raise ValueError(
            f"{n_parts} codebooks of {n_centroids} entries do not suit {config}"
        )
    quantized_df = _quantize_to_grid(vectors, config.scale, carried)
    dim = n_parts * subvector_dim
    return _encode_rows(
        quantized_df, dim, _build_indexed_blocks(quantized_df, dim, config), codebooks
    )


def decode_vectors(
    code: Column | str,
    codebooks: np.ndarray,
    config: QuantizerConfig = QuantizerConfig(),
) -> Column:
    """Reconstruct a vector by concatenating its code's centroids, using the midpoint of each component's grid cell."""
    centroids = from_json(
        lit(str(((codebooks + 0.5) / config.scale).tolist())),
        "array<array<array<float>>>",
    )
    indices = [
        conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
        for subspace in range(len(codebooks))
    ]
    return concat(
        *[get(centroids[subspace], index) for subspace, index in enumerate(indices)]
    )


def _quantize_to_grid(
    vectors: DataFrame, scale: int, carried: Sequence[str]
) -> DataFrame:
    """Return ``row``, integer ``grid`` and ``length`` per finite vector. ``grid`` is empty if overflow is possible."""
    vector = col("embedding").cast("array<double>")
    finite_df = alias_passthrough_columns(
        vectors, ("vec_id", "embedding", *carried)
    ).filter(forall(vector, lambda component: F.abs(component) < math.inf))
    max_diff = 2 * (scale * greatest(array_max(vector), -array_min(vector)) + 1)
    fits_int64 = size(vector) * max_diff * max_diff < 2.0**63
    grid = when(
        fits_int64, transform(vector, lambda component: floor(scale * component))
    ).otherwise(F.array())
    quantized_df = finite_df.select(
        struct("vec_id", *carried).alias("row"), grid.alias("grid")
    )
    return materialize(quantized_df.withColumn("length", size("grid")), "grid")


def _build_indexed_blocks(
    quantized_df: DataFrame, dim: int, config: QuantizerConfig
) -> DataFrame:
    """Group the vectors of dimension ``dim`` into blocks of serialized ``rows`` and ``trees``."""
    build_index = partial(
        _index_blocks, config.n_parts, max(config.block_values // dim, 1)
    )
    return map_arrow_batches(
        quantized_df.filter(col("length") == dim).drop("length"),
        build_index,
        "rows binary, trees array<binary>",
    )


def _encode_rows(
    quantized_df: DataFrame, dim: int, blocks: DataFrame, codebooks: np.ndarray
) -> DataFrame:
    """Return the code and error for each row in ``blocks``, and nulls for rows whose dimension is not ``dim``."""
    schema = StructType(
        [quantized_df.schema["row"], *StructType.fromDDL("code binary, error long")]
    )
    codes = map_arrow_batches(blocks, partial(_encode_blocks, codebooks), schema)
    codes = codes.unionByName(
        quantized_df.filter(col("length") != dim).select("row"),
        allowMissingColumns=True,
    )
    return materialize(codes, "codes").select("row.*", "code", "error")


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        remainder_start = len(rows) - len(rows) % n_rows
        yield from (
            rows.slice(start, n_rows) for start in range(0, remainder_start, n_rows)
        )
        buffered = [rows.slice(remainder_start)] if remainder_start < len(rows) else []
    yield from buffered


def _index_blocks(
    n_parts: int, n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_into_blocks(batches, n_rows):
        by_subspace = (
            from_list_array(block["grid"])[0]
            .reshape(len(block), n_parts, -1)
            .swapaxes(0, 1)
        )
        trees = [
            _pack_tree(*_index_subvectors(subvectors)) for subvectors in by_subspace
        ]
        yield pa.record_batch(
            {"rows": [serialize_batch(block.select(["row"]))], "trees": [trees]}
        )


def _index_subvectors(subvectors: np.ndarray) -> tuple[BallTree, np.ndarray]:
    """Deduplicate subvectors into weighted points, and return their ball tree and each row's point index."""
    order = np.lexsort(subvectors.T)
    is_run_start = np.logical_or.reduce(
        [run_start_mask(components) for components in subvectors[order].T]
    )
    point_indices = np.empty(len(subvectors), np.int64)
    point_indices[order] = np.cumsum(is_run_start) - 1
    return (
        build_tree(subvectors[order[is_run_start]], np.bincount(point_indices)),
        point_indices,
    )


def _pack_tree(tree: BallTree, point_indices: np.ndarray) -> bytes:
    arrays = {**tree._asdict(), "row_points": point_indices}
    tensors = {
        name: pa.FixedShapeTensorArray.from_numpy_ndarray(np.array([array]))
        for name, array in arrays.items()
    }
    return serialize_batch(pa.record_batch(tensors))


def _unpack_tree(packed_tree: pa.Scalar) -> tuple[BallTree, np.ndarray]:
    *tree_fields, point_indices = (
        tensor.to_numpy_ndarray()[0]
        for tensor in deserialize_batch(packed_tree).columns
    )
    return BallTree(*tree_fields), point_indices


def _update_centroids(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Tasks pre-aggregate their blocks, and one row per codebook component is collected."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, *codebooks.shape), np.int64)
        for trees in (trees for batch in batches for trees in batch["trees"]):
            for subspace, packed_tree in enumerate(trees.values):
                tree_sums, tree_counts = aggregate_by_centroid(
                    _unpack_tree(packed_tree)[0], codebooks[subspace]
                )
                sums[subspace] += tree_sums
                counts[subspace] += tree_counts[:, None]
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonempty,
                "total": sums.ravel()[nonempty],
                "n": counts.ravel()[nonempty],
            }
        )

    partial_sums = map_arrow_batches(
        blocks.select("trees"), aggregate_partition, "cell long, total long, n long"
    )
    cells, sums, counts = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("total", "n").toArrow()
    )
    updated_codebooks = codebooks.flatten()
    updated_codebooks[cells] = sums // counts
    return updated_codebooks.reshape(codebooks.shape)


def _encode_blocks(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for packed_rows, trees in (
        block for batch in batches for block in zip(batch["rows"], batch["trees"])
    ):
        rows = deserialize_batch(packed_rows)
        codes = np.zeros((len(rows), len(codebooks)), np.uint8)
        errors = np.zeros(len(rows), np.int64)
        for subspace, (packed_tree, centroids) in enumerate(
            zip(trees.values, codebooks)
        ):
            tree, point_indices = _unpack_tree(packed_tree)
            nearest = find_nearest_centroids(tree, centroids)
            codes[:, subspace] = nearest[point_indices]
            errors += squared_norms(tree.points - centroids[nearest])[point_indices]
        code = to_binary_array(
            codes.tobytes(), np.arange(len(rows) + 1) * len(codebooks)
        ).cast(pa.binary())
        yield pa.record_batch({"row": rows["row"], "code": code, "error": errors})
