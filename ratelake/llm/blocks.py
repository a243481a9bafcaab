"""Build hash-partitioned count tables of hashed keys and join them to the documents that contain those keys.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be many times larger than the text.
Instead, documents are stored in blocks of a few megabytes, and both sides of the join are packed: a row holds all the
keys that one block, or the count table, has in one hash range, or *shard*. Totals are returned to each block in key
order, so neither keys nor document ids are shuffled back.

The numbers of blocks and shards both grow with the corpus, so a block cannot emit a row for every shard. It emits one
for each of a bounded number of coarse hash ranges. A *relay* is an intermediate aggregation that sums the counts of a
bounded number of blocks for one range and repartitions the result into finer ranges. The row count therefore grows
linearly with the corpus, and no task receives a row from every block.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratelake.llm.arrays import to_list_array, run_start_mask, from_list_array
from ratelake.llm.corpus import materialize
from ratelake.llm.tasks import map_text_slices, map_arrow_batches, get_num_partitions

BLOCK_BYTES = 4 << 20
_KEYS_PER_SHARD = 1 << 20
_MAX_FAN_OUT = 4096
_KEY_LISTS_SCHEMA = "block long, shard long, keys array<long>, counts array<{}>"
_TOTALS_SCHEMA = "block long, shard long, totals array<long>"
# Each block is already compressed and large enough to be its own row group.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
BlockPreprocessor = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, int]]


def store_blocks(
    docs: DataFrame, preprocess: BlockPreprocessor, block_bytes: int
) -> DataFrame:
    """Materialize ``docs`` as blocks, each with a ``block`` id and the ``rows`` and ``size`` from ``preprocess``."""

    def build_block(texts: pa.RecordBatch) -> dict:
        rows, size = preprocess(texts)
        return {"rows": [serialize_batch(rows)], "size": pa.array([size], pa.int64())}

    blocks = map_text_slices(docs, build_block, "rows binary, size long", block_bytes)
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()),
        "blocks",
        BLOCK_WRITE_OPTIONS,
    )


def total_size(blocks: DataFrame) -> int:
    return blocks.select(F.sum("size")).first()[0] or 0


def serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deserialize_batch(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def look_up_counts(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    n_keys: int,
    reference: DataFrame | None = None,
    min_total: int = 1,
) -> DataFrame:
    """Join the keys of ``blocks`` to the count table of the ``reference`` blocks, which default to ``blocks``.

    ``extract_keys`` returns a block's keys as uniformly distributed unsigned 64-bit hashes, and ``n_keys`` estimates
    the number of keys on the larger side. Keys that occur fewer than ``min_total`` times get a count of 0. The result
    is materialized; read it with :func:`get_key_totals`.
    """
    n_shards = n_keys // _KEYS_PER_SHARD + 1
    n_hops = next(n for n in count(1) if _MAX_FAN_OUT**n >= n_shards)
    fan_out = math.ceil(n_shards ** (1 / n_hops))
    *relay_hops, requests = _route_keys(blocks, extract_keys, fan_out, n_hops)
    # When the count table is built from the lookup requests themselves, it reuses the join's shuffle.
    reference_keys = (
        requests
        if reference is None
        else _route_keys(reference, extract_keys, fan_out, n_hops)[-1]
    )
    count_table = _count_keys(reference_keys, min_total)
    totals = (
        requests.groupBy("shard")
        .cogroup(count_table.groupBy("shard"))
        .applyInArrow(_join_shard, _TOTALS_SCHEMA)
    )
    for requests in reversed(relay_hops):
        relay_totals = totals.withColumns(
            {"relay": col("block"), "wide": expr(f"shard div {fan_out}")}
        )
        cogrouped = requests.groupBy("relay", "shard").cogroup(
            relay_totals.groupBy("relay", "wide")
        )
        totals = cogrouped.applyInArrow(_route_totals_back, _TOTALS_SCHEMA)
    return materialize(totals, "key-totals")


def _route_keys(
    blocks: DataFrame, extract_keys: KeyExtractor, fan_out: int, n_hops: int
) -> list[DataFrame]:
    """Return one DataFrame per hop with the distinct ``keys`` and ``counts`` per ``block`` (or relay) and ``shard``."""

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"], batch["rows"]):
                keys, counts = np.unique(
                    extract_keys(deserialize_batch(rows)), return_counts=True
                )
                yield _split_by_shard(block, keys, counts.astype(np.int32), fan_out)

    def make_combiner(n_shards: int) -> Callable[[pa.Table], pa.Table]:
        def combine_counts(key_lists: pa.Table) -> pa.Table:
            keys, inverse = np.unique(
                from_list_array(key_lists["keys"])[0].view(np.uint64),
                return_inverse=True,
            )
            sums = np.bincount(inverse, from_list_array(key_lists["counts"])[0]).astype(
                np.int64
            )
            return pa.table(
                _split_by_shard(key_lists["relay"][0], keys, sums, n_shards)
            )

        return combine_counts

    n_partitions = get_num_partitions(blocks.sparkSession, fan_out**n_hops)
    hops = []
    key_counts = map_arrow_batches(
        blocks, count_block_keys, _KEY_LISTS_SCHEMA.format("int")
    )
    for hop in range(1, n_hops):
        relay_id = pmod(xxhash64("block"), lit(fan_out ** (n_hops - hop)))
        hops.append(
            key_counts.withColumn("relay", relay_id).repartition(
                n_partitions, "relay", "shard"
            )
        )
        grouped = hops[-1].groupBy("relay", "shard")
        key_counts = grouped.applyInArrow(
            make_combiner(fan_out ** (hop + 1)), _KEY_LISTS_SCHEMA.format("long")
        )
    return [*hops, key_counts.repartition(n_partitions, "shard")]


def _split_by_shard(
    block: pa.Scalar, sorted_keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shards = (((sorted_keys >> 32) * n_shards) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(offsets) - 1),
            "shard": shards[offsets[:-1]],
            "keys": to_list_array(sorted_keys.view(np.int64), offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _count_keys(key_lists: DataFrame, min_total: int) -> DataFrame:
    """Build the count table: per ``shard``, the ``keys`` occurring at least ``min_total`` times and their ``totals``."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        key_counts = pa.table(
            {
                "key": pc.list_flatten(shard["keys"]),
                "count": pc.list_flatten(shard["counts"]),
            }
        )
        sums = key_counts.group_by("key", use_threads=False).aggregate(
            [("count", "sum")]
        )
        sums = sums.filter(pc.greater_equal(sums["count_sum"], min_total))
        keys, totals = (
            to_list_array(sums[name].to_numpy(), [0, len(sums)])
            for name in ("key", "count_sum")
        )
        return pa.table({"shard": shard["shard"][:1], "keys": keys, "totals": totals})

    return key_lists.groupBy("shard").applyInArrow(
        sum_counts, "shard long, keys array<long>, totals array<long>"
    )


def _join_shard(asking: pa.Table, known: pa.Table) -> pa.Table:
    keys, offsets = from_list_array(asking["keys"])
    indices = (
        pc.index_in(keys, value_set=pa.array(from_list_array(known["keys"])[0]))
        .fill_null(-1)
        .to_numpy()
    )
    totals = np.append(from_list_array(known["totals"])[0], 0)[indices]
    return pa.table(
        {
            "block": asking["block"],
            "shard": asking["shard"],
            "totals": to_list_array(totals, offsets),
        }
    )


def _route_totals_back(asking: pa.Table, answers: pa.Table) -> pa.Table:
    keys, offsets = from_list_array(asking["keys"])
    totals = to_list_array(get_key_totals(keys.view(np.uint64), answers), offsets)
    return pa.table(
        {"block": asking["block"], "shard": asking["shard"], "totals": totals}
    )


def get_key_totals(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Return the corpus count of each of a block's ``keys``, given that block's rows from :func:`look_up_counts`."""
    totals, _ = from_list_array(answers.sort_by("shard")["totals"])
    return totals[np.unique(keys, return_inverse=True)[1]]


def map_blocks(
    blocks: DataFrame,
    side_input: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], dict],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with each block's id, its documents and the ``side_input`` rows with the same block id."""

    def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
        return pa.table(
            func(
                block["block"][0].as_py(),
                deserialize_batch(block["rows"][0]),
                side_rows,
            )
        )

    n_partitions = get_num_partitions(blocks.sparkSession, blocks.count())
    blocks, side_input = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, side_input)
    )
    return blocks.cogroup(side_input).applyInArrow(process_block, schema)
