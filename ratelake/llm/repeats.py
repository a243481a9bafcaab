"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere in the corpus. The full suffix
array would not fit on one machine, so suffixes are partitioned in a way that co-locates identical windows:

1. A window's *anchor* is its minimizer: the fixed-length substring with the lowest hash. Identical windows have the
   same anchor, so a window whose anchor occurs once in the corpus is unique. This prunes most text before sorting.
2. Adjacent windows usually share an anchor and are shuffled as one *snippet*. Snippets are deduplicated, first
   within a block and then by partial aggregation, so a frequently duplicated passage does not become a hot key.
3. Distinct snippets are sharded by anchor. Each shard builds its suffix array by bucket-pointer refinement and
   compares adjacent suffixes.
4. An anchor's bucket can exceed the shard size, e.g. for a footer that appears in many different contexts. Skewed
   buckets are refined across the cluster: each position's bucket id is combined with the id at a later offset to
   identify longer substrings, from which the windows select new anchors. Steps 2 to 4 repeat on the new buckets.
   Once anchors reach the window length, only identical windows share a bucket, so shard size is always bounded.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    size,
)
from pyspark.sql.types import StructType

from ratelake.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    from_binary_array,
    concat_ranges,
    mix64,
    find_true_runs,
)
from ratelake.llm.blocks import (
    BLOCK_BYTES,
    look_up_counts,
    map_blocks,
    store_blocks,
    total_size,
    get_key_totals,
)
from ratelake.llm.corpus import (
    select_id_and_text,
    materialize,
    restore_column_names,
    alias_passthrough_columns,
)
from ratelake.llm.suffix_sort import Q, qgrams, find_duplicate_windows
from ratelake.llm.tasks import map_text_slices, get_num_partitions

MIN_SPAN_BYTES = 200
SHARD_BYTES = 1 << 20
_WINDOWS_PER_STEP = 1 << 15
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

Spans = list[tuple[int, int]]


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_SPAN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``).

    Spans are maximal, sorted byte ranges ``(start, stop)`` in the UTF-8 text. All occurrences are removed, including
    the first. A window may repeat within a document or overlap its duplicate, but never crosses documents. Null text
    is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null or duplicate ids get no special
    handling, so identical rows count as duplicates of each other. Block and shard sizes limit memory use and do not
    affect the result. Long texts are not split across blocks, but their snippets are still sorted across the cluster.
    """

    def build_output_columns(
        rows: pa.RecordBatch, texts: list[bytes], spans: list[Spans]
    ) -> dict:
        return {
            "doc_id": rows["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(spans, _SPANS_TYPE),
            "kept": pa.array(
                [
                    b"".join(_slice_outside_spans(*document))
                    for document in zip(texts, spans)
                ],
                pa.binary(),
            ),
        }

    schema = "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary"
    return _map_blocks_with_spans(
        select_id_and_text(docs),
        build_output_columns,
        schema,
        min_bytes,
        block_bytes,
        shard_bytes,
    )


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_SPAN_BYTES
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_duplicate_spans` removed from ``text``.

    A multi-byte character that partly overlaps a span is removed entirely, and rows whose text is fully removed are
    dropped. Rows without duplicate spans are unchanged, including those with null or empty text.
    """

    def remove_spans(
        rows: pa.RecordBatch, texts: list[bytes], spans: list[Spans]
    ) -> dict:
        deduped_texts = [
            (
                "".join(
                    part.decode(errors="ignore")
                    for part in _slice_outside_spans(text, doc_spans)
                )
                if doc_spans
                else None
            )
            for text, doc_spans in zip(texts, spans)
        ]
        columns = dict(zip(rows.column_names, rows.columns))
        columns["text"] = pc.coalesce(
            pa.array(deduped_texts, rows["text"].type), rows["text"]
        )
        keep_mask = pa.array([deduped_text != "" for deduped_text in deduped_texts])
        return {name: column.filter(keep_mask) for name, column in columns.items()}

    aliased_docs = alias_passthrough_columns(docs).withColumn(
        "text", col("text").cast("string")
    )
    return restore_column_names(
        docs,
        _map_blocks_with_spans(
            aliased_docs,
            remove_spans,
            aliased_docs.schema,
            min_bytes,
            BLOCK_BYTES,
            SHARD_BYTES,
        ),
    )


def _slice_outside_spans(text: bytes, spans: Spans) -> list[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def _map_blocks_with_spans(
    docs: DataFrame,
    transform: Callable[[pa.RecordBatch, list[bytes], list[Spans]], dict],
    schema: StructType | str,
    width: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Find duplicate spans and apply ``transform`` to each block's rows, texts and spans."""
    if width < Q:
        raise ValueError(f"min_bytes must be at least {Q}")
    blocks = store_blocks(
        docs, lambda rows: (rows, len(from_binary_array(rows["text"])[0])), block_bytes
    )
    depth = _get_anchor_length(width)
    estimated_anchors = 2 * total_size(blocks) // (width - depth + 2)

    def extract_anchors(rows: pa.RecordBatch) -> np.ndarray:
        return _find_anchor_runs(*from_binary_array(rows["text"]), width, depth)[0]

    counts = look_up_counts(blocks, extract_anchors, estimated_anchors, min_total=2)
    extract_snippets = partial(_extract_candidate_snippets, width)
    snippets = map_blocks(
        blocks,
        counts,
        extract_snippets,
        "block long, anchor long, snippet binary, starts array<long>",
    )
    snippets = materialize(
        snippets.withColumn("n_windows", length("snippet") - width + 1), "snippets"
    )
    # Treat every window in a snippet as a duplicate unless it is proven unique. A unique window carries its only
    # position with it, which avoids joining the results back to every occurrence of a snippet.
    candidate_runs = snippets.select(
        "block", explode("starts").alias("start"), "n_windows", lit(1).alias("sign")
    )
    unique_runs = reduce(
        DataFrame.union, _find_unique_windows(snippets, width, shard_bytes)
    )
    excluded_runs = materialize(unique_runs, "unique-windows").withColumn(
        "sign", lit(-1)
    )

    def process_block(_block: int, rows: pa.RecordBatch, runs: pa.Table) -> dict:
        data, offsets = from_binary_array(rows["text"])
        texts = [data[start:stop] for start, stop in zip(offsets[:-1], offsets[1:])]
        return transform(rows, texts, _merge_spans_by_document(runs, offsets, width))

    return map_blocks(
        blocks, candidate_runs.unionByName(excluded_runs), process_block, schema
    )


def _get_anchor_length(width: int) -> int:
    """Return an anchor length of roughly a third of the window: long enough to be rare, short enough to be shared."""
    return max(Q, 1 << ((width // 3).bit_length() - 1))


def _find_minimizers(
    data: bytes, width: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's ``depth``-byte anchor position (leftmost on ties) and the bucket id at each position."""
    hashes = qgrams(data)[: len(data) - Q + 1]
    hashed_length = Q
    while hashed_length < depth:
        shift = min(hashed_length, depth - hashed_length)
        hashes = hashes[:-shift] * GOLDEN_GAMMA + hashes[shift:]
        hashes ^= hashes >> 29
        hashed_length += shift
    hashes *= GOLDEN_GAMMA
    position_mask = np.uint64((1 << (_WINDOWS_PER_STEP + width).bit_length()) - 1)
    sliding_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    n_candidates = width - hashed_length + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        n_compared += step
    return (sliding_min & position_mask).view(np.int64), hashes


def _find_anchor_runs(
    data: bytes, offsets: np.ndarray, width: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of each anchor occurrence, with the start and stop of the run of windows that share it."""
    is_start = _window_start_mask(offsets, width)
    run_starts, positions, anchors = [], [], []
    for chunk_start in range(0, len(data), _WINDOWS_PER_STEP):
        is_valid = is_start[chunk_start : chunk_start + _WINDOWS_PER_STEP]
        n_bytes = len(is_valid) + width - 1
        min_indices, hashes = _find_minimizers(
            data[chunk_start : chunk_start + n_bytes].ljust(n_bytes), width, depth
        )
        chunk_positions = np.where(is_valid, min_indices + chunk_start, -1)
        change_points = np.flatnonzero(run_start_mask(chunk_positions))
        run_starts.append(change_points + chunk_start)
        positions.append(chunk_positions[change_points])
        anchors.append(hashes[min_indices[change_points]])
    positions = np.concatenate([*positions, [-1]])
    change_points = run_start_mask(positions)
    boundaries = np.concatenate([*run_starts, [len(data)]])[change_points]
    runs = np.flatnonzero(positions[change_points] >= 0)
    return (
        mix64(np.concatenate([*anchors, np.zeros(1, np.uint64)])[change_points][runs]),
        boundaries[runs],
        boundaries[runs + 1],
    )


def _window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a full window fits before the end of the text."""
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_start = np.ones(offsets[-1], bool)
    is_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_start


def _extract_candidate_snippets(
    width: int, block: int, rows: pa.RecordBatch, counts: pa.Table
) -> dict:
    """Return the block's distinct snippets whose anchor occurs more than once, with their start offsets."""
    data, offsets = from_binary_array(rows["text"])
    runs = _find_anchor_runs(data, offsets, width, _get_anchor_length(width))
    is_repeated = get_key_totals(runs[0], counts) > 1
    starts_by_snippet: dict[tuple[int, bytes], list[int]] = {}
    for anchor, start, snippet in zip(
        *_build_snippets(data, width, *(values[is_repeated] for values in runs))
    ):
        starts_by_snippet.setdefault((anchor, snippet), []).append(start)
    return {
        "block": np.full(len(starts_by_snippet), block),
        "anchor": pa.array([anchor for anchor, _ in starts_by_snippet], pa.int64()),
        "snippet": pa.array([snippet for _, snippet in starts_by_snippet], pa.binary()),
        "starts": pa.array(list(starts_by_snippet.values()), pa.list_(pa.int64())),
    }


def _build_snippets(
    data: bytes, width: int, anchors: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[list[int], list[int], list[bytes]]:
    # Periodic text repeats the same anchor every few bytes. Merge these runs, up to about one window length.
    is_snippet_start = (
        run_start_mask(anchors)
        | run_start_mask(starts // width)
        | (starts != np.roll(stops, 1))
    )
    starts, stops = (
        starts[is_snippet_start].tolist(),
        (stops[np.roll(is_snippet_start, -1)] + width - 1).tolist(),
    )
    return (
        anchors[is_snippet_start].view(np.int64).tolist(),
        starts,
        [data[start:stop] for start, stop in zip(starts, stops)],
    )


def _split_skewed_buckets(width: int, depth: int, rows: pa.RecordBatch) -> dict:
    """Split the snippets in skewed buckets using longer anchors of ``depth`` bytes."""
    data, offsets = from_binary_array(rows["text"])
    anchors, starts, snippets = _build_snippets(
        data, width, *_find_anchor_runs(data, offsets, width, depth)
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "anchor": pa.array(anchors, pa.int64()),
        "snippet": snippets,
        "is_single": rows["is_single"].take(row_indices),
        "block": rows["block"].take(row_indices),
        "start": rows["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
    }


def _find_unique_windows(
    snippets: DataFrame, width: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield runs of windows unique across all snippets (``block``, ``start``, ``n_windows``) for each anchor length."""
    spark = snippets.sparkSession
    depth = _get_anchor_length(width)
    snippets = snippets.withColumns(
        {"is_single": size("starts") == 1, "start": col("starts")[0]}
    )
    while True:
        distinct_snippets = snippets.groupBy("anchor", "snippet").agg(
            ((count("*") == 1) & bool_and("is_single")).alias("is_single"),
            F.min("block").alias("block"),
            F.min("start").alias("start"),
        )
        distinct_snippets = materialize(
            distinct_snippets.withColumn("n_bytes", length("snippet")),
            "distinct-snippets",
        )
        bucket_stats = distinct_snippets.groupBy("anchor").agg(
            F.sum("n_bytes").alias("load"), bool_or("is_single").alias("is_open")
        )
        fits_in_shard = (col("load") <= shard_bytes) | lit(depth == width)
        buckets = materialize(
            bucket_stats.filter("is_open").withColumn("fits", fits_in_shard),
            "open-buckets",
        )
        n_shards = {
            fits: n_bytes // shard_bytes + 1
            for fits, n_bytes in buckets.groupBy("fits").sum("load").collect()
        }
        yield (
            distinct_snippets.join(buckets.filter("fits"), "anchor", "left_semi")
            .withColumn("shard", pmod("anchor", lit(n_shards.get(True, 1))))
            .repartition(
                get_num_partitions(
                    spark, n_shards.get(True, 1) * shard_bytes // SHARD_BYTES
                ),
                "shard",
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _unique_in_shard(shard, width),
                "block long, start long, n_windows long",
            )
        )
        if False not in n_shards:
            return
        depth = min(depth + _get_anchor_length(width), width)
        skewed_snippets = distinct_snippets.join(
            materialize(buckets.filter("NOT fits"), "crowded-buckets"),
            "anchor",
            "left_semi",
        )
        skewed_snippets = skewed_snippets.repartition(
            get_num_partitions(spark, n_shards[False] * shard_bytes // SHARD_BYTES),
            "snippet",
        )
        schema = (
            "anchor long, snippet binary, is_single boolean, block long, start long"
        )
        split_buckets = partial(_split_skewed_buckets, width, depth)
        snippets = map_text_slices(
            skewed_snippets.withColumnRenamed("snippet", "text"), split_buckets, schema
        )


def _unique_in_shard(shard: pa.Table, width: int) -> pa.Table:
    data, offsets = from_binary_array(shard["snippet"].combine_chunks())
    is_start = _window_start_mask(offsets, width)
    in_unique_snippet = np.repeat(shard["is_single"].to_numpy(), np.diff(offsets))
    starts, stops = find_true_runs(
        is_start & in_unique_snippet & ~find_duplicate_windows(data, is_start, width)
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    starts_in_block = (
        shard["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    return pa.table(
        {
            "block": shard["block"].take(row_indices),
            "start": starts_in_block,
            "n_windows": stops - starts,
        }
    )


def _merge_spans_by_document(
    runs: pa.Table, offsets: np.ndarray, width: int
) -> list[Spans]:
    """Subtract a block's unique runs from its candidate runs and merge the rest into byte spans per document."""
    run_starts = runs["start"].to_numpy()
    signs = runs["sign"].to_numpy().astype(np.int8)
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(deltas, run_starts, signs)
    np.add.at(deltas, run_starts + runs["n_windows"].to_numpy(), -signs)
    starts, stops = find_true_runs(np.cumsum(deltas, dtype=np.int8) > 0)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    starts = starts - offsets[row_indices]
    stops = stops + width - 1 - offsets[row_indices]
    spans: list[Spans] = [[] for _ in offsets[1:]]
    for row_index, start, stop in zip(
        row_indices.tolist(), starts.tolist(), stops.tolist()
    ):
        if spans[row_index] and start <= spans[row_index][-1][1]:
            start = spans[row_index].pop()[0]
        spans[row_index].append((start, stop))
    return spans
