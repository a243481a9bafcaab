"""Pack documents into training sequences of equal length and similar compute cost.

With document-level attention masking, a piece of ``n`` tokens costs ``n`` in the dense layers and ``n`` squared
in attention. Pieces are assigned longest first to the lowest-cost sequence with enough remaining capacity, which
spreads long pieces across sequences. Documents are shuffled by hash into pools of bounded size, which also mixes
their sources, and the pools are packed in parallel.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from ratelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    from_list_array,
    concat_ranges,
)
from ratelake.llm.corpus import select_id_and_text
from ratelake.llm.tasks import MAX_TASKS, map_arrow_batches, rebatch_by_text_size
from ratelake.llm.tokens import TokenIds, get_encoder, read_tokenizer

# A layer of width d takes 24 d^2 n FLOPs in its dense parts and 4 d n^2 in attention. This assumes d = 2048.
ATTENTION_WEIGHT = 1 / (6 * 2048)
POOL_BYTES = 4 << 20
_POOLS_PER_TASK = 4
_PIECES_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, cost double, "
    "token_ids array<int>, ids_crc32 long"
)
_SEQUENCES_SCHEMA = (
    "sequence_id long, input_ids array<int>, piece_lengths array<long>, n_tokens long, cost double, "
    "doc_ids array<long>, starts array<long>"
)


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def piece_cost(length, attention_weight: float):
    return length + attention_weight * length * length


def place_documents(
    lengths: list[int], capacity: int, attention_weight: float
) -> list[Piece]:
    """Bin-pack documents into the minimum number of sequences and return the pieces in document order.

    A piece that does not fit in any sequence is split: it fills the sequence with the most remaining capacity, and
    the remainder is requeued by its new length. Ties are broken by the lowest document and sequence index.
    """
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, seq_index, 0) for seq_index in range(math.ceil(sum(lengths) / capacity))
    ]
    # Sequences too full for the pieces seen so far, least full first. They return to cost_heap as pieces get shorter.
    fill_heap: list[tuple[int, float, int]] = []
    pieces = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            used, cost, seq_index = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (cost, seq_index, used))
        while cost_heap and cost_heap[0][2] + length > capacity:
            cost, seq_index, used = heapq.heappop(cost_heap)
            heapq.heappush(fill_heap, (used, cost, seq_index))
        if cost_heap:
            cost, seq_index, used = heapq.heappop(cost_heap)
        else:
            used, cost, seq_index = heapq.heappop(fill_heap)
            remaining_capacity = capacity - used
            heapq.heappush(
                pending,
                (remaining_capacity - length, doc_index, start + remaining_capacity),
            )
            length = remaining_capacity
        pieces.append(Piece(doc_index, start, length, seq_index, used))
        heapq.heappush(
            cost_heap,
            (cost + piece_cost(length, attention_weight), seq_index, used + length),
        )
    return sorted(pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``token_ids``, checksum, ``cost`` and position.

    ``end_id`` is appended to each document and counted in ``doc_tokens``, so null or empty text yields one token. Each
    token belongs to exactly one piece, which begins at ``start`` in its document and at ``offset`` in its sequence.
    Sequences are filled without gaps, and each pool of ``pool_bytes`` of text leaves fewer than ``capacity`` positions
    unused. Sequence ids are unique but not consecutive. Rows with null or duplicate ids are all packed. The result
    is independent of input order and partitioning. A very long text is encoded whole and enlarges its pool.
    """
    return _pack_pools(
        docs,
        tokenizer_path,
        end_id,
        capacity,
        attention_weight,
        pool_bytes,
        lambda pieces: pieces,
        _PIECES_SCHEMA,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents and assemble sequences within each pool to avoid shuffling token ids.

    Equivalent to :func:`pack_documents` followed by :func:`assemble_sequences`, with additional ``doc_ids`` and
    ``starts`` columns giving each piece's source document and start offset.
    """

    def assemble_pool(pieces: pa.RecordBatch) -> pa.RecordBatch:
        pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        bounds = np.append(
            np.flatnonzero(run_start_mask(pieces["sequence_id"].to_numpy())),
            len(pieces),
        )
        n_tokens, costs = (
            np.add.reduceat(pieces[name].to_numpy(), bounds[:-1])
            for name in ("length", "cost")
        )
        padded_offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
        )
        input_ids = np.full(padded_offsets[-1], pad_id, np.int32)
        input_ids[concat_ranges(padded_offsets[:-1], n_tokens)] = from_list_array(
            pieces["token_ids"]
        )[0]
        return pa.record_batch(
            {
                "sequence_id": pieces["sequence_id"].take(bounds[:-1]),
                "input_ids": to_list_array(input_ids, padded_offsets),
                "piece_lengths": to_list_array(pieces["length"], bounds),
                "n_tokens": n_tokens,
                "cost": costs,
                "doc_ids": to_list_array(pieces["doc_id"], bounds),
                "starts": to_list_array(pieces["start"], bounds),
            }
        )

    return _pack_pools(
        docs,
        tokenizer_path,
        end_id,
        capacity,
        attention_weight,
        pool_bytes,
        assemble_pool,
        _SEQUENCES_SCHEMA,
    )


def _pack_pools(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    attention_weight: float,
    pool_bytes: int,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle documents into pools, tokenize and pack each pool, and apply ``postprocess`` to its pieces."""
    tokenizer_definition = read_tokenizer(tokenizer_path)
    texts = select_id_and_text(docs)
    n_bytes = (
        texts.select(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )
    shuffle_key = xxhash64("doc_id", "text")
    n_tasks = min(math.ceil(n_bytes / (_POOLS_PER_TASK * pool_bytes)), MAX_TASKS)
    shuffled = (
        texts.withColumn("lot", shuffle_key)
        .repartition(n_tasks, "lot")
        .sortWithinPartitions("lot", "doc_id")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in rebatch_by_text_size(batches, pool_bytes):
            token_ids = (
                get_encoder(tokenizer_definition)
                .encode(pool["text"])
                .ended_with(end_id)
            )
            doc_tokens = np.diff(token_ids.bounds)
            pieces = Piece(
                *np.array(
                    place_documents(doc_tokens.tolist(), capacity, attention_weight)
                ).T
            )
            piece_token_ids = TokenIds(
                token_ids.values, lengths_to_offsets(pieces.length)
            )
            packed_batch = pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(pieces.document),
                    "doc_tokens": doc_tokens[pieces.document],
                    "start": pieces.start,
                    "length": pieces.length,
                    "sequence_id": base_sequence_id + pieces.sequence,
                    "offset": pieces.offset,
                    "cost": piece_cost(pieces.length, float(attention_weight)),
                    "token_ids": to_list_array(*piece_token_ids),
                    "ids_crc32": piece_token_ids.checksums(),
                }
            )
            yield postprocess(packed_batch)
            base_sequence_id += pieces.sequence.max() + 1

    return map_arrow_batches(shuffled, pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``input_ids``, ``cost`` and the ``piece_lengths`` for attention masking.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    n_padding = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    input_ids = concat(
        flatten("pieces.token_ids"), array_repeat(lit(pad_id), n_padding)
    )
    return sequences.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
        "n_tokens",
        "cost",
    )
