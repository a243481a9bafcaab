import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ratelake.llm import queries
from ratelake.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_sequences,
    place_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset


def assert_contiguous(placements):
    """Assert that each key's (position, length) spans are contiguous from 0 and return the total length per key."""
    spans_by_key = defaultdict(list)
    for key, position, length in sorted(placements):
        assert length > 0
        spans_by_key[key].append((position, length))
    for spans in spans_by_key.values():
        assert [position for position, _ in spans] == list(
            accumulate((length for _, length in spans[:-1]), initial=0)
        )
    return {key: sum(spans[-1]) for key, spans in spans_by_key.items()}


def pack_by_linear_scan(lengths, capacity, quadratic_weight):
    n_sequences = math.ceil(sum(lengths) / capacity)
    used = [0] * n_sequences
    cost = [0.0] * n_sequences
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            (cost[n], n) for n in range(n_sequences) if used[n] - neg_length <= capacity
        ]
        sequence = min(
            candidates or [(used[n], cost[n], n) for n in range(n_sequences)]
        )[-1]
        length = min(-neg_length, capacity - used[sequence])
        if length < -neg_length:
            pending.append((neg_length + length, doc_index, start + length))
        yield doc_index, start, length, sequence, used[sequence]
        used[sequence] += length
        cost[sequence] += length + quadratic_weight * length**2


@given(st.lists(st.integers(1, 80), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    assert place_documents(lengths, 32, 0.125) == sorted(
        pack_by_linear_scan(lengths, 32, 0.125)
    )


def test_packing_balances_costs_better_than_concatenation():
    lengths = np.random.default_rng(0).lognormal(5, 0.8, 3000).astype(int).clip(1, 1024)
    balanced_costs = defaultdict(int)
    for piece in place_documents(lengths.tolist(), 2048, 1 / 2048):
        balanced_costs[piece.sequence] += piece.length**2
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    concatenated_costs = np.bincount(boundaries[:-1] // 2048, np.diff(boundaries) ** 2)
    assert max(balanced_costs.values()) < 0.8 * concatenated_costs.max()


def test_packs_every_token_once_with_minimal_padding(
    spark, sample_dir, sample_documents, word_tokenizer
):
    ids_by_doc = {
        doc_id: brute_force.token_ids(word_tokenizer, text) + [1]
        for doc_id, text in sample_documents
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert assert_contiguous((row.doc_id, row.start, row.length) for row in rows) == {
        doc_id: len(ids_by_doc[doc_id]) for doc_id in ids_by_doc
    }
    for row in rows:
        assert row.doc_tokens == len(ids_by_doc[row.doc_id])
        assert row.ids_crc32 == brute_force.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    sequence_lengths = assert_contiguous(
        (row.sequence_id, row.offset, row.length) for row in rows
    ).values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 2048 * (
        len(sequence_lengths) - 1
    )


def test_edge_case_packing_is_independent_of_partitioning(odd_docs, word_tokenizer):
    pieces = pack_documents(odd_docs, word_tokenizer, 1, capacity=100, pool_bytes=9000)
    rows = pieces.collect()
    assert to_multiset(
        pack_documents(
            odd_docs.repartition(5), word_tokenizer, 1, capacity=100, pool_bytes=9000
        )
    ) == to_multiset(rows)
    packed = [
        (row.doc_id, row.start + offset, token)
        for row in rows
        for offset, token in enumerate(row.token_ids)
    ]
    encoded = [
        (doc_id, brute_force.token_ids(word_tokenizer, text) + [1])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(packed) == to_multiset(
        (doc_id, *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, -1, capacity=100).collect()
    }
    for row in rows:
        assert (
            sequences[row.sequence_id].input_ids[row.offset : row.offset + row.length]
            == row.token_ids
        )
    for sequence in sequences.values():
        n_pad_tokens = (
            0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        )
        assert sequence.input_ids[sum(sequence.piece_lengths) :] == [-1] * n_pad_tokens

    direct_sequences = pack_sequences(
        odd_docs, word_tokenizer, 1, -1, capacity=100, pool_bytes=9000
    ).collect()
    assert to_multiset(row[:4] for row in direct_sequences) == to_multiset(
        row[:4] for row in sequences.values()
    )
    provenance = [
        (row.sequence_id, *piece)
        for row in direct_sequences
        for piece in zip(row.doc_ids, row.starts, row.piece_lengths)
    ]
    assert to_multiset(provenance) == to_multiset(
        (row.sequence_id, row.doc_id, row.start, row.length) for row in rows
    )


def test_empty_table(no_docs, word_tokenizer):
    assert assemble_sequences(pack_documents(no_docs, word_tokenizer, 1), 0).isEmpty()
