"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by ``backoff`` for each
context word dropped. Scores are not normalised, so the model is just its count tables, and scoring uses only joins
and aggregations. For each order, the documents' n-grams are exploded, hash-partitioned, aggregated into a count
table, and joined to that table. The word scores are then summed per document. No table is broadcast or sampled.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, try_divide

from ratelake.llm.arrays import (
    to_list_array,
    count_per_row,
    from_list_array,
    count_occurrences_in_row,
    offsets_to_row_indices,
)
from ratelake.llm.blocks import (
    BLOCK_BYTES,
    look_up_counts,
    map_blocks,
    store_blocks,
    total_size,
    get_key_totals,
)
from ratelake.llm.corpus import select_id_and_text
from ratelake.llm.words import DIGITS, LETTERS, build_ngrams, split_words

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, ``log10_score`` and ``perplexity`` per row.

    Counts come from all ``training`` documents. If omitted, rows are scored with leave-one-out counts from ``docs``,
    so a document cannot inflate its own score. Duplicate rows still contribute to each other's counts.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters, and n-grams are keyed by a 64-bit
    hash. A document's first words use a shorter context without penalty. Unknown words get a pseudo-count of
    ``backoff``. Null texts and texts without words score 0 and have a null perplexity. Long texts are scored
    without truncation, which increases the size of their block.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive and backoff in (0, 1]")
    blocks = _build_word_hash_blocks(docs, block_bytes)
    training_blocks = (
        None if training is None else _build_word_hash_blocks(training, block_bytes)
    )
    n_scored = total_size(blocks)
    n_counted = n_scored if training_blocks is None else total_size(training_blocks)

    def get_ngram_counts(n: int) -> DataFrame:
        # Singleton n-grams have a leave-one-out count of zero, so they can be pruned from the count table.
        n_keys = max(n_scored, n_counted)
        min_total = 2 if training_blocks is None else 1
        return look_up_counts(
            blocks, partial(_ngram_keys, n), n_keys, training_blocks, min_total
        ).withColumn("n", lit(n))

    counts = reduce(DataFrame.union, map(get_ngram_counts, range(1, order + 1)))
    scores = map_blocks(
        blocks,
        counts,
        partial(_score_block, order, backoff, n_counted, training_blocks is None),
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _build_word_hash_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Store documents in blocks as lists of word hashes (``words``), so each text is tokenized only once."""

    def hash_words(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        words = split_words(rows["text"], LETTERS + DIGITS)
        hashed = pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "words": to_list_array(words.coded_hashes(), words.bounds),
            }
        )
        return hashed, len(words.values)

    return store_blocks(
        select_id_and_text(docs).withColumn("text", lower("text")),
        hash_words,
        block_bytes,
    )


def _words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return from_list_array(rows["words"].cast(pa.list_(pa.uint64())))


def _ngram_keys(n: int, rows: pa.RecordBatch) -> np.ndarray:
    return build_ngrams(*_words(rows), n).hashes


def _score_block(
    order: int,
    backoff: float,
    n_counted: int,
    leave_own_out: bool,
    _block: int,
    rows: pa.RecordBatch,
    counts: pa.Table,
) -> dict:
    hashes, offsets = _words(rows)
    row_indices = offsets_to_row_indices(offsets)
    n_words = np.diff(offsets)
    # Counts of the (n-1)-gram contexts, indexed by start position. The empty context uses the total word count.
    context_counts = np.maximum(n_counted - leave_own_out * n_words, 1)[row_indices]
    frequency = 1 / context_counts
    matched_order = np.zeros(len(hashes), np.int64)
    for n in range(1, order + 1):
        ngrams = build_ngrams(hashes, offsets, n)
        ngram_counts = get_key_totals(
            ngrams.hashes, counts.filter(pc.equal(counts["n"], n))
        )
        if leave_own_out:
            ngram_counts -= count_occurrences_in_row(
                ngrams.hashes, row_indices[ngrams.starts]
            )
        matched_starts = ngrams.starts[ngram_counts > 0]
        frequency[matched_starts + n - 1] = ngram_counts[ngram_counts > 0] / np.maximum(
            context_counts[matched_starts], 1
        )
        matched_order[matched_starts + n - 1] = n
        context_counts[ngrams.starts] = ngram_counts
    backoff_steps = (
        np.minimum(np.arange(len(hashes)) - offsets[row_indices] + 1, order)
        - matched_order
    )
    word_scores = np.log10(frequency) + backoff_steps * np.log10(backoff)
    return {
        "doc_id": rows["doc_id"],
        "n_words": n_words,
        "n_backed_off": count_per_row(backoff_steps > 0, offsets),
        "n_unknown": count_per_row(matched_order == 0, offsets),
        "log10_score": np.bincount(row_indices, word_scores, len(rows)).astype(
            np.float64
        ),
    }
