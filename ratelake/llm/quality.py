"""Quality filtering with count-based heuristics and a hashed n-gram likelihood ratio (based on Xie et al., 2023).

Two multinomials over hashed unigrams and bigrams are fitted, one to trusted documents and one to the whole raw
corpus. A document's score is the mean log-likelihood ratio of its features. Text that resembles the trusted
documents scores around zero or higher; text whose features occur mainly outside them scores far below zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from ratelake.llm.arrays import (
    count_per_row,
    from_binary_array,
    count_occurrences_in_row,
    offsets_to_row_indices,
)
from ratelake.llm.corpus import (
    select_id_and_text,
    restore_column_names,
    alias_passthrough_columns,
)
from ratelake.llm.tasks import map_text_slices, map_arrow_batches, rebatch_by_text_size
from ratelake.llm.words import (
    DIGITS,
    LETTERS,
    WHITE_SPACE,
    get_bytes_except,
    classify_bytes,
    build_ngrams,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for a document's word count, percentage of words in repeated n-grams, and likelihood-ratio score."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.25


def sample_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_documents: int = 100_000
) -> DataFrame:
    """Return the documents matching a deterministic, hash-ordered sample of up to ``max_documents`` trusted ids."""
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return select_id_and_text(docs).join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, n_buckets: int = 1 << 14, smoothing: float = 5.0
) -> np.ndarray:
    """Compute the log-ratio of each feature bucket's probability in ``trusted`` to its probability in ``raw``.

    All input rows are counted. The trusted multinomial is smoothed towards the raw one with ``smoothing``
    pseudo-counts per bucket. Without trusted text the two are equal, and every document scores 0.
    """
    raw_counts = _bucket_counts(raw, n_buckets) + 1
    trusted_counts = _bucket_counts(trusted, n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    prior = smoothing * n_buckets
    return np.log((trusted_counts / raw_probs + prior) / (trusted_counts.sum() + prior))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``score``, and the ``base_failed`` and ``kept`` flags for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in n-grams that occur more than once in the text. Null or empty text gets all zeros and fails. The score
    threshold is inclusive. The result depends only on the text, so duplicate rows and null ids need no special
    handling. Long texts are not split: each is evaluated by one task, which needs about 12x its size in memory.
    """
    return _with_quality_metrics(
        select_id_and_text(docs), ["doc_id"], log_ratios, rules
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged and without a shuffle."""
    aliased_docs = alias_passthrough_columns(docs)
    return restore_column_names(
        docs,
        _with_quality_metrics(
            aliased_docs, aliased_docs.columns, log_ratios, rules
        ).filter("kept"),
    )


def _with_quality_metrics(
    docs: DataFrame,
    passthrough_cols: list[str],
    log_ratios: np.ndarray,
    rules: QualityRules,
) -> DataFrame:
    def compute_metrics(batch: pa.RecordBatch) -> dict:
        metrics = _compute_rule_metrics(batch["text"], rules.repeat_window)
        return {
            **{name: batch[name] for name in passthrough_cols},
            **metrics,
            "score": _score_texts(batch["text"], log_ratios),
        }

    schema = StructType(
        docs.select(passthrough_cols).schema.fields
        + StructType.fromDDL(_METRICS_SCHEMA).fields
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_checks = ~base_failed & (col("score") >= rules.min_score)
    return map_text_slices(docs, compute_metrics, schema).withColumns(
        {"base_failed": base_failed, "kept": passes_checks}
    )


def _compute_rule_metrics(texts: pa.Array, repeat_window: int) -> dict:
    data, offsets = from_binary_array(texts)
    words = split_words(texts, get_bytes_except(WHITE_SPACE))
    ngrams = build_ngrams(words.hashes(), words.bounds, repeat_window)
    repeat_starts = ngrams.starts[
        count_occurrences_in_row(ngrams.hashes, offsets_to_row_indices(ngrams.bounds))
        > 1
    ]
    repeat_mask = np.zeros(len(words.values), bool)
    for word_offset in range(repeat_window):
        repeat_mask[repeat_starts + word_offset] = True
    byte_classes = classify_bytes(data, WHITE_SPACE + _CONTINUATION_BYTES, SYMBOLS)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(offsets) - count_per_row(byte_classes == 1, offsets),
        "n_symbols": count_per_row(byte_classes == 2, offsets),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": count_per_row(repeat_mask, words.bounds),
    }


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, get_bytes_except(b"\n"))
    line_codes = pc.dictionary_encode(lines.values).indices.to_numpy()
    is_duplicate = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    is_duplicate[
        np.unique(
            offsets_to_row_indices(lines.bounds) << 32 | line_codes, return_index=True
        )[1]
    ] = False
    return count_per_row(is_duplicate, lines.bounds)


def _extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and row offsets for unigrams, then bigrams. Case is preserved; punctuation runs are tokens."""
    tokens = split_words(
        texts, LETTERS + DIGITS, get_bytes_except(LETTERS + DIGITS + WHITE_SPACE)
    )
    hashes = tokens.hashes()
    for n in (1, 2):
        ngrams = build_ngrams(hashes, tokens.bounds, n)
        yield (ngrams.hashes % n_buckets).view(np.int64), ngrams.bounds


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in rebatch_by_text_size(batches):
            for buckets, _ in _extract_hashed_features(batch["text"], n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_arrow_batches(
        select_id_and_text(docs).select("text"),
        count_partition_features,
        "bucket long, n long",
    )
    totals = np.zeros(n_buckets)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return totals


def _score_texts(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    log_ratio_sums = np.zeros(len(texts))
    n_features = np.zeros(len(texts))
    for buckets, offsets in _extract_hashed_features(texts, len(log_ratios)):
        log_ratio_sums += np.bincount(
            offsets_to_row_indices(offsets), log_ratios[buckets], len(texts)
        )
        n_features += np.diff(offsets)
    return log_ratio_sums / np.maximum(n_features, 1)
