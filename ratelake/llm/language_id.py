"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Each language has its own probability for every piece of a public tokenizer's vocabulary. The likelihood of a word
is marginalised over all its segmentations, so no language depends on the one segmentation that the tokenizer would
choose. The probabilities are fitted by expectation maximisation (EM); the vocabulary is never changed. Pieces do not
cross word boundaries, so a text's likelihood is the product over its words, and each distinct word is scored once.

Words are lower-cased runs of ASCII letters and non-ASCII characters, each prefixed with a space.
"""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    lower,
    octet_length,
    xxhash64,
)

from ratelake.llm.arrays import (
    to_list_array,
    from_binary_array,
    from_list_array,
    offsets_to_row_indices,
)
from ratelake.llm.corpus import (
    select_id_and_text,
    materialize,
    alias_passthrough_columns,
)
from ratelake.llm.lattice import Lattice, PieceTrie, read_pieces
from ratelake.llm.tasks import (
    SLICE_BYTES,
    cache_per_stage,
    map_text_slices,
    rebatch_by_text_size,
)
from ratelake.llm.words import LETTERS, WordCache, split_words

UNDETERMINED = "und"
# Interpolation weight of the distribution pooled over all languages, which prevents zero probabilities.
_SMOOTHING_WEIGHT = 0.01
_LATTICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` is a float64 buffer of shape (pieces, languages)."""

    languages: tuple[str, ...]
    log_priors: tuple[float, ...]
    pieces: tuple[bytes, ...] = field(repr=False)
    log_probabilities: bytes = field(repr=False)

    def piece_scores(self) -> np.ndarray:
        return np.frombuffer(self.log_probabilities).reshape(
            len(self.pieces), len(self.languages)
        )


def fit_language_model(
    labelled: DataFrame,
    vocabulary_path: str,
    bytes_per_language: int = 8 << 20,
    n_steps: int = 3,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null or the text is empty.

    Training uses a hash-based sample of about ``bytes_per_language`` bytes of distinct texts per language, or all
    texts of a smaller language. Priors are computed before sampling. With no usable rows, the model has no
    languages. Sampled texts are never truncated.

    Every worker holds the model, at eight bytes per language and piece. ``max_languages`` bounds that memory:
    exceeding it raises ``ValueError`` rather than silently dropping languages.
    """
    pieces = read_pieces(vocabulary_path)
    rows = alias_passthrough_columns(labelled, ("lang", "text")).select(
        [col(name).cast("string") for name in ("lang", "text")]
    )
    rows = rows.filter(isnotnull("lang") & (col("text") != ""))
    sample_hash = xxhash64("text") / 2.0**64 + 0.5
    language_stats = rows.groupBy("lang").agg(
        count("*"), F.sum(octet_length("text")), F.min(sample_hash)
    )
    language_stats = language_stats.orderBy("lang").take(max_languages + 1)
    if len(language_stats) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if workers have the memory"
        )
    if not language_stats:
        return LanguageModel((), (), pieces, b"")
    languages, n_rows, n_bytes, min_hashes = zip(*language_stats)
    fractions = [
        max(bytes_per_language / total, min_hash)
        for total, min_hash in zip(n_bytes, min_hashes)
    ]
    language_index = (
        (array_position(lit(list(languages)), col("lang")) - 1)
        .cast("int")
        .alias("language")
    )
    sample = (
        rows.select(language_index, "text")
        .filter(sample_hash <= get(lit(fractions), "language"))
        .distinct()
    )
    words = _count_words(sample)
    log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    for _ in range(n_steps):
        log_probs = _smoothed_log_probabilities(
            _expected_counts(words, pieces, log_probs)
        )
    return LanguageModel(
        languages,
        tuple(np.log(np.divide(n_rows, sum(n_rows))).tolist()),
        pieces,
        log_probs.tobytes(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior ``score`` for each row.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the language that sorts first. Predictions depend only on the text, so duplicate rows get the same result.
    Long texts and words are scored without truncation, in linear time and memory.
    """
    texts = select_id_and_text(docs)
    if not model.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    prepared = texts.select(
        "doc_id", has_letter.alias("has_letter"), lower("text").alias("text")
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double"
    return map_text_slices(
        prepared,
        lambda rows: _predict(broadcast_model.value, rows),
        schema,
        _scale_batch_bytes(SLICE_BYTES, model),
    )


def _scale_batch_bytes(n_bytes: int, model: LanguageModel) -> int:
    """Scale the batch size down by the number of languages, since intermediate arrays have a column per language."""
    return n_bytes * 4 // max(4, len(model.languages))


@cache_per_stage
def _get_trie(pieces: tuple[bytes, ...]) -> PieceTrie:
    return PieceTrie(pieces)


def _build_lattice(pieces: tuple[bytes, ...], words: pa.Array) -> Lattice:
    data, offsets = from_binary_array(words)
    space_prefixed = np.insert(np.frombuffer(data, np.uint8), offsets[:-1], ord(" "))
    return Lattice(
        _get_trie(pieces), space_prefixed.tobytes(), offsets + np.arange(len(offsets))
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Count words per language, returning ``language``, the word as ``text`` and its count ``n``."""

    def count_slice(rows: pa.RecordBatch) -> dict:
        words = split_words(rows["text"], LETTERS)
        occurrences = pa.table(
            {
                "language": rows["language"].take(offsets_to_row_indices(words.bounds)),
                "text": words.values,
            }
        )
        counts = occurrences.group_by(
            ["language", "text"], use_threads=False
        ).aggregate([([], "count_all")])
        return {
            name: counts[name].combine_chunks()
            for name in ("language", "text", "count_all")
        }

    lowercased = sample.withColumn("text", lower("text"))
    partial_counts = map_text_slices(
        lowercased, count_slice, "language int, text binary, count_all long"
    )
    return materialize(
        partial_counts.groupBy("language", "text").agg(F.sum("count_all").alias("n")),
        "language-words",
    )


def _expected_counts(
    words: DataFrame, pieces: tuple[bytes, ...], log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations under ``log_probs`` (the E-step)."""

    def count_slice(rows: pa.RecordBatch) -> dict:
        lattice = _build_lattice(pieces, rows["text"])
        flat_indices = (
            lattice.pieces * log_probs.shape[1]
            + rows["language"].to_numpy()[lattice.words]
        )
        edge_counts = (
            lattice.edge_posteriors(log_probs.ravel()[flat_indices])
            * rows["n"].to_numpy()[lattice.words]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        return {"cell": unique_indices, "n": np.bincount(inverse, edge_counts)}

    totals = (
        map_text_slices(words, count_slice, "cell long, n double", _LATTICE_BYTES)
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    pooled_counts = counts.sum(axis=1, keepdims=True) + 1
    per_language_probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * per_language_probs
        + _SMOOTHING_WEIGHT * pooled_counts / pooled_counts.sum()
    )


def _score_words(model: LanguageModel, words: pa.Array) -> pa.ListArray:
    """Return each word's log-likelihood under every language."""
    batch_scores = [np.empty((0, len(model.languages)))]
    for batch in rebatch_by_text_size(
        [pa.record_batch({"text": words})], _scale_batch_bytes(_LATTICE_BYTES, model)
    ):
        lattice = _build_lattice(model.pieces, batch["text"])
        batch_scores.append(
            lattice.log_likelihoods(model.piece_scores()[lattice.pieces])
        )
    return to_list_array(
        np.concatenate(batch_scores).ravel(),
        np.arange(len(words) + 1) * len(model.languages),
    )


@cache_per_stage
def _get_word_score_cache(model: LanguageModel) -> WordCache:
    return WordCache(partial(_score_words, model))


def _predict(model: LanguageModel, rows: pa.RecordBatch) -> dict:
    words = split_words(rows["text"], LETTERS)
    distinct_scores, word_indices = _get_word_score_cache(model).look_up(words.values)
    scores_by_language = (
        from_list_array(distinct_scores)[0].reshape(-1, len(model.languages)).T
    )
    row_indices, word_indices = (
        offsets_to_row_indices(words.bounds),
        word_indices.to_numpy(),
    )
    log_joint = (
        np.stack(
            [
                np.bincount(row_indices, scores[word_indices], len(rows))
                for scores in scores_by_language
            ],
            1,
        )
        + model.log_priors
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    return {
        "doc_id": rows["doc_id"],
        "lang_pred": pc.if_else(
            rows["has_letter"],
            pa.array(model.languages).take(log_joint.argmax(axis=1)),
            UNDETERMINED,
        ),
        "score": pc.if_else(rows["has_letter"], posterior, 0.0),
    }
