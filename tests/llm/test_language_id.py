import math
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from ratelake.llm import queries
from ratelake.llm.arrays import lengths_to_offsets
from ratelake.llm.language_id import fit_language_model, identify_languages
from ratelake.llm.lattice import Lattice, PieceTrie, read_pieces
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


def segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


@cache
def forward_log_likelihood(model, word):
    """Compute a word's log-likelihood per language with the forward algorithm over byte positions."""
    word_bytes = f" {word}".encode()
    scores = dict(zip(model.pieces, model.piece_scores()))
    max_piece_len = max(map(len, scores))
    log_alphas = [np.zeros(len(model.languages))]
    for stop in range(1, len(word_bytes) + 1):
        starts = [
            start
            for start in range(max(stop - max_piece_len, 0), stop)
            if word_bytes[start:stop] in scores
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [log_alphas[start] + scores[word_bytes[start:stop]] for start in starts]
            )
        )
    return log_alphas[-1]


def test_lattice_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb"]
    words = [b"abab", b"b", b"aababbbba", b"ab"]
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))
    lattice = Lattice(
        PieceTrie(pieces),
        b"".join(words),
        lengths_to_offsets([len(word) for word in words]),
    )
    likelihoods = [
        sum(math.prod(piece_probs[path]) for path in segmentations(word, pieces))
        for word in words
    ]
    assert lattice.log_likelihoods(
        np.log(piece_probs)[lattice.pieces]
    ) == pytest.approx(np.log(likelihoods))

    expected_counts = np.zeros(len(pieces))
    for word, likelihood in zip(words, likelihoods):
        for path in segmentations(word, pieces):
            np.add.at(expected_counts, path, math.prod(piece_probs[path]) / likelihood)
    assert np.bincount(
        lattice.pieces, lattice.edge_posteriors(np.log(piece_probs)[lattice.pieces])
    ) == pytest.approx(expected_counts)


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    true_labels = dict(sample_rows("documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_query_matches_brute_force_em_fit(spark, tmp_path, sample_rows, vocabulary):
    def tokenize(text):
        return re.findall(r"[^\x00-\x60\x7B-\x7F]+", text.lower())

    @cache
    def enumerate_paths(data):
        prefix_ends = [
            stop for stop in range(1, len(data) + 1) if data[:stop] in piece_ids
        ]
        return (
            [
                [piece_ids[data[:stop]], *rest]
                for stop in prefix_ends
                for rest in enumerate_paths(data[stop:])
            ]
            if data
            else [[]]
        )

    # Use only short words because long ones have too many segmentations to enumerate.
    rows = sample_rows("documents", "doc_id", "lang", "text")[:80]
    rows = [
        (doc_id, lang, " ".join([w for w in tokenize(text) if len(w) < 6][:4]) + " a")
        for doc_id, lang, text in rows
    ]
    training_rows = [
        row[1:] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 != 2
    ]
    piece_ids = {piece: n for n, piece in enumerate(read_pieces(vocabulary))}
    lang_counts = Counter(lang for lang, _ in training_rows)
    languages = sorted(lang_counts)
    piece_probs = np.full((len(languages), len(piece_ids)), 1 / len(piece_ids))
    for _ in range(3):
        expected_counts = np.zeros_like(piece_probs)
        for lang_index, word in (
            (languages.index(lang), w)
            for lang, text in set(training_rows)
            for w in tokenize(text)
        ):
            weights = [
                piece_probs[lang_index, path].prod()
                for path in enumerate_paths(f" {word}".encode())
            ]
            for path, weight in zip(enumerate_paths(f" {word}".encode()), weights):
                np.add.at(expected_counts[lang_index], path, weight / sum(weights))
        pooled_counts = expected_counts.sum(axis=0) + 1
        piece_probs = (
            0.99 * expected_counts / expected_counts.sum(axis=1, keepdims=True)
            + 0.01 * pooled_counts / pooled_counts.sum()
        )

    spark.createDataFrame(rows, ["doc_id", "lang", "text"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    }
    for doc_id, _, text in rows:
        word_likelihoods = [
            sum(
                piece_probs[:, path].prod(axis=1)
                for path in enumerate_paths(f" {w}".encode())
            )
            for w in tokenize(text)
        ]
        joint = np.prod(word_likelihoods, axis=0) * [
            lang_counts[lang] for lang in languages
        ]
        assert predictions[doc_id][2:] == (
            languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )


def test_edge_cases_with_model_fitted_on_small_sample(odd_docs, table_of, vocabulary):
    training_data = [("xx", generate_text(seed, 200)) for seed in range(100, 130)] + [
        ("yy", "ab ab ab a aa")
    ] * 3
    training_data += [(None, "one"), ("zz", None), ("zz", ""), ("nn", "123")]
    training_data = with_conflicting_columns(table_of(training_data, LABELLED_SCHEMA))
    with pytest.raises(ValueError, match="raise max_languages"):
        fit_language_model(training_data, vocabulary, max_languages=2)
    model = fit_language_model(
        training_data, vocabulary, bytes_per_language=5000, max_languages=3
    )
    assert model.languages == ("nn", "xx", "yy")
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert to_multiset(row for row in rows if row.lang_pred == "und") == to_multiset(
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 12, None)
    )
    assert {row.lang_pred for row in rows if row.doc_id in (6, 7, 8)} == {"xx"}
    texts = dict(EDGE_CASE_DOCUMENTS)
    for row in (row for row in rows if row.doc_id in (4, 5, 9, -(2**63), 2**63 - 1)):
        log_joint = model.log_priors + sum(
            forward_log_likelihood(model, word)
            for word in texts[row.doc_id].lower().split()
        )
        assert row.lang_pred == model.languages[log_joint.argmax()]
        assert row.score == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )
    assert [row.lang_pred for row in rows if row.doc_id == 2**63 - 1] == ["yy"]


def test_breaks_language_ties_alphabetically(table_of, vocabulary):
    model = fit_language_model(
        table_of([("b", "same"), ("a", "same")], LABELLED_SCHEMA), vocabulary, n_steps=1
    )
    assert identify_languages(table_of([(1, "same")]), model).collect() == [
        (1, "a", 0.5)
    ]
    assert identify_languages(table_of([]), model).isEmpty()


def test_predicts_undetermined_without_training_data(odd_docs, table_of, vocabulary):
    model = fit_language_model(table_of([], LABELLED_SCHEMA), vocabulary)
    assert to_multiset(identify_languages(odd_docs, model)) == to_multiset(
        (doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
