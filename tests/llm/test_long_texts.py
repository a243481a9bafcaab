"""Check that texts larger than SLICE_BYTES are processed in full, even without spaces. All texts are synthetic."""

import re

import numpy as np
import pytest

import corpus_pipeline
from ratelake.llm.chat import render_per_speaker, with_token_masks
from ratelake.llm.decontamination import find_contamination
from ratelake.llm.language_id import fit_language_model, identify_languages
from ratelake.llm.lm_scoring import score_documents
from ratelake.llm.near_duplicates import group_near_duplicates
from ratelake.llm.packing import pack_documents
from ratelake.llm.quality import evaluate_quality
from ratelake.llm.repeats import find_duplicate_spans
from ratelake.llm.tasks import SLICE_BYTES
from ratelake.llm.token_counts import count_tokens
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, generate_text
from tests.llm.test_lm_scoring import assert_same_scores
from tests.llm.test_pipeline import write_tables

SHARED_SUFFIX = generate_text(3, 40)
SPACED = f"{generate_text(1, 300_000)} <{SHARED_SUFFIX}"
UNSPACED = generate_text(2, 350_000).replace(" ", "")
DOCUMENTS = [(1, SPACED), (2, UNSPACED), (3, SHARED_SUFFIX)]


@pytest.fixture(scope="module")
def docs(table_of):
    assert min(len(SPACED.encode()), len(UNSPACED.encode())) > SLICE_BYTES
    return table_of(DOCUMENTS)


def test_finds_matches_at_end_of_long_text(docs, table_of):
    contamination_df = find_contamination(
        docs, table_of([(7, SHARED_SUFFIX)], "item_id long, text string")
    )
    assert to_multiset(contamination_df) == to_multiset(
        brute_force.contamination(DOCUMENTS, [(7, SHARED_SUFFIX)])
    )
    expected_deduplicated = {
        doc_id: text.removesuffix(SHARED_SUFFIX).encode() for doc_id, text in DOCUMENTS
    }
    assert to_multiset(
        find_duplicate_spans(docs).select("doc_id", "kept")
    ) == to_multiset(expected_deduplicated.items())


def test_counts_all_words(docs):
    metrics_df = evaluate_quality(docs, np.zeros(8)).drop("score", "kept")
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in DOCUMENTS
    )
    assert to_multiset(group_near_duplicates(docs)) == to_multiset(
        brute_force.find_near_duplicates(DOCUMENTS, 80)
    )
    assert_same_scores(score_documents(docs), brute_force.backoff_scores(DOCUMENTS))


def test_preserves_all_tokens(docs, byte_tokenizer):
    token_counts = {
        doc_id: len(brute_force.token_ids(byte_tokenizer, text))
        for doc_id, text in DOCUMENTS
    }
    assert (
        dict(count_tokens(docs, byte_tokenizer).select("doc_id", "n_tokens").collect())
        == token_counts
    )
    packed_lengths = (
        pack_documents(docs, byte_tokenizer, end_id=0)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert {doc_id: length - 1 for doc_id, length in packed_lengths} == token_counts
    turns_df = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'ann' AS role", "text"
    )
    masks_df = with_token_masks(render_per_speaker(turns_df), byte_tokenizer)
    loss_token_counts = masks_df.selectExpr(
        "conv_id", "size(array_remove(loss_mask, false))"
    ).collect()
    assert {
        doc_id: n - len(brute_force.token_ids(byte_tokenizer, "<|im_end|>"))
        for doc_id, n in loss_token_counts
    } == token_counts


def test_identifies_language_of_single_long_word(docs, table_of, vocabulary):
    training_rows = [
        ("xx", generate_text(4, 500)),
        ("yy", re.sub("[aeo]", "y", generate_text(5, 500))),
    ]
    model = fit_language_model(
        table_of(training_rows, "lang string, text string"), vocabulary, n_steps=1
    )
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "xx"
    }


def test_pipeline_does_not_truncate_long_text(spark, tmp_path, word_tokenizer):
    sequences_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(100, SPACED)])
    )
    assert (
        sequences_df.groupBy().sum("n_tokens").first()[0]
        == len(brute_force.token_ids(word_tokenizer, SPACED)) + 1
    )
