import numpy as np
import pytest

from ratelake.llm import blocks, queries, queries_sql
from ratelake.llm.lm_scoring import score_documents
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, apply_random_edits, generate_text
from tests.support import assert_matches_sql


def assert_same_scores(scores_df, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:4]))
        for rows in (scores_df.collect(), expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row.log10_score for row in actual] == pytest.approx(
        [row[4] for row in expected]
    )
    for row in actual:
        assert row.perplexity == (
            pytest.approx(10 ** (-row.log10_score / row.n_words))
            if row.n_words
            else None
        )


def test_scores_match_brute_force_and_sql(
    spark, sample_dir, sample_documents, sample_db
):
    scores_df = queries.backoff_scores(spark, sample_dir)
    assert_same_scores(scores_df, brute_force.backoff_scores(sample_documents))
    assert_matches_sql(scores_df, sample_db, queries_sql.BACKOFF_SCORES)


@pytest.mark.parametrize("n_blocks, fan_out, n_hops", [(16, 4, 2), (64, 4, 3)])
def test_row_count_per_hop_is_linear_in_block_count(spark, n_blocks, fan_out, n_hops):
    def generate_keys(batch):
        return np.random.default_rng(batch["id"][0].as_py()).integers(
            0, 2**64, 5000, np.uint64
        )

    stored_blocks = blocks.store_blocks(
        spark.range(n_blocks).selectExpr("id", "'' AS text"),
        lambda batch: (batch, 1),
        1,
    )
    assert all(
        hop_df.count() <= fan_out * n_blocks
        for hop_df in blocks._route_keys(stored_blocks, generate_keys, fan_out, n_hops)
    )


@pytest.mark.parametrize("max_fan_out", [3, 100], ids=["relayed", "direct"])
def test_edge_cases_across_many_blocks_and_shards(odd_docs, monkeypatch, max_fan_out):
    monkeypatch.setattr(blocks, "_KEYS_PER_SHARD", 2000)
    monkeypatch.setattr(blocks, "_MAX_FAN_OUT", max_fan_out)
    scores_df = score_documents(odd_docs, order=4, block_bytes=100)
    assert_same_scores(
        scores_df, brute_force.backoff_scores(EDGE_CASE_DOCUMENTS, order=4)
    )


@pytest.mark.parametrize(
    "training",
    [
        [
            (1, apply_random_edits(generate_text(1, 120), 1, 9)),
            (2, generate_text(7, 900)),
            (3, None),
        ],
        [],
    ],
)
def test_scores_with_separate_training_corpus(odd_docs, table_of, training):
    scores_df = score_documents(odd_docs, table_of(training), order=2)
    assert_same_scores(
        scores_df, brute_force.backoff_scores(EDGE_CASE_DOCUMENTS, training, order=2)
    )


def test_empty_table(no_docs):
    assert score_documents(no_docs).isEmpty()
