import re

import numpy as np
import pytest
import xxhash

from ratelake.llm import queries
from ratelake.llm.arrays import combine_hashes
from ratelake.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
    sample_trusted,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(documents):
    return to_multiset(
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in documents
    )


def feature_buckets(text, n_buckets):
    tokens = re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff \t-\r]+", text.encode()
    )
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, tokens)), np.uint64)
    return [
        feature % n_buckets
        for feature in [
            *hashes.tolist(),
            *combine_hashes(hashes[:-1], hashes[1:]).tolist(),
        ]
    ]


def test_scores_and_filter_decisions_match_reference_model(
    spark, sample_dir, sample_documents, sample_rows
):
    n_buckets = 1 << 14
    labels = sample_rows("labels", "doc_id", "quality", "toxic")
    features = {
        doc_id: feature_buckets(text, n_buckets) for doc_id, text in sample_documents
    }
    raw_freqs = np.ones(n_buckets)
    trusted_freqs = np.zeros(n_buckets)
    for doc_id, buckets in features.items():
        np.add.at(raw_freqs, buckets, 1)
        np.add.at(trusted_freqs, buckets, (doc_id, 1, 0) in labels)
    raw_freqs /= raw_freqs.sum()
    trusted_freqs += 5 * n_buckets * raw_freqs
    log_ratios = np.log(trusted_freqs / trusted_freqs.sum() / raw_freqs)
    texts = dict(sample_documents)
    for row in queries.quality_verdicts(spark, sample_dir).collect():
        score = log_ratios[features[row.doc_id]].mean()
        assert row.score == pytest.approx(score)
        assert row.kept == (
            score >= -0.25 and not brute_force.quality_metrics(texts[row.doc_id])[-1]
        )


def test_metrics_match_brute_force(spark, sample_dir, sample_documents):
    results = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(results.select(METRIC_COLUMNS)) == expected_metrics(
        sample_documents
    )
    assert results.filter("base_failed AND kept").isEmpty()


def test_classifies_held_out_documents(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs, sample_trusted(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    rows = (
        evaluate_quality(docs, log_ratios)
        .join(labels.filter("quality = 0 OR doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.98
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        <= 0.2
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(table_of):
    docs = table_of([(1, "a b"), (2, "a!")])
    n_buckets = 1 << 16
    smoothing = 1e-5
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id = 1"), n_buckets, smoothing)

    def log_ratio(n_trusted, n_raw):
        raw_prob = (n_raw + 1) / (6 + n_buckets)
        prior_weight = smoothing * n_buckets
        return np.log(
            (n_trusted + prior_weight * raw_prob) / (3 + prior_weight) / raw_prob
        )

    scores = dict(
        evaluate_quality(docs, log_ratios).select("doc_id", "score").collect()
    )
    expected = {
        1: (log_ratio(1, 2) + 2 * log_ratio(1, 1)) / 3,
        2: (log_ratio(1, 2) + 2 * log_ratio(0, 1)) / 3,
    }
    assert scores == pytest.approx(expected)


def test_edge_case_documents_with_empty_trusted_sample(odd_docs, no_docs):
    log_ratios = fit_log_ratios(odd_docs, sample_trusted(odd_docs, no_docs))
    results = evaluate_quality(odd_docs, log_ratios, QualityRules(min_score=0.0))
    assert to_multiset(results.select(METRIC_COLUMNS)) == expected_metrics(
        EDGE_CASE_DOCUMENTS
    )
    assert results.filter("score <> 0 OR kept = base_failed").isEmpty()
    filtered_docs = filter_by_quality(odd_docs, log_ratios)
    assert filtered_docs.columns == odd_docs.columns
    assert to_multiset(filtered_docs) == to_multiset(
        row for row in odd_docs.collect() if not brute_force.quality_metrics(row[1])[-1]
    )


def test_trusted_sample_respects_max_documents(table_of):
    docs = table_of([(n, "text") for n in range(50)])
    assert sample_trusted(docs, docs.union(docs), max_documents=7).count() == 7


def test_empty_table_and_null_text(no_docs, table_of):
    assert evaluate_quality(no_docs, fit_log_ratios(no_docs, no_docs)).isEmpty()
    null_docs = table_of([(1, None)])
    assert evaluate_quality(
        null_docs, fit_log_ratios(null_docs, null_docs)
    ).collect() == [(1, 0, 0, 0, 0, 0, 0.0, True, False)]
