"""Validate iterative, approximate and ML results against brute-force references or held-out data."""

import math
from collections import Counter
from statistics import fmean, median, pstdev

import numpy as np

from ratelake.queries import reports
from ratelake.queries.matches_sql import MATCH_RATES_ALL_CODES
from ratelake.queries.reports_sql import (
    BASE_ROWS,
    DOLLAR_ROWS,
    LISTED_MEMBERS,
    PROVIDER_CODES,
    TIN_ROWS,
)
from tests.support import assert_rows_equal, collect_rows

TIN_PRICES = f"SELECT tin_value, billing_code, median(DISTINCT negotiated_rate) AS price FROM {TIN_ROWS} GROUP BY ALL"


def median_abs_log_error(predicted, actual):
    return np.median(np.abs(np.log(predicted / actual)))


def test_tin_price_levels(spark, data_dir, db):
    prices = db.execute(TIN_PRICES).df()
    log_price, tin_effect = np.log(prices.price), 0.0
    for _ in range(10):
        code_effect = (
            (log_price - tin_effect).groupby(prices.billing_code).transform("mean")
        )
        tin_effect = (
            (log_price - code_effect).groupby(prices.tin_value).transform("mean")
        )
    expected = [
        (tin, len(group), math.exp(group.iloc[0]))
        for tin, group in tin_effect.groupby(prices.tin_value)
    ]
    assert_rows_equal(reports.tin_price_levels(spark, data_dir), expected)


def test_trimmed_benchmarks(spark, data_dir, db):
    expected = []
    for code, rates in db.execute(
        f"SELECT billing_code, list(negotiated_rate) FROM {BASE_ROWS} GROUP BY 1"
    ).fetchall():
        retained, n_rounds = rates, 0
        while True:
            log_rates = [math.log(rate) for rate in retained]
            mean, threshold = fmean(log_rates), 3 * pstdev(log_rates)
            inliers = [
                rate
                for rate, log_rate in zip(retained, log_rates)
                if abs(log_rate - mean) <= threshold + 1e-12
            ]
            if len(inliers) == len(retained):
                break
            retained, n_rounds = inliers, n_rounds + 1
        expected.append(
            (
                code,
                len(rates),
                len(retained),
                n_rounds,
                math.exp(mean),
                min(retained),
                max(retained),
            )
        )
    assert_rows_equal(reports.trimmed_rate_benchmarks(spark, data_dir), expected)


def test_approx_provider_counts_are_within_five_percent(spark, data_dir, db):
    sql = f"SELECT billing_code, count(DISTINCT npi), count(DISTINCT tin_value) FROM {PROVIDER_CODES} GROUP BY 1"
    estimates = sorted(collect_rows(reports.approx_providers_per_code(spark, data_dir)))
    for (code, *approx), (expected_code, *exact) in zip(
        estimates, sorted(db.execute(sql).fetchall()), strict=True
    ):
        assert code == expected_code and np.allclose(approx, exact, rtol=0.05)


def test_approx_network_sizes_are_within_five_percent(spark, data_dir, db):
    sql = f"""SELECT ['document', 'plan', 'payer', 'all'][1 + bit_count(grouping(payer_name, plan_name, document_id))],
    payer_name, plan_name, document_id, count(DISTINCT document_id), count(DISTINCT npi)
    FROM {LISTED_MEMBERS} JOIN rate_documents USING (document_id)
    GROUP BY ROLLUP (payer_name, plan_name, document_id)"""
    exact_counts = {row[:-1]: row[-1] for row in db.execute(sql).fetchall()}
    estimates = {
        row[:-1]: row[-1]
        for row in collect_rows(reports.approx_network_sizes(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= 0.05 * count
        for key, count in exact_counts.items()
    )


def test_stratified_sample_is_an_unbiased_subset_covering_all_codes(
    spark, data_dir, db
):
    rows = db.execute("SELECT * FROM rate_rows").fetchall()
    sample = collect_rows(reports.sample_rates_by_code(spark, data_dir))
    code_counts = Counter(row[3] for row in rows)
    assert Counter((row[3], row[-1]) for row in sample) == {
        (code, n): min(n, 100) for code, n in code_counts.items()
    }
    assert Counter(row[:-1] for row in sample) <= Counter(rows)
    for column in (0, 2):
        values = {
            code: np.array([row[column] for row in rows if row[3] == code])
            for code in code_counts
        }
        ranks = [
            np.mean(values[row[3]] < row[column])
            + np.mean(values[row[3]] == row[column]) / 2
            for row in sample
        ]
        assert abs(fmean(ranks) - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_predicted_rates_beat_code_median_baseline(spark, data_dir, db):
    join_keys = ["payer_name", "billing_code", "billing_class", "billing_code_modifier"]
    prices = db.execute(
        f"SELECT * FROM {DOLLAR_ROWS} JOIN rate_documents USING (document_id)"
    ).df()
    is_test = prices.edition_date == prices.edition_date.max()
    train = prices[~is_test]
    predictions = reports.predict_negotiated_rate(spark, data_dir).toPandas()
    test = prices[is_test].merge(predictions, on=join_keys, validate="many_to_one")
    assert len(test) == is_test.sum() == predictions.n_rows.sum()
    assert (predictions.predicted_rate > 0).all() and np.isfinite(
        predictions.predicted_rate
    ).all()
    if len(test) >= 500:
        median_by_code = train.groupby("billing_code").negotiated_rate.median()
        baseline = test.billing_code.map(median_by_code).fillna(
            train.negotiated_rate.median()
        )
        assert median_abs_log_error(
            test.predicted_rate, test.negotiated_rate
        ) <= 0.8 * median_abs_log_error(baseline, test.negotiated_rate)


def test_imputed_prices_beat_code_median_baseline(spark, data_dir, db):
    prices = db.execute(
        f"""SELECT *, row_number() OVER (PARTITION BY payer_name, tin_value ORDER BY billing_code) % 5 = 0 AS hidden
        FROM (SELECT payer_name, tin_value, billing_code, median(DISTINCT negotiated_rate) AS price
        FROM {TIN_ROWS} JOIN rate_documents USING (document_id) GROUP BY ALL)"""
    ).df()
    result = reports.fill_missing_prices(spark, data_dir)
    train = prices[~prices.hidden]
    assert_rows_equal(
        result.drop("predicted_rate"),
        prices[prices.hidden].drop(columns="hidden").itertuples(index=False),
    )
    imputed = result.toPandas()
    assert (imputed.predicted_rate > 0).all() and np.isfinite(
        imputed.predicted_rate
    ).all()
    if len(imputed) >= 500:
        baseline = imputed.billing_code.map(
            train.groupby("billing_code").price.median()
        ).fillna(median(train.price))
        assert median_abs_log_error(
            imputed.predicted_rate, imputed.actual_rate
        ) <= 0.9 * median_abs_log_error(baseline, imputed.actual_rate)


def test_inferred_specialties_beat_majority_class_baseline(spark, data_dir, db):
    providers = db.execute(
        f"""SELECT npi, count(DISTINCT billing_code), min(taxonomy_code) FROM {PROVIDER_CODES}
        LEFT JOIN provider_registry USING (npi) WHERE regexp_full_match(npi, '[0-9]{{10}}') GROUP BY 1"""
    ).fetchall()
    inference_rows = {row for row in providers if row[2] is None or row[0][-1] in "01"}
    train_label_counts = Counter(
        row[2] for row in providers if row not in inference_rows
    )
    predictions = collect_rows(reports.infer_provider_specialty(spark, data_dir))
    assert Counter(row[:3] for row in predictions) == Counter(inference_rows)
    assert {row[3] for row in predictions} <= set(train_label_counts)
    held_out = [row for row in predictions if row[2] is not None]
    if len(held_out) >= 50:
        baseline = fmean(
            row[2] == train_label_counts.most_common(1)[0][0] for row in held_out
        )
        assert fmean(row[2] == row[3] for row in held_out) >= baseline + 0.2


def test_price_clusters_are_ordered_with_low_within_cluster_variance(
    spark, data_dir, db
):
    profiles = db.execute(
        f"""SELECT tin_value, count(*) AS n_codes, quantile_cont(markup, 0.25) AS q1, median(markup) AS q2,
        quantile_cont(markup, 0.75) AS q3
        FROM (SELECT *, ln(price / median(price) OVER (PARTITION BY billing_code)) AS markup FROM ({TIN_PRICES}))
        GROUP BY 1 HAVING n_codes >= 5"""
    ).df()
    result = reports.cluster_tin_pricing(spark, data_dir).toPandas()
    tiers = profiles.merge(result, on=["tin_value", "n_codes"])
    assert len(tiers) == len(profiles) == len(result)
    assert (
        set(tiers.cluster) <= {0, 1, 2, 3}
        and tiers.groupby("cluster").q2.mean().is_monotonic_increasing
    )
    if len(tiers) >= 100:
        features = tiers[["q1", "q2", "q3"]]
        within_cluster_sse = (
            ((features - features.groupby(tiers.cluster).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
        )
