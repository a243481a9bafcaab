"""Test core operators with edge-case inputs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from ratelake.analytics import benchmarks, entities, models, quality
from ratelake.operators.effects import EffectsModel
from ratelake.operators.graph import label_components
from ratelake.operators.ranking import quantile, rank_values
from ratelake.operators.rates import rate_rows
from ratelake.schemas import PROVIDER_ROW_SCHEMA, RATE_ROW_SCHEMA, with_file_id
from ratelake.sinks.formats import (
    read_by_code,
    read_providers,
    write_partitioned_by_code,
    write_csv,
)
from ratelake.sources.documents import read_documents
from ratelake.sources.tables import load_table, load_tables
from tests.support import assert_rows_equal, create_files_df, collect_rows


def create_base_rates_df(spark, amounts_by_code):
    rows = [
        (1, float(amount), code, "CPT", "ffs", "negotiated", "professional", None)
        for code, amounts in amounts_by_code.items()
        for amount in amounts
    ]
    return spark.createDataFrame(rows, RATE_ROW_SCHEMA).select(
        lit(1).alias("document_id"), "*"
    )


def test_quantiles_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(1)
    groups = {
        None: rng.normal(size=400).round(1),
        "wide": rng.normal(size=301) * 10.0 ** rng.integers(-20, 20, 301),
        "one": [0.0],
    }
    df = spark.createDataFrame(
        [(key, float(v)) for key, values in groups.items() for v in values], ["k", "v"]
    )
    probabilities = [0, 0.1, 0.5, 0.73, 1]
    result = rank_values(df, ["k"], "v").groupBy("k").agg(*map(quantile, probabilities))
    assert_rows_equal(
        result,
        [
            (key, *np.quantile(values, probabilities).tolist())
            for key, values in groups.items()
        ],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a ,\"\\\r\n\t\0#'\ufeff\u2028é", k=rng.randint(0, 5)))
        for _ in range(3000)
    ]
    rows = [
        (n, 0, text, rng.choice(texts), rng.choice(texts))
        for n, text in enumerate([*texts, "x," * 2_000_000])
    ]
    write_csv(
        spark.createDataFrame(rows, with_file_id(PROVIDER_ROW_SCHEMA)),
        str(tmp_path / "csv"),
    )
    assert_rows_equal(read_providers(spark, [str(tmp_path / "csv")]), rows)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(300), 300)
    pairs = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    expected = [
        (n, 0 if n < 300 else 500 if 500 <= n < 600 or n == 999 else n)
        for n in range(1000)
    ]
    assert_rows_equal(
        label_components(spark.range(1000), "id", edges, "label"), expected
    )


def test_finds_all_roster_pairs_meeting_jaccard_threshold(spark):
    rng, rosters = random.Random(2), {}
    for base_id in range(25):
        base_npis = rng.sample(range(1, 60), rng.randint(2, 20))
        for variant in range(5):
            retained_npis = base_npis[rng.randint(0, 2) :]
            added_npis = rng.sample(range(60), rng.randint(0, 1))
            rosters[f"{variant}-{base_id}"] = {0, *retained_npis, *added_npis}
    rows = [(tin, f"{n:010d}") for tin, npis in rosters.items() for n in npis]
    members = spark.createDataFrame(rows, ["tin_value", "npi"])
    expected = [
        (tin_a, tin_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (tin_a, a), (tin_b, b) in combinations(sorted(rosters.items()), 2)
        if min(len(a), len(b)) >= 3 and 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert len(expected) > 50
    assert_rows_equal(entities.find_similar_rosters(members), expected)


def test_trimming_retains_rate_at_exactly_three_standard_deviations(spark):
    rates = create_base_rates_df(
        spark,
        {
            "edge": [7.3] * 9 + [911.1],
            "beyond": [7.3] * 10 + [911.1],
            "flat": [0.1] * 3,
        },
    )
    result = benchmarks.compute_trimmed_benchmarks(rates).select(
        "billing_code", "n_kept", "n_rounds"
    )
    assert_rows_equal(result, [("edge", 10, 0), ("beyond", 10, 1), ("flat", 3, 0)])


def test_sampling_is_frequency_weighted_and_independent_of_partitioning(spark):
    rates = create_base_rates_df(
        spark, {str(code): [0] * 900 + list(range(1, 301)) for code in range(20)}
    )
    sample = Counter(collect_rows(quality.sample_for_audit(rates)))
    assert 0.71 < sum(n for row, n in sample.items() if row[2] == 0) / 2000 < 0.79
    assert sample == Counter(
        collect_rows(quality.sample_for_audit(rates.repartition(3)))
    )
    assert sample != Counter(collect_rows(quality.sample_for_audit(rates, seed=2)))


def test_saved_model_predicts_unseen_factor_combinations(spark, tmp_path):
    rows = [(a, b, float(a * b)) for a in (1, 2, 3, 4) for b in (10, 20, 50, 70, 90)]
    factors = [("a",), ("b",), ("a",)]
    EffectsModel.fit(
        spark.createDataFrame(rows[1:], "a int, b int, price double"),
        "price",
        factors,
        str(tmp_path),
    )
    model = EffectsModel.load(spark, factors, str(tmp_path))
    assert_rows_equal(
        model.predict(spark.createDataFrame([(1, 10)], "a int, b int")), [(1, 10, 10.0)]
    )
    assert (
        model.predict(spark.createDataFrame([(None, 5)], "a int, b int"))
        .first()
        .predicted_rate
        > 0
    )


def test_held_out_values_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    rates, members, registry, documents = load_tables(
        spark,
        sample_dir,
        "rate_rows",
        "group_members",
        "provider_registry",
        "rate_documents",
    )
    latest_date = (
        documents.join(rates, "document_id").agg(F.max("edition_date")).first()[0]
    )
    latest_ids = [
        row.document_id
        for row in documents.filter(col("edition_date") == latest_date).collect()
    ]
    scale_factor = when(col("document_id").isin(latest_ids), 9).otherwise(1)
    scaled_rates = rates.withColumn(
        "negotiated_rate", col("negotiated_rate") * scale_factor
    )
    expected = collect_rows(
        models.predict_latest_prices(rates, documents, str(tmp_path / "a"))
    )
    assert_rows_equal(
        models.predict_latest_prices(scaled_rates, documents, str(tmp_path / "b")),
        expected,
    )

    label = when(
        col("npi").rlike("[01]$"), concat("taxonomy_code", lit("?"))
    ).otherwise(col("taxonomy_code"))
    registries = [registry, registry.withColumn("taxonomy_code", label)]
    predictions = [
        models.infer_specialties(rates, members, df).drop("known_taxonomy")
        for df in registries
    ]
    assert_rows_equal(predictions[0], collect_rows(predictions[1]))


def test_partitioning_by_code_keeps_codes_distinct(spark, odd_dir, tmp_path):
    rates = load_table(spark, odd_dir, "rate_rows")
    path = str(tmp_path / "rates")
    assert_rows_equal(write_partitioned_by_code(rates, path), collect_rows(rates))
    for code in ("731", "0731", "K7/B2", "", "absent"):
        assert_rows_equal(
            read_by_code(spark, path, rates.schema, code),
            collect_rows(rates.filter(col("billing_code") == code)),
        )


def test_build_rate_rows_with_defaults_disabled(spark):
    item = {
        "negotiated_rates": [
            {"provider_references": [None], "negotiated_prices": [None]}
        ]
    }
    items = read_documents(
        create_files_df(spark, {"provider_references": None, "in_network": [item]})
    ).items
    assert_rows_equal(
        rate_rows(items, "file_id", defaults=False), [(1, *[None] * 7, "")]
    )
