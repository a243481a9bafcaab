"""Task memory usage does not grow with input split size. Test data is synthetic."""

import pytest
from pyspark.sql.functions import col

from ratelake import storage
from ratelake.analytics import benchmarks, quality
from ratelake.plans.loading import compact_rates
from tests.support import assert_rows_equal
from tests.task_metrics import capture_task_metrics


def create_single_partition_rates(spark, n_rows):
    columns = [
        "id % 2 AS document_id",
        "id % 10 AS provider_reference",
        "id / 100 AS negotiated_rate",
    ]
    return spark.range(0, n_rows, 1, 1).selectExpr(
        *columns, "string(id % 40) AS billing_code"
    )


@pytest.fixture
def memory_growth(spark, monkeypatch):
    """Return a function that measures the growth factor of a job's peak task memory when its input is quadrupled."""
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 50_000)

    def measure_peak_memory(job, n_rows):
        with capture_task_metrics(spark) as tasks:
            job(create_single_partition_rates(spark, n_rows), n_rows)
        return max(task.memory for task in tasks if task.rows_shuffled)

    return lambda job: measure_peak_memory(job, 2_000_000) / measure_peak_memory(
        job, 500_000
    )


def test_fee_schedule_comparison_uses_bounded_memory(memory_growth):
    def run_job(rates, n_rows):
        assert [
            row.n_lines
            for row in quality.count_identical_fee_schedules(rates).collect()
        ] == [n_rows // 10] * 10

    assert memory_growth(run_job) < 1.25


def test_compaction_uses_bounded_memory(memory_growth, tmp_path):
    def run_job(rates, n_rows):
        report = compact_rates(rates, str(tmp_path / str(n_rows)))
        assert [(row.n_after, row.n_removed) for row in report.collect()] == [
            (n_rows // 40, 0)
        ] * 40

    assert memory_growth(run_job) < 1.25


def test_compaction_compares_amounts_numerically_and_treats_nulls_as_equal(
    spark, tmp_path
):
    rows = [(1, group, amount, None) for group in range(20) for amount in (0.0, -0.0)]
    rates = spark.createDataFrame(
        rows,
        "document_id long, group long, negotiated_rate double, billing_code string",
    )
    assert compact_rates(rates, str(tmp_path / "out")).collect() == [
        (1, None, 40, 20, 20)
    ]


def to_base_prices(rates):
    literal_exprs = [
        "'negotiated' AS negotiated_type",
        "'professional' AS billing_class",
    ]
    return rates.selectExpr(
        "*", *literal_exprs, "string(NULL) AS billing_code_modifier"
    )


def test_regional_benchmarks_use_bounded_memory(spark, memory_growth):
    def run_job(_, n_rows):
        # Each of the ten groups has 400 prices, so a few members fan out to many observations.
        n_npis = n_rows // 400
        rates = create_single_partition_rates(spark, 4000).withColumn(
            "negotiated_rate", col("negotiated_rate") + 1
        )
        npis = spark.range(0, n_npis, 1, 1).selectExpr("id", "string(id) AS npi")
        members = npis.selectExpr(
            "id % 2 AS document_id", "id % 10 AS provider_group_id", "npi"
        )
        registry = npis.selectExpr("npi", "'MA' AS state", "'A' AS taxonomy_code")
        actual = benchmarks.compute_regional_benchmarks(
            to_base_prices(rates), members, registry
        ).collect()
        assert [(row.n_providers, row.n_observations) for row in actual] == [
            (n_npis // 10, n_rows // 40)
        ] * 120

    assert memory_growth(run_job) < 1.25


def test_regional_benchmarks_count_provider_once_per_area_despite_duplicates_and_nulls(
    spark,
):
    def create_duplicated_df(rows, schema):
        return spark.createDataFrame(rows * 2, schema)

    rates = [
        (1, 1, 10.0, "x"),
        (1, 2, 10.0, "x"),
        (1, 2, 30.0, "x"),
        (1, None, 7.0, "x"),
        (1, 1, 7.0, None),
    ]
    rates = create_duplicated_df(
        rates,
        "document_id long, provider_reference long, negotiated_rate double, billing_code string",
    )
    members = (
        [(1, 1, npi) for npi in "abc"]
        + [(1, 2, npi) for npi in [*"ade", None]]
        + [(1, None, "c")]
    )
    members = create_duplicated_df(
        members, "document_id long, provider_group_id long, npi string"
    )
    registry = [
        (npi, *market)
        for npi in "ab"
        for market in [("MA", "A"), ("MA", "B"), ("", "A")]
    ]
    registry += [
        ("c", "MA", "A"),
        ("c", "NY", None),
        ("d", None, "A"),
        (None, "MA", "A"),
    ]
    registry = create_duplicated_df(
        registry, "npi string, state string, taxonomy_code string"
    )
    three_provider_stats = (3, 4, 10.0, 10.0, 30.0)
    two_provider_stats = (2, 3, 10.0, 10.0, 30.0)
    expected = [
        ("all", "x", None, None, *three_provider_stats),
        ("state", "x", "MA", None, *three_provider_stats),
        ("state", "x", "", None, *two_provider_stats),
        ("specialty", "x", "MA", "A", *three_provider_stats),
        ("specialty", "x", "MA", "B", *two_provider_stats),
        ("specialty", "x", "", "A", *two_provider_stats),
    ]
    assert_rows_equal(
        benchmarks.compute_regional_benchmarks(
            to_base_prices(rates), members, registry
        ),
        expected,
    )
    assert benchmarks.compute_regional_benchmarks(
        to_base_prices(rates), members, registry.limit(0)
    ).isEmpty()
