"""Test skewed joins in which one provider group produces most of the output rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from ratelake.operators import joins
from ratelake.operators.matching import (
    MATCH_ORDER,
    match_range_partitioned,
    count_records_per_npi,
)
from ratelake.queries import matches_sql, reports, reports_sql
from ratelake.sinks.formats import write_ranges_by_code
from ratelake.sources.tables import load_tables
from tests.support import assert_matches_sql, assert_rows_equal, connect, collect_rows
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "n_left, n_right, n_values",
    [(900, 90, 900), (900, 90, 1), (3, 9000, 1)],
    ids=["varied", "identical", "lopsided"],
)
def test_salting_bounds_rows_per_key_and_preserves_join_result(
    spark, n_left, n_right, n_values
):
    def create_skewed_df(n, value_col):
        return spark.range(n).select(
            when(col("id") < n / 3, -1).otherwise(col("id")).alias("key"), value_col
        )

    left = create_skewed_df(n_left, (col("id") % n_values).alias("a"))
    right = create_skewed_df(n_right, col("id").alias("b"))
    salted_left, salted_right = joins.salt_hot_keys(left, right, ["key"], max_rows=600)
    joined = salted_left.join(salted_right, ["key", "salt"])
    assert_rows_equal(joined.drop("salt"), collect_rows(left.join(right, "key")))
    assert (
        joined.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 2 * 600
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            reports.state_rate_benchmarks,
            reports_sql.STATE_RATE_BENCHMARKS,
            id="benchmarks",
        ),
        pytest.param(reports.tin_rate_ranks, reports_sql.TIN_RATE_RANKS, id="ranks"),
    ],
)
def test_results_are_unchanged_when_most_keys_are_salted(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 4)
    assert_matches_sql(query(spark, odd_dir), connect(odd_dir), sql)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_files_are_sorted_per_code_with_one_join_and_one_shuffle(
    spark, odd_dir, tmp_path, max_broadcast_bytes
):
    tables = load_tables(
        spark, odd_dir, "rate_rows", "group_members", "provider_registry"
    )
    matches = match_range_partitioned(
        *tables,
        "document_id",
        rows_per_task=200,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    plan = get_query_plan(matches)
    assert re.search("SortMergeJoin", plan) and not re.search(
        "rangepartitioning|matches-", plan
    )
    stored_matches = write_ranges_by_code(matches, str(tmp_path / "out"), MATCH_ORDER)
    assert_matches_sql(
        stored_matches, connect(odd_dir), matches_sql.MATCH_RATES_ALL_CODES
    )
    # Joining registry records after the shuffle fans out the rows in each range partition.
    (max_fanout,) = (
        count_records_per_npi(tables[2]).select(F.max("n_records")).first()
        if max_broadcast_bytes
        else (1,)
    )
    for partition_dir in (tmp_path / "out").glob("code=*"):
        parts = [
            pq.read_table(part, columns=list(MATCH_ORDER))
            for part in sorted(partition_dir.glob("*.parquet"))
        ]
        sort_keys = [tuple(row.values()) for part in parts for row in part.to_pylist()]
        assert (
            sort_keys == sorted(sort_keys)
            and max(map(len, parts)) < 3 * 200 * max_fanout
        )
    assert len(list((tmp_path / "out/code=0002M").glob("*.parquet"))) > 5


def test_out_of_network_providers_do_not_widen_shuffled_rows(spark, odd_dir):
    rates, members, registry = load_tables(
        spark, odd_dir, "rate_rows", "group_members", "provider_registry"
    )
    out_of_network = spark.range(20_000).select(
        concat(lit("outsider "), "id").alias("npi")
    )
    national_registry = registry.unionByName(out_of_network, allowMissingColumns=True)
    matches = match_range_partitioned(
        rates, members, national_registry, "document_id", max_broadcast_bytes=1 << 20
    )
    assert not any("/directory-" in file for file in matches.inputFiles())
    assert_matches_sql(matches, connect(odd_dir), matches_sql.MATCH_RATES_ALL_CODES)
