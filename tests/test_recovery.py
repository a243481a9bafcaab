"""Stored state survives failures, replays and any order of batches."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when
from ratelake.plans.history import RateHistory
from ratelake.queries.reports_sql import MERGE_RATE_HISTORY
from ratelake.queries.streams_sql import STREAM_CURRENT_RATES, STREAM_LINK_REFERENCES
from ratelake.sinks.commits import KeyedTable, OutputFolder
from ratelake.sources.tables import split_into_batches, load_tables
from ratelake.storage import create_text, read_text, get_shared_root
from ratelake.streaming import jobs
from ratelake.streaming.replay import run_available
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    gzip_document,
)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(folder):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def fail_once_after(target, method):
    """Make a method do its work and then raise, as if the job had died right afterwards."""
    original = getattr(target, method)

    def failing(*args, **kwargs):
        setattr(target, method, original)
        original(*args, **kwargs)
        raise RuntimeError("stopped")

    setattr(target, method, failing)


def create_parquet_stream(rows, folder):
    rows.write.parquet(str(folder))
    return rows.sparkSession.readStream.schema(rows.schema).parquet(str(folder))


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_a_commit_never_replaces_another(spark, tmp_path):
    create_text(spark, str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        create_text(spark, str(tmp_path / "1.json"), "second")
    assert read_text(spark, str(tmp_path / "1.json")) == "first"


def test_small_merges_are_combined_without_rewriting_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, value int", ["id"], max_layers=3)
    table.upsert(spark.range(0, 100_000, 1, 1).withColumn("value", lit(0)))
    for step in range(1, 6):
        rows = spark.range(0, 2, 1, 1).select(
            when(col("id") == 1, col("id") * step), lit(step)
        )
        table.upsert(
            rows.toDF("id", "value"), removed=spark.range(step - 1, step, 1, 1)
        )
    assert_rows_equal(
        table.read().filter("value > 0 OR id < 7"), [(None, 5), (5, 5), (6, 0)]
    )
    assert (
        len(table.folder.paths("rows")) <= 3 and count_parquet_rows(tmp_path) < 100_050
    )


def test_batches_are_plain_parquet_and_compact_to_the_current_rows(spark, tmp_path):
    def batch(first, stop, value):
        return spark.range(2 * first, 2 * stop, 1, 1).selectExpr(
            "nullif(id div 2, 3) AS id", f"{value} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), "id long, value int", ["id"], max_layers=3)
    table.upsert(batch(0, 4, 0))
    [first] = table.folder.paths("rows")
    assert spark.read.parquet(first).columns == ["id", "value"]
    table.upsert(batch(2, 4, 1), removed=spark.range(1))
    table.upsert(batch(3, 5, 2))
    table.upsert(batch(4, 5, 3))
    expected = [(1, 0), (2, 1), (None, 2), (4, 3)] * 2
    assert table.folder.paths("rows")[:-1] == [first]
    assert_rows_equal(table.read(), expected)
    table.compact()
    [only] = table.folder.paths("rows")
    assert_rows_equal(spark.read.parquet(only), expected)
    assert_rows_equal(table.read(), expected)


def test_a_late_edition_rewrites_only_the_periods_it_changes(spark, tmp_path):
    draw, months = random.Random(1), range(1, 8)
    prices = {f"steady-{n}": [5.0] * len(months) for n in range(500)}
    prices |= {
        f"moving-{n}": draw.choices([None, 5.0, 5.0, 6.0], k=len(months))
        for n in range(40)
    }
    rates = spark.createDataFrame(
        [
            (month, code, price)
            for code, series in prices.items()
            for month, price in zip(months, series)
            if price
        ],
        "document_id long, billing_code string, negotiated_rate double",
    ).selectExpr(
        "*",
        "1 AS provider_reference",
        "'negotiated' AS negotiated_type",
        "'professional' AS billing_class",
        "string(null) AS billing_code_modifier",
    )
    ids = spark.range(1, 8, 1, 1).toDF("document_id")
    members = ids.selectExpr("*", "1 AS provider_group_id", "'t' AS tin_value")
    plan = [
        "'p' AS payer_name",
        "'q' AS plan_name",
        "make_date(2025, int(document_id), 1) AS edition_date",
    ]
    history = RateHistory(spark, str(tmp_path))
    history.merge(ids.selectExpr("*", *plan).filter("document_id <> 4"), rates, members)
    before = count_parquet_rows(tmp_path)
    history.merge(ids.selectExpr("*", *plan), rates, members)
    assert count_parquet_rows(tmp_path) - before <= 1 + 3 * 40

    expected = []
    for code, series in prices.items():
        starts = [
            month
            for month in months
            if month == 1 or series[month - 1] != series[month - 2]
        ]
        for start, stop in zip(starts, [*starts[1:], None]):
            period = (
                date(2025, start, 1),
                stop and date(2025, stop, 1),
                series[start - 1],
            )
            expected += [("p", "q", "t", code, *period)] if series[start - 1] else []
    assert_rows_equal(history.periods(), expected)


def test_history_merges_commute_and_repeat(spark, odd_dir, tmp_path):
    documents, *rows = load_tables(
        spark, odd_dir, "rate_documents", "rate_rows", "group_members"
    )
    history = RateHistory(spark, str(tmp_path))
    for batch in split_into_batches(documents, ["document_id"], 2):
        history.merge(batch, *rows)
    before = get_file_mtimes(tmp_path)
    history.merge(documents, *rows)
    assert get_file_mtimes(tmp_path) == before
    assert_matches_sql(history.periods(), connect(odd_dir), MERGE_RATE_HISTORY)


def test_a_replayed_batch_of_rates_is_not_counted_twice(spark, odd_dir, tmp_path):
    rates, documents = load_tables(spark, odd_dir, "rate_rows", "rate_documents")
    stream = create_parquet_stream(rates, tmp_path / "landing")
    table = jobs.current_rates_table(spark, str(tmp_path / "out"))
    fail_once_after(table, "upsert")
    with pytest.raises(Exception, match="stopped"):
        run_available(
            jobs.track_current_rates(stream, documents, table),
            str(tmp_path / "checkpoint"),
        )
    run_available(
        jobs.track_current_rates(stream, documents, table), str(tmp_path / "checkpoint")
    )
    assert_matches_sql(table.read(), connect(odd_dir), STREAM_CURRENT_RATES)


@pytest.mark.parametrize("is_committed", [True, False])
def test_links_survive_a_crash_and_need_no_stream_state(
    spark, odd_dir, tmp_path, is_committed
):
    items, entries = load_tables(
        spark, odd_dir, "in_network_items", "provider_references"
    )
    early, late = split_into_batches(entries, ["entry_id"], 2)
    streams = create_parquet_stream(items, tmp_path / "items"), create_parquet_stream(
        early, tmp_path / "entries"
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    fail_once_after(*((output, "commit") if is_committed else (jobs, "run_together")))
    with pytest.raises(Exception, match="stopped"):
        run_available(
            jobs.link_citations(*streams, output), str(tmp_path / "checkpoint")
        )
    run_available(jobs.link_citations(*streams, output), str(tmp_path / "checkpoint"))
    late.write.mode("append").parquet(str(tmp_path / "entries"))
    run_available(jobs.link_citations(*streams, output), str(tmp_path / "checkpoint"))
    assert_matches_sql(
        output.read(jobs.LINKS), connect(odd_dir), STREAM_LINK_REFERENCES
    )
    assert not (tmp_path / "checkpoint" / "state").exists()
    with pytest.raises(Exception, match="written with another checkpoint"):
        run_available(
            jobs.link_citations(*streams, output), str(tmp_path / "new checkpoint")
        )


def test_a_batch_opens_only_the_days_near_its_own(spark, tmp_path):
    day = 86_400_000_000
    stored = spark.range(30).select(
        (col("id") * day).alias("time"), col("id").alias("day")
    )
    stored.write.partitionBy("day").parquet(str(tmp_path / "arrivals"))
    near = jobs.read_arrivals_within_gap(
        stored.filter("day IN (0, 20)").drop("day"), str(tmp_path / "arrivals"), gap=day
    )
    assert {path.split("/")[-2] for path in near.inputFiles()} == {
        f"day={n}" for n in (0, 1, 19, 20, 21)
    }
