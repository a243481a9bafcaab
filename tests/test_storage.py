"""Listing, staging and commit overhead stays low in long-running jobs. Test data is synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ratelake.sinks.commits import OutputFolder
from ratelake.sources.listing import find_files, require_files
from ratelake.storage import scratch_dir, stage, stage_concurrently, staging_scope
from ratelake.streaming.jobs import ingest_files
from tests.support import assert_rows_equal, gzip_document


def list_staged_tables(spark):
    return set(Path(scratch_dir(spark, "any")).parent.glob("*"))


def make_files(directory, names):
    for name in names:
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text("" if "empty" in name else name)


def test_paths_directories_and_globs_list_each_file_once(spark, tmp_path):
    expected = ["a/x 1%.gz", "a/deep/er/empty", "b/y.gz", "c/y.gz", "d/[1].gz"]
    make_files(tmp_path, [*expected, "a/_SUCCESS", "a/.hidden/z", "b/y.txt", "e/y.gz"])
    patterns = [
        f"{tmp_path}/a/",
        f"file://{tmp_path}/{{a,b,c}}/*.g?",
        os.path.relpath(tmp_path / "d/[1].gz"),
    ]
    listing = require_files(spark, patterns).select("path", "size")
    assert_rows_equal(
        listing,
        [
            (f"file:{tmp_path}/{name}", (tmp_path / name).stat().st_size)
            for name in expected
        ],
    )
    with pytest.raises(FileNotFoundError, match=r"b/\*.csv"):
        require_files(spark, [f"{tmp_path}/a", f"{tmp_path}/b/*.csv"])


def test_literal_glob_segment_after_wildcard_matches_hidden_directory(spark, tmp_path):
    make_files(
        tmp_path, ["a/_log/1", "b/_log/2", "b/other", "c/other", "_d/_log/3", "file"]
    )
    listing = find_files(
        spark.createDataFrame([(f"file:{tmp_path}",)], ["input"]), glob="*/_log"
    )
    assert_rows_equal(
        listing.select("path"),
        [(f"file:{tmp_path}/a/_log/1",), (f"file:{tmp_path}/b/_log/2",)],
    )


def test_wide_directory_tree_is_listed_in_parallel_without_per_file_py4j_calls(
    spark, tmp_path, monkeypatch
):
    make_files(tmp_path, [f"{n % 40}/{n % 3}/{n}" for n in range(5000)])
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(1) or original_send(*args, **kwargs),
    )
    listing = find_files(
        spark.createDataFrame([(f"file:{tmp_path}",)], ["input"]), folders_per_task=10
    )
    assert (listing.count(), listing.select("path").distinct().count()) == (5000, 5000)
    assert len(listing.inputFiles()) > 2 and len(calls) < 2500


def test_staging_scope_cleans_up_only_its_own_tables_on_failure(spark):
    outer_df = stage(spark.range(3), "earlier")
    tables_before = list_staged_tables(spark)
    with pytest.raises(RuntimeError), staging_scope():
        stage_concurrently(one=outer_df, other=outer_df)
        assert len(list_staged_tables(spark) - tables_before) == 2
        raise RuntimeError
    assert list_staged_tables(spark) == tables_before and outer_df.count() == 3


def test_commit_marker_size_is_constant_across_appends(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    runs = [output.begin() for _ in range(1000)]
    for run in runs:
        output.commit(run, ["rows"], append=True)
    assert (
        len({marker.stat().st_size for marker in tmp_path.glob("_commits/*.commit")})
        == 1
    )
    reader = OutputFolder(spark, str(tmp_path))
    assert reader.paths("rows") == [f"{run}/rows" for run in runs]
    output.commit(runs[5], ["rows"])
    assert reader.paths("rows") == [f"{runs[5]}/rows"]
