"""Look up the file versions in an output without reading the report of every past run.

The reports of 16 consecutive runs are compacted into one Parquet summary, 16 such summaries into another, and so on.
Each summary is named by a hash of the runs it covers, so it is written once and never goes stale. Summaries are only
a cache and are rebuilt if missing.
"""

import hashlib
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratelake.plans.conversion import FETCH_TIMEOUT, FILES
from ratelake.sinks.commits import OutputFolder
from ratelake.storage import empty_table, exists, rename, temporary_dir

VERSION_KEY = ["file_name", "digest"]
SUMMARIES_FOLDER = "_versions"
_SCHEMA = "file_name string, digest string, reason string"


def read_known_versions(output: OutputFolder, fan_in: int = 16) -> DataFrame:
    """Return the ``VERSION_KEY`` of each version that a visible run has converted or permanently rejected.

    Fetch timeouts are excluded because they are retryable.
    """
    report_paths = output.paths(FILES)
    table_paths = []
    while report_paths:
        group_size = 1
        while group_size * fan_in <= len(report_paths):
            group_size *= fan_in
        table_paths.append(_compact_reports(output, report_paths[:group_size], fan_in))
        report_paths = report_paths[group_size:]
    return (
        _read(output.spark, table_paths)
        .filter(~col("reason").eqNullSafe(FETCH_TIMEOUT))
        .select(VERSION_KEY)
    )


def _compact_reports(
    output: OutputFolder, report_paths: Sequence[str], fan_in: int
) -> str:
    """Compact reports into one table and return its path. The number of reports must be a power of ``fan_in``."""
    if len(report_paths) == 1:
        return report_paths[0]
    spark = output.spark
    summaries_dir = f"{output.root}/{SUMMARIES_FOLDER}"
    cache_key = "".join(
        report_path.removeprefix(output.root) for report_path in report_paths
    )
    path = f"{summaries_dir}/{hashlib.sha256(cache_key.encode()).hexdigest()[:24]}"
    if not exists(spark, path):
        child_paths = [
            _compact_reports(output, group, fan_in)
            for group in batched(report_paths, len(report_paths) // fan_in)
        ]
        with temporary_dir(spark, summaries_dir) as temp_path:
            _read(spark, child_paths).hint("rebalance").write.parquet(temp_path)
            rename(spark, temp_path, path)
    return path


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(_SCHEMA).parquet(*paths)
        if paths
        else empty_table(spark, _SCHEMA)
    )
