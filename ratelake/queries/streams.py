"""Streaming jobs backfilled from stored tables in multiple batches, with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratelake.operators.counting import with_row_counts
from ratelake.operators.matching import build_provider_directory
from ratelake.plans.conversion import FILES
from ratelake.plans.matching import MATCHES_PATH
from ratelake.queries.archives import DEFAULT_CODE
from ratelake.queries.elements import flatten_provider_groups
from ratelake.queries.files import load_deliveries, create_scratch_output
from ratelake.sinks.commits import OutputFolder
from ratelake.sources.tables import load_table, load_tables
from ratelake.storage import scratch_dir, stage
from ratelake.streaming import jobs
from ratelake.streaming.replay import replay


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert delivered files as they arrive, and count versions and rows per file name."""
    (files, fetcher), output = load_deliveries(spark, data_dir), create_scratch_output(
        spark
    )
    replay(
        [files],
        partial(jobs.ingest_files, output=output, fetcher=fetcher),
        scratch_dir(spark, "stream"),
    )
    accepted_files = output.read(FILES).filter("ok")
    versions = with_row_counts(
        accepted_files,
        "file_id",
        n_provider_rows=output.providers(),
        n_rate_rows=output.rates(),
    )
    return versions.groupBy("file_name").agg(
        count("*").alias("n_versions"),
        *[F.sum(name).alias(name) for name in ("n_provider_rows", "n_rate_rows")]
    )


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and rate rows per document and hour received."""
    items = load_table(spark, data_dir, "in_network_items")
    table = jobs.intake_table(spark, scratch_dir(spark, "intake"))
    replay(
        [items], partial(jobs.count_intake, table=table), scratch_dir(spark, "stream")
    )
    return table.read()


def stream_match_rates(
    spark: SparkSession, data_dir: str, billing_code: str = DEFAULT_CODE
) -> DataFrame:
    """Match one billing code's rates to providers, appending the matches as items arrive."""
    items, registry = load_tables(
        spark, data_dir, "in_network_items", "provider_registry"
    )
    members = flatten_provider_groups(spark, data_dir)
    directory = stage(
        build_provider_directory(members, registry, "document_id"), "directory"
    )
    output = OutputFolder(spark, scratch_dir(spark, "matched"))
    job = partial(
        jobs.match_items, directory=directory, billing_code=billing_code, output=output
    )
    replay([items], job, scratch_dir(spark, "stream"))
    return output.read(MATCHES_PATH)


def stream_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price summary for each plan and billing code."""
    rates, documents = load_tables(spark, data_dir, "rate_rows", "rate_documents")
    table = jobs.current_rates_table(spark, scratch_dir(spark, "current-rates"))
    replay(
        [rates],
        partial(jobs.track_current_rates, documents=documents, table=table),
        scratch_dir(spark, "stream"),
    )
    return table.read()


def stream_link_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link items to the provider entries they reference using a stream-stream join."""
    tables = load_tables(spark, data_dir, "in_network_items", "provider_references")
    output = OutputFolder(spark, scratch_dir(spark, "links"))
    replay(
        tables,
        partial(jobs.link_citations, output=output),
        scratch_dir(spark, "stream"),
    )
    return output.read(jobs.LINKS)
