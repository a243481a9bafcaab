"""Jobs over delivered documents (``rate_files``), using recorded HTTP responses from ``remote_payloads``.

Each job writes to a new directory in the session's shared scratch space and reads its result back from there.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    flatten,
    input_file_name,
    lag,
    lit,
    regexp_extract,
    to_date,
    trunc,
)

from ratelake.analytics.deliveries import find_schema_violations, profile_fields
from ratelake.functions.text import size_or_zero, null_to_empty, null_to_zero
from ratelake.operators.counting import with_row_counts
from ratelake.operators.providers import concat_tin_values
from ratelake.operators.rates import sum_array_sizes
from ratelake.plans import conversion, incremental, loading
from ratelake.plans.appending import AppendableCsvFiles
from ratelake.plans.conversion import (
    PROVIDERS,
    RATES,
    REFERENCES,
    Conversion,
    RateOutput,
    convert_tables,
)
from ratelake.schemas import ITEM_TEXT_COLUMNS
from ratelake.sources import documents
from ratelake.sources.remote import Fetcher, is_remote, recorded_fetcher
from ratelake.sources.tables import split_into_batches, load_table
from ratelake.storage import empty_table, scratch_dir, stage, staging_scope, store


def load_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Fetcher]:
    return load_table(spark, data_dir, "rate_files"), recorded_fetcher(
        load_table(spark, data_dir, "remote_payloads")
    )


def create_scratch_output(spark: SparkSession) -> RateOutput:
    return RateOutput(spark, scratch_dir(spark, "converted"))


def process_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every delivery and return a per-file audit of the output."""
    files, fetcher = load_deliveries(spark, data_dir)
    return conversion.audit_output(
        conversion.convert_files(files, scratch_dir(spark, "converted"), fetcher)
    )


def extract_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider CSV and return its rows: one per NPI in each resolved reference, with group id and TIN."""
    files, fetcher = load_deliveries(spark, data_dir)
    return convert_tables(
        files, create_scratch_output(spark), fetcher, [PROVIDERS]
    ).providers()


def export_resolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write resolved references as nested JSON and count each reference's NPIs by JSON type."""
    files, fetcher = load_deliveries(spark, data_dir)
    output = convert_tables(files, create_scratch_output(spark), fetcher, [REFERENCES])

    def count_tokens_starting_with(char_class: str) -> Column:
        return size_or_zero(
            F.filter(
                "tokens",
                lambda token: coalesce(token, lit("null")).rlike(rf"\A[{char_class}]"),
            )
        )

    return (
        output.references()
        .withColumn("tokens", flatten(array_compact("provider_groups.npi")))
        .select(
            "file_id",
            "provider_group_id",
            size_or_zero("provider_groups").alias("n_groups"),
            count_tokens_starting_with("-0-9").alias("n_number_npis"),
            count_tokens_starting_with('"').alias("n_string_npis"),
            count_tokens_starting_with("n").alias("n_null_npis"),
            concat_tin_values(),
        )
    )


def extract_rates_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rate CSVs partitioned by billing code and return their rows: one per price and referenced group id."""
    return convert_tables(
        load_table(spark, data_dir, "rate_files"),
        create_scratch_output(spark),
        tables=[RATES],
    ).rates()


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both CSV tables to a separate destination without keeping a local copy, then list its contents."""
    files, fetcher = load_deliveries(spark, data_dir)
    published = conversion.convert_files(
        files,
        scratch_dir(spark, "converted"),
        fetcher,
        destination=scratch_dir(spark, "bucket"),
        keep_local=False,
    )
    return conversion.list_contents(published)


def _split_by_quarter(files: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    quarter = trunc(to_date("received_at"), "quarter")
    for (quarter_start,) in sorted(files.select(quarter).distinct().collect()):
        yield quarter_start, files.filter(quarter == quarter_start)


def append_named_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one run per calendar quarter to the per-code CSV files and report file statistics after each run."""
    (files, fetcher), csv_output = load_deliveries(spark, data_dir), AppendableCsvFiles(
        spark, output_dir or scratch_dir(spark, "csv")
    )
    snapshots = empty_table(
        spark,
        "quarter_start date, path string, n_rows long, n_source_files long, max_rate double",
    )
    for quarter_start, batch in _split_by_quarter(files):
        csv_output.append(batch, fetcher)
        with staging_scope():
            file_stats = store(csv_output.contents(), scratch_dir(spark, "contents"))
        snapshots = snapshots.union(file_stats.select(lit(quarter_start), "*"))
    n_previous_rows = lag("n_rows", default=0).over(
        Window.partitionBy("path").orderBy("quarter_start")
    )
    n_added = (col("n_rows") - n_previous_rows).alias("n_added")
    return snapshots.select(
        "quarter_start", "path", "n_rows", n_added, "n_source_files", "max_rate"
    )


def append_rates_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run per calendar quarter to the same output and summarize its rows by billing code."""
    (files, fetcher), output = load_deliveries(spark, data_dir), create_scratch_output(
        spark
    )
    for _, batch in _split_by_quarter(files):
        convert_tables(batch, output, fetcher, append=True)
    run_id = regexp_extract(input_file_name(), f"/([^/]+)/{RATES}/[^/]+/[^/]+$", 1)
    return (
        output.rates()
        .withColumn("run", run_id)
        .groupBy("billing_code")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("run").alias("n_runs"),
            count_distinct("file_id").alias("n_files"),
            F.min("negotiated_rate").alias("min_rate"),
            F.max("negotiated_rate").alias("max_rate"),
        )
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-04-01"
) -> DataFrame:
    """Simulate a failure partway through converting files received on or after ``stop_at``, then resume the run."""
    files, fetcher = load_deliveries(spark, data_dir)
    output = create_scratch_output(spark)
    incremental.resume_conversion(
        files.filter(to_date("received_at") < stop_at), output, 1, fetcher
    )
    Conversion(incremental.pending_files(files, output), fetcher).write(
        output.begin(), [PROVIDERS]
    )

    resumed_output = RateOutput(spark, output.root)
    incremental.resume_conversion(files, resumed_output, 2, fetcher)
    progress = resumed_output.read(incremental.PROGRESS).select(
        "file_id", "attempt", "ok"
    )
    return with_row_counts(
        progress,
        "file_id",
        n_provider_rows=resumed_output.providers(),
        n_rate_rows=resumed_output.rates(),
    )


def upsert_redelivered_files(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert all deliveries in unordered batches and summarize the current delivery for each file name."""
    files, fetcher = load_deliveries(spark, data_dir)
    current_deliveries = incremental.CurrentDeliveries(
        spark, scratch_dir(spark, "current")
    )
    for batch in split_into_batches(files, ["file_id"], n_batches):
        current_deliveries.merge(batch, fetcher)
    return current_deliveries.summary()


def validate_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery can be converted and report the reason for any rejection."""
    shards = documents.split_files(load_table(spark, data_dir, "rate_files"))
    with documents.limit_arrow_batch_size(spark):
        validation_results = stage(
            documents.validate_files(documents.parse_elements(shards)), "validation"
        )
    return validation_results.select("file_id", "ok", "reason")


def locate_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema violations publishers must fix in rejected deliveries, with expected and actual types."""
    return stage(
        find_schema_violations(load_table(spark, data_dir, "rate_files")), "faults"
    )


def profile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each publisher's JSON fields to reveal schema drift and fields that conversion ignores."""
    return profile_fields(load_table(spark, data_dir, "rate_files"))


def shard_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every array element in each readable delivery."""
    return loading.shard_documents(
        load_table(spark, data_dir, "rate_files"), scratch_dir(spark, "sharded")
    )


def quarantine_bad_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the correctly typed elements of readable deliveries, quarantine the rest, and count both."""
    return loading.load_with_quarantine(
        load_table(spark, data_dir, "rate_files"), scratch_dir(spark, "salvaged")
    )


def catalog_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the deliveries and flag byte-identical duplicates."""
    return documents.catalog_files(load_table(spark, data_dir, "rate_files"))


def scan_in_network_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the items of accepted deliveries as a nested table and return each item with its array sizes."""
    items = stage(
        documents.read_documents(load_table(spark, data_dir, "rate_files")).items,
        "items",
    )
    return items.select(
        "file_id",
        "pos",
        *[null_to_empty(name).alias(name) for name in ITEM_TEXT_COLUMNS],
        size_or_zero("negotiated_rates").alias("n_rates"),
        sum_array_sizes("negotiated_prices").alias("n_prices"),
        sum_array_sizes("provider_references").alias("n_ids"),
        sum_array_sizes("provider_groups").alias("n_inline_groups"),
    )


def scan_provider_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider entries of accepted deliveries as published, each flagged as local or remote."""
    return documents.read_documents(
        load_table(spark, data_dir, "rate_files"), items=None
    ).entries.select(
        "file_id",
        col("entry_id").alias("pos"),
        null_to_zero("provider_group_id").alias("provider_group_id"),
        null_to_empty("location").alias("location"),
        is_remote().alias("is_remote"),
        size_or_zero("provider_groups").alias("n_inline_groups"),
    )
