"""Matching jobs that read each supported input type and write the matches as sorted CSV."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_distinct, lit, size

from ratelake.operators.counting import with_row_counts
from ratelake.operators.matching import MATCH_ORDER, match_rates
from ratelake.plans.appending import AppendableCsvFiles
from ratelake.plans.conversion import Conversion, RateOutput
from ratelake.plans.loading import load_registry_extracts
from ratelake.plans.publishing import (
    PROVIDER_FILE,
    document_from_path,
    get_rate_file_name_for_code,
    list_published_files,
)
from ratelake.session import run_together
from ratelake.sinks.commits import OutputFolder
from ratelake.sinks.formats import (
    format_plain_decimal,
    format_six_decimals,
    write_csv,
    write_parquet,
)
from ratelake.sinks.named_files import MAX_NAME_BYTES
from ratelake.sinks.revisions import unrevised
from ratelake.sources import csv_files
from ratelake.sources.csv_records import CsvReadResult
from ratelake.sources.listing import parent_path, require_files
from ratelake.sources.remote import Fetcher
from ratelake.storage import create_text, qualify_path, spread, stage

MATCHES_PATH = "matched_rates"
SUMMARY_PATH = "reports/summary.json"
RATE_FILES_REPORT_PATH = "reports/rate_files"
QUARANTINE_PATH = "reports/quarantine"
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class MatchResult:
    """The matched rows, with their CSV output path, summary statistics and a preview."""

    matches: DataFrame
    path: str
    summary: Row
    preview: list[Row]

    def report(self, table: str) -> DataFrame:
        """Read one of the run's reports, such as ``QUARANTINE_PATH``."""
        return self.matches.sparkSession.read.parquet(
            f"{self.path.removesuffix(MATCHES_PATH)}{table}"
        )


def _commit_matches(
    matches: DataFrame,
    document_key: str,
    output: OutputFolder,
    run_dir: str,
    reports: Sequence[str] = (),
) -> MatchResult:
    """Write and commit a summary and range-partitioned part files, which are sorted when read in file name order.

    If the matches have a ``rate_file`` column, it is the leading sort key.
    """
    matches = stage(matches, "matches")
    sorted_matches = matches.orderBy(
        *{"rate_file"}.intersection(matches.columns), *MATCH_ORDER
    )
    formatted_matches = sorted_matches.withColumn(
        "negotiated_rate", format_plain_decimal(col("negotiated_rate"))
    )
    totals = matches.agg(
        count("*").alias("n_records"),
        count_distinct("npi").alias("n_npis"),
        count_distinct(document_key, "provider_group_id").alias("n_groups"),
    )
    summary, preview, _ = run_together(
        output.spark,
        totals.withColumn("columns", lit(matches.columns)).first,
        partial(sorted_matches.take, PREVIEW_ROWS),
        partial(write_csv, formatted_matches, f"{run_dir}/{MATCHES_PATH}"),
    )
    report = {**summary.asDict(), "first_rows": [row.asDict() for row in preview]}
    create_text(output.spark, f"{run_dir}/{SUMMARY_PATH}", json.dumps(report, indent=2))
    output.commit(run_dir, [MATCHES_PATH, SUMMARY_PATH, *reports])
    return MatchResult(matches, f"{run_dir}/{MATCHES_PATH}", summary, preview)


def match_tables(
    rates: DataFrame,
    members: DataFrame,
    registry: DataFrame,
    document_key: str,
    output_dir: str,
) -> MatchResult:
    """Match the given rate and provider tables, replacing the previous result in ``output_dir``."""
    output = OutputFolder(rates.sparkSession, output_dir)
    return _commit_matches(
        match_rates(rates, members, registry, document_key),
        document_key,
        output,
        output.begin(),
    )


def match_archived_csv(
    run_files: DataFrame, extracts: DataFrame, billing_code: str, output_dir: str
) -> MatchResult:
    """Match rates from CSV files archived in tables, treating each run independently."""
    rates = csv_files.parse_rates_for_code(run_files, billing_code)
    registry = load_registry_extracts(extracts, output_dir)
    return match_tables(
        rates, csv_files.parse_provider_files(run_files), registry, "run_id", output_dir
    )


def _match_records(
    rates: CsvReadResult,
    members: DataFrame,
    skipped_records: DataFrame,
    registry: DataFrame,
    document_key: str,
    output_dir: str,
) -> MatchResult:
    """Match parsed rate files, report per-file load statistics, and quarantine ``skipped_records``."""
    output = OutputFolder(registry.sparkSession, output_dir)
    run_dir = output.begin()
    file_stats = with_row_counts(
        rates.files, "file_id", n_loaded=rates.rows, n_skipped=rates.skipped
    )
    rate_rows = rates.rows.withColumnRenamed("file_id", "rate_file")
    matches, *_ = run_together(
        output.spark,
        partial(match_rates, rate_rows, members, registry, document_key, "rate_file"),
        partial(write_parquet, file_stats, f"{run_dir}/{RATE_FILES_REPORT_PATH}"),
        partial(write_parquet, skipped_records, f"{run_dir}/{QUARANTINE_PATH}"),
    )
    return _commit_matches(
        matches,
        document_key,
        output,
        run_dir,
        [RATE_FILES_REPORT_PATH, QUARANTINE_PATH],
    )


def match_archived_files(
    run_files: DataFrame, extracts: DataFrame, output_dir: str
) -> MatchResult:
    """Match every archived rate file against its run's provider file, regardless of code, delimiter or quoting."""
    rate_files = run_files.filter(col("file_path").startswith(csv_files.RATE_FOLDER))
    rates = csv_files.read_rate_files(spread(rate_files.select("file_id", "content")))
    run_id_lookup = stage(rate_files.select("file_id", "run_id"), "runs")
    rates = rates._replace(rows=rates.rows.join(run_id_lookup, "file_id"))
    members = csv_files.parse_provider_files(run_files)
    registry = load_registry_extracts(extracts, output_dir)
    return _match_records(rates, members, rates.skipped, registry, "run_id", output_dir)


def match_csv_files(
    rate_paths: list[str],
    provider_path: str,
    registry: DataFrame,
    output_dir: str,
    quoted: bool | None = None,
) -> MatchResult:
    """Match rate files against a provider file at arbitrary paths. Quoting is auto-detected unless ``quoted`` is set.

    Multi-document files have a ``file_id`` column that is part of the join key. It is output as ``document_id``, which
    defaults to 0 for single-document files. Raises an error if the provider file is only partially published, or is
    republished while the files are being read.
    """
    spark = registry.sparkSession
    with unrevised(
        require_files(spark, [provider_path]).select(
            parent_path("path").alias("folder")
        )
    ):
        rates, members = run_together(
            spark,
            lambda: csv_files.read_rate_files(
                csv_files.list_csv_files(spark, rate_paths), quoted
            ),
            lambda: csv_files.read_provider_files(
                csv_files.list_csv_files(spark, [provider_path])
            ),
        )
    has_file_id = array_contains("columns", "file_id")
    provider_files = members.files.select(has_file_id).take(2)
    if len(provider_files) > 1:
        raise ValueError(f"{provider_path} is more than one file")
    if mismatched_file := rates.files.filter(
        (size("missing_columns") == 0) & (has_file_id != provider_files[0][0])
    ).first():
        raise ValueError(
            f"only one of {mismatched_file.file_id} and {provider_path} has a file_id column"
        )
    rates, members = (
        result._replace(rows=result.rows.fillna({"document_id": 0}))
        for result in (rates, members)
    )
    skipped_records = rates.skipped.union(members.skipped)
    return _match_records(
        rates, members.rows, skipped_records, registry, "document_id", output_dir
    )


def match_published(
    input_dir: str,
    registry: DataFrame,
    billing_code: str,
    output_dir: str,
    max_name_bytes: int = MAX_NAME_BYTES,
) -> MatchResult:
    """Match one billing code in every ``document`` published to ``input_dir``, each against its own provider file.

    Only that code's rate files and their provider files are read. A code that is absent from all documents yields no
    matches. Raises an error if a document is only partially published or its provider file is missing.
    """
    spark = registry.sparkSession
    document_col = document_from_path("file_id")
    file_names = (
        get_rate_file_name_for_code(spark, billing_code, max_name_bytes),
        PROVIDER_FILE,
    )
    with unrevised(
        spark.range(1).select(lit(qualify_path(spark, input_dir)).alias("folder")),
        glob="*/",
    ):
        listings = run_together(
            spark,
            *[
                partial(list_published_files, spark, input_dir, name)
                for name in file_names
            ],
        )
        rate_files, provider_files = (
            files.withColumn("document", document_col) for files in listings
        )
        if orphan_file := rate_files.join(
            provider_files, "document", "left_anti"
        ).first():
            raise FileNotFoundError(f"no {PROVIDER_FILE} beside {orphan_file.path}")
        required_provider_files = stage(
            provider_files.join(rate_files, "document", "left_semi"), "provider-files"
        )
        rates, members = run_together(
            spark,
            partial(csv_files.read_rate_files, rate_files, quoted=True),
            partial(csv_files.read_provider_files, required_provider_files),
        )
    rates, members = (
        result._replace(rows=result.rows.withColumn("document", document_col))
        for result in (rates, members)
    )
    return _match_records(
        rates,
        members.rows,
        rates.skipped.union(members.skipped),
        registry,
        "document",
        output_dir,
    )


def match_appended_files(
    source: AppendableCsvFiles, registry: DataFrame, billing_code: str, output_dir: str
) -> MatchResult:
    """Match a code's append-only rate file against the shared provider file. Raises if an append is incomplete."""
    if source.is_unfinished():
        raise ValueError(
            f"an append to {source.root} is unfinished: wait for it, or append the same files again"
        )
    return match_csv_files(
        [source.rate_file(billing_code)],
        source.provider_file,
        registry,
        output_dir,
        quoted=True,
    )


def summarize_rate_files(result: MatchResult) -> DataFrame:
    """Return each rate file's loaded, skipped and match counts, and its matches' NPI and group counts and max rate."""
    totals = result.matches.groupBy(col("rate_file").alias("file_id")).agg(
        count("*").alias("n_matches"),
        count_distinct("npi").alias("n_npis"),
        count_distinct("provider_group_id").alias("n_groups"),
        F.max("negotiated_rate").alias("max_rate"),
    )
    file_stats = result.report(RATE_FILES_REPORT_PATH).select(
        "file_id", "n_loaded", "n_skipped"
    )
    return file_stats.join(totals, "file_id", "left").fillna(
        0, ["n_matches", "n_npis", "n_groups"]
    )


def match_run_folder(
    run_dir: str, registry: DataFrame, billing_code: str, output_dir: str
) -> MatchResult:
    """Match a billing code's rate CSV against the provider CSV in the folder of a single-document run."""
    rate_path = f"{run_dir}/{csv_files.RATE_FILE.format(code=billing_code)}"
    return match_csv_files(
        [rate_path],
        f"{run_dir}/{csv_files.PROVIDER_FILE}",
        registry,
        output_dir,
        quoted=False,
    )


def match_converted(
    rate_output: RateOutput, registry: DataFrame, billing_code: str, output_dir: str
) -> MatchResult:
    """Match rates from the output of earlier conversions, reading only the rate files for ``billing_code``."""
    return match_tables(
        rate_output.rates(billing_code),
        rate_output.providers(),
        registry,
        "file_id",
        output_dir,
    )


def match_documents(
    files: DataFrame,
    registry: DataFrame,
    billing_code: str,
    output_dir: str,
    fetcher: Fetcher | None = None,
) -> MatchResult:
    """Match rates directly from gzipped documents. Items with other billing codes are validated but never stored."""
    conversion = Conversion(files, fetcher, billing_code=billing_code)
    output = OutputFolder(files.sparkSession, output_dir)
    run_dir = output.begin()
    conversion.write(run_dir, conversion.reports)
    # Apply the same rounding as the rate files so that direct and file-based matching give the same results.
    rates = conversion.rates.withColumn(
        "negotiated_rate", format_six_decimals(col("negotiated_rate")).cast("double")
    )
    matches = match_rates(rates, conversion.providers, registry, "file_id")
    return _commit_matches(matches, "file_id", output, run_dir, conversion.reports)
