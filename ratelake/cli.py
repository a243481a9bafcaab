"""Command line: convert and publish rate documents, and match them to a provider registry."""

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, left, lit, size

from ratelake.analytics.deliveries import find_schema_violations
from ratelake.plans import conversion, matching, publishing
from ratelake.plans.appending import AppendableCsvFiles
from ratelake.session import build_session
from ratelake.sinks.commits import OutputFolder
from ratelake.sinks.named_files import MAX_NAME_BYTES
from ratelake.sources.csv_files import (
    PROVIDER_FILE,
    list_csv_files,
    read_registry_files,
)
from ratelake.sources.deadlines import (
    DocumentFetcher,
    LiveDocumentFetcher,
    RecordedDocumentFetcher,
)
from ratelake.sources.documents import list_documents, stream_documents
from ratelake.sources.remote import (
    OVERALL_TIMEOUT_S,
    Fetcher,
    live_fetcher,
    recorded_fetcher,
)
from ratelake.storage import exists, staging_scope, store
from ratelake.streaming.jobs import ingest_files
from ratelake.streaming.replay import run_available

_MAX_DISPLAY_ROWS = 20


def _build_fetcher(
    spark: SparkSession, args: argparse.Namespace
) -> Fetcher | DocumentFetcher:
    payloads = (
        spark.read.parquet(args.recorded_answers) if args.recorded_answers else None
    )
    if args.document_timeout is None:
        return (
            live_fetcher(overall_timeout_s=args.fetch_timeout)
            if payloads is None
            else recorded_fetcher(payloads)
        )
    if payloads is None:
        return LiveDocumentFetcher(deadline_s=args.document_timeout)
    return RecordedDocumentFetcher(payloads, deadline_s=args.document_timeout)


def _get_rate_filters(args: argparse.Namespace) -> dict[str, bool]:
    return {"only_ffs": args.only_ffs, "only_dollars": args.only_dollars}


def _report_last_run(output: OutputFolder) -> int:
    """Print what the last run converted, rejected and renamed, and return the exit status."""
    report_paths = [
        output.paths(table)[-1]
        for table in (conversion.FILES, conversion.FAILED_FETCHES)
    ]
    files, failed_fetches = map(output.spark.read.parquet, report_paths)
    n_accepted, n_rejected, n_items = files.agg(
        count_if("ok"), count("reason"), F.sum("n_items")
    ).first()
    print("Reports:", *report_paths)
    print(
        f"{n_accepted} files converted ({n_items} items), {n_rejected} rejected, {failed_fetches.count()} fetches failed"
    )
    for file in files.filter(~col("ok")).orderBy("path").take(_MAX_DISPLAY_ROWS):
        location = (
            f", first bad element {file.bad_section}[{file.bad_pos}]"
            if file.bad_section
            else ""
        )
        print(f"Rejected {file.path}: {file.reason}{location}", file=sys.stderr)
    for path in output.paths(conversion.RENAMED_CODES)[-1:]:
        if n_renamed := output.spark.read.parquet(path).count():
            print(
                f"{n_renamed} codes are too long for a file name and were renamed: {path}",
                file=sys.stderr,
            )
    return 1 if n_rejected else 0


def _convert(spark: SparkSession, args: argparse.Namespace) -> int:
    conversion.convert_paths(
        spark,
        args.inputs,
        args.output_dir,
        fetcher=_build_fetcher(spark, args),
        append=args.append,
        destination=args.destination,
        prefix=args.prefix,
        keep_local=args.keep_local,
        **_get_rate_filters(args),
    )
    return _report_last_run(OutputFolder(spark, args.output_dir))


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    converted = conversion.Conversion(
        list_documents(spark, args.inputs),
        _build_fetcher(spark, args),
        **_get_rate_filters(args),
    )
    folder = conversion.under_prefix(args.destination, args.prefix)
    return _report_last_run(converted.publish_by_name(folder, args.max_name_bytes))


def _append(spark: SparkSession, args: argparse.Namespace) -> int:
    csv_output = AppendableCsvFiles(spark, args.output_dir, args.max_name_bytes)
    csv_output.append(
        list_documents(spark, args.inputs),
        _build_fetcher(spark, args),
        **_get_rate_filters(args),
    )
    return _report_last_run(csv_output.runs)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    violations = store(
        find_schema_violations(list_documents(spark, args.inputs)), args.report_dir
    )
    n_violations = violations.count()
    print(f"{n_violations} faults: {args.report_dir}")
    for row in violations.orderBy("file_name", "path").take(_MAX_DISPLAY_ROWS):
        type_details = (
            f", expected {row.expected}, found {row.found}" if row.expected else ""
        )
        print(f"{row.file_name} {row.path}: {row.fault}{type_details}")
    return 1 if n_violations else 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    document_stream = stream_documents(spark, args.landing_dir)
    output = conversion.RateOutput(spark, args.output_dir)
    run_available(
        ingest_files(document_stream, output, _build_fetcher(spark, args)),
        args.checkpoint,
    )
    print(f"{output.root} holds {len(output.paths(conversion.FILES))} runs")
    return 0


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    records = read_registry_files(list_csv_files(spark, args.registry))
    _warn_skipped_records(records.skipped)
    return records.rows


def _warn_skipped_records(skipped: DataFrame) -> None:
    if n_skipped := skipped.count():
        print(f"{n_skipped} records were skipped", file=sys.stderr)
        causes = skipped.groupBy("file_id", "cause").agg(
            count("*").alias("n"), F.min(left("record", lit(80)))
        )
        for path, cause, n_records, example in causes.orderBy(
            desc("n"), "file_id", "cause"
        ).take(_MAX_DISPLAY_ROWS):
            print(f"{path}: {n_records} {cause}, such as {example!r}", file=sys.stderr)


def _match(spark: SparkSession, args: argparse.Namespace) -> int:
    """Detect the folder's output layout and run the corresponding match."""
    folder = args.converted_dir
    match_args = (_load_registry(spark, args), args.billing_code, args.output_dir)
    rate_output = conversion.RateOutput(spark, folder)
    csv_output = AppendableCsvFiles(spark, folder, args.max_name_bytes)
    if rate_output.paths(conversion.RATES):
        return _show_result(matching.match_converted(rate_output, *match_args))
    if csv_output.is_unfinished() or (
        exists(spark, csv_output.runs.root) and exists(spark, csv_output.provider_file)
    ):
        return _show_result_with_read_errors(
            matching.match_appended_files(csv_output, *match_args)
        )
    if exists(spark, f"{folder}/{PROVIDER_FILE}"):
        return _show_result_with_read_errors(
            matching.match_run_folder(folder, *match_args)
        )
    if publishing.list_published_files(
        spark, folder, publishing.PROVIDER_FILE
    ).isEmpty():
        raise FileNotFoundError(
            f"{folder} holds no output of convert, append or publish"
        )
    return _show_result_with_read_errors(
        matching.match_published(folder, *match_args, args.max_name_bytes)
    )


def _match_files(spark: SparkSession, args: argparse.Namespace) -> int:
    inputs = args.rate_files, args.provider_file, _load_registry(spark, args)
    return _show_result_with_read_errors(
        matching.match_csv_files(*inputs, args.output_dir, args.quoted)
    )


def _show_result_with_read_errors(result: matching.MatchResult) -> int:
    _show_result(result)
    _warn_skipped_records(result.report(matching.QUARANTINE_PATH))
    rejected_files = (
        result.report(matching.RATE_FILES_REPORT_PATH)
        .filter(size("missing_columns") > 0)
        .take(_MAX_DISPLAY_ROWS)
    )
    for file in rejected_files:
        print(
            f"Rejected {file.file_id}: it lacks the columns {file.missing_columns}",
            file=sys.stderr,
        )
    return 1 if rejected_files else 0


def _show_result(result: matching.MatchResult) -> int:
    summary = result.summary
    print(
        f"{summary.n_records} matches, {summary.n_npis} providers, {summary.n_groups} groups: {result.path}"
    )
    for row in [summary.columns, *result.preview]:
        print("\t".join("" if value is None else str(value) for value in row))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratelake", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)
    bool_action = argparse.BooleanOptionalAction

    convert = subparsers.add_parser(
        "convert", help="turn gzipped rate documents into provider and rate files"
    )
    convert.set_defaults(run=_convert)
    publish = subparsers.add_parser(
        "publish", help="write each document's CSV files under predictable names"
    )
    publish.set_defaults(run=_publish)
    append = subparsers.add_parser(
        "append", help="add documents to one growing CSV file per billing code"
    )
    append.set_defaults(run=_append)
    check = subparsers.add_parser(
        "check", help="list every fault for which documents would be rejected"
    )
    check.set_defaults(run=_check)
    for command in (convert, publish, append, check):
        command.add_argument("inputs", nargs="+", help="files, folders or globs")
    publish.add_argument("destination", help="a folder or store, such as s3a://bucket")
    check.add_argument("report_dir", help="new folder for the Parquet report")
    convert.add_argument("output_dir")
    append.add_argument("output_dir")
    convert.add_argument(
        "--append",
        action="store_true",
        help="add to earlier runs instead of replacing them",
    )
    convert.add_argument(
        "--destination",
        help="also publish the CSV tables to this store, such as s3a://bucket",
    )
    convert.add_argument(
        "--keep-local",
        action=bool_action,
        default=True,
        help="write the CSV tables to output_dir",
    )
    for command in (convert, publish):
        command.add_argument(
            "--prefix",
            default=conversion.DEFAULT_PREFIX,
            help="folder within the destination",
        )
    for command in (convert, publish, append):
        command.add_argument(
            "--only-ffs", action="store_true", help="leave out bundles and capitation"
        )
        command.add_argument(
            "--only-dollars",
            action="store_true",
            help="keep only negotiated and fee-schedule prices",
        )

    ingest = subparsers.add_parser(
        "ingest", help="append the documents that have landed since the last call"
    )
    ingest.set_defaults(run=_ingest)
    ingest.add_argument("landing_dir")
    ingest.add_argument("output_dir")
    ingest.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    for command in (convert, publish, append, ingest):
        timeout_group = command.add_mutually_exclusive_group()
        timeout_group.add_argument(
            "--fetch-timeout",
            type=float,
            default=OVERALL_TIMEOUT_S,
            help="seconds for all fetches",
        )
        timeout_group.add_argument(
            "--document-timeout",
            type=float,
            help="seconds for each document, which then fails alone",
        )
        command.add_argument(
            "--recorded-answers",
            help="Parquet table that answers URLs in place of the network",
        )

    match = subparsers.add_parser(
        "match", help="list what each registry provider is paid for one billing code"
    )
    match.set_defaults(run=_match)
    match.add_argument(
        "converted_dir",
        help="output of convert or append, a published prefix, or per-code CSV files",
    )
    match.add_argument("billing_code")
    for command in (publish, append, match):
        command.add_argument(
            "--max-name-bytes",
            type=int,
            default=MAX_NAME_BYTES,
            help="the store's limit on a name",
        )
    match_files = subparsers.add_parser(
        "match-files", help="match rate CSVs of any dialect and their provider CSV"
    )
    match_files.set_defaults(run=_match_files)
    match_files.add_argument("rate_files", nargs="+", help="files, folders or globs")
    match_files.add_argument("provider_file")
    match_files.add_argument(
        "--quoted",
        action=bool_action,
        help="whether quotes quote; by default found per file",
    )
    for command in (match, match_files):
        command.add_argument("output_dir")
        command.add_argument(
            "--registry", nargs="+", required=True, help="provider registry CSV files"
        )
    return parser


@staging_scope()
def main(argv: list[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if some files were rejected, or 2 if the job could not start."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"ratelake: {error}", file=sys.stderr)
        return 2
