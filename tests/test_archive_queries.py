"""Test queries over archived CSV text against reference results from Python's CSV reader."""

import csv
import io
import re

from ratelake.plans.matching import summarize_rate_files, match_archived_files
from ratelake.queries import archives
from ratelake.schemas import REGISTRY_COLUMNS, REGISTRY_HEADERS
from ratelake.sources.tables import load_tables
from tests import brute_force
from tests.brute_force import table
from tests.support import assert_rows_equal


def parse_csv_records(text):
    return list(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))) or [
        []
    ]


def is_long(text):
    return bool(re.fullmatch(r"-?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def registry_extract_records(data_dir):
    for file in table(data_dir, "registry_files"):
        header, *records = parse_csv_records(file["content"])
        if set(REGISTRY_HEADERS.values()) <= set(header):
            for record in (record for record in records if len(record) == len(header)):
                yield file["file_id"], *(
                    record[header.index(name)] or None
                    for name in REGISTRY_HEADERS.values()
                )


def provider_records(data_dir):
    for file in table(data_dir, "run_csv_files"):
        if file["file_path"] == "provider_references/provider_groups.csv":
            for record in parse_csv_records(file["content"])[1:]:
                if len(record) == 4 and is_long(record[0]):
                    yield file["run_id"], int(record[0]), *(
                        value or None for value in record[1:]
                    )


def parse_valid_rate_lines(content):
    return parse_valid_rate_records(
        line.split(",") for line in content.split("\n")[1:-1]
    )


def parse_valid_rate_records(records):
    for fields in records:
        if (
            len(fields) == 8
            and is_long(fields[0])
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fields[1])
        ):
            yield int(fields[0]), float(fields[1]), *(
                value or None for value in fields[2:]
            )


def code_records(data_dir):
    path = "in_network/in_network_0002M.csv"
    files = [
        file for file in table(data_dir, "run_csv_files") if file["file_path"] == path
    ]
    return [
        (file["run_id"], *rate)
        for file in files
        for rate in parse_valid_rate_lines(file["content"])
    ]


def test_scan_registry_csv(spark, data_dir):
    assert_rows_equal(
        archives.scan_registry_csv(spark, data_dir), registry_extract_records(data_dir)
    )


def test_scan_provider_groups_csv(spark, data_dir):
    assert_rows_equal(
        archives.scan_provider_groups_csv(spark, data_dir), provider_records(data_dir)
    )


def test_scan_rates_for_code(spark, data_dir):
    assert_rows_equal(
        archives.scan_rates_for_code(spark, data_dir), code_records(data_dir)
    )


def test_import_counts_valid_malformed_and_truncated_lines(spark, data_dir):
    expected = []
    for file in table(data_dir, "run_csv_files"):
        if file["file_path"].startswith("in_network/"):
            *complete_lines, partial_line = file["content"].split("\n")[1:] or [""]
            amounts = [rate[1] for rate in parse_valid_rate_lines(file["content"])]
            counts = (
                len(amounts),
                len(complete_lines) - len(amounts),
                int(partial_line != ""),
            )
            expected.append(
                (file["file_id"], file["run_id"], *counts, max(amounts, default=None))
            )
    assert_rows_equal(archives.import_rate_csv(spark, data_dir), expected)


def test_upsert_registry(spark, data_dir):
    existing_records = {
        tuple(row[name] for name in REGISTRY_COLUMNS)
        for row in table(data_dir, "provider_registry")
    }
    received_at = {
        file["file_id"]: file["received_at"]
        for file in table(data_dir, "registry_files")
    }
    updates = {
        record for record in registry_extract_records(data_dir) if record[1] is not None
    }
    latest_file_by_npi = {
        record[1]: record[0]
        for record in sorted(
            updates, key=lambda record: (received_at[record[0]], record[0])
        )
    }
    existing_npis = {record[0] for record in existing_records}
    expected = [
        (*record, "kept", None)
        for record in existing_records
        if record[0] not in latest_file_by_npi
    ] + [
        (*record, "replaced" if record[0] in existing_npis else "added", file_id)
        for file_id, *record in updates
        if latest_file_by_npi[record[0]] == file_id
    ]
    assert_rows_equal(archives.upsert_registry(spark, data_dir), expected)


def compute_expected_file_stats(data_dir, files):
    providers = list(provider_records(data_dir))
    registry = [record[1:] for record in registry_extract_records(data_dir)]
    for file in (file for file in files if file["file_path"].startswith("in_network/")):
        _, records, is_truncated = brute_force.sniff_and_parse_csv(file["content"])
        rates = list(parse_valid_rate_records(records))
        matches = brute_force.matches(
            0,
            rates,
            [row[1:] for row in providers if row[0] == file["run_id"]],
            registry,
        )
        npis, groups, amounts = (
            {match[index] for match in matches} for index in (1, 10, 13)
        )
        counts = (
            len(rates),
            len(records) - len(rates) + is_truncated,
            len(matches),
            len(npis),
            len(groups),
        )
        yield file["file_id"], *counts, max(amounts, default=None)


def test_matching_all_archived_files_accounts_for_every_record(
    spark, data_dir, tmp_path
):
    result = match_archived_files(
        *load_tables(spark, data_dir, "run_csv_files", "registry_files"), str(tmp_path)
    )
    assert_rows_equal(
        summarize_rate_files(result),
        compute_expected_file_stats(data_dir, table(data_dir, "run_csv_files")),
    )


def get_expected_matches(data_dir, registry_records):
    expected = []
    for delivery in brute_force.load_deliveries(data_dir):
        rates = [rate for rate in delivery.rates if rate[2] == "0002M"]
        expected += brute_force.matches(
            delivery.file_id, rates, delivery.providers, registry_records
        )
    assert expected
    return expected
