"""End-to-end CLI tests from input files to the matched CSV, using a synthetic document with hand-computed results."""

import csv
import json

import pytest

from ratelake.cli import main
from ratelake.plans.matching import QUARANTINE_PATH
from ratelake.schemas import REGISTRY_HEADERS
from ratelake.sources.csv_files import read_registry_csv
from tests.support import (
    PAYLOADS_SCHEMA,
    assert_rows_equal,
    make_document,
    gzip_document,
)

DOCUMENT = """{"in_network": [
  {"negotiation_arrangement": "ffs", "billing_code": "0002M", "negotiated_rates": [
    {"provider_references": [1, 3, 4], "negotiated_prices": [
      {"negotiated_rate": 100.5, "negotiated_type": "negotiated", "billing_code_modifier": [null, "a,b"]},
      {"negotiated_rate": 80, "negotiated_type": "percentage"}]}]},
  {"negotiation_arrangement": "bundle", "billing_code": "0450", "negotiated_rates": [
    {"provider_references": [3], "negotiated_prices": [{"negotiated_rate": 1e21, "negotiated_type": "fee schedule"}]}]},
  {"billing_code": "450", "negotiated_rates": [{"provider_references": [null], "negotiated_prices": [{}]}]},
  {"billing_code": "99213", "negotiated_rates": [{"provider_groups": [{"npi": [1]}], "negotiated_prices": [{}]}]}],
"provider_references": [
  {"provider_group_id": 1, "provider_groups": [
    {"npi": [1000000002, "1000000001", null, "null", 1.000000002e9], "tin": {"type": "", "value": "01"}}]},
  {"provider_group_id": 3, "location": "https://rosters.example/3", "provider_groups": [{"npi": [1000000001]}]},
  {"provider_group_id": 4, "location": "https://rosters.example/4"}]}"""
EXPECTED_MATCHES = [
    (npi, rate)
    for npi in ("1000000001", "1000000002", "1000000005")
    for rate in ("80.0", "100.5")
]


def make_rate_document(code, npi):
    return make_document(code) | {
        "provider_references": make_document(npi)["provider_references"]
    }


def write_registry(path, columns, rows, encoding="utf-8"):
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file)
        writer.writerow(REGISTRY_HEADERS.get(name, name) for name in columns)
        writer.writerows(
            [row.get(name) for name in columns] if isinstance(row, dict) else row
            for row in rows
        )


@pytest.fixture
def work(spark, tmp_path):
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put" / "plan 1%.json.gz").write_bytes(gzip_document(DOCUMENT))
    body = '{"provider_group_id": 7, "provider_groups": [{"npi": [1000000005]}]}'
    response = ("https://rosters.example/3", 200, 1, body)
    spark.createDataFrame([response], PAYLOADS_SCHEMA).write.parquet(
        str(tmp_path / "answers")
    )
    write_registry(
        tmp_path / "registry.csv",
        ["other", *REGISTRY_HEADERS],
        [{"npi": npi} for npi, _ in EXPECTED_MATCHES],
    )
    return tmp_path


def run_convert(work_dir, *options):
    paths = [str(work_dir / "in put"), str(work_dir / "out")]
    return main(
        ["convert", *paths, "--recorded-answers", str(work_dir / "answers"), *options]
    )


def test_convert_rejects_invalid_arguments(work):
    assert run_convert(work, "--no-keep-local") == 2
    assert main(["convert", str(work / "missing.json.gz"), str(work / "out")]) == 2
    assert not (work / "out").exists()


def test_registry_columns_are_resolved_from_each_file_header(spark, tmp_path):
    columns = list(REGISTRY_HEADERS)
    quoted_record = {"npi": "01", "zip": "01234", "city": 'A,\n"B"'}
    write_registry(
        tmp_path / "a.csv", columns, [quoted_record, ["1", "2"]], "utf-8-sig"
    )
    write_registry(
        tmp_path / "b.csv",
        [*columns[::-1], "other"],
        [{"npi": "02", "city": " C "}, ["3"] * 11],
    )
    registry_df = read_registry_csv(spark, [str(tmp_path)]).select("npi", "zip", "city")
    assert_rows_equal(registry_df, [("01", "01234", 'A,\n"B"'), ("02", None, " C ")])
    write_registry(tmp_path / "c.csv", columns[1:], [])
    with pytest.raises(ValueError, match="NPI"):
        read_registry_csv(spark, [str(tmp_path)])
