"""Test that archived CSV parsing is independent of block size. All files, including malformed ones, are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from ratelake.schemas import PROVIDER_ROW_SCHEMA, RATE_ROW_SCHEMA, REGISTRY_HEADERS
from ratelake.sources import csv_files
from tests.support import assert_rows_equal, collect_rows
from tests.test_csv_records import VALUES, to_csv_text

RATE_FILE = csv_files.RATE_FILE.format(code="A")


def create_archive_df(spark, path, *texts):
    rows = [(index, index, path, text) for index, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "file_id long, run_id long, file_path string, content string"
    )


@pytest.mark.parametrize(
    "parse, path, headers, numbers, values",
    [
        (
            csv_files.parse_registry_extracts,
            "registry.csv",
            list(REGISTRY_HEADERS.values()),
            [],
            VALUES,
        ),
        (
            csv_files.parse_provider_files,
            csv_files.PROVIDER_FILE,
            PROVIDER_ROW_SCHEMA.names,
            [7],
            VALUES,
        ),
        (
            lambda files_df: csv_files.parse_rates_for_code(files_df, "A"),
            RATE_FILE,
            RATE_ROW_SCHEMA.names,
            [7, 1.5],
            VALUES[:3],
        ),
    ],
    ids=["registry", "providers", "rates"],
)
def test_single_archived_file_is_parsed_in_parallel(
    spark, parse, path, headers, numbers, values
):
    rng = random.Random(5)
    n_text_columns = len(headers) - len(numbers)
    text_rows = (rng.choices(values, k=n_text_columns) for _ in range(12_000))
    records = [
        [*numbers, *(text + rng.randbytes(8).hex() for text in fields)]
        for fields in text_rows
    ]
    parsed_df = parse(
        create_archive_df(
            spark, path, to_csv_text([headers, *records], lineterminator="\n")
        )
    )
    assert_rows_equal(parsed_df, [(0, *record) for record in records])
    assert parsed_df.select(spark_partition_id()).distinct().count() >= min(
        spark.sparkContext.defaultParallelism, 3
    )


@pytest.mark.parametrize("n_records", [1, 3])
def test_stray_and_unclosed_quotes_do_not_shift_block_boundaries(
    spark, monkeypatch, n_records
):
    rng = random.Random(n_records)
    fragments = [
        "1,a,b,c\n",
        "2,a,b,c\r\n",
        "3,",
        "4,a,b,",
        ",",
        '"',
        '""',
        ',"x\ny"',
        "\n",
        "\r",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    files_df = create_archive_df(spark, csv_files.PROVIDER_FILE, None, *texts)
    single_block_rows = collect_rows(csv_files.parse_provider_files(files_df))
    monkeypatch.setattr(csv_files, "RECORDS_PER_BLOCK", n_records)
    assert len(single_block_rows) > 500
    assert_rows_equal(csv_files.parse_provider_files(files_df), single_block_rows)


@pytest.mark.parametrize("n_records", [1, 2, 1000])
def test_rate_line_numbers_and_classes_are_preserved_across_blocks(
    spark, monkeypatch, n_records
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_BLOCK", n_records)
    lines = [
        ('1,2,A,,,,,"80', "loaded"),
        ("", "malformed"),
        ('1,2,A,,,,,80"', "loaded"),
        ("1,2,A,,,,,2", "cut"),
    ]
    files_df = create_archive_df(
        spark,
        RATE_FILE,
        "\n".join(["header", *dict(lines)]),
        "header\n",
        "header",
        "",
        None,
    )
    parsed_df = csv_files.parse_rate_lines(files_df).select(
        "line_no", "line", "line_class"
    )
    assert_rows_equal(
        parsed_df, [(line_no, *line) for line_no, line in enumerate(lines, 1)]
    )
