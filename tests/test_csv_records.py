"""Test that split CSV reads match whole-file reads. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from ratelake.schemas import PROVIDER_ROW_SCHEMA, RATE_ROW_SCHEMA, REGISTRY_HEADERS
from ratelake.sources.csv_files import (
    list_csv_files,
    read_provider_files,
    read_rate_files,
    read_registry_files,
)
from ratelake.sources.csv_records import SEPARATORS, Dialect, read_records
from ratelake.sources.line_blocks import LineBlockReader
from tests.brute_force import sniff_and_parse_csv
from tests.support import assert_rows_equal

HEADER = ",".join(RATE_ROW_SCHEMA.names)
COLUMNS = {"a": "a", "b": "b"}
VALUES = [
    "",
    "plain",
    " é ",
    '"',
    'say ""so""',
    "two\nlines",
    "\n\n\n\n" * 9,
    "a,b;c\td|e",
    '",\n"',
    "cr\r\nlf",
]


def to_csv_text(records, **options):
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows(records)
    return buffer.getvalue()


def write_and_list_csv_files(spark, folder, contents_by_name):
    for name, text in contents_by_name.items():
        content = text if isinstance(text, bytes) else text.encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return list_csv_files(spark, [str(folder)]).withColumn(
        "file_id", substring_index("path", "/", -1)
    )


def generate_random_csv_files(rng):
    for index in range(120):
        separator = rng.choice(SEPARATORS)
        records = [
            ["b", "a"],
            *(
                rng.choices(VALUES, k=rng.choice([2, 2, 2, 3]))
                for _ in range(rng.randrange(12))
            ),
        ]
        options = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": rng.choice([csv.QUOTE_ALL, 0, 0]),
        }
        text = to_csv_text(records, delimiter=separator, **options)
        offset = rng.randint(text.index("\n") + 1, len(text))
        yield f"{index}.csv", rng.choice(
            [text, text, text[:offset], f'{text[:offset]}"{text[offset:]}']
        )


@pytest.mark.parametrize(
    "in_storage, split_bytes", [(True, 7), (True, 1 << 20), (False, 5)]
)
def test_detects_dialect_for_any_split_size(spark, tmp_path, in_storage, split_bytes):
    contents_by_name = dict(generate_random_csv_files(random.Random(split_bytes))) | {
        "empty.csv": "",
        "header.csv": "a,b",
    }
    contents_by_name["marked.csv.gz"] = "\ufeff" + to_csv_text(
        [["a", "b"], VALUES[5:7]]
    )
    contents_df = spark.createDataFrame(
        list(contents_by_name.items()), ["file_id", "content"]
    )
    files_df = (
        write_and_list_csv_files(spark, tmp_path, contents_by_name)
        if in_storage
        else contents_df
    )
    result = read_records(
        files_df,
        COLUMNS,
        Dialect(SEPARATORS, None, ends_lines=True),
        split_bytes=split_bytes,
    )
    expected_rows, expected_skipped = [], []
    for name, text in contents_by_name.items():
        header, records, is_truncated = sniff_and_parse_csv(text)
        cause = "field_count" if set(header) == set(COLUMNS) else "missing_column"
        valid_records = [
            dict(zip(header, record))
            for record in records
            if len(record) == 2 and cause == "field_count"
        ]
        expected_rows += [(name, record["a"], record["b"]) for record in valid_records]
        expected_skipped += [(name, cause)] * (len(records) - len(valid_records)) + [
            (name, "cut")
        ] * is_truncated
    assert_rows_equal(result.rows, expected_rows)
    assert_rows_equal(result.skipped.drop("record"), expected_skipped)
    assert result.files.count() == len(contents_by_name)


def test_stray_quote_does_not_shift_later_splits(spark, tmp_path):
    text = (
        "a,b\n"
        + '5\'7" tall,"one\ntwo"\n"x",y"z\nplain,"\n"\n' * 20
        + 'last,"no\nline end"'
    )
    result = read_records(
        write_and_list_csv_files(spark, tmp_path, {"f": text}), COLUMNS, split_bytes=11
    )
    assert_rows_equal(
        result.rows.drop("file_id"), list(csv.reader(io.StringIO(text)))[1:]
    )


@pytest.mark.parametrize(
    "read, headers, numbers",
    [
        (read_registry_files, list(REGISTRY_HEADERS.values()), []),
        (read_provider_files, PROVIDER_ROW_SCHEMA.names, [7]),
        (read_rate_files, RATE_ROW_SCHEMA.names, [7, 1.5]),
    ],
    ids=["registry", "providers", "rates"],
)
def test_single_file_with_multiline_fields_is_read_in_parallel(
    spark, tmp_path, read, headers, numbers
):
    rng = random.Random(2)
    records = [
        [*numbers, *rng.choices(VALUES[1:], k=len(headers) - len(numbers))]
        for _ in range(500)
    ]
    files_df = write_and_list_csv_files(
        spark, tmp_path, {"one.csv": to_csv_text([headers, *records])}
    )
    partition_ids_df = (
        LineBlockReader(files_df, 1000).blocks().select(spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() >= min(spark.sparkContext.defaultParallelism, 10)
    result = read(files_df, split_bytes=1000)
    assert_rows_equal(result.rows.drop("file_id", "document_id"), records)
    assert result.skipped.isEmpty()


def test_skipped_rate_records_are_reported_with_text_and_cause(spark, tmp_path):
    valid_lines = "1,2.0,A,,,,,\n" * 5000
    errors_by_line = {
        "1,2,A,,,,,26,50": "field_count",
        "": "field_count",
        "x,2,A,,,,,": "bad_provider_reference",
    }
    errors_by_line["1,1e3,A,,,,,"] = "bad_negotiated_rate"
    endings = {
        "long": b"x" * 70_000,
        "within a character": "é".encode()[:1],
        "plain": b"",
    }
    contents_by_name = {
        name: f"{HEADER}\n{valid_lines}1,2.0,A,,,,,".encode() + ending
        for name, ending in endings.items()
    }
    contents_by_name["faults"] = "\n".join([HEADER, *errors_by_line, valid_lines])
    result = read_rate_files(
        write_and_list_csv_files(spark, tmp_path, contents_by_name), split_bytes=20_000
    )
    assert_rows_equal(
        result.rows.groupBy("file_id").count(),
        [(name, 5000) for name in contents_by_name],
    )
    truncated_records = [
        (name, "1,2.0,A,,,,," + ending.decode(errors="replace"), "cut")
        for name, ending in endings.items()
    ]
    assert_rows_equal(
        result.skipped,
        truncated_records + [("faults", *error) for error in errors_by_line.items()],
    )


def test_unclosed_quote_is_literal_by_default_and_raises_in_quoted_mode(
    spark, tmp_path
):
    files_df = write_and_list_csv_files(
        spark,
        tmp_path,
        {"rates.csv": f'{HEADER}\n1,2,A,,,,,"80\n' + "1,2,A,,,,,26\n" * 100},
    )
    assert_rows_equal(
        read_rate_files(files_df).rows.groupBy("billing_code_modifier").count(),
        [('"80', 1), ("26", 100)],
    )
    with pytest.raises(ValueError, match="rates.csv has a quote that is never closed"):
        read_rate_files(files_df, quoted=True)


def test_rate_columns_are_resolved_by_name_and_modifier_is_optional(spark, tmp_path):
    text = to_csv_text(
        [RATE_ROW_SCHEMA.names[-2::-1], ["a;b", "", "ffs", "CPT", "0450", "9.50", "3"]],
        delimiter=";",
    )
    result = read_rate_files(write_and_list_csv_files(spark, tmp_path, {"f": text}))
    assert_rows_equal(
        result.rows, [("f", 3, 9.5, "0450", "CPT", "ffs", None, "a;b", None, None)]
    )
