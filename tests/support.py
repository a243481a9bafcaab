"""Helpers for building inputs and comparing results."""

import csv
import gzip
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb

FILES_SCHEMA = (
    "file_id long, file_name string, received_at timestamp_ntz, content binary"
)
PAYLOADS_SCHEMA = "location string, http_status int, elapsed_ms int, body string"


def connect(data_dir):
    db = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return db


def gzip_document(document):
    return gzip.compress(
        (document if isinstance(document, str) else json.dumps(document)).encode(),
        mtime=0,
    )


def create_files_df(spark, *documents):
    rows = [
        (n, f"{n}.json.gz", datetime(2025, 1, 1), gzip_document(document))
        for n, document in enumerate(documents, 1)
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def make_document(*codes):
    """Build a rate document with one price per code and one provider group that uses the codes as NPIs."""
    rates = [
        {"provider_references": [1], "negotiated_prices": [{"negotiated_rate": 5}]}
    ]
    references = [{"provider_group_id": 1, "provider_groups": [{"npi": list(codes)}]}]
    items = [{"billing_code": code, "negotiated_rates": rates} for code in codes]
    return {"provider_references": references, "in_network": items}


def read_csv_folder(folder):
    """Read all CSV files under a folder with the standard CSV reader and return their records by relative path."""
    records_by_path = {}
    for path in Path(folder).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records_by_path[path.relative_to(folder).as_posix()] = list(
                csv.reader(file)
            )
    return records_by_path


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(df, expected):
    """Assert that the rows match as multisets (in any order, counting duplicates), with a tolerance for floats."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, db, sql):
    cursor = db.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows_equal(df, cursor.fetchall())
