"""Readers for registry extracts and the CSV output of single-document runs.

Each run writes ``provider_references/provider_groups.csv`` as standard CSV and one unquoted
``in_network/in_network_<code>.csv`` per billing code. The ``parse_*`` functions take files archived in a
table, with their text in ``content``: one task splits each file into blocks of records, which are then parsed in
parallel. The ``read_*`` functions resolve columns by header name, split files of any size across tasks, and report
every skipped record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ratelake.functions.evaluation import evaluate_once
from ratelake.schemas import (
    NUMBER,
    PROVIDER_ROW_SCHEMA,
    RATE_ROW_SCHEMA,
    REGISTRY_COLUMNS,
    REGISTRY_HEADERS,
    TEXT,
    WHOLE,
    record,
)
from ratelake.sources.csv_records import (
    SEPARATORS,
    Dialect,
    CsvReadResult,
    read_records,
    unquote,
)
from ratelake.sources.line_blocks import SPLIT_BYTES
from ratelake.sources.listing import require_files
from ratelake.storage import stage

PROVIDER_FILE = "provider_references/provider_groups.csv"
RATE_FOLDER = "in_network/"
RATE_FILE = "in_network/in_network_{code}.csv"
RECORDS_PER_BLOCK = 1000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Matches a full record using only quotes and line feeds. A quote is literal unless it opens a field and is closed.
_QUOTED_LINE = r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|")*+\n?+'
_PLAIN_LINE = r"[^\n]*+\n?+"
_BYTE_ORDER_MARK = "\\A\ufeff"


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def _parse_long(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def _split_record_blocks(
    files: DataFrame, line_pattern: str, *carried: str
) -> DataFrame:
    """Split ``content`` into numbered blocks of records and repartition. Only a file's last block may be smaller."""
    blocks = regexp_extract_all(
        "content", lit(rf"(?:(?!\z){line_pattern}){{1,{RECORDS_PER_BLOCK}}}+"), 0
    )
    return files.select(
        *carried, posexplode(blocks).alias("block", "content")
    ).repartition(*carried, "block")


def _parse_data_records(files: DataFrame, *carried: str) -> DataFrame:
    """Split each record after the header into ``fields``, preserving quotes."""
    records = posexplode(regexp_extract_all("content", lit(_RECORD))).alias(
        "record_no", "record"
    )
    rows = _split_record_blocks(files, _QUOTED_LINE, *carried).select(
        *carried, "block", records
    )
    return rows.filter("block > 0 OR record_no > 0").select(
        *carried, evaluate_once(_split_fields(col("record"))).alias("fields")
    )


def _with_header(files: DataFrame) -> DataFrame:
    header = transform(_split_fields(regexp_extract("content", _RECORD, 1)), unquote)
    return (
        files.withColumn("content", regexp_replace("content", _BYTE_ORDER_MARK, ""))
        .withColumn("header", header)
        .withColumn(
            "missing_headers",
            array_except(lit(list(REGISTRY_HEADERS.values())), "header"),
        )
    )


def incomplete_extracts(files: DataFrame) -> DataFrame:
    """Return the registry extracts that lack required columns, with their missing headers."""
    return (
        _with_header(files)
        .filter(size("missing_headers") > 0)
        .select("file_id", "missing_headers")
    )


def parse_registry_extracts(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and the registry columns, resolved from each file's header. Empty fields become null."""
    column_indices = array(
        *[
            array_position("header", header).cast("int") - 1
            for header in REGISTRY_HEADERS.values()
        ]
    )
    valid_files = _with_header(files).filter(size("missing_headers") == 0)
    layouts = valid_files.withColumns(
        {"places": column_indices, "width": size("header")}
    )
    values = [
        _null_if_empty(unquote(get("fields", col("places")[index]))).alias(name)
        for index, name in enumerate(REGISTRY_COLUMNS)
    ]
    records = _parse_data_records(layouts, "file_id", "places", "width")
    return records.filter(size("fields") == col("width")).select("file_id", *values)


def parse_provider_files(run_files: DataFrame) -> DataFrame:
    """Parse each run's provider rows, skipping records that do not have four fields and a 64-bit integer ID."""
    group_id, *string_cols = (
        _null_if_empty(unquote(get("fields", index)))
        for index in range(len(PROVIDER_ROW_SCHEMA))
    )
    return (
        _parse_data_records(
            run_files.filter(col("file_path") == PROVIDER_FILE), "run_id"
        )
        .filter(size("fields") == len(PROVIDER_ROW_SCHEMA))
        .select("run_id", _parse_long(group_id), *string_cols)
        .toDF("run_id", *PROVIDER_ROW_SCHEMA.names)
        .filter(col("provider_group_id").isNotNull())
    )


def _cast_rate_lines(lines: DataFrame) -> DataFrame:
    reference, amount, *string_cols = (
        get("fields", index) for index in range(len(RATE_ROW_SCHEMA))
    )
    values = [
        _parse_long(reference),
        _parse_decimal(amount),
        *map(_null_if_empty, string_cols),
    ]
    is_valid = (
        (size("fields") == len(RATE_ROW_SCHEMA))
        & col("provider_reference").isNotNull()
        & col("negotiated_rate").isNotNull()
    )
    return (
        lines.withColumn("fields", evaluate_once(split("line", ",")))
        .withColumns(dict(zip(RATE_ROW_SCHEMA.names, values)))
        .withColumn(
            "line_class",
            when(col("is_cut"), "cut").when(is_valid, "loaded").otherwise("malformed"),
        )
        .drop("fields", "is_cut")
    )


def parse_rate_lines(run_files: DataFrame) -> DataFrame:
    """Parse each rate data ``line`` and set ``line_class`` to ``loaded``, ``malformed`` or ``cut`` (truncated)."""
    is_last = col("pos") == col("n_lines") - 1
    lines = (
        _split_record_blocks(
            run_files.filter(col("file_path").startswith(RATE_FOLDER)),
            _PLAIN_LINE,
            "file_id",
            "run_id",
        )
        .withColumn("lines", split("content", "\n"))
        .withColumn("n_lines", size("lines"))
        .select(
            "file_id",
            "run_id",
            "block",
            "n_lines",
            posexplode("lines").alias("pos", "line"),
        )
        .withColumn("line_no", col("block") * RECORDS_PER_BLOCK + col("pos"))
        .filter((col("line_no") > 0) & ~(is_last & (col("line") == "")))
        .select("file_id", "run_id", "line_no", "line", is_last.alias("is_cut"))
    )
    return _cast_rate_lines(lines)


def parse_rates_for_code(run_files: DataFrame, billing_code: str) -> DataFrame:
    """Return the valid rates for one billing code. The path filter is pushed down, so no other file is parsed."""
    lines = parse_rate_lines(
        run_files.filter(col("file_path") == RATE_FILE.format(code=billing_code))
    )
    return lines.filter(col("line_class") == "loaded").select(
        "run_id", *RATE_ROW_SCHEMA.names
    )


def list_csv_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Expand paths, directories or globs into a files table for the ``read_*`` functions. ``file_id`` is the path."""
    return stage(
        require_files(spark, paths).withColumn("file_id", col("path")), "csv-files"
    )


def read_registry_files(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> CsvReadResult:
    """Read the registry columns from standard CSV files. Raise ``ValueError`` if a file is missing any of them."""
    schema = record(**dict.fromkeys(REGISTRY_COLUMNS, TEXT))
    return _require_headers(
        _read_typed(files, schema, REGISTRY_HEADERS, Dialect(), split_bytes)
    )


def read_registry_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return only the valid records from :func:`read_registry_files`."""
    return read_registry_files(list_csv_files(spark, paths)).rows.drop("file_id")


def read_provider_files(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> CsvReadResult:
    """Read provider rows from standard CSV. ``document_id`` is the CSV's own ``file_id`` column, or null if absent."""
    return _require_headers(
        _read_document_rows(
            files, PROVIDER_ROW_SCHEMA, Dialect(SEPARATORS), split_bytes
        )
    )


def read_rate_files(
    files: DataFrame, quoted: bool | None = None, split_bytes: int = SPLIT_BYTES
) -> CsvReadResult:
    """Read rate rows with an optional ``document_id``. Detect each file's separator and, by default, its quoting."""
    return _read_document_rows(
        files,
        RATE_ROW_SCHEMA,
        Dialect(SEPARATORS, quoted, ends_lines=True),
        split_bytes,
    )


def _read_document_rows(
    files: DataFrame, row: StructType, dialect: Dialect, split_bytes: int
) -> CsvReadResult:
    headers = {name: name for name in row.names} | {"document_id": "file_id"}
    return _read_typed(
        files,
        StructType(list(row)).add("document_id", WHOLE),
        headers,
        dialect,
        split_bytes,
    )


def _read_typed(
    files: DataFrame,
    row: StructType,
    headers: Mapping[str, str],
    dialect: Dialect,
    split_bytes: int,
) -> CsvReadResult:
    """Read typed records, with empty strings as null. Records with invalid numbers are skipped as ``bad_<column>``."""
    parsers = {TEXT: _null_if_empty, WHOLE: _parse_long, NUMBER: _parse_decimal}
    values = {field.name: parsers[field.dataType](col(field.name)) for field in row}
    numeric_cols = [field.name for field in row if field.dataType != TEXT]
    cast_errors = [
        when(isnotnull(name) & values[name].isNull(), f"bad_{headers[name]}")
        for name in numeric_cols
    ]
    optional = ("billing_code_modifier", "document_id")
    records = read_records(
        files,
        headers,
        dialect,
        optional,
        coalesce(*cast_errors) if cast_errors else None,
        split_bytes,
    )
    return records._replace(rows=records.rows.withColumns(values))


def _require_headers(records: CsvReadResult) -> CsvReadResult:
    if file := records.files.filter(size("missing_columns") > 0).first():
        raise ValueError(f"{file.file_id} lacks the columns {file.missing_columns}")
    return records
