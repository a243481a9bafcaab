"""Parallel CSV reader that handles files of any size and reports every skipped record.

Quoted values may contain line breaks, so a task that starts mid-file cannot locate record boundaries. Spark's reader
therefore reads a multiline file in a single task, and it silently drops malformed records. This one uses two passes:

1. Compute each block's final quote state for both possible initial states (outside and inside quotes). A window
   over these few flags resolves the actual state of every block and detects whether the file uses standard quoting.
2. Split each block into records. Only the few records that span block boundaries are shuffled.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_position,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from ratelake.functions.evaluation import evaluate_once
from ratelake.sources.line_blocks import SPLIT_BYTES, LineBlockReader
from ratelake.storage import stage

SEPARATORS = ",;\t|"
_MAX_BROADCAST_FILES = 50_000

# Commas are placeholders for the separator. Possessive quantifiers keep matching linear and avoid stack overflows.
_OPENED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPENED}"?+)?+[^,\n]*+'
_RECORD = rf"(?!\z){_FIELD}(?:[,]{_FIELD})*+\n?"
_CLOSED_FIELDS = rf'\A(?:(?:{_OPENED}"|(?!"))[^,\n]*+[,\n])*+\z'
_STANDARD_FIELDS = (
    rf'\A(?:(?:{_OPENED}"(?:\r(?=\n))?+|[^",\n]*+)[,\n])*+(?:{_OPENED})?+\z'
)


@dataclass(frozen=True)
class Dialect:
    """CSV format options. A file's separator is whichever of ``separators`` occurs most often in its header.

    If ``quoted`` is None, quoting is enabled only when all of a file's double quotes are valid standard CSV; otherwise
    all are treated as literals. If it is True, an unclosed quoted field fails the job.
    If ``ends_lines`` is set, text after the last line feed is treated as a truncated record.
    """

    separators: str = ","
    quoted: bool | None = True
    ends_lines: bool = False


class CsvReadResult(NamedTuple):
    """Valid ``rows``, ``skipped`` records with their ``cause``, and dialects in ``files``, all keyed by ``file_id``."""

    rows: DataFrame
    skipped: DataFrame
    files: DataFrame


def unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def read_records(
    files: DataFrame,
    headers: Mapping[str, str],
    dialect: Dialect = Dialect(),
    optional: Collection[str] = (),
    validation_error: Column | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> CsvReadResult:
    """Read each of ``headers`` as a string column, resolved by name in each file's header. Lines end in LF or CRLF.

    Empty fields are ''; missing ``optional`` columns are null. A record is skipped if it is truncated (``cut``), its
    file lacks a required column (``missing_column``), its field count differs from the header's (``field_count``), or
    ``validation_error``, an expression over its columns, returns a non-null cause.
    """
    reader = LineBlockReader(files, split_bytes)
    quote_states = stage(_scan_quote_state(reader, dialect), "csv-survey")
    if dialect.quoted and (unclosed := quote_states.filter("is_unclosed").first()):
        raise ValueError(f"{unclosed.file_id} has a quote that is never closed")
    layouts = _resolve_column_layouts(
        quote_states.filter("block = 0"), headers, optional
    )
    boundary_states = quote_states.filter("is_quoted").select(
        "file_id", "block", "starts_open", "ends_open"
    )
    blocks = _join_file_metadata(_read_complete_lines(reader, dialect), layouts).join(
        boundary_states, ["file_id", "block"], "left"
    )

    def parse_records(segments: DataFrame) -> DataFrame:
        values = {
            name: _parse_field(get("fields", col("places")[index]))
            for index, name in enumerate(headers)
        }
        cause = (
            when(~col("piece").endswith("\n"), "cut")
            .when(size("missing_columns") > 0, "missing_column")
            .when(size("fields") != col("width"), "field_count")
            .otherwise(validation_error)
        )
        records = segments.withColumn("record", _strip_line_ending(col("piece")))
        return (
            records.withColumn("fields", evaluate_once(_split_fields("record")))
            .withColumns(values)
            .withColumn("cause", cause)
        )

    output_cols = [
        *headers,
        "cause",
        when(isnotnull("cause"), col("record")).alias("record"),
    ]
    fragment = when(
        col("is_fragment"), struct("block", "pos", "continues", "piece")
    ).alias("fragment")
    segments = stage(
        parse_records(_split_blocks(blocks.fillna(False))).select(
            "file_id", *output_cols, fragment
        ),
        "csv-records",
    )
    merged_records = parse_records(
        _merge_fragments(segments.filter(isnotnull("fragment.block"))).join(
            layouts, "file_id"
        )
    )
    records = segments.filter(isnull("fragment.block")).drop("fragment")
    records = records.union(
        stage(merged_records.select("file_id", *output_cols), "csv-mended")
    )
    return CsvReadResult(
        records.filter(isnull("cause")).drop("cause", "record"),
        records.filter(isnotnull("cause")).select("file_id", "record", "cause"),
        layouts.select(
            "file_id", "separator", "is_quoted", "columns", "missing_columns"
        ),
    )


def _build_separator_pattern(template: str) -> Column:
    return call_function("concat_ws", col("separator"), *map(lit, template.split(",")))


def _join_file_metadata(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Join with an explicit strategy hint, since the optimizer estimates the size of ``blocks`` from the path list."""
    return blocks.join(
        files.hint("broadcast" if files.count() <= _MAX_BROADCAST_FILES else "merge"),
        "file_id",
    )


def _read_complete_lines(reader: LineBlockReader, dialect: Dialect) -> DataFrame:
    """Return blocks whose ``text`` ends with a line feed, with any truncated trailing record in ``rest``."""
    text, remainder = col("text"), col("rest")
    has_bom = (col("block") == 0) & text.startswith("\ufeff")
    blocks = reader.blocks().withColumn(
        "text", when(has_bom, substr(text, lit(2))).otherwise(text)
    )
    blocks = blocks.withColumn("rest", nullif(substring_index(text, "\n", -1), lit("")))
    terminated_text = (
        left(text, length(text) - length(remainder))
        if dialect.ends_lines
        else concat(text, lit("\n"))
    )
    terminated_text = when(remainder.isNull(), text).otherwise(terminated_text)
    return blocks.withColumns(
        {"text": terminated_text, "rest": when(lit(dialect.ends_lines), remainder)}
    )


def _with_separator(
    blocks: DataFrame, reader: LineBlockReader, candidates: str
) -> DataFrame:
    if len(candidates) == 1:
        return blocks.withColumn("separator", lit(candidates))
    unquoted = regexp_replace("text", '"[^"]*+"', "")
    counts = array(
        *[regexp_count(unquoted, lit(f"[{candidate}]")) for candidate in candidates]
    )
    most_frequent = substr(
        lit(candidates), array_position(counts, array_max(counts)).cast("int"), lit(1)
    )
    separators = reader.first_lines().select(
        "file_id", most_frequent.alias("separator")
    )
    return _join_file_metadata(blocks, stage(separators, "csv-separators"))


def _scan_quote_state(reader: LineBlockReader, dialect: Dialect) -> DataFrame:
    """First pass: return a row for each file's first block and for every block that starts or ends inside quotes."""
    has_quotes = col("text").contains('"') & lit(dialect.quoted is not False)

    def compute_transition(text: Column, starts_open: bool) -> Column:
        ends_open = when(
            has_quotes, ~rlike(text, _build_separator_pattern(_CLOSED_FIELDS))
        ).otherwise(starts_open)
        is_standard = (
            lit(dialect.quoted is not None)
            | ~has_quotes
            | rlike(text, _build_separator_pattern(_STANDARD_FIELDS))
        )
        return struct(
            ends_open.cast("int").alias("ends_open"), is_standard.alias("is_standard")
        )

    transitions = _with_separator(
        _read_complete_lines(reader, dialect), reader, dialect.separators
    ).select(
        "file_id",
        "block",
        "separator",
        when(
            col("block") == 0, regexp_substr("text", _build_separator_pattern(_RECORD))
        ).alias("header"),
        compute_transition(col("text"), False).alias("outside"),
        compute_transition(concat(lit('"'), "text"), True).alias("inside"),
    )
    # A block preserves or toggles the state depending on quote parity. A non-standard quote may force a fixed state.
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block")
    outside = col("outside.ends_open")
    inside = col("inside.ends_open")
    last_reset = last(
        when(outside == inside, outside + col("n_flips")), ignorenulls=True
    ).over(running_window)
    is_standard = when(col("starts_open"), col("inside")).otherwise(col("outside"))[
        "is_standard"
    ]
    has_valid_quoting = bool_and(is_standard).over(file_window) & ~col("is_unclosed")
    return (
        transitions.withColumn(
            "n_flips", count_if(outside > inside).over(running_window)
        )
        .withColumn(
            "ends_open", (coalesce(last_reset, lit(0)) + col("n_flips")) % 2 == 1
        )
        .withColumn("starts_open", lag("ends_open", default=False).over(running_window))
        .withColumn("is_unclosed", max_by("ends_open", "block").over(file_window))
        .withColumn(
            "is_quoted",
            has_valid_quoting if dialect.quoted is None else lit(dialect.quoted),
        )
        .filter("block = 0 OR starts_open OR ends_open")
        .drop("outside", "inside", "n_flips")
    )


def _resolve_column_layouts(
    first_blocks: DataFrame, headers: Mapping[str, str], optional: Collection[str]
) -> DataFrame:
    """Return each file's field count, the indices of the requested columns, and which are present or missing."""
    first_line = regexp_substr("header", lit(r"[^\n]*+\n"))
    header = coalesce(
        when(col("is_quoted"), col("header")).otherwise(first_line), lit("")
    )
    requested = lit(list(headers.values()))
    required = lit([header for name, header in headers.items() if name not in optional])
    header_rows = first_blocks.withColumn("header", _strip_line_ending(header))
    layouts = header_rows.withColumn(
        "names", transform(_split_fields("header"), _parse_field)
    ).select(
        "file_id",
        "separator",
        "is_quoted",
        size("names").alias("width"),
        transform(
            requested, lambda name: array_position("names", name).cast("int") - 1
        ).alias("places"),
        array_intersect(requested, "names").alias("columns"),
        array_except(required, "names").alias("missing_columns"),
    )
    return stage(layouts, "csv-layouts")


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Second pass: return each record or fragment after the header as a ``piece``, including its line ending."""
    text, pos = col("text"), col("pos")
    requoted_blocks = blocks.withColumn(
        "text", when(col("starts_open"), concat(lit('"'), text)).otherwise(text)
    )
    record_pattern = when(
        col("is_quoted") & text.contains('"'), _build_separator_pattern(_RECORD)
    ).otherwise(r"[^\n]*+\n")
    remainder = when(isnull("rest"), array()).otherwise(array("rest"))
    return (
        requoted_blocks.withColumn(
            "pieces",
            evaluate_once(
                concat(regexp_extract_all(text, record_pattern, 0), remainder)
            ),
        )
        .withColumn("last", size("pieces") - 1)
        .select("*", posexplode("pieces").alias("pos", "piece"))
        .filter((col("block") > 0) | (pos > 0))
        .withColumn("continues", col("starts_open") & (pos == 0))
        .withColumn(
            "is_fragment", col("continues") | (col("ends_open") & (pos == col("last")))
        )
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble each record that spans blocks into one ``piece``, removing the quotes prepended to continuations."""
    record_no = count_if(~col("continues")).over(
        Window.partitionBy("file_id").orderBy("block", "pos")
    )
    text = substr("piece", 1 + col("continues").cast("int")).alias("text")
    sorted_texts = sort_array(collect_list(struct("block", text)))["text"]
    numbered = fragments.select("file_id", "fragment.*").withColumn(
        "record_no", record_no
    )
    return numbered.groupBy("file_id", "record_no").agg(
        concat_ws("", sorted_texts).alias("piece")
    )


def _strip_line_ending(line: Column) -> Column:
    ending_length = (
        when(line.endswith("\r\n"), 2).when(line.endswith("\n"), 1).otherwise(0)
    )
    return left(line, length(line) - ending_length)


def _split_fields(record_col: str) -> Column:
    quoted = regexp_extract_all(
        concat("separator", record_col), _build_separator_pattern(f"[,]({_FIELD})")
    )
    unquoted = split(record_col, concat(lit("\\"), "separator"))
    return when(col("is_quoted") & col(record_col).contains('"'), quoted).otherwise(
        unquoted
    )


def _parse_field(field: Column) -> Column:
    return when(col("is_quoted"), unquote(field)).otherwise(field)
