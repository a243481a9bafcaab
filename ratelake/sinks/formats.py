"""Writers and matching readers for the output tables' file formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from ratelake.functions.evaluation import evaluate_once
from ratelake.functions.strict_json import parse_with_schema, typed_value
from ratelake.schemas import (
    PROVIDER_GROUP_SCHEMA,
    PROVIDER_ROW_SCHEMA,
    RATE_ROW_SCHEMA,
    TEXT,
    WHOLE,
    record,
    with_file_id,
)
from ratelake.storage import empty_table, exists

CODE_PARTITION_COLUMN = "code"
REFERENCE_JSON_SCHEMA = record(
    file_id=WHOLE,
    provider_group_id=WHOLE,
    provider_groups=ArrayType(PROVIDER_GROUP_SCHEMA),
)

# Standard CSV. Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def code_partition_value(billing_code: Column) -> Column:
    """Return a billing code's partition value: the code if it is path-safe on all storage systems, else its hash."""
    digest = concat(lit("~"), coalesce(md5(billing_code), lit("null")))
    return when(billing_code.rlike(r"\A[A-Za-z0-9.-]{1,64}\z"), billing_code).otherwise(
        digest
    )


def format_six_decimals(amount: Column) -> Column:
    """Format an amount with six decimal places and no exponent. Use ``format_string`` only on decimal overflow."""
    return coalesce(
        amount.try_cast("decimal(38, 6)").cast("string"), format_string("%.6f", amount)
    )


def format_plain_decimal(amount: Column) -> Column:
    """Format an amount with only the digits needed to round-trip it, and no exponent."""
    shortest = amount.cast("string")
    fixed_point = regexp_replace(format_string("%.330f", amount), r"(?<=\d)0+\z", "")
    return when(shortest.contains("E"), fixed_point).otherwise(shortest)


def csv_header(schema: StructType) -> Column:
    return lit(",".join(schema.names) + "\n")


def csv_line(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as one standard CSV record. The columns must not contain nulls."""

    def quote_field(text: Column) -> Column:
        escaped = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), escaped).otherwise(text)

    fields = [
        quote_field(col(f.name)) if f.dataType == TEXT else col(f.name).cast("string")
        for f in schema
    ]
    return concat(concat_ws(",", *fields), lit("\n"))


def _with_code_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        CODE_PARTITION_COLUMN, code_partition_value(col("billing_code"))
    )


def _add_code_partition_field(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(CODE_PARTITION_COLUMN, TEXT)])


def _filter_by_code(rows: DataFrame, billing_code: str | None) -> DataFrame:
    if billing_code is not None:
        rows = rows.filter(
            col(CODE_PARTITION_COLUMN) == code_partition_value(lit(billing_code))
        )
    return rows.drop(CODE_PARTITION_COLUMN)


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType, header: bool = True
) -> DataFrame:
    """Read :func:`write_csv` output. CSV does not distinguish empty strings from nulls, so both are read as null."""
    if not paths:
        return empty_table(spark, schema)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return reader.csv(paths, schema, header=header)


def read_providers(spark: SparkSession, paths: list[str]) -> DataFrame:
    return read_csv(spark, paths, with_file_id(PROVIDER_ROW_SCHEMA)).fillna("")


def repartition_by_code(rows: DataFrame) -> DataFrame:
    """Add the code partition column and rebalance on it. A rare code stays in one task; a skewed code is split."""
    return _with_code_partition(rows).hint("rebalance", CODE_PARTITION_COLUMN)


def write_rates(partitioned_rates: DataFrame, path: str) -> None:
    """Write rates as CSV partitioned by billing code. The input must come from :func:`repartition_by_code`."""
    formatted_rates = partitioned_rates.withColumn(
        "negotiated_rate", format_six_decimals(col("negotiated_rate"))
    )
    formatted_rates.write.partitionBy(CODE_PARTITION_COLUMN).options(
        **_CSV_OPTIONS
    ).csv(path)


def read_rates(
    spark: SparkSession, paths: list[str], billing_code: str | None = None
) -> DataFrame:
    """Read rate CSVs. If ``billing_code`` is given, list and scan only that code's partitions."""
    if billing_code is not None:
        (partition,) = (
            spark.range(1).select(code_partition_value(lit(billing_code))).first()
        )
        paths = [
            code_dir
            for path in paths
            if exists(spark, code_dir := f"{path}/{CODE_PARTITION_COLUMN}={partition}")
        ]
    return read_csv(spark, paths, with_file_id(RATE_ROW_SCHEMA)).fillna("")


def write_references(references: DataFrame, path: str) -> None:
    """Write nested references as JSON Lines. NPIs are written as raw JSON tokens; empty TIN fields are omitted."""

    def to_json_object(**members: Column) -> Column:
        body = concat_ws(
            ",", *[concat(lit(f'"{key}":'), text) for key, text in members.items()]
        )
        return concat(lit("{"), body, lit("}"))

    def to_json_array(elements: Column) -> Column:
        return concat(lit("["), array_join(elements, ",", "null"), lit("]"))

    def serialize_group(group: Column) -> Column:
        tin = struct(
            *[
                nullif(group["tin"][name], lit("")).alias(name)
                for name in ("type", "value")
            ]
        )
        return to_json_object(
            npi=to_json_array(group["npi"]),
            tin=to_json(tin, {"ignoreNullFields": True}),
        )

    ids = {name: col(name).cast("string") for name in ("file_id", "provider_group_id")}
    groups = to_json_array(transform("provider_groups", serialize_group))
    references.select(
        regexp_replace(to_json_object(**ids, provider_groups=groups), r"[\r\n]", " ")
    ).write.text(path)


def read_references(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read :func:`write_references` output, keeping NPIs as raw JSON tokens."""
    parsed = spark.read.text(paths).select(
        evaluate_once(parse_with_schema(col("value"), REFERENCE_JSON_SCHEMA)).alias(
            "reference"
        )
    )
    return parsed.select(inline(array(typed_value("reference", REFERENCE_JSON_SCHEMA))))


def write_partitioned_by_code(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by billing code and return a DataFrame that reads it back."""
    repartition_by_code(rows).write.partitionBy(CODE_PARTITION_COLUMN).parquet(path)
    return read_by_code(rows.sparkSession, path, rows.schema)


def write_ranges_by_code(
    rows: DataFrame, path: str, sort_columns: tuple[str, ...]
) -> DataFrame:
    """Like :func:`write_partitioned_by_code`, for rows already range-partitioned by ``sort_columns`` per code.

    No shuffle is needed. Each code's rows are sorted when its files are read in file name order.
    """
    sorted_rows = _with_code_partition(rows).sortWithinPartitions(
        CODE_PARTITION_COLUMN, *sort_columns
    )
    sorted_rows.write.partitionBy(CODE_PARTITION_COLUMN).parquet(
        path, compression="zstd"
    )
    return read_by_code(rows.sparkSession, path, rows.schema)


def read_by_code(
    spark: SparkSession, path: str, schema: StructType, billing_code: str | None = None
) -> DataFrame:
    """Read :func:`write_partitioned_by_code` output, optionally pruned to one billing code's partition."""
    return _filter_by_code(
        spark.read.schema(_add_code_partition_field(schema)).parquet(path), billing_code
    )
