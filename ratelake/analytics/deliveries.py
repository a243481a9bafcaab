"""Schema validation and field profiling for delivered files, covering schema violations and undeclared fields."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    count,
    explode_outer,
    format_string,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ratelake.schemas import NUMBER, SECTION_SCHEMAS, TEXT, WHOLE, record
from ratelake.sources import cutter
from ratelake.sources.documents import (
    UNREADABLE_REASONS,
    split_files,
    get_file_metadata,
    get_readable_elements,
    limit_arrow_batch_size,
    parse_elements,
)
from ratelake.sources.json_values import explode_values, infer_json_type
from ratelake.storage import stage

_JSON_TYPE_NAMES = {TEXT: "string", NUMBER: "number", WHOLE: "integer"}


def _iter_schema_paths(
    data_type: DataType, segments: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Yield the path segments and JSON type of every value in the schema. The type is None if it is not fixed."""
    if isinstance(data_type, StructType):
        yield segments, "object"
        for field in data_type:
            yield from _iter_schema_paths(field.dataType, (*segments, f".{field.name}"))
    elif isinstance(data_type, ArrayType):
        yield segments, "array"
        yield from _iter_schema_paths(data_type.elementType, (*segments, "[]"))
    else:
        yield segments, _JSON_TYPE_NAMES.get(data_type)


def _find_type_mismatches(elements: DataFrame) -> DataFrame:
    """Return values whose ``kind`` differs from ``expected``. Paths match by segment, since keys may contain dots."""
    schema_paths = [
        (section, *entry)
        for section, schema in SECTION_SCHEMAS.items()
        for entry in _iter_schema_paths(schema)
        if entry[1]
    ]
    declared_types = elements.sparkSession.createDataFrame(
        schema_paths, "section string, pattern array<string>, expected string"
    )
    values = explode_values(
        elements,
        numbered=True,
        max_depth=max(len(segments) for _, segments, _ in schema_paths),
    )
    pattern = transform(
        "steps", lambda segment: when(segment.startswith("["), "[]").otherwise(segment)
    )
    actual = col("kind")
    expected = col("expected")
    is_valid = (
        (actual == expected)
        | (actual == "null")
        | ((expected == "integer") & col("is_whole"))
    )
    return (
        values.withColumn("pattern", pattern)
        .join(broadcast(declared_types), ["section", "pattern"])
        .filter(~is_valid)
    )


def find_schema_violations(files: DataFrame) -> DataFrame:
    """Return each file's schema violations, with the JSON ``path`` and the ``expected`` and ``found`` types.

    A file that is not a complete JSON object reports only that violation. In other files, all elements are validated
    with built-in functions, and only those that fail are inspected to locate the invalid values.
    """
    failures = parse_elements(split_files(files)).filter(
        col("outline.defect").isNotNull() | col("mistyped")
    )
    with limit_arrow_batch_size(files.sparkSession):
        staged_failures = stage(
            failures.select("file_id", "section", "pos", "element", "outline"), "flaws"
        )
    type_violations = _find_type_mismatches(
        get_readable_elements(staged_failures)
    ).select(
        "file_id",
        format_string("$.%s[%d]%s", "section", "pos", array_join("steps", "")).alias(
            "path"
        ),
        lit("wrong_type").alias("fault"),
        "expected",
        col("kind").alias("found"),
    )
    is_section = col("key") != ""
    opening_token = col("value")
    structure_violations = (
        get_file_metadata(staged_failures)
        .select("file_id", "defect", explode_outer("misfits"))
        .select(
            "file_id",
            when(is_section, concat(lit("$."), "key")).otherwise("$"),
            when(is_section, concat(lit("bad_"), "key")).otherwise(col("defect")),
            when(is_section, "array").when(opening_token.isNotNull(), "object"),
            infer_json_type(opening_token),
        )
    )
    return files.select("file_id", "file_name").join(
        type_violations.union(structure_violations), "file_id"
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count values and files per publisher, JSON path and type, and flag the paths ``declared`` in the schema.

    Includes every file that contains one complete JSON object, regardless of its sections and types.
    """
    chunks = split_files(files, cutter.cut_values).repartition(
        "file_id", "section", "pos"
    )
    publisher = col("outline.reporting_entity_name").alias("publisher")
    path = concat("section", array_join("steps", "")).alias("path")
    counts = (
        explode_values(
            chunks.select("file_id", "outline.defect", publisher, "section", "element")
        )
        .groupBy("file_id", "defect", "publisher", path, "kind")
        .agg(count("*").alias("n_values"))
    )
    with limit_arrow_batch_size(files.sparkSession):
        counts_by_file = stage(counts, "fields")
    is_readable = col("path").isNull() & (
        col("defect").isNull() | ~col("defect").isin(*UNREADABLE_REASONS)
    )
    document_schema = record(
        **{section: ArrayType(schema) for section, schema in SECTION_SCHEMAS.items()}
    )
    return (
        counts_by_file.dropna(subset="path")
        .drop("publisher")
        .join(
            counts_by_file.filter(is_readable).select("file_id", "publisher"), "file_id"
        )
        .groupBy("publisher", "path", "kind")
        .agg(F.sum("n_values").alias("n_values"), count("*").alias("n_files"))
        .withColumn(
            "declared",
            col("path").isin(
                [
                    "$" + "".join(segments)
                    for segments, _ in _iter_schema_paths(document_schema)
                ]
            ),
        )
    )
