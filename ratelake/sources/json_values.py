"""Flatten JSON of any schema, size and depth into one row per value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    sequence,
    size,
    substring,
    try_element_at,
    try_parse_json,
    when,
)

from ratelake.functions.evaluation import evaluate_once
from ratelake.sources.documents import split_elements

# JSON type by a value's first character. Any other character indicates a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "": "absent",
}
_LEAF_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY<VOID>": "array",
    "OBJECT<>": "object",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Limit depth and size: each nesting level adds a step to the query plan, and a VARIANT must fit in memory.
_MAX_NESTING, _MAX_BYTES = 7, 8 << 20


def _lookup_json_type(type_mapping: dict[str, str], key: Column) -> Column:
    json_type = try_element_at(
        map_from_arrays(lit([*type_mapping]), lit([*type_mapping.values()])), key
    )
    return coalesce(json_type, lit("number"))


def infer_json_type(first_char: Column) -> Column:
    return when(
        first_char.isNotNull(), _lookup_json_type(_JSON_TYPES_BY_FIRST_CHAR, first_char)
    )


def explode_values(
    elements: DataFrame, numbered: bool = False, max_depth: int | None = None
) -> DataFrame:
    """Explode the valid JSON in ``element`` into rows for the root and each nested value, up to ``max_depth`` if given.

    ``steps`` is the value's path: ``.key`` for an object field and ``[]`` (``[i]`` if ``numbered``) for an array
    element. ``kind`` is its JSON type, and ``is_whole`` flags 64-bit integers. A null element produces one row with
    a null ``kind``.

    JSON is parsed as VARIANT and exploded level by level. Input that is unsuitable for VARIANT falls back to
    :func:`split_elements`, which produces the same rows.
    """
    text, json_type = col("element"), col("kind")
    parsed = elements.withColumn("value", evaluate_once(_try_parse_variant(text)))
    # A separate predicate on the text would be pushed down into one branch, so the two could no longer share an input.
    needs_fallback = isnull("value") != text.isNull()
    flattened = _flatten_variant(
        parsed.filter(~needs_fallback).drop("element"), numbered
    )
    if max_depth is not None:
        flattened = flattened.filter(size("steps") <= max_depth)
    fallback = split_elements(
        parsed.filter(needs_fallback).drop("value"), numbered, max_depth
    )
    fallback_type = when(text.try_cast("long").isNotNull(), "integer").otherwise(
        infer_json_type(substring(text, 1, 1))
    )
    values = flattened.unionByName(
        fallback.withColumn("kind", fallback_type).drop("element")
    )
    is_integer = json_type == "integer"
    return values.withColumns(
        {
            "is_whole": is_integer,
            "kind": when(is_integer, "number").otherwise(json_type),
        }
    )


def _try_parse_variant(text: Column) -> Column:
    """Parse JSON as VARIANT, or return null if it is too large, too deep or unparsable (e.g. has duplicate keys)."""
    flat_pattern = rf'[^"\[\]{{}}]++|{_STRING}'
    nested_pattern = f"(?:{flat_pattern})*+"
    for _ in range(_MAX_NESTING):
        nested_pattern = rf"(?:{flat_pattern}|[\[{{]{nested_pattern}[\]}}])*+"
    is_within_limits = (octet_length(text) <= _MAX_BYTES) & text.rlike(
        rf"\A{nested_pattern}\z"
    )
    return when(is_within_limits, try_parse_json(text))


def _explode_level(values: DataFrame, level: int) -> DataFrame:
    """Explode each ``value`` into its direct children, with their position and key. Leaf values are preserved."""
    children = values.sparkSession.tvf.variant_explode_outer(col("value").outer())
    exploded = values.lateralJoin(
        children.toDF(f"place_{level}", f"key_{level}", "child")
    )
    return exploded.withColumn("value", coalesce("child", "value")).drop("child")


def _path_segment(level: int, numbered: bool) -> Column:
    """Return a leaf's path segment at ``level``, or null if the leaf is at a shallower level."""
    position = col(f"place_{level}")
    key = col(f"key_{level}")
    subscript = (
        concat(lit("["), position.cast("string"), lit("]"))
        if numbered
        else when(position.isNotNull(), "[]")
    )
    return coalesce(concat(lit("."), key), subscript)


def _flatten_variant(parsed: DataFrame, numbered: bool) -> DataFrame:
    """Flatten ``value`` into rows with the ``steps`` and ``kind`` of the root and of every nested value.

    Exploding every level produces one row per leaf (a scalar or an empty container). Each non-empty container is
    emitted with its first leaf, whose positions below that container are all 0. All levels run in a single codegen
    stage, where a VARIANT's values share its keys instead of each holding a copy.
    """
    leaves = parsed
    levels = range(1, _MAX_NESTING + 1)
    for level in levels:
        leaves = _explode_level(leaves, level)

    def find_deepest_level(min_position: int) -> Column:
        return greatest(
            lit(0),
            *[when(col(f"place_{level}") >= min_position, level) for level in levels],
        )

    passthrough_cols = parsed.drop("value").columns
    value = col("value")
    depth = col("depth")
    leaves = leaves.select(
        *passthrough_cols,
        array([_path_segment(level, numbered) for level in levels]).alias("steps"),
        when(
            value.isNotNull(),
            _lookup_json_type(_LEAF_JSON_TYPES, schema_of_variant(value)),
        ).alias("kind"),
        find_deepest_level(1).alias("top"),
        find_deepest_level(0).alias("bottom"),
    )
    next_step = get("steps", depth)
    json_type = (
        when(next_step.isNull(), col("kind"))
        .when(next_step.startswith("."), "object")
        .otherwise("array")
    )
    values = leaves.withColumn("depth", explode(sequence("top", "bottom")))
    return values.select(
        *passthrough_cols,
        F.slice("steps", 1, depth).alias("steps"),
        json_type.alias("kind"),
    )
