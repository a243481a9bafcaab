"""Strict type validation on top of ``from_json``, for JSON of any length and depth.

Spark rejects most type mismatches, but coerces any JSON value into a STRING field. A regular expression selects
the records that might contain such a value, and only those are parsed again, with every string value replaced by
``true``, because a BOOLEAN field accepts no other type.

Untyped values are read as VARIANT, which does not preserve the source text of arrays, objects or very large numbers.
The rare records that contain one are rewritten first, so the value is parsed as a one-element array of its source text.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    col,
    concat,
    from_json,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from ratelake.schemas import ANY_JSON, TEXT

_CORRUPT_RECORD_COLUMN = "_unreadable"
_PARSER_OPTIONS = {
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of input length.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BOUNDED_NUMBER = r"-?\d{1,199}+(?:\.\d++)?+(?:[eE][+-]?\d\d?+)?+(?!\d)"
_SIMPLE_TOKEN = rf"[\s,]++|{_STRING}|{_BOUNDED_NUMBER}|null|true|false"
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'
_UP_TO_LONG_KEY = (
    rf'\G((?:[^"]++|{_STRING}(?!\s*+:)|"(?:[^"\\]|\\.){{0,1000}}+")*+){_STRING}'
)
# The parser's key length limit, which is not configurable.
_MAX_KEY_LENGTH = 50_000


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _iter_nested_fields(field.dataType)


def _field_names_by_type(data_type: DataType, schema: StructType) -> list[str]:
    return sorted(
        {
            field.name
            for field in _iter_nested_fields(schema)
            if field.dataType == data_type
        }
    )


def _key_pattern(names: list[str]) -> str:
    return rf'(?:{"|".join(names)})"\s*+:\s*+' if names else "(?!)"


def _type_mismatch_pattern(schema: StructType) -> str:
    """Build a regex that matches every type mismatch Spark would accept, with a few false positives."""
    non_string = _key_pattern(_field_names_by_type(TEXT, schema)) + '[^"n]'
    non_string_element = (
        _key_pattern(_field_names_by_type(ArrayType(TEXT), schema))
        + r'\[(?:[\s,]|null|"[^"\\]*+")*+[^\]]'
    )
    escaped_key = r"[a-z_]*+\\u00[5-7]"
    return f'"(?:{non_string}|{non_string_element}|{escaped_key})'


def _untyped_array_pattern(schema: StructType) -> str:
    """Build a regex that matches an untyped array's key, however it is escaped, and its opening bracket."""
    name_patterns = [
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in _field_names_by_type(ArrayType(ANY_JSON), schema)
    ]
    return rf'"{_key_pattern(name_patterns)}\['


def _blank_long_keys(text: Column) -> Column:
    return regexp_replace(text, _UP_TO_LONG_KEY, '$1""')


def _quote_unsupported_values(text: Column, array_pattern: str) -> Column:
    """Replace each array, object and very large number inside the matched arrays with ``["<its source text>"]``."""

    def consume_token(state: Column, token: Column) -> Column:
        position, depth = state["at"], state["depth"]
        is_opening = token.endswith("[") | (token == "{")
        is_closing = token.isin("]", "}")
        increment = (
            when(depth == 0, token.rlike(rf"\A{array_pattern}"))
            .otherwise(is_opening)
            .cast("int")
        )
        boundaries = (
            when((depth == 1) & is_opening, array_append(state["edges"], position))
            .when((depth == 2) & is_closing, array_append(state["edges"], position + 1))
            .when(
                (depth != 1) | is_closing | token.rlike(rf"\A(?:{_SIMPLE_TOKEN})"),
                state["edges"],
            )
            .otherwise(concat(state["edges"], array(position, position + 1)))
        )
        return make_state(
            position + 1,
            greatest(depth + increment - is_closing.cast("int"), lit(0)),
            boundaries,
        )

    def make_state(position: Column, depth: Column, boundaries: Column) -> Column:
        return struct(
            position.alias("at"), depth.alias("depth"), boundaries.alias("edges")
        )

    def rewrite(tokens: Column) -> Column:
        def split_segments(state: Column) -> Column:
            stops = array_append(
                F.slice(state["edges"], 2, size(state["edges"])), state["at"]
            )
            return zip_with(
                state["edges"],
                stops,
                lambda start, stop: F.slice(tokens, start, stop - start),
            )

        def quote_if_odd_index(segment: Column, index: Column) -> Column:
            source = array_join(segment, "")
            return when(index % 2 == 0, source).otherwise(to_json(array(source)))

        initial_state = make_state(lit(1), lit(0), array(lit(1)).cast("array<int>"))
        return array_join(
            transform(
                aggregate(tokens, initial_state, consume_token, split_segments),
                quote_if_odd_index,
            ),
            "",
        )

    token_pattern = rf"{array_pattern}|{_STRING}|[\s,:]++|[\w.+-]++|(?s:.)"
    return transform(array(regexp_extract_all(text, lit(token_pattern), 0)), rewrite)[0]


def _parse(text: Column, schema: StructType) -> Column:
    return from_json(
        text,
        StructType([*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, TEXT)]),
        _PARSER_OPTIONS,
    )


def parse_with_schema(text: Column, schema: StructType) -> Column:
    """Parse JSON into the struct expected by :func:`is_well_typed` and :func:`typed_value`."""
    array_pattern = _untyped_array_pattern(schema)
    has_unsupported_value = text.rlike(rf"{array_pattern}(?:{_SIMPLE_TOKEN})*+[^\]]")
    has_long_key = (octet_length(text) > _MAX_KEY_LENGTH) & text.rlike(_UP_TO_LONG_KEY)
    rewritten = _blank_long_keys(_quote_unsupported_values(text, array_pattern))
    return _parse(
        when(has_unsupported_value | has_long_key, rewritten).otherwise(text), schema
    )


def _strings_to_boolean_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        typed_fields = [
            field for field in data_type if field.dataType != ArrayType(ANY_JSON)
        ]
        return StructType(
            [
                StructField(field.name, _strings_to_boolean_type(field.dataType))
                for field in typed_fields
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_boolean_type(data_type.elementType))
    return BooleanType() if data_type == TEXT else data_type


def is_well_typed(text_col: str, parsed_col: str, schema: StructType) -> Column:
    """Check that every schema field is absent, null or of its JSON type. Takes the raw and parsed column names."""
    without_booleans = regexp_replace(
        _blank_long_keys(col(text_col)), r"(?<=[\s,:\[])(?:true|false)", "0"
    )
    reparsed = _parse(
        regexp_replace(without_booleans, _UP_TO_STRING_VALUE, "$1true"),
        _strings_to_boolean_type(schema),
    )
    return (
        when(col(parsed_col)[_CORRUPT_RECORD_COLUMN].isNotNull(), False)
        .when(
            col(text_col).rlike(_type_mismatch_pattern(schema)),
            reparsed[_CORRUPT_RECORD_COLUMN].isNull(),
        )
        .otherwise(True)
    )


def is_single_json_object(text_col: str) -> Column:
    """Check that the text is exactly one JSON object. The parser ignores trailing content except inside an array."""

    def count_values(suffix: str) -> Column:
        return array_size(
            from_json(
                concat(lit("["), text_col, lit(suffix)),
                "array<struct<>>",
                _PARSER_OPTIONS,
            )
        )

    return (
        col(text_col).rlike(r"\A\s*+\{")
        & (count_values("]") == 1)
        & (count_values(",{}]") == 2)
    )


def _tokens_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    if data_type == ANY_JSON:
        return f"coalesce(variant_get({expr}, '$[0]', 'string'), nullif(to_json({expr}), 'null'))"
    if isinstance(data_type, ArrayType):
        element_expr = _tokens_sql(f"x{depth}", data_type.elementType, depth + 1)
        return (
            expr
            if element_expr == f"x{depth}"
            else f"transform({expr}, x{depth} -> {element_expr})"
        )
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_tokens_sql(f'{expr}.{field.name}', field.dataType, depth)}"
            for field in data_type
        )
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return expr


def typed_value(parsed_col: str, schema: StructType) -> Column:
    """Select the ``schema`` fields from the named column, converting untyped values to JSON text for storage."""
    return F.expr(_tokens_sql(parsed_col, schema))


def compact(json_text: Column) -> Column:
    """Minify JSON by removing the whitespace between tokens."""
    return regexp_replace(json_text, rf"({_STRING})|\s++", "$1")
