"""Defaults and cleaning for text and lists."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    lit,
    regexp_replace,
    transform,
    translate,
    when,
)

# What upstream tools print in place of a missing value.
NULL_WORDS = ("null", "<nil>")

# The look-behind keeps a long inner run of white space from being rescanned at each of its positions.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_to_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def size_or_zero(values: Column | str) -> Column:
    """A list's length as BIGINT; a missing list is empty."""
    return null_to_zero(array_size(values)).cast("long")


def pipe_join(values: Column | str) -> Column:
    """Join a list with ``|``. A null element leaves an empty slot; a missing list gives ''."""
    return null_to_empty(array_join(values, "|", ""))


def ascii_upper(text: Column | str) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def strip_whitespace(text: Column | str) -> Column:
    """Remove Unicode white space from both ends, where ``trim`` would remove only plain spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def clean_text(text: Column) -> Column:
    """Blank out nulls and exact null words; strip anything else."""
    return when(~text.isin(*NULL_WORDS), strip_whitespace(text)).otherwise("")


def clean_list(values: Column | str) -> Column:
    """Clean every element and drop the empty ones, keeping order and repeats."""
    return array_remove(transform(coalesce(values, array()), clean_text), "")
