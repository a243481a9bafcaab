"""Formatting and validation of National Provider Identifiers, published as JSON numbers, strings or other types.

Nested tables store each NPI as a *token*: the JSON text of the value the payer published.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    concat,
    format_string,
    lit,
    rint,
    substring,
    transform,
    translate,
    try_parse_json,
    when,
)

from ratelake.functions.text import NULL_WORDS

NULL_NPI_TEXT = "<nil>"
PLACEHOLDER_NPI = "9999999999"

# The check digit is computed with this card-issuer prefix prepended to the NPI.
ISSUER_PREFIX = "80840"

_LIMB_BASE = 2**62


def _format_whole_double(value: Column) -> Column:
    """Format an integer-valued double, exact up to 37 digits. Java's formatter alone prints zeros after the 17th."""
    low = value % lit(float(_LIMB_BASE))
    high = ((value - low) / _LIMB_BASE).try_cast("long")
    exact = high.cast("decimal(19, 0)") * _LIMB_BASE + low.try_cast("long")
    return coalesce(exact.cast("string"), format_string("%.0f", value))


def format_npi(token: Column) -> Column:
    """Format an NPI token as text: unquote strings and round numbers half to even, in plain digits.

    Nulls become ``NULL_NPI_TEXT``. Other values, including numbers that overflow a double, are left unchanged.
    The first branches are fast paths that handle nearly all tokens without invoking a JSON parser.
    """
    value = token.try_cast("double")
    is_number = token.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z") & (
        F.abs(value) < float("inf")
    )
    return (
        when(token.isNull() | (token == "null"), NULL_NPI_TEXT)
        .when(token.rlike(r"\A[0-9]{1,15}\z"), token)
        .when(token.rlike(r'\A"[^"\\]*+"\z'), btrim(token, lit('"')))
        .when(
            token.startswith('"'),
            coalesce(try_parse_json(token).try_cast("string"), token),
        )
        .when(is_number, _format_whole_double(rint(value)))
        .otherwise(token)
    )


def format_npi_list(tokens: Column | str) -> Column:
    """Format an array of NPI tokens as text, preserving order and dropping empty strings."""
    return array_remove(transform(coalesce(tokens, array()), format_npi), "")


def is_present(npi: Column) -> Column:
    return ~npi.isin("", *NULL_WORDS)


def is_ten_digits(npi: Column) -> Column:
    return npi.rlike(r"\A[0-9]{10}\z")


def has_valid_check_digit(npi: Column) -> Column:
    """Check whether a ten-digit NPI passes the Luhn checksum."""
    number = concat(lit(ISSUER_PREFIX), npi)
    doubled = translate(number, "0123456789", "0246813579")
    terms = [
        substring(number if position % 2 else doubled, -position, 1).try_cast("int")
        for position in range(1, 16)
    ]
    return reduce(add, terms) % 10 == 0
