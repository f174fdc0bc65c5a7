"""Conversions of raw JSON fields to typed values.

The fields are variants, which keep the JSON type: a number and a string with
the same digits follow different rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"\A[0-9]+\z"
#: The most seconds that a timestamp can be away from 1970.
MOST_SECONDS = 9_223_372_036_854


def _is_string(raw: Column) -> Column:
    return F.schema_of_variant(raw) == "STRING"


def _is_number(raw: Column) -> Column:
    return F.schema_of_variant(raw).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")


def _as(raw: Column, kind: str) -> Column:
    return F.try_variant_get(raw, "$", kind)


def is_given(raw: Column) -> Column:
    """Whether a field is there and not null."""
    return raw.isNotNull() & (F.schema_of_variant(raw) != "VOID")


def lenient_boolean(raw: Column) -> Column:
    """JSON true or false, or the strings true/t/yes/y/1 and false/f/no/n/0 in any
    case with white space around them; else null."""
    word = F.lower(F.regexp_replace(_as(raw, "string"), r"(?U)^\s+|\s+$", ""))
    return (
        F.when(F.schema_of_variant(raw) == "BOOLEAN", _as(raw, "boolean"))
        .when(_is_string(raw) & word.isin(TRUE_WORDS), F.lit(True))
        .when(_is_string(raw) & word.isin(FALSE_WORDS), F.lit(False))
    )


def plain_decimal(raw: Column) -> Column:
    """A JSON number, or a string of an optional sign, digits and an optional fraction; anything else is null."""
    text = _as(raw, "string")
    return F.when(_is_number(raw), _as(raw, "double")).when(_is_string(raw) & text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def epoch_seconds_to_timestamp(raw: Column) -> Column:
    """Epoch seconds (a JSON number or a string of digits) as a UTC instant; else null."""
    text = _as(raw, "string")
    seconds = F.when(_is_number(raw), _as(raw, "double")).when(_is_string(raw) & text.rlike(DIGITS), text.try_cast("double"))
    return F.when(F.abs(seconds) <= MOST_SECONDS, F.timestamp_seconds(seconds))
