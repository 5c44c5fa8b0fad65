"""Parsing of numbers and dates from text. Unparseable values become null and never fail the job.

Spark's built-in casts accept malformed input (``12D``, ``NaN``, ``2019-6``) and are slow when they fail,
so each conversion first validates the text against a regex.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablemimic.functions.sql import Sql, literal, full_match

ISO_DATE = "yyyy-MM-dd"

# Formats used to detect dates in text with no declared type. Two-digit years map to 2000-2099.
COMMON_DATE_FORMATS = (ISO_DATE, "yyyyMMdd", "dd/MM/yy", "dd/MM/yyyy", "ddMMyy")

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_PLAIN_NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]*)? *"

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "[0-9]{1,2}",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "d": "[0-9]{1,2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def is_number(text: Sql) -> Sql:
    """Check whether text is an optional sign, digits with at most one decimal point, and an optional exponent."""
    return full_match(text, _NUMBER_PATTERN)


def to_number(text: Sql, sql_type: str = "double") -> Sql:
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS {sql_type}) END"


def to_integer(text: Sql, sql_type: str) -> Sql:
    """Parse text as an integer of type ``sql_type``, truncating toward zero and staying exact beyond 2**53."""
    scientific_cast = f"try_cast(try_cast({text} AS decimal(38, 19)) AS {sql_type})"
    magnitude = f"abs(try_cast({text} AS double))"
    return (
        f"CASE WHEN {full_match(text, _PLAIN_NUMBER_PATTERN)} THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})"
        f" WHEN NOT {is_number(text)} THEN NULL"
        f" WHEN {magnitude} < 1 THEN CAST(0 AS {sql_type})"
        f" WHEN {magnitude} < 1E19 THEN {scientific_cast} END"
    )


def has_fraction(number: Sql) -> Sql:
    """Check whether a number is finite and has a fractional part."""
    return f"(abs({number} % 1) > 0 AND abs({number} % 1) < 1)"


def date_format_to_regex(date_format: str) -> str:
    """Convert a date or time format to a regex that matches text in that format."""

    def token_to_regex(token: str) -> str:
        if not token.isalpha():
            return re.escape(token)
        if token not in _FORMAT_TOKEN_PATTERNS:
            raise ValueError(
                f"unsupported part {token!r} in the date format {date_format!r}"
            )
        return _FORMAT_TOKEN_PATTERNS[token]

    return "".join(
        token_to_regex(match.group()) for match in re.finditer(r"(.)\1*", date_format)
    )


def to_date(text: Sql, formats: Sequence[str] = (ISO_DATE,)) -> Sql:
    """Parse text using the first of ``formats`` that fully matches and yields a valid calendar date."""
    attempts = [
        f"CASE WHEN {_matches_format(text, fmt)} THEN {_try_parse_date(text, fmt)} END"
        for fmt in formats
    ]
    return f"coalesce({', '.join(attempts)})" if attempts else "CAST(NULL AS date)"


def _matches_format(text: Sql, date_format: str) -> Sql:
    # Most codes are too short to be a date, and a length check is far cheaper than a regex match.
    min_length = len(date_format.replace("MMMM", "MMM"))
    return f"octet_length({text}) >= {min_length} AND {full_match(text, date_format_to_regex(date_format))}"


def _try_parse_date(text: Sql, date_format: str) -> Sql:
    if date_format == ISO_DATE:
        return f"try_cast({text} AS date)"
    return f"try_to_date({text}, {literal(date_format)})"


def to_leading_date(text: Sql) -> Sql:
    """Parse a yyyy-MM-dd date, optionally followed by a space and any text, such as a time."""
    pattern = f" *{date_format_to_regex(ISO_DATE)}(?: (?s:.*))?"
    return f"CASE WHEN {full_match(text, pattern)} THEN try_cast(left(ltrim({text}), {len(ISO_DATE)}) AS date) END"


def to_minute_timestamp(text: Sql) -> Sql:
    """Parse text that is exactly a valid yyyy-MM-dd HH:mm value as a timestamp without time zone."""
    pattern = date_format_to_regex("yyyy-MM-dd HH:mm")
    return f"CASE WHEN {full_match(text, pattern)} THEN try_cast(concat({text}, ':00') AS timestamp_ntz) END"


def convert_type(value: Sql, source_type: DataType, target_type: DataType) -> Sql:
    """Convert between any two column types. Integer conversions truncate; unconvertible values become null."""
    sql_type = target_type.simpleString()
    if source_type.simpleString() == sql_type:
        return value
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return to_integer(value, sql_type)
        if isinstance(target_type, NumericType):
            return to_number(value, sql_type)
        if isinstance(target_type, DateType):
            return to_leading_date(value)
    dtypes = (source_type, target_type)
    if any(isinstance(dtype, TEMPORAL_TYPES) for dtype in dtypes) and any(
        isinstance(dtype, (NumericType, BooleanType)) for dtype in dtypes
    ):
        return f"CAST(NULL AS {sql_type})"
    return f"try_cast({value} AS {sql_type})"
