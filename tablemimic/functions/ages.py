"""SQL expressions for ages in hospital records: whole years, with coded bands for infants under one."""

from tablemimic.functions.parsing import date_format_to_regex
from tablemimic.functions.sql import Sql, full_match

DAYS_PER_YEAR = 365
MAX_AGE = 120

# Infant age bands as (inclusive upper bound in days, age code, representative age in years).
INFANT_BANDS = (
    (0, 7001, 0.002),
    (6, 7002, 0.010),
    (28, 7003, 0.048),
    (90, 7004, 0.167),
    (181, 7005, 0.375),
    (272, 7006, 0.625),
    (364, 7007, 0.875),
)


def parse_birth_month(month_of_birth: Sql) -> Sql:
    """Parse an MMyyyy string to the first day of that month, or null if it does not match the format exactly."""
    first_day = (
        f"make_date(int(right({month_of_birth}, 4)), int(left({month_of_birth}, 2)), 1)"
    )
    return f"CASE WHEN {full_match(month_of_birth, date_format_to_regex('MMyyyy'))} THEN {first_day} END"


def fractional_age(days: Sql) -> Sql:
    """Convert an age in days to fractional years. Negative ages are treated as newborn."""
    when_clauses = " ".join(
        f"WHEN {days} <= {max_days} THEN {fraction}D"
        for max_days, _, fraction in INFANT_BANDS
    )
    return f"CASE {when_clauses} ELSE {_days_to_years(days)} END"


def encode_age(days: Sql) -> Sql:
    """Convert an age in days to its infant band code, or otherwise to the nearest whole year."""
    when_clauses = " ".join(
        f"WHEN {days} <= {max_days} THEN {code}" for max_days, code, _ in INFANT_BANDS
    )
    return f"CASE {when_clauses} ELSE int(rint({_days_to_years(days)})) END"


def decode_age(age: Sql) -> Sql:
    """Convert a coded age to years. Infant codes map to fractional years, and other values are cast to double."""
    when_clauses = " ".join(
        f"WHEN {code} THEN {fraction}D" for _, code, fraction in INFANT_BANDS
    )
    return f"CASE {age} {when_clauses} ELSE double({age}) END"


def _days_to_years(days: Sql) -> Sql:
    return f"if({days} >= {MAX_AGE * DAYS_PER_YEAR}, {MAX_AGE}D, {days} / {DAYS_PER_YEAR}D)"
