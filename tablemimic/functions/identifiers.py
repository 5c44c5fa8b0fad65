"""Detection of personally identifiable information (PII) in text."""

from tablemimic.functions.sql import Sql, literal, full_match

# Contact detail patterns, applied after removing whitespace. Emails and postcodes may match anywhere in the text.
EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}"
POSTCODE_PATTERN = r"[A-Za-z][0-9][A-Za-z0-9]?[0-9][A-Za-z]{2}"
PHONE_NUMBER_PATTERN = (
    r"(\+44\d{10}|\(?0(\d{4}\)?\d{6}|\d{3}\)?\d{7}|\d{2}\)?\d{8}))(#\d{3,4})?"
)

WORD_PATTERN = "[A-Za-z]{6,}"
WHITESPACE = "\t\n\x0b\x0c\r "


def is_health_number(text: Sql) -> Sql:
    """Check whether text is ten digits ending in a valid modulus 11 check digit.

    With weights 10 down to 1, a correct check digit makes the weighted sum a multiple of 11.
    """
    weighted_sum = " + ".join(
        f"{10 - i} * (ascii(substr({text}, {i + 1}, 1)) - 48)" for i in range(10)
    )
    return f"({full_match(text, '[0-9]{10}')} AND ({weighted_sum}) % 11 = 0)"


def has_email(text: Sql) -> Sql:
    return f"(contains({text}, '@') AND {remove_whitespace(text)} RLIKE {literal(EMAIL_PATTERN)})"


def has_postcode(text: Sql) -> Sql:
    return f"({remove_whitespace(text)} RLIKE {literal(POSTCODE_PATTERN)})"


def is_phone_number(text: Sql) -> Sql:
    return f"(length({text}) > 10 AND {full_match(remove_whitespace(text), PHONE_NUMBER_PATTERN)})"


def is_word(text: Sql) -> Sql:
    """Check whether text contains only letters and is long enough to be a name."""
    return full_match(text, WORD_PATTERN)


def remove_whitespace(text: Sql) -> Sql:
    return f"regexp_replace({text}, {literal(f'[{WHITESPACE}]+')}, '')"


def strip_padding(text: Sql) -> Sql:
    """Strip the leading spaces and trailing whitespace that fixed-width sources add."""
    return f"ltrim(trim(TRAILING {literal(WHITESPACE)} FROM {text}))"
