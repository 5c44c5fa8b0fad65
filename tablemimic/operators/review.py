"""The disclosure checklist for a profile. Each check returns what it finds; no rows means that it has passed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.errors import DisclosureRisk
from tablemimic.functions import identifiers
from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    ident,
    is_in,
    labels_where,
    literal,
)
from tablemimic.operators.reshape import require_columns
from tablemimic.operators.skew import join_lookup, number_rows
from tablemimic.schema import FIELD_KEYS, RELATIONSHIP
from tablemimic.sources.scratch import materialize
from tablemimic.specs import DisclosurePolicy

# Columns of hospital records that identify a patient, a booking or a member of staff.
BANNED_FIELDS = (
    "health_number",
    "new_health_number",
    "token_person_id",
    "person_id",
    "patient_id",
    "mpsid",
    "lopatid",
    "patpathid",
    "bookrefno",
    "cdsuniqueid",
    "susrecid",
    "attendno",
    "attendid",
    "preferer",
)
# The patient key and the record keys.
KEY_FIELDS = ("pseudo_id", "aekey", "epikey", "attendkey")
# Organisation codes, which can look like postcodes.
POSTCODE_EXEMPT_FIELDS = ("referorg", "purcode", "gpprac")

PASSED = "passed"

_IS_RELATIONSHIP: Sql = f"(value_type = {literal(RELATIONSHIP)})"
_TEXTS: Sql = "if(value_string IS NULL, value_string_array, array(value_string))"
_SCAN_COLUMNS = ["table_name", "field_name", "value", "weight"]


@dataclass(frozen=True)
class ReviewRules:
    """What the checks look for. A value is looked at closely if it is both rare and long enough to identify."""

    policy: DisclosurePolicy = DisclosurePolicy()
    banned_fields: Sequence[str] = BANNED_FIELDS
    key_fields: Sequence[str] = KEY_FIELDS
    postcode_exempt_fields: Sequence[str] = POSTCODE_EXEMPT_FIELDS
    rare_below: float = 100
    long_above: int = 5

    @classmethod
    def for_profile(
        cls,
        made_under: DisclosurePolicy,
        keys: Sequence[str] = KEY_FIELDS,
        other_identifiers: Sequence[str] = (),
    ) -> ReviewRules:
        """The rules for a profile that was made under a policy, from tables with these keys and identifiers."""
        return cls(
            made_under.as_published(),
            sorted({*BANNED_FIELDS, *other_identifiers} - set(keys)),
            list(keys),
        )

    @property
    def is_rare(self) -> Sql:
        return f"(weight < {self.rare_below} AND NOT {_IS_RELATIONSHIP})"

    @property
    def is_banned(self) -> Sql:
        return is_in("field_name", self.banned_fields)

    @property
    def weight_faults(self) -> dict[str, Sql]:
        return {
            "below_threshold": f"NOT {_IS_RELATIONSHIP} AND weight < {self.policy.min_frequency}",
            "not_rounded": f"NOT {_IS_RELATIONSHIP} AND weight % {self.policy.rounding} <> 0",
        }

    @property
    def key_faults(self) -> dict[str, Sql]:
        payload = "value_date IS NOT NULL OR value_string_array IS NOT NULL OR weight_array IS NOT NULL"
        names_a_key = is_in("value_string", self.key_fields)
        return {
            "key_values": f"NOT {_IS_RELATIONSHIP} AND {is_in('field_name', self.key_fields)}",
            "extra_payload": f"{_IS_RELATIONSHIP} AND ({payload})",
            "unknown_key": f"{_IS_RELATIONSHIP} AND value_string IS NOT NULL AND NOT {names_a_key}",
        }

    @property
    def contact_kinds(self) -> dict[str, Sql]:
        exempt = is_in("field_name", self.postcode_exempt_fields)
        return {
            "email": identifiers.has_email("value"),
            "postcode": f"NOT {exempt} AND {identifiers.has_postcode('value')}",
            "phone": identifiers.is_phone_number("value"),
        }

    @property
    def is_long(self) -> Sql:
        return f"(length(value) > {self.long_above})"


def _any_of(conditions: dict[str, Sql]) -> Sql:
    return (
        "(" + " OR ".join(f"({condition})" for condition in conditions.values()) + ")"
    )


def check_disclosure_controls(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Rows whose weight is too small or not rounded. Relationship rows and null weights pass."""
    return profile.where(_any_of(rules.weight_faults)).selectExpr(
        "*", *as_select_exprs(rules.weight_faults)
    )


def check_banned_fields(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Identifier fields that were profiled. Only their sizes are reported, so the report itself is safe."""
    banned = profile.where(rules.is_banned).groupBy("table_name", "field_name")
    return banned.agg(*as_agg_columns(n_rows="count(*)", total_weight="sum(weight)"))


def check_key_fields(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Key fields outside relationship rows, and relationship rows that carry more than a count and a key's name."""
    finding = f"explode({labels_where(rules.key_faults)}) AS finding"
    faulty = profile.where(_any_of(rules.key_faults))
    return faulty.selectExpr(
        *FIELD_KEYS, "value_string", "value_numeric", "weight", finding
    )


def _find_rare_strings(
    profile: DataFrame, rules: ReviewRules, condition: Sql
) -> DataFrame:
    texts = profile.where(rules.is_rare).selectExpr(
        "table_name", "field_name", f"explode({_TEXTS}) AS value", "weight"
    )
    return texts.where(f"{rules.is_long} AND {condition}").distinct()


def scan_health_numbers(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Rare values that are ten digits with a valid check digit."""
    return _find_rare_strings(profile, rules, identifiers.is_health_number("value"))


def scan_contact_details(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Rare values that look like an email address, a postcode or a phone number, with each ``kind`` that fits."""
    found = _find_rare_strings(profile, rules, _any_of(rules.contact_kinds))
    return found.selectExpr(
        *_SCAN_COLUMNS, f"explode({labels_where(rules.contact_kinds)}) AS kind"
    )


def scan_words(profile: DataFrame, rules: ReviewRules = ReviewRules()) -> DataFrame:
    """Rare values that are whole words and so might be names."""
    return _find_rare_strings(profile, rules, identifiers.is_word("value"))


def scan_whitespace(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Rare values with inner white space, which suggests free text; the rarest first."""
    trimmed = identifiers.strip_padding("value")
    no_spaces = identifiers.remove_whitespace("value")
    found = _find_rare_strings(profile, rules, f"{trimmed} <> {no_spaces}")
    report = found.selectExpr(
        *_SCAN_COLUMNS, f"{trimmed} AS trimmed", f"{no_spaces} AS no_spaces"
    )
    return report.orderBy("weight", "table_name", "field_name", "value")


def find_rare_values(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Every rare value of any type that is long enough to identify someone, as text."""
    elements = profile.where(rules.is_rare).selectExpr(
        "*", "explode_outer(value_string_array) AS element"
    )
    value = "coalesce(value_string, element, string(value_numeric), string(value_date)) AS value"
    return elements.selectExpr(
        *FIELD_KEYS, value, "length(value) AS value_length", "weight"
    ).where(rules.is_long)


def length_outliers(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """The rare values with their field's usual length; those furthest from it first, then the rarest."""
    values = find_rare_values(profile, rules)
    histogram = values.groupBy(*FIELD_KEYS, "value_length").count()
    # A field has far fewer distinct lengths than values, so this window is small however large the field is.
    field = f"PARTITION BY {', '.join(FIELD_KEYS)}"
    past_middle = f"2 * sum(count) OVER ({field} ORDER BY value_length) >= sum(count) OVER ({field}) AS past_middle"
    usual = as_agg_columns(
        median_length="min(if(past_middle, value_length, NULL))",
        mean_length="sum(value_length * count) / sum(count)",
        min_length="min(value_length)",
        max_length="max(value_length)",
    )
    lengths = materialize(
        histogram.selectExpr("*", past_middle).groupBy(*FIELD_KEYS).agg(*usual),
        "lengths",
    )
    report = join_lookup(values, lengths, FIELD_KEYS).selectExpr(
        *FIELD_KEYS,
        "value",
        "weight",
        "value_length",
        *lengths.columns[len(FIELD_KEYS) :],
        "abs(value_length - median_length) AS distance",
    )
    # Most rows tie on distance and weight; the further keys let the sort spread them, even exact copies, over tasks.
    report = report.withColumn("_origin", F.spark_partition_id())
    return report.orderBy(
        F.desc("distance"), "weight", *FIELD_KEYS, "value", "_origin"
    ).drop("_origin")


def cardinality_report(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Fields ranked by records per value. A ratio near 1 means that a field behaves like an identifier."""
    figures = as_agg_columns(
        n_values="count(*)",
        n_rare=f"sum(int(weight < {rules.rare_below}))",
        total_weight="sum(weight)",
        records_per_value="sum(weight) / count(*)",
        _unweighted="sum(weight) IS NULL",
    )
    fields = profile.where(f"NOT {_IS_RELATIONSHIP}").groupBy(*FIELD_KEYS).agg(*figures)
    ranked = number_rows(
        fields, [], ["_unweighted", "records_per_value", *FIELD_KEYS], "risk_rank"
    )
    return ranked.drop("_unweighted").orderBy("risk_rank")


@dataclass(frozen=True)
class Check:
    """One item of the checklist. A finding of a blocking check stops the release; others are for a person to read."""

    find: Callable[[DataFrame, ReviewRules], DataFrame]
    blocking: bool

    @property
    def name(self) -> str:
        return self.find.__name__


CHECKLIST = (
    Check(check_disclosure_controls, blocking=True),
    Check(check_banned_fields, blocking=True),
    Check(check_key_fields, blocking=True),
    Check(scan_health_numbers, blocking=True),
    Check(scan_contact_details, blocking=True),
    Check(scan_words, blocking=False),
    Check(scan_whitespace, blocking=False),
)


def with_review_outcome(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Screen each row alone: ``outcome`` is the first blocking check that objects to it, or ``passed``."""

    def any_rare_text(condition: Sql) -> Sql:
        return f"{rules.is_rare} AND exists({_TEXTS}, value -> {rules.is_long} AND {condition})"

    objections = {
        check_disclosure_controls: _any_of(rules.weight_faults),
        check_banned_fields: rules.is_banned,
        check_key_fields: _any_of(rules.key_faults),
        scan_health_numbers: any_rare_text(identifiers.is_health_number("value")),
        scan_contact_details: any_rare_text(_any_of(rules.contact_kinds)),
    }
    cases = " ".join(
        f"WHEN {objects} THEN {literal(check.__name__)}"
        for check, objects in objections.items()
    )
    return profile.selectExpr(
        "*", f"CASE {cases} ELSE {literal(PASSED)} END AS outcome"
    )


def require_no_blocking_findings(
    profile: DataFrame, rules: ReviewRules = ReviewRules()
) -> None:
    """Run all blocking checks in one scan, and refuse the profile if any objects. The refusal quotes no value."""
    objections = (
        with_review_outcome(profile, rules)
        .where(F.col("outcome") != PASSED)
        .groupBy("outcome")
    )
    found = sorted(objections.agg(F.count("*"), F.min("field_name")).collect())
    if found:
        listed = "; ".join(
            f"{check} objects to {n} rows, such as in {field}"
            for check, n, field in found
        )
        raise DisclosureRisk(f"the profile has blocking findings: {listed}")


def filter_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """The rows of any table whose text contains a non-empty match of ``pattern``, with the ``first_match``."""
    require_columns(df, [column])
    text, regex = ident(column), literal(pattern)
    # The test stops at the first match, so only rows that have one pay for listing all their matches.
    first = f"get(array_remove(regexp_extract_all({text}, {regex}, 0), ''), 0) AS first_match"
    return (
        df.where(f"{text} RLIKE {regex}")
        .selectExpr("*", first)
        .where("first_match IS NOT NULL")
    )
