"""Stage 3: copy an approved profile out of the secure area and record the approval in an audit log.

This is the only step that moves data from the secure area to the open area. It therefore requires a form naming
the reviewer and approver, with a manually entered current time to prevent an old form from being rerun by
accident. A profile with a blocking finding is never released.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tablemimic.errors import MissingTableError, Refused
from tablemimic.functions.parsing import to_date, to_minute_timestamp
from tablemimic.functions.sql import literal
from tablemimic.operators.conform import conform
from tablemimic.operators.reshape import require_columns
from tablemimic.operators.review import ReviewRules, require_no_blocking_findings
from tablemimic.plans.review import Review
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.sources.tables import Tables

log = logging.getLogger(__name__)

RELEASED = "released"
INCOMPLETE = "incomplete"
BAD_DATE = "bad_date"
UNCONFIRMED = "unconfirmed"

CONFIRMATION_SECONDS = 600

AUDIT_TABLE = "release_log"
_AUDIT_SCHEMA = (
    "released_at timestamp_ntz, source_database_name string, target_database_name string, table_name string,"
    " reviewer_name string, reviewer_email string, reviewed_date date,"
    " approver_name string, approver_email string, approved_date date"
)


@dataclass(frozen=True)
class ReleaseForm:
    """Raw release form input. All fields are required; ``safety_dt`` is the current UTC time as yyyy-MM-dd HH:mm."""

    safety_dt: str
    source_database_name: str
    target_database_name: str
    table_name: str
    reviewer_name: str
    reviewer_email: str
    reviewed_date: str
    approver_name: str
    approver_email: str
    approved_date: str

    def as_request(
        self, spark: SparkSession, now: datetime.datetime | None = None
    ) -> DataFrame:
        """Convert the form to a single-row request DataFrame timestamped ``now``. A naive datetime is treated as UTC."""
        requested_at = now or datetime.datetime.now(datetime.UTC)
        if requested_at.tzinfo:
            requested_at = requested_at.astimezone(datetime.UTC).replace(tzinfo=None)
        return create_small_df(
            spark, [(0, requested_at, *astuple(self))], _REQUEST_SCHEMA
        )


FORM_FIELDS = [field.name for field in fields(ReleaseForm)]
_REQUEST_SCHEMA = ", ".join(
    [
        "release_id bigint, requested_at timestamp_ntz",
        *(f"{name} string" for name in FORM_FIELDS),
    ]
)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add a ``status`` column with each request's first rejection reason, or ``released`` if it is valid."""
    require_columns(requests_df, ["release_id", "requested_at", *FORM_FIELDS])
    confirmed_at = to_minute_timestamp("safety_dt")
    dates = (confirmed_at, to_date("reviewed_date"), to_date("approved_date"))
    rejection_rules = {
        INCOMPLETE: " OR ".join(f"coalesce({name}, '') = ''" for name in FORM_FIELDS),
        BAD_DATE: " OR ".join(f"{date} IS NULL" for date in dates),
        UNCONFIRMED: f"abs(requested_at - {confirmed_at}) >= INTERVAL {CONFIRMATION_SECONDS} SECONDS",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(status)}"
        for status, condition in rejection_rules.items()
    )
    return requests_df.selectExpr(
        "*", f"CASE {when_clauses} ELSE {literal(RELEASED)} END AS status"
    )


def process_requests(
    requests_df: DataFrame,
    source: ProfileStore,
    target: ProfileStore,
    audit: Tables,
    review_or_rules: Review | ReviewRules = ReviewRules(),
    audit_table: str = AUDIT_TABLE,
) -> DataFrame:
    """Process valid requests in chronological order. Rejected requests change nothing.

    The source must either have passed a review in its current state or pass the given rules' blocking checks now.
    Returns each request's ``status`` with the row counts of the target and the audit log after that request.
    """
    if isinstance(review_or_rules, Review):
        review_or_rules.require_clears(source)
    else:
        require_no_blocking_findings(source.read(), review_or_rules)
    if not target.exists():
        raise MissingTableError(
            f"the open store {target.name} must be set up before anything is released to it"
        )
    audit.create(audit_table, StructType.fromDDL(_AUDIT_SCHEMA))
    validated_requests = collect_bounded(
        "release requests", validate_requests(requests_df)
    )
    report_rows, row_counts = [], None
    for request in sorted(
        validated_requests,
        key=lambda request: (request.requested_at, request.release_id),
    ):
        if request.status == RELEASED:
            target.copy_from(source)
            audit.append(audit_table, _build_audit_entry(audit.spark, request))
        else:
            log.warning(
                "refusing release request %s: %s", request.release_id, request.status
            )
        if request.status == RELEASED or row_counts is None:
            row_counts = (target.read().count(), audit.read(audit_table).count())
        report_rows.append((request.release_id, request.status, *row_counts))
    return create_small_df(
        audit.spark,
        report_rows,
        "release_id bigint, status string, target_rows bigint, audit_rows bigint",
    )


def require_valid_request(request_df: DataFrame) -> None:
    """Validate a single ``ReleaseForm`` request and raise with the rejection reason if it is invalid."""
    status = validate_requests(request_df).first().status
    if status != RELEASED:
        raise Refused(f"the release request is refused: {status}")


def release_profile(
    request_df: DataFrame,
    source: ProfileStore,
    target: ProfileStore,
    audit: Tables,
    review: Review,
) -> None:
    """Process a single ``ReleaseForm`` request. Raises if it is invalid or the source has not passed ``review``."""
    require_valid_request(request_df)
    process_requests(request_df, source, target, audit, review)


def _build_audit_entry(spark: SparkSession, request: Row) -> DataFrame:
    values = [request[name] for name in ("release_id", "requested_at", *FORM_FIELDS)]
    entry_df = create_small_df(spark, [values], _REQUEST_SCHEMA).withColumnRenamed(
        "requested_at", "released_at"
    )
    return conform(entry_df, StructType.fromDDL(_AUDIT_SCHEMA))
