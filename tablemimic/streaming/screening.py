"""Streaming validation that routes each row to either its target table or a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablemimic.operators.conform import conform_with_cast_errors
from tablemimic.operators.review import PASSED, ReviewRules, with_review_outcome
from tablemimic.sources.area import Area
from tablemimic.sources.profile_store import validate_profile_schema
from tablemimic.streaming.runner import StreamConfig, append_to_tables


def get_quarantine_table_name(table_name: str) -> str:
    return f"{table_name}_quarantine"


def screen_profile_rows(
    profile_df: DataFrame,
    area: Area,
    table_name: str,
    config: StreamConfig,
    rules: ReviewRules = ReviewRules(),
) -> list[StreamingQuery]:
    """Append profile rows to ``table_name``. Rows that fail a blocking rule are quarantined with their ``outcome``."""
    is_valid = F.col("outcome") == PASSED

    def split(reviewed_df: DataFrame) -> dict[str, DataFrame]:
        return {
            table_name: reviewed_df.where(is_valid).drop("outcome"),
            get_quarantine_table_name(table_name): reviewed_df.where(~is_valid),
        }

    return append_to_tables(
        with_review_outcome(validate_profile_schema(profile_df), rules),
        split,
        area,
        config,
    )


def cast_text_records(
    records_df: DataFrame,
    schema: StructType,
    area: Area,
    table_name: str,
    config: StreamConfig,
) -> list[StreamingQuery]:
    """Cast records to ``schema`` and append them to ``table_name``, quarantining any that would silently lose a value.

    Quarantined records include ``bad_fields`` and their ``original`` text so they can be corrected and resubmitted.
    """
    is_valid = F.col("bad_fields") == ""

    def split(typed_df: DataFrame) -> dict[str, DataFrame]:
        return {
            table_name: typed_df.where(is_valid).drop("original", "bad_fields"),
            get_quarantine_table_name(table_name): typed_df.where(~is_valid),
        }

    return append_to_tables(
        conform_with_cast_errors(records_df, schema), split, area, config
    )
