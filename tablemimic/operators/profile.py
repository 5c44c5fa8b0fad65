"""Aggregate records into one marginal distribution per column, with disclosure control applied.

Columns are deliberately summarised independently. A profile holds no joint distributions, which is the main
reason individuals cannot be re-identified in the tables sampled from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablemimic.errors import UnknownName
from tablemimic.functions.parsing import ISO_DATE
from tablemimic.functions.sql import is_in
from tablemimic.operators.cells import (
    unpivot_cells,
    unpivot_continuous_cells,
    count_values,
    normalize_value_slots,
)
from tablemimic.operators.conform import as_profile
from tablemimic.operators.disclosure import apply_policy
from tablemimic.operators.relationships import (
    to_relationship_rows,
    build_record_count_histogram,
    count_records_per_parent,
)
from tablemimic.operators.reshape import union_all
from tablemimic.operators.summaries import (
    STANDARD_SUMMARIES,
    Summary,
    summarise_counts,
    summarise_exact_percentiles,
    summarise_percentiles,
)
from tablemimic.schema import ENTITY_TYPES, PROFILE_SCHEMA
from tablemimic.sources.small import create_small_df
from tablemimic.specs import DisclosurePolicy, Records


def profile_records(
    records: Records,
    policy: DisclosurePolicy = DisclosurePolicy(),
    summaries: Mapping[str, Summary] = STANDARD_SUMMARIES,
) -> DataFrame:
    """Build a table's full profile: field distributions and a records-per-parent histogram for each foreign key."""
    relationships = (
        to_relationship_rows(
            build_record_count_histogram(count_records_per_parent(records, key)),
            records.spec.record_key,
            key,
        )
        for key in records.spec.foreign_keys
    )
    return union_all([profile_fields(records, policy, summaries), *relationships])


def profile_fields(
    records: Records,
    policy: DisclosurePolicy = DisclosurePolicy(),
    summaries: Mapping[str, Summary] = STANDARD_SUMMARIES,
) -> DataFrame:
    """Profile every column whose value type has an entry in ``summaries``, which may include custom functions."""
    profiles = []
    for value_type, summary in summaries.items():
        if not records.fields(value_type):
            continue
        if summary is summarise_counts:
            # Fast path with the same result: count before attaching field names, which dominates profiling cost.
            profiles.append(apply_policy(count_values(records, [value_type]), policy))
        elif summary in (summarise_percentiles, summarise_exact_percentiles):
            profiles.append(summary(unpivot_continuous_cells(records), policy))
        else:
            profiles.append(summary(unpivot_cells(records, value_type), policy))
    return (
        union_all(map(as_profile, profiles))
        if profiles
        else create_small_df(records.rows.sparkSession, [], PROFILE_SCHEMA)
    )


def profile_cells(
    long_df: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    summaries: Mapping[str, Summary] = STANDARD_SUMMARIES,
    entity_key: str | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Like ``profile_fields``, but for long-format rows with a ``value_type`` and a value in any of the value columns.

    ``entity_key`` names the entity ID column and defaults to ``entity``. It is only required for demographic fields.
    """
    entity_key = entity_key or ("entity" if "entity" in long_df.columns else None)
    is_entity_type = is_in("value_type", set(ENTITY_TYPES) & set(summaries))
    if not entity_key and not long_df.where(is_entity_type).isEmpty():
        raise UnknownName(
            "a long table with demographic fields must keep its entity key"
        )
    cells = normalize_value_slots(long_df, entity_key, date_formats)
    types_by_summary: dict[Summary, list[str]] = {}
    for value_type, summary in summaries.items():
        types_by_summary.setdefault(summary, []).append(value_type)
    profiles = (
        summary(cells.where(is_in("value_type", value_types)), policy)
        for summary, value_types in types_by_summary.items()
    )
    return union_all(map(as_profile, profiles))
