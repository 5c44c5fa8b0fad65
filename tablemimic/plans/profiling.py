"""Stage 1: aggregate all yearly tables of a dataset into one stored draft profile."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.dataset import Dataset
from tablemimic.errors import DisclosureRisk, MissingTableError
from tablemimic.functions.sql import is_in, literal
from tablemimic.operators.profile import profile_records
from tablemimic.operators.reshape import union_all
from tablemimic.operators.summaries import STANDARD_SUMMARIES, Summary
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.schema import RELATIONSHIP
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import collect_bounded
from tablemimic.sources.tables import Tables
from tablemimic.specs import DisclosurePolicy, Records

log = logging.getLogger(__name__)

_YEAR_TAG = "_table_year"


def profile_dataset(
    source: Tables,
    store: ProfileStore,
    dataset: Dataset,
    families: Sequence[str] = (),
    policy: DisclosurePolicy = DisclosurePolicy(),
    summaries: Mapping[str, Summary] = STANDARD_SUMMARIES,
) -> None:
    """Profile ``families`` (all by default) and overwrite the store in a single compact write.

    A family may be stored as one table covering all years or as yearly tables; missing tables are skipped.
    Raises without modifying the store if no tables are found or if identifier or derived values reach the profile.
    """

    def profile_family(family: str) -> list[DataFrame]:
        family_records = find_records(source, dataset, family)
        return [
            materialize(profile_records(records, policy, summaries), "profile")
            for records in family_records
        ]

    family_names = families or [family.name for family in dataset.families]
    profile_dfs = [
        df
        for dfs in run_in_parallel(source.spark, family_names, profile_family).values()
        for df in dfs
    ]
    if not profile_dfs:
        raise MissingTableError("the source holds none of the dataset's tables")
    profile_df = union_all(profile_dfs)
    require_fields_excluded(profile_df, dataset.unprofiled_fields)
    store.replace(profile_df)


def find_records(source: Tables, dataset: Dataset, family: str) -> list[Records]:
    """Read a family's records from its all-years table, falling back to the yearly tables in the source."""
    table_names = source.tables()
    year_by_table = {
        name: year
        for name in table_names
        if (year := dataset.family(family).year_of(name))
    }
    if family in table_names:
        if year_by_table:
            log.warning(
                "reading %s, and not its yearly tables %s as well",
                family,
                ", ".join(year_by_table),
            )
        return [dataset.records(family, source.read(family))]
    return combine_yearly_tables(source, dataset, family, year_by_table)


def combine_yearly_tables(
    source: Tables, dataset: Dataset, family: str, year_by_table: Mapping[str, str]
) -> list[Records]:
    """Read the tables in ``year_by_table`` and union those with the same schema so they are aggregated together."""
    dfs_by_schema: dict[str, list[DataFrame]] = {}
    for name, year in year_by_table.items():
        df = source.read(name)
        dfs_by_schema.setdefault(df.schema.simpleString(), []).append(
            df.withColumn(_YEAR_TAG, F.lit(year))
        )
    return [
        dataset.records(family, union_all(dfs), _YEAR_TAG)
        for dfs in dfs_by_schema.values()
    ]


def require_fields_excluded(profile_df: DataFrame, fields: Sequence[str]) -> None:
    """Raise if the profile contains values of any of ``fields``. Relationship rows only name them, so are exempt."""
    leaked_df = profile_df.where(
        f"{is_in('field_name', fields)} AND NOT value_type <=> {literal(RELATIONSHIP)}"
    )
    if not leaked_df.isEmpty():
        leaked_fields = sorted(
            row.field_name
            for row in collect_bounded(
                "fields", leaked_df.select("field_name").distinct()
            )
        )
        raise DisclosureRisk(
            f"values of these fields reached the profile: {', '.join(leaked_fields)}"
        )
