"""Run all six stages for one table family, from source records to validated tables in the users' area."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tablemimic.dataset import MOCK_PREFIX, Dataset
from tablemimic.errors import Refused, UnknownName
from tablemimic.functions.draws import DEFAULT_SEED
from tablemimic.functions.sql import as_agg_columns, ident, literal
from tablemimic.operators.reshape import union_all
from tablemimic.operators.summaries import REPEATABLE_SUMMARIES
from tablemimic.plans.generation import (
    count_patients,
    generate_tables,
    filter_by_families,
    read_patient_keys,
)
from tablemimic.plans.maintenance import init_profile_store
from tablemimic.plans.profiling import find_records, profile_dataset
from tablemimic.plans.publishing import TableFilter, check_tables, publish_tables
from tablemimic.plans.release import release_profile, require_valid_request
from tablemimic.plans.review import Review, review_store
from tablemimic.schema import RELATIONSHIP
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.sources.tables import Tables
from tablemimic.specs import DisclosurePolicy

log = logging.getLogger(__name__)

STAGES = ("profile", "review", "release", "generate", "publish", "check")

_TABLE_CHECKS = "table_checks"
_REPORT_SCHEMA = (
    "table_name string, source_rows bigint, profile_rows bigint, review_passed boolean, released boolean,"
    " n_requested bigint, mock_patients bigint, mock_rows bigint, shared_patients bigint, qa_passed boolean"
)


@dataclass(frozen=True)
class FamilyPipeline:
    """A pipeline whose stages share state only through storage, so each can run alone, even in another session.

    ``secure`` receives the draft profile, its review and the audit log; ``open_area`` the released profile and the
    mock tables; ``users`` the published copies. Use separate storage areas for each family.
    """

    dataset: Dataset
    family: str
    source: Tables
    secure: Tables
    open_area: Tables
    users: Tables
    policy: DisclosurePolicy = DisclosurePolicy()
    seed: int = DEFAULT_SEED
    max_records: int | None = None

    @property
    def draft(self) -> ProfileStore:
        return ProfileStore(self.secure, "draft_profile")

    @property
    def released(self) -> ProfileStore:
        return ProfileStore(self.open_area, "released_profile")

    def run(
        self, request: DataFrame | None, first: str = STAGES[0], last: str = STAGES[-1]
    ) -> bool:
        """Run the stages from ``first`` to ``last`` and return whether all of them passed.

        ``request`` is a ``ReleaseForm`` converted to a request DataFrame. Only the release stage needs it.
        """
        if first not in STAGES or last not in STAGES:
            raise UnknownName(f"the stages are {', '.join(STAGES)}")
        selected_stages = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
        if "release" in selected_stages:
            if request is None:
                raise Refused("a release needs a completed form")
            require_valid_request(request)
        stage_fns = (
            self.profile,
            self.review,
            lambda: self.release(request),
            self.generate,
            self.publish,
            self.check,
        )
        for stage, run_stage in zip(STAGES, stage_fns):
            if stage in selected_stages and run_stage() is False:
                log.warning("stopping: the %s of %s did not pass", stage, self.family)
                return False
        return True

    def profile(self) -> None:
        profile_dataset(
            self.source,
            self.draft,
            self.dataset,
            [self.family],
            self.policy,
            REPEATABLE_SUMMARIES,
        )

    def review(self) -> bool:
        return review_store(
            self.draft, self.secure, self.dataset.review_rules(self.policy)
        ).passed()

    def release(self, request: DataFrame) -> None:
        review = Review(self.secure)
        review.require_clears(self.draft)
        init_profile_store(self.released)
        release_profile(request, self.draft, self.released, self.secure, review)

    def generate(self) -> None:
        """Generate each yearly table with the patient count from its released profile."""
        patient_counts = {
            name: row.n_patients
            for name, row in self._profile_sizes(self.released).items()
        }
        generate_tables(
            patient_counts,
            self.released,
            self.open_area,
            self.dataset,
            self.seed,
            resume=True,
            max_records=self.max_records,
        )

    def publish(self) -> None:
        publish_tables(self.open_area, self.users, TableFilter(self._own_tables))

    def check(self) -> bool:
        checks = check_tables(self.users, self.dataset, self._own_tables)
        self.open_area.replace(_TABLE_CHECKS, checks.report)
        return checks.passed

    def report(self) -> DataFrame:
        """Report the status of each yearly table from storage. Available after the review or any later stage."""
        patient_expr = f"{ident(self.dataset.entity_key)} AS patient"
        source_records = find_records(self.source, self.dataset, self.family)
        source_df = union_all(
            records.rows.selectExpr(f"{records.table_name} AS name", patient_expr)
            for records in source_records
        )
        profile_sizes = self._profile_sizes(self.draft)
        review_passed = _collect_by_table(
            Review(self.secure).summary.select("table_name", "table_passed")
        )
        is_released = self.released.is_copy_of(self.draft)
        published_stats = self._published_figures(
            profile_sizes if is_released else [], source_df.select("patient")
        )

        report_rows = []
        for name, n_source_rows in sorted(
            _collect_by_table(source_df.groupBy("name").count()).items()
        ):
            profile_size = profile_sizes[name]
            stats = published_stats.get(MOCK_PREFIX + name, (0, 0, 0, False))
            report_rows.append(
                (
                    name,
                    n_source_rows,
                    profile_size.n_rows,
                    review_passed[name],
                    is_released,
                    profile_size.n_patients,
                    *stats,
                )
            )
        return create_small_df(self.secure.spark, report_rows, _REPORT_SCHEMA)

    def _published_figures(
        self, yearly_tables: Iterable[str], real_patients: DataFrame
    ) -> dict[str, tuple]:
        """Return each published table's patient count, row count, overlap with real patient keys, and QA result."""
        names = [
            MOCK_PREFIX + name
            for name in yearly_tables
            if self.users.exists(MOCK_PREFIX + name)
        ]
        if not names:
            return {}
        mock_patients = read_patient_keys(
            self.users, names, self.dataset.entity_key
        ).distinct()
        overlap_counts = _collect_by_table(
            mock_patients.join(real_patients.distinct(), "patient", "left_semi")
            .groupBy("name")
            .count()
        )
        qa_passed = {}
        if self.open_area.exists(_TABLE_CHECKS):
            qa_passed = _collect_by_table(
                self.open_area.read(_TABLE_CHECKS).select("table_name", "passed")
            )
        sizes = count_patients(self.users, names, self.dataset.entity_key)
        return {
            name: (
                *sizes[name],
                overlap_counts.get(name, 0),
                qa_passed.get(name, False),
            )
            for name in names
        }

    @property
    def _own_tables(self) -> str:
        return f"^{MOCK_PREFIX}{self.dataset.family(self.family).name}_"

    def _profile_sizes(self, store: ProfileStore) -> dict[str, Row]:
        patient_count_expr = (
            f"bigint(sum(if(value_type = {literal(RELATIONSHIP)}, weight, 0)))"
        )
        by_table = filter_by_families(
            store.read(), self.dataset, [self.family]
        ).groupBy("table_name")
        sizes = by_table.agg(
            *as_agg_columns(n_rows="count(*)", n_patients=patient_count_expr)
        )
        return {row.table_name: row for row in collect_bounded("tables", sizes)}


def _collect_by_table(pairs: DataFrame) -> dict:
    return dict(collect_bounded("tables", pairs))
