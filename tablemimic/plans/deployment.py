"""Deploy a new release: upgrade the open area, release a profile to it, and publish its mock tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemimic.dataset import Dataset
from tablemimic.errors import Refused, UnknownName
from tablemimic.functions.sql import ident
from tablemimic.plans.maintenance import migrate_mock_tables, upgrade_profile_store
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.plans.publishing import TableFilter, publish_tables
from tablemimic.plans.release import process_requests
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.small import create_small_df
from tablemimic.sources.tables import Tables
from tablemimic.specs import DisclosurePolicy

STAGES = ("upgrade", "release", "migrate", "publish")

BACKUP_TABLE = "profile_backup"
AUDIT_TABLE = "releases"

_INVENTORY_SCHEMA = (
    "area string, table_name string, n_rows bigint, n_columns int, null_cells bigint"
)


@dataclass(frozen=True)
class Deployment:
    """A deployment across four storage areas, usually catalog databases so that every table can be queried by name.

    ``secure`` holds the approved ``profile``, ``open_area`` the released ``profile`` and the mock tables, ``admin``
    the audit log, and ``users`` the published copies. Stages share state only through storage, so each can run alone.
    """

    dataset: Dataset
    secure: Tables
    open_area: Tables
    admin: Tables
    users: Tables
    policy: DisclosurePolicy = DisclosurePolicy()

    def run(
        self, requests: DataFrame | None = None, stages: Sequence[str] = STAGES
    ) -> None:
        """Run the selected stages in their fixed order. Only the release stage needs ``requests``."""
        if set(stages) - set(STAGES):
            raise UnknownName(f"the stages are {', '.join(STAGES)}")
        if "release" in stages and requests is None:
            raise Refused("a release needs a table of requests")
        for stage, run_stage in zip(
            STAGES,
            (self.upgrade, lambda: self.release(requests), self.migrate, self.publish),
        ):
            if stage in stages:
                run_stage()

    def upgrade(self) -> str:
        return upgrade_profile_store(ProfileStore(self.open_area), BACKUP_TABLE)

    def release(self, requests: DataFrame) -> DataFrame:
        source = ProfileStore(self.secure)
        target = ProfileStore(self.open_area)
        rules = self.dataset.review_rules(self.policy)
        return process_requests(
            requests, source, target, self.admin, rules, AUDIT_TABLE
        )

    def migrate(self) -> dict[str, str]:
        return migrate_mock_tables(self.open_area, self.dataset)

    def publish(self) -> DataFrame:
        return publish_tables(
            self.open_area, self.users, TableFilter(self.dataset.mock_table_pattern)
        )

    def inventory(self) -> DataFrame:
        """Return the current row, column and null cell counts for every table in the four areas."""
        areas = {
            "secure": self.secure,
            "open": self.open_area,
            "admin": self.admin,
            "users": self.users,
        }

        def compute_table_stats(path: str) -> tuple:
            area, _, name = path.partition("/")
            df = areas[area].read(name)
            n_rows, *non_null_counts = df.selectExpr(
                "count(*)", *(f"count({ident(c)})" for c in df.columns)
            ).first()
            return (
                area,
                name,
                n_rows,
                len(non_null_counts),
                n_rows * len(non_null_counts) - sum(non_null_counts),
            )

        paths = [
            f"{area}/{name}"
            for area, tables in areas.items()
            for name in tables.tables()
        ]
        return create_small_df(
            self.secure.spark,
            run_in_parallel(self.secure.spark, paths, compute_table_stats).values(),
            _INVENTORY_SCHEMA,
        )
