"""Helpers for declaring CLI commands, and the options they share."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablemimic.dataset import Dataset
from tablemimic.errors import Refused, UnknownName
from tablemimic.functions.draws import DEFAULT_SEED
from tablemimic.hospital import hospital_dataset
from tablemimic.operators.review import KEY_FIELDS, ReviewRules
from tablemimic.sources.area import Area
from tablemimic.sources.catalog import Database
from tablemimic.sources.plain import PlainFolder
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.tables import Tables
from tablemimic.specs import DisclosurePolicy

SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"

DATASETS = {"hospital": hospital_dataset}

_CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Outcome:
    status: str = SUCCESS
    message: str = ""
    report: DataFrame | None = None

    @classmethod
    def verdict(
        cls, passed: bool, failure_message: str, report: DataFrame | None = None
    ) -> Outcome:
        return (
            cls(SUCCESS, "", report) if passed else cls(FAILED, failure_message, report)
        )


@dataclass(frozen=True)
class Option:
    flag: str
    settings: Mapping[str, Any]


def required_option(flag: str, metavar: str, help_text: str, **kwargs: Any) -> Option:
    return Option(
        flag, {"required": True, "metavar": metavar, "help": help_text, **kwargs}
    )


def optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return Option(flag, {"help": help_text, **kwargs})


def names(flag: str, help_text: str) -> Option:
    return optional_option(
        flag, help_text, metavar="A,B,...", type=comma_list, default=[]
    )


def comma_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def assignments(text: str) -> dict[str, str]:
    return dict(item.split("=") for item in comma_list(text))


DATASET_OPTIONS = (
    optional_option("--dataset", f"one of: {', '.join(DATASETS)}", default="hospital"),
    required_option("--field-specs", "AREA/TABLE", "the dataset's column specs"),
)
POLICY_OPTIONS = (
    optional_option(
        "--min-frequency",
        "drop counts below this",
        type=int,
        default=DisclosurePolicy.min_frequency,
    ),
    optional_option(
        "--rounding",
        "make counts multiples of this",
        type=int,
        default=DisclosurePolicy.rounding,
    ),
)
RULE_OPTIONS = (
    *POLICY_OPTIONS,
    names("--key-fields", "key columns besides those of the hospital records"),
    names(
        "--banned-fields", "identifier columns besides those of the hospital records"
    ),
)
SEED_OPTION = optional_option(
    "--seed", "the same seed gives the same mock rows", type=int, default=DEFAULT_SEED
)
MAX_RECORDS_OPTION = optional_option(
    "--max-records",
    "the most records per entity; by default whatever the profile says",
    type=int,
)
STORE_OPTION = required_option("--store", "AREA/TABLE", "the profile store")


@dataclass(frozen=True)
class Command:
    run: Callable[[Arguments], Outcome | None]
    options: Sequence[Option]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Callable], Command]:
    return lambda handler: Command(handler, options)


class Arguments:
    """Holds the parsed arguments (``given``) and resolves the tables they refer to.

    An area is either a folder path or ``catalog:<database>``.
    """

    def __init__(self, spark: SparkSession, given: argparse.Namespace) -> None:
        self.spark = spark
        self.given = given

    def tables(self, place: str) -> Tables:
        return (
            Database(self.spark, place.removeprefix(_CATALOG_PREFIX))
            if place.startswith(_CATALOG_PREFIX)
            else self.area(place)
        )

    def outlet(self, place: str) -> Tables:
        """Return an output location that external tools can read: a catalog database or a plain Parquet folder."""
        return (
            self.tables(place)
            if place.startswith(_CATALOG_PREFIX)
            else PlainFolder(self.spark, place)
        )

    def area(self, place: str) -> Area:
        if place.startswith(_CATALOG_PREFIX):
            raise Refused(f"this needs a folder, not {place}")
        return Area(self.spark, place)

    def table(self, path: str) -> tuple[Tables, str]:
        location, name = _split(path)
        return self.tables(location), name

    def area_table(self, path: str) -> tuple[Area, str]:
        location, name = _split(path)
        return self.area(location), name

    def read(self, path: str) -> DataFrame:
        tables, name = self.table(path)
        return tables.read(name)

    def write(self, path: str, df: DataFrame) -> None:
        location, name = _split(path)
        self.outlet(location).replace(name, df)

    @property
    def store(self) -> ProfileStore:
        return ProfileStore(*self.table(self.given.store))

    @property
    def rules(self) -> ReviewRules:
        return ReviewRules.for_profile(
            self.policy, [*KEY_FIELDS, *self.given.key_fields], self.given.banned_fields
        )

    @property
    def policy(self) -> DisclosurePolicy:
        return DisclosurePolicy(self.given.min_frequency, self.given.rounding)

    @cached_property
    def dataset(self) -> Dataset:
        if self.given.dataset not in DATASETS:
            raise UnknownName(
                f"unknown dataset {self.given.dataset!r}; choose from {', '.join(DATASETS)}"
            )
        return DATASETS[self.given.dataset](self.read(self.given.field_specs))


def _split(path: str) -> tuple[str, str]:
    location, _, name = path.rstrip("/").rpartition("/")
    return location or ".", name.removesuffix(".parquet")
