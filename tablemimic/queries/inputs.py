"""Access to the input tables in a data directory and their dataset definition."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tablemimic.dataset import Dataset
from tablemimic.hospital import hospital_dataset
from tablemimic.operators.spine import explode_entities, sum_requested_sizes
from tablemimic.sources.area import Area
from tablemimic.specs import Records


class Inputs(Area):
    @cached_property
    def dataset(self) -> Dataset:
        return hospital_dataset(self.read("field_specs"))

    def records(self, family: str) -> Records:
        return self.dataset.records(family, self.read(family))

    def all_records(self) -> list[Records]:
        return [self.records(family.name) for family in self.dataset.families]

    def distinct_keys(self, table_name: str, key_col: str) -> DataFrame:
        return self.read(table_name).select(key_col).dropna().distinct()

    def requested_patients(
        self, values_each: int, requests_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one numbered row per requested mock patient, sized for sampling about ``values_each`` values each."""
        source_df = self.read("mock_requests") if requests_df is None else requests_df
        return explode_entities(
            sum_requested_sizes(source_df), "n_patients", values_each
        )
