"""Generate a complete mock table from a profile, without access to any real records.

Every column is sampled independently, directly onto numbered rows. Unless a field has more values
than can be broadcast, generation is a single stage without any shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablemimic.errors import SchemaMismatch
from tablemimic.functions.draws import (
    DEFAULT_SEED,
    RowRandom,
    weighted_choice,
    interpolate_between,
)
from tablemimic.functions.sql import Sql, ident, literal
from tablemimic.operators.derive import finish
from tablemimic.operators.distributions import (
    MISTAKEN_DATE,
    RECORD_COUNT,
    create_entity_rng,
    build_id_expressions,
    has_date_error,
    draw_date_error,
    per_record,
    clamp_record_count,
)
from tablemimic.operators.sampler import DrawSpec, Sampler
from tablemimic.operators.spine import ENTITY_NO, ROW_NO, entity_range, explode_records
from tablemimic.schema import (
    CONTINUOUS,
    VALUE_COLUMN_BY_TYPE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    RELATIONSHIP,
)
from tablemimic.specs import MockSpec

log = logging.getLogger(__name__)


@dataclass
class _SamplingPlan:
    """The sampling steps for one table.

    ``direct`` draws are used as output columns unchanged. The other ``columns`` are computed from intermediate
    values, which are sampled ``per_entity`` or ``per_record``.
    """

    per_entity: list[DrawSpec] = field(default_factory=list)
    per_record: list[DrawSpec] = field(default_factory=list)
    direct: list[DrawSpec] = field(default_factory=list)
    columns: dict[str, Sql] = field(default_factory=dict)


class MockTable:
    """Mock data generator for one profiled table. The same profile, spec and seed always produce the same rows."""

    def __init__(
        self,
        profile: DataFrame,
        table_name: str,
        spec: MockSpec,
        seed: int = DEFAULT_SEED,
        budget_share: float = 1.0,
    ) -> None:
        if reserved := {ENTITY_NO, ROW_NO} & set(spec.layout.names):
            raise SchemaMismatch(
                f"these column names are reserved for numbering: {', '.join(sorted(reserved))}"
            )
        if spec.entity_key:
            is_other_relationship = f"value_type = {literal(RELATIONSHIP)} AND NOT value_string <=> {literal(spec.entity_key)}"
            profile = profile.where(f"NOT ({is_other_relationship})")
        self.spec = spec
        self.seed = seed
        self._spark = profile.sparkSession
        excluded_columns = {*spec.entity_ids, *spec.record_ids, *spec.derived}
        sampled_types = {
            column.name: column.dataType
            for column in spec.layout
            if column.name not in excluded_columns
        }
        self._sampler = Sampler(
            profile, table_name, sampled_types, spec.max_records, budget_share
        )
        if not self._sampler.distributions:
            log.warning(
                "the profile has nothing to draw for table %s, so it gets no rows",
                table_name,
            )

    @property
    def values_per_entity(self) -> float:
        """The expected number of generated values per entity, used to size tasks."""
        return len(self.spec.layout) * (
            1 if self.spec.one_record_each else self._sampler.mean_records
        )

    def generate(self, n_entities: int) -> DataFrame:
        """Generate records for ``n_entities`` new entities, with ``entity_no``, ``row_no`` and the layout's columns."""
        return self.records_of(
            entity_range(self._spark, n_entities, self.values_per_entity)
        )

    def records_of(self, entities: DataFrame) -> DataFrame:
        """Generate records for ``entities``, whose columns form a composite key and are kept in the output."""
        keys = entities.columns
        table_name = literal(self._sampler.table_name)
        plan = self._draws(keys)
        entity_ids = build_id_expressions(
            self.spec.entity_ids, keys, table_name, self.seed
        )
        record_ids = build_id_expressions(
            self.spec.record_ids, [*keys, ROW_NO], table_name, self.seed
        )

        sampled_entities = self._sampler.draw(entities, plan.per_entity, entity_ids)
        max_records = 1 if self.spec.one_record_each else self._sampler.most_records
        records = self._sampler.draw(
            explode_records(sampled_entities, self._record_count(), max_records),
            plan.per_record,
        )
        populated = self._sampler.draw(records, plan.direct, plan.columns | record_ids)
        return finish(
            populated,
            self.spec,
            keep=[*keys, ROW_NO],
            warn=bool(self._sampler.distributions),
        )

    def record_counts(self, entities: DataFrame) -> DataFrame:
        """Return ``entities`` with ``n_records``, the number of records that ``records_of`` would generate for each."""
        sampled_entities = self._sampler.draw(
            entities, self._draws(entities.columns).per_entity
        )
        return sampled_entities.selectExpr(
            *map(ident, entities.columns), f"{self._record_count()} AS n_records"
        )

    def _record_count(self) -> Sql:
        if self.spec.one_record_each:
            return "1" if self._sampler.distributions else "0"
        has_histogram = (RECORD_COUNT, RELATIONSHIP) in self._sampler.distributions
        return (
            clamp_record_count("_records", self.spec.max_records)
            if has_histogram
            else "0"
        )

    def _draws(self, keys: Sequence[str]) -> _SamplingPlan:
        plan = _SamplingPlan()
        # A field profiled under several value types is sampled from only one of them.
        value_types = {
            name: value_type
            for name, value_type in self._sampler.distributions
            if value_type != MISTAKEN_DATE
        }
        for index, (name, value_type) in enumerate(value_types.items()):
            rng = create_entity_rng(
                keys,
                self.seed,
                literal(self._sampler.table_name),
                literal(name),
                literal(value_type),
            )
            temp_name = f"_field{index}"
            if value_type == RELATIONSHIP:
                plan.per_entity.append(
                    DrawSpec(
                        (name, value_type), rng.uniform(), {"_records": "value_numeric"}
                    )
                )
            elif value_type in VALUE_COLUMN_BY_TYPE:
                outputs = {name: self._sampler.typed_value((name, value_type))}
                plan.direct.append(
                    DrawSpec((name, value_type), per_record(rng).uniform(), outputs)
                )
            elif value_type == CONTINUOUS:
                _add_continuous(plan, name, temp_name, per_record(rng))
            elif value_type == DEMOGRAPHIC_CATEGORICAL:
                _add_entity_category(plan, name, temp_name, rng)
            elif value_type == DEMOGRAPHIC_DATE:
                _add_entity_date(
                    plan,
                    name,
                    temp_name,
                    rng,
                    (name, MISTAKEN_DATE) in self._sampler.distributions,
                )
        return plan


def _add_continuous(
    plan: _SamplingPlan, name: str, temp_name: str, rng: RowRandom
) -> None:
    start = f"{temp_name}_start"
    end = f"{temp_name}_end"
    plan.per_record.append(
        DrawSpec(
            (name, CONTINUOUS), rng.uniform(), {start: "value_numeric", end: "gap_end"}
        )
    )
    plan.columns[name] = interpolate_between(start, end, rng.named("point").uniform())


def _add_entity_category(
    plan: _SamplingPlan, name: str, temp_name: str, rng: RowRandom
) -> None:
    values = f"{temp_name}_values"
    cumulative_shares = f"{temp_name}_totals"
    outputs = {values: "value_string_array", cumulative_shares: "share_totals"}
    plan.per_entity.append(
        DrawSpec((name, DEMOGRAPHIC_CATEGORICAL), rng.uniform(), outputs)
    )
    plan.columns[name] = weighted_choice(
        values, cumulative_shares, per_record(rng).uniform()
    )


def _add_entity_date(
    plan: _SamplingPlan, name: str, temp_name: str, rng: RowRandom, inject_errors: bool
) -> None:
    incidence, lower, upper, error_date = (
        f"{temp_name}_{suffix}" for suffix in ("incidence", "lower", "upper", "mistake")
    )
    outputs = {
        temp_name: "value_string",
        incidence: "value_numeric",
        lower: "own_lower",
        upper: "own_upper",
    }
    plan.per_entity.append(DrawSpec((name, DEMOGRAPHIC_DATE), rng.uniform(), outputs))
    plan.columns[name] = temp_name
    if inject_errors:
        error_draw = draw_date_error(rng, lower, upper)
        plan.per_record.append(
            DrawSpec((name, MISTAKEN_DATE), error_draw, {error_date: "value_string"})
        )
        plan.columns[name] = (
            f"if({has_date_error(rng, incidence, lower, upper)}, {error_date}, {temp_name})"
        )
