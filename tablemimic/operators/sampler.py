"""Sample multiple fields of one table onto the same DataFrame.

One join per field would mean well over a hundred joins per table. Most fields have low cardinality, so their bins
are inlined as constant arrays instead, and a draw costs three array lookups. Field sizes are measured first and
only the fields that fit a fixed memory budget are inlined; the rest use a broadcast join or, if too large, a shuffle
join. All strategies use the same bins, so the sampled values do not depend on which one is chosen.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tablemimic.functions.parsing import convert_type
from tablemimic.functions.sql import Sql, as_select_exprs, is_in, literal
from tablemimic.operators.bins import (
    SingleGroupLookup,
    BinSizeEstimate,
    compute_group_sizes,
)
from tablemimic.operators.constant_bins import ConstantBins
from tablemimic.operators.distributions import (
    OUTCOME_COLUMNS,
    get_weighted_outcomes,
    build_bin_lookup,
    clamp_record_count,
)
from tablemimic.schema import (
    VALUE_COLUMN_BY_TYPE,
    DEMOGRAPHIC_DATE,
    FIELD_KEYS,
    PROFILE_SCHEMA,
    RELATIONSHIP,
)
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import collect_bounded

# Memory budgets for the profile data inlined as constants at any one time, and for additional broadcast data.
CONSTANT_BYTES = 64 << 20
TOTAL_BROADCAST_BYTES = 512 << 20

Distribution = tuple[str, str]
"""A field's name and value type."""


@dataclass(frozen=True)
class DrawSpec:
    """A single draw from a distribution. ``outputs`` maps each output column to its source column in the bins."""

    distribution: Distribution
    draw: Sql
    outputs: Mapping[str, str]


class Sampler:
    """Reusable sampler for the distributions of one table's ``fields``.

    ``budget_share`` is this table's fraction of the memory budgets when several tables are sampled concurrently.
    """

    def __init__(
        self,
        profile: DataFrame,
        table_name: str,
        fields: Mapping[str, DataType],
        max_records: int | None = None,
        budget_share: float = 1.0,
    ) -> None:
        self.table_name = table_name
        self._fields = fields
        outcomes = get_weighted_outcomes(
            profile.where(f"table_name = {literal(table_name)}")
        )
        self._options = outcomes.where(
            f"{is_in('field_name', fields)} OR value_type = {literal(RELATIONSHIP)}"
        )
        record_count = clamp_record_count(
            f"if(value_type = {literal(RELATIONSHIP)}, value_numeric, 0D)", max_records
        )
        aggregates = {
            "mean": f"sum(weight * {record_count}) / sum(weight)",
            "most": f"max({record_count})",
        }
        sizes = compute_group_sizes(
            self._options,
            ["field_name", "value_type"],
            list(OUTCOME_COLUMNS),
            **aggregates,
        )
        field_stats = collect_bounded("fields", sizes)
        self.mean_records = next(
            (row.mean for row in field_stats if row.value_type == RELATIONSHIP), 1.0
        )
        self.most_records = max((row.most for row in field_stats), default=0)
        self._sizes = {
            (row.field_name, row.value_type): BinSizeEstimate(1, row.n, row.bytes)
            for row in field_stats
        }
        self._constants = self._load_constants(
            self._smallest_fields(budget_share * CONSTANT_BYTES)
        )
        join_distributions = [
            dist for dist in self._sizes if dist not in self._constants
        ]
        self._joins = self._prepare_joins(
            join_distributions, budget_share * TOTAL_BROADCAST_BYTES
        )

    @property
    def distributions(self) -> list[Distribution]:
        """The non-empty distributions, in sorted order."""
        return sorted(self._sizes)

    def typed_value(self, distribution: Distribution) -> str:
        """Return the name of the bin column holding a counted field's value, already cast to the field's data type."""
        name, value_type = distribution
        return re.sub(
            r"\W",
            "_",
            f"{VALUE_COLUMN_BY_TYPE[value_type]}_as_{self._fields[name].simpleString()}",
        )

    def draw(
        self,
        rows: DataFrame,
        specs: Sequence[DrawSpec],
        extra_columns: Mapping[str, Sql] | None = None,
    ) -> DataFrame:
        """Add the outputs of all ``specs``, plus ``extra_columns``. Joins run first, while the rows are narrow."""
        columns = dict(extra_columns or {})
        for spec in specs:
            if spec.distribution in self._constants:
                constants = self._constants[spec.distribution]
                columns |= {
                    name: constants.look_up(spec.draw, source)
                    for name, source in spec.outputs.items()
                }
            else:
                rows = self._joins[spec.distribution].look_up(
                    rows, spec.draw, spec.outputs
                )
        return rows.selectExpr("*", *as_select_exprs(columns)) if columns else rows

    def _smallest_fields(self, budget_bytes: float) -> set[str]:
        """Return the smallest fields whose combined size fits the budget."""
        field_bytes: dict[str, int] = {}
        for (name, _), size in self._sizes.items():
            field_bytes[name] = field_bytes.get(name, 0) + size.bytes
        names = sorted(field_bytes, key=lambda name: (field_bytes[name], name))
        return {
            name
            for name, used_bytes in zip(names, accumulate(map(field_bytes.get, names)))
            if used_bytes <= budget_bytes
        }

    def _bins(self, fields: Collection[str]) -> DataFrame:
        sizes = {dist: size for dist, size in self._sizes.items() if dist[0] in fields}
        size = BinSizeEstimate(
            len(sizes),
            max(s.largest_group for s in sizes.values()),
            sum(s.bytes for s in sizes.values()),
        )
        has_dates = any(value_type == DEMOGRAPHIC_DATE for _, value_type in sizes)
        excluded_fields = sorted({name for name, _ in self._sizes} - set(fields))
        bins = build_bin_lookup(
            self._options.where(f"NOT {is_in('field_name', excluded_fields)}"),
            has_dates,
            size,
        ).bins
        typed_columns = {
            self.typed_value((name, value_type)): convert_type(
                value_column, PROFILE_SCHEMA[value_column].dataType, self._fields[name]
            )
            for name, value_type in sizes
            if (value_column := VALUE_COLUMN_BY_TYPE.get(value_type))
        }
        return bins.selectExpr("*", *as_select_exprs(typed_columns))

    def _load_constants(
        self, fields: Collection[str]
    ) -> dict[Distribution, ConstantBins]:
        if not fields:
            return {}
        bins = self._bins(fields)
        table = bins.toArrow().sort_by(
            [(column, "ascending") for column in (*FIELD_KEYS, "bin_no")]
        )
        constants_by_distribution, offset = {}, 0
        for distribution, group in groupby(
            zip(table["field_name"].to_pylist(), table["value_type"].to_pylist())
        ):
            rows = table.slice(offset, len(list(group)))
            offset += len(rows)
            if constants := ConstantBins.of(rows, dict(bins.dtypes)):
                constants_by_distribution[distribution] = constants
        return constants_by_distribution

    def _prepare_joins(
        self, distributions: Sequence[Distribution], budget_bytes: float
    ) -> dict[Distribution, SingleGroupLookup]:
        if not distributions:
            return {}
        all_bins = materialize(self._bins({name for name, _ in distributions}), "bins")
        lookups, used_bytes = {}, 0
        for name, value_type in sorted(
            distributions, key=lambda dist: (self._sizes[dist].bytes, dist)
        ):
            size = self._sizes[name, value_type]
            used_bytes += size.lookup_bytes
            bins = all_bins.where(
                f"field_name = {literal(name)} AND value_type = {literal(value_type)}"
            )
            lookups[name, value_type] = SingleGroupLookup(
                bins,
                size.largest_group,
                size.fits_broadcast and used_bytes <= budget_bytes,
            )
        return lookups
