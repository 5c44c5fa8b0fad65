"""Stage 4: generate and write mock tables from a released profile, without access to any source records."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablemimic.dataset import MOCK_PREFIX, Dataset
from tablemimic.functions.draws import DEFAULT_SEED
from tablemimic.functions.sql import as_agg_columns, ident, is_in, literal
from tablemimic.operators.generate import MockTable
from tablemimic.operators.reshape import union_all
from tablemimic.operators.spine import ENTITY_NO, ROW_NO, sum_requested_sizes
from tablemimic.plans.parallel import CONCURRENT_JOBS, run_in_parallel
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.sources.tables import Tables

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, output_table string, n_requested bigint, has_profile boolean,"
    " n_columns int, n_patients bigint, n_rows bigint"
)


def filter_by_families(
    rows: DataFrame, dataset: Dataset, families: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``table_name`` belongs to one of ``families`` (by default, any family in the dataset)."""
    selected_families = [dataset.family(name) for name in families] or dataset.families
    return rows.where(
        " OR ".join(
            f"startswith(table_name, {literal(family.name + '_')})"
            for family in selected_families
        )
    )


def sum_requested_patients(requests: DataFrame) -> dict[str, int]:
    """Return the number of patients requested for each table, summed over all requests."""
    return dict(
        sorted(collect_bounded("requested tables", sum_requested_sizes(requests)))
    )


def generate_tables(
    patients: Mapping[str, int],
    store: ProfileStore,
    target: Tables,
    dataset: Dataset,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
    max_records: int | None = None,
    on_stored: Callable[[str, DataFrame], None] | None = None,
) -> None:
    """Overwrite ``mock_<table>`` with generated records for each yearly table and patient count in ``patients``.

    A table without a profile is written empty, with a warning. With ``resume``, tables completed by an earlier
    ``resume`` run with the same profile, layout, size and seed are skipped. ``on_stored`` is called with each new
    table's name and rows, including the patient and record number columns, which are not persisted.

    Tables generated concurrently share one memory budget, and a table's memory is released once it is written.
    """
    specs = {
        name: dataset.mock_spec(dataset.family_of(name).name, max_records)
        for name in patients
    }
    profile = store.read()
    profile_fingerprint = store.fingerprint() if resume else None

    def generate_table(name: str) -> None:
        input_hash = hashlib.sha256(
            repr((profile_fingerprint, specs[name], patients[name], seed)).encode()
        ).hexdigest()
        if resume and target.made_from(MOCK_PREFIX + name) == input_hash:
            log.info("keeping %s, which is already complete", MOCK_PREFIX + name)
            return
        budget_share = 1 / min(CONCURRENT_JOBS, len(patients))
        mock_df = MockTable(profile, name, specs[name], seed, budget_share).generate(
            patients[name]
        )
        target.replace(
            MOCK_PREFIX + name, mock_df.drop(ENTITY_NO, ROW_NO), made_from=input_hash
        )
        if on_stored:
            on_stored(name, mock_df)

    run_in_parallel(target.spark, patients, generate_table)


def read_patient_keys(
    tables: Tables, names: Sequence[str], patient_key: str
) -> DataFrame:
    """Return the table ``name`` and ``patient`` key for every row of the given tables."""
    patient_expr = f"{ident(patient_key)} AS patient"
    return union_all(
        tables.read(name).selectExpr(f"{literal(name)} AS name", patient_expr)
        for name in names
    )


def count_patients(
    tables: Tables, names: Sequence[str], patient_key: str
) -> dict[str, tuple[int, int]]:
    """Return the distinct patient count and row count for each of the given tables."""
    if not names:
        return {}
    aggregates = as_agg_columns(n_patients="count(DISTINCT patient)", n_rows="count(*)")
    counts = (
        read_patient_keys(tables, names, patient_key).groupBy("name").agg(*aggregates)
    )
    return dict.fromkeys(names, (0, 0)) | {
        row.name: row[1:] for row in collect_bounded("tables", counts)
    }


def build_generation_report(
    patients: Mapping[str, int], store: ProfileStore, target: Tables, dataset: Dataset
) -> DataFrame:
    """Report each table's requested patient count alongside the size of its stored output."""
    profiled_df = (
        store.read()
        .where(is_in("table_name", patients))
        .select("table_name")
        .distinct()
    )
    profiled_tables = {row.table_name for row in collect_bounded("tables", profiled_df)}
    output_tables = {name: MOCK_PREFIX + name for name in patients}
    sizes = count_patients(target, list(output_tables.values()), dataset.entity_key)
    report_rows = [
        (
            name,
            output,
            patients[name],
            name in profiled_tables,
            len(target.read(output).columns),
            *sizes[output],
        )
        for name, output in output_tables.items()
    ]
    return create_small_df(target.spark, report_rows, _REPORT_SCHEMA)
