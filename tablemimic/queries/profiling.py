"""Profiling queries for the hospital records and generic sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemimic.functions.sql import as_agg_columns
from tablemimic.hospital import PATIENT_KEY, YEAR_COLUMN
from tablemimic.operators import coarsen
from tablemimic.operators.cells import (
    unpivot_cells,
    unpivot_continuous_cells,
    count_values,
)
from tablemimic.operators.disclosure import apply_policy, compare_policies
from tablemimic.operators.percentiles import exact_percentiles, explode_percentiles
from tablemimic.operators.profile import profile_cells, profile_fields, profile_records
from tablemimic.operators.relationships import (
    to_relationship_rows,
    build_record_count_histogram,
    count_records_per_parent,
)
from tablemimic.operators.reshape import attach_value_types, to_long, union_all
from tablemimic.operators.summaries import (
    REPEATABLE_SUMMARIES,
    STANDARD_SUMMARIES,
    summarise_entity_modes,
)
from tablemimic.plans import ingest, profiling
from tablemimic.queries.inputs import Inputs
from tablemimic.schema import (
    CATEGORICAL,
    CONTINUOUS,
    DATE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    DISCRETE,
    FIELD_KEYS,
)
from tablemimic.sources.area import Area
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.specs import DisclosurePolicy, Records, TableSpec

ORDERS_SPEC = TableSpec(
    record_key="o_orderkey",
    entity_key="o_custkey",
    value_types={"o_orderdate": DATE, "o_totalprice": CONTINUOUS},
)
LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
CANDIDATE_POLICIES = tuple(
    DisclosurePolicy(*params)
    for params in ((1, 1), (1, 5), (5, 5), (10, 5), (100, 100))
)
HIERARCHICAL_CODES = ("diag_4_01", "opertn_4_01", "lsoa11")


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every yearly table of all three families into one store, and read it back."""
    inputs = Inputs(spark, data_dir)
    store = ProfileStore.scratch(spark, "draft")
    profiling.profile_dataset(inputs, store, inputs.dataset)
    return store.read()


def ingest_yearly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per family and year, then report missing tables and null or duplicate keys."""
    inputs = Inputs(spark, data_dir)
    yearly_area = Area.scratch(spark, "yearly")
    ingest.store_yearly_tables(inputs, yearly_area, inputs.dataset)
    return ingest.audit_yearly_tables(yearly_area, inputs.dataset)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ``orders`` with customers as entities and a minimum frequency of 10."""
    orders = Records(Inputs(spark, data_dir).read("orders"), "orders", ORDERS_SPEC)
    return profile_records(orders, DisclosurePolicy(min_frequency=10, rounding=5))


def _profile_by_value_type(
    spark: SparkSession, data_dir: str, value_type: str
) -> DataFrame:
    summaries = {value_type: STANDARD_SUMMARIES[value_type]}
    return union_all(
        profile_fields(records, summaries=summaries)
        for records in Inputs(spark, data_dir).all_records()
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per value of each categorical column, applying suppression and rounding."""
    return _profile_by_value_type(spark, data_dir, CATEGORICAL).select(
        "table_name", "field_name", "value_string", "weight"
    )


def profile_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per value of each discrete numeric column, applying suppression and rounding."""
    return _profile_by_value_type(spark, data_dir, DISCRETE).select(
        "table_name", "field_name", "value_numeric", "weight"
    )


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day for each date column, applying suppression and rounding."""
    return _profile_by_value_type(spark, data_dir, DATE).select(
        "table_name", "field_name", "value_date", "weight"
    )


def profile_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 2 to 99 of each continuous column using quantile sketches."""
    percentiles_df = _profile_by_value_type(spark, data_dir, CONTINUOUS).select(
        "table_name", "field_name", "value_numeric_array"
    )
    return explode_percentiles(percentiles_df, "value_numeric_array")


def profile_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 2 to 99 of the ``lineitem`` measures, including its high-cardinality price column."""
    spec = TableSpec(value_types=dict.fromkeys(LINE_ITEM_MEASURES, CONTINUOUS))
    cells_df = unpivot_continuous_cells(
        Records(Inputs(spark, data_dir).read("lineitem"), "lineitem", spec)
    )
    percentiles_df = exact_percentiles(
        cells_df.withColumnRenamed("value_numeric", "value"), ["field_name"]
    )
    return explode_percentiles(percentiles_df).select(
        "field_name", "percentile", "value", "n_values"
    )


def profile_patient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by the distribution of sex or ethnicity values across their records."""
    distributions_df = _profile_by_value_type(spark, data_dir, DEMOGRAPHIC_CATEGORICAL)
    return distributions_df.select(
        "table_name", "field_name", "value_string_array", "weight_array", "weight"
    )


def profile_patient_birth_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by modal birth month, with the mean share of their records that match the mode."""
    cells_df = unpivot_cells(
        Inputs(spark, data_dir).records("admitted"), DEMOGRAPHIC_DATE
    )
    modes_df = summarise_entity_modes(cells_df, DisclosurePolicy())
    return modes_df.selectExpr(
        "table_name", "value_string", "weight", "value_numeric AS incidence"
    )


def _profile_records_per_patient(
    spark: SparkSession, data_dir: str, exact: bool
) -> DataFrame:
    def build_histogram(records: Records) -> DataFrame:
        spec = records.spec
        counts_df = build_record_count_histogram(
            count_records_per_parent(records, spec.entity_key, exact)
        )
        return to_relationship_rows(counts_df, spec.record_key, spec.entity_key)

    histograms_df = union_all(
        map(build_histogram, Inputs(spark, data_dir).all_records())
    )
    return histograms_df.selectExpr(
        "table_name", "field_name", "bigint(value_numeric) AS n_records", "weight"
    )


def profile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of records per patient using exact distinct counts."""
    return _profile_records_per_patient(spark, data_dir, exact=True)


def profile_relationships_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of records per patient using approximate distinct counts."""
    return _profile_records_per_patient(spark, data_dir, exact=False)


def patients_per_month(cells: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Compute a custom summary: the patient count and mean records per patient for each calendar month."""
    months_df = cells.where("entity IS NOT NULL").selectExpr(
        *FIELD_KEYS, "entity", "trunc(value_date, 'MM') value_date"
    )
    visit_counts_df = months_df.groupBy(*FIELD_KEYS, "value_date", "entity").count()
    patient_counts_df = visit_counts_df.groupBy(*FIELD_KEYS, "value_date").agg(
        *as_agg_columns(n="count(*)", value_numeric="avg(count)")
    )
    return apply_policy(patient_counts_df, policy)


def profile_custom_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ``outpatient`` date columns with ``patients_per_month`` instead of daily counts."""
    return profile_fields(
        Inputs(spark, data_dir).records("outpatient"),
        summaries={DATE: patients_per_month},
    )


def profile_long_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all ``admitted`` fields in long format, joining to the field specs for their value types."""
    inputs = Inputs(spark, data_dir)
    long_df = to_long(
        Records(inputs.read("admitted"), "admitted", split_by=YEAR_COLUMN),
        keep=[PATIENT_KEY],
    )
    typed_df = attach_value_types(
        long_df.drop("value_type"), inputs.read("field_specs")
    )
    return profile_cells(
        typed_df, summaries=REPEATABLE_SUMMARIES, entity_key=PATIENT_KEY
    )


def compare_disclosure_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and records each candidate policy would suppress per categorical ``outpatient`` column."""
    counts_df = count_values(
        Inputs(spark, data_dir).records("outpatient"), [CATEGORICAL]
    )
    return compare_policies(counts_df, CANDIDATE_POLICIES)


def coarsen_rare_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate rare diagnosis, operation and area codes in ``admitted`` until they meet the minimum frequency."""
    spec = TableSpec(include=HIERARCHICAL_CODES)
    admitted = Records(
        Inputs(spark, data_dir).read("admitted"), "admitted", spec, split_by="fyear"
    )
    codes_df = coarsen.coarsen_rare_codes(count_values(admitted))
    return codes_df.select("table_name", "field_name", "code", "weight", "n_values")
