"""Queries that generate mock tables end to end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemimic.functions.sql import literal
from tablemimic.hospital import MAX_RECORDS
from tablemimic.operators.reshape import union_all
from tablemimic.operators.spine import ENTITY_NO, ROW_NO
from tablemimic.plans import linked
from tablemimic.plans.generation import (
    generate_tables,
    build_generation_report,
    filter_by_families,
    sum_requested_patients,
)
from tablemimic.plans.look_alike import generate_mock_rows
from tablemimic.queries.inputs import Inputs
from tablemimic.queries.profiling import ORDERS_SPEC
from tablemimic.sources.area import Area
from tablemimic.sources.plain import PlainFolder
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.small import create_small_df
from tablemimic.specs import Records

# Output columns for each table family, chosen to cover every column generation method.
ADMITTED_OUTPUT_COLUMNS = """
    pseudo_id epikey aekey susrecid sex mydob elecdate admidate epistart epiend disdate startage startage_calc
    epiorder speldur diag_3_01 diag_4_01 diag_4_concat diag_count
""".split()
OUTPATIENT_OUTPUT_COLUMNS = """
    pseudo_id attendkey attendid preferer sex ethnos apptage apptage_calc apptdate reqdate waitdays waiting lsoa11
    diag_3_01 diag_4_01 diag_4_concat diag_count opertn_4_concat opertn_count
""".split()
EMERGENCY_OUTPUT_COLUMNS = """
    pseudo_id aekey epikey sex ethnos aearrivalmode arrivalage arrivalage_calc arrivaldate suslddate_his depdur
    rank_order lsoa11 diag2_01 diag3_01 treat2_01 treat3_01
""".split()

SALES_TABLES = (
    linked.LinkedTable("customer", "c_custkey", identifiers=["c_name"]),
    linked.LinkedTable("orders", "o_orderkey", "customer", "o_custkey"),
    linked.LinkedTable(
        "lineitem", None, "orders", "l_orderkey", identifiers=["l_partkey", "l_suppkey"]
    ),
)
SALES_OUTPUT_COLUMNS = """
    c_custkey c_name c_nationkey c_acctbal c_mktsegment o_orderkey o_orderstatus o_totalprice o_orderdate
    l_orderkey l_partkey l_suppkey l_linenumber l_extendedprice l_returnflag l_shipdate
""".split()


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write every requested yearly table, then return a report of what was written."""
    inputs = Inputs(spark, data_dir)
    target = Area.scratch(spark, "mock")
    store = ProfileStore(inputs, "released_profile")
    patient_counts = sum_requested_patients(
        filter_by_families(inputs.read("mock_requests"), inputs.dataset)
    )
    generate_tables(
        patient_counts, store, target, inputs.dataset, max_records=MAX_RECORDS
    )
    return build_generation_report(patient_counts, store, target, inputs.dataset)


def build_empty_mock_result(
    inputs: Inputs, family: str, index_ddl: str, view: Sequence[str]
) -> DataFrame:
    """Build an empty DataFrame with the ``index_ddl`` and ``view`` columns, for when no tables are requested."""
    schema = inputs.dataset.layout(family)
    return create_small_df(
        inputs.spark,
        [],
        StructType([*StructType.fromDDL(index_ddl), *(schema[name] for name in view)]),
    )


def _generate_family(
    spark: SparkSession, data_dir: str, family: str, view: Sequence[str]
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    patient_counts = sum_requested_patients(
        filter_by_families(inputs.read("mock_requests"), inputs.dataset, [family])
    )
    store = ProfileStore(inputs, "released_profile")
    target = Area.scratch(spark, "mock")
    tables: dict[str, DataFrame] = {}
    generate_tables(
        patient_counts,
        store,
        target,
        inputs.dataset,
        max_records=MAX_RECORDS,
        on_stored=tables.setdefault,
    )
    if not tables:
        return build_empty_mock_result(
            inputs, family, "table_name string, patient_no bigint, row_no int", view
        )
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{ENTITY_NO} AS patient_no",
            ROW_NO,
            *view,
        )
        for name, df in tables.items()
    )


def generate_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write the requested ``admitted`` tables, then return their main columns."""
    return _generate_family(spark, data_dir, "admitted", ADMITTED_OUTPUT_COLUMNS)


def generate_outpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write the requested ``outpatient`` tables, then return their main columns."""
    return _generate_family(spark, data_dir, "outpatient", OUTPATIENT_OUTPUT_COLUMNS)


def generate_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write the requested ``emergency`` tables, then return their main columns."""
    return _generate_family(spark, data_dir, "emergency", EMERGENCY_OUTPUT_COLUMNS)


def mock_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a mock ``orders`` table with the same customer count and no real keys or rare values."""
    orders = Records(Inputs(spark, data_dir).read("orders"), "orders", ORDERS_SPEC)
    mock_df = generate_mock_rows(
        orders, ProfileStore.scratch(spark, "orders"), max_records=MAX_RECORDS
    )
    return mock_df.withColumnRenamed(ENTITY_NO, "customer_no")


def mock_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mock customer, order and line item tables, then return them joined on their generated keys."""
    store = ProfileStore.scratch(spark, "sales")
    target = PlainFolder.scratch(spark, "mock")
    linked.profile_linked_tables(Inputs(spark, data_dir), SALES_TABLES, store)
    linked.mock_linked_tables(store, SALES_TABLES, target)
    customer_orders_df = target.read("customer").join(
        target.read("orders"), F.expr("c_custkey = o_custkey"), "left"
    )
    return customer_orders_df.join(
        target.read("lineitem"), F.expr("o_orderkey = l_orderkey"), "left"
    ).select(*SALES_OUTPUT_COLUMNS)
