"""Reshaping queries: schema conformance, pivoting, unpivoting and parent table lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.functions.codes import slot_column_names
from tablemimic.operators.conform import conform
from tablemimic.operators.lookups import ForeignKey, KeyedTable, add_parent_fields
from tablemimic.operators.reshape import melt, to_long, to_wide
from tablemimic.queries.inputs import Inputs
from tablemimic.schema import CATEGORICAL

EXTRACT_OUTPUT_COLUMNS = """
    fyear partyear pseudo_id attendkey apptage apptage_calc apptdate attendid diag_3_01 diag_4_01 diag_count dnadate
    ethnos gpprac mainspef priority reqdate sex waitdays waiting provdist
""".split()


def conformed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the untyped appointment extract to the full outpatient schema."""
    inputs = Inputs(spark, data_dir)
    return conform(
        inputs.read("outpatient_extract"), inputs.dataset.layout("outpatient")
    )


def conform_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main columns of ``conformed_extract``."""
    return conformed_extract(spark, data_dir).select(*EXTRACT_OUTPUT_COLUMNS)


def records_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``admitted`` to one row per cell, with the patient ID, record key and declared value type."""
    return to_long(
        Inputs(spark, data_dir).records("admitted"), keep=["pseudo_id", "epikey"]
    )


def melt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot five mixed-type columns of ``admitted``, casting the values to strings."""
    columns = ["admidate", "disdate", "epidur", "sex", "diag_4_01"]
    return melt(
        Inputs(spark, data_dir).read("admitted"), columns, keep=["fyear", "epikey"]
    )


def pivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the reviewed profile's diagnosis code weights to one column for each of the 20 diagnosis slots."""
    categorical_df = (
        Inputs(spark, data_dir)
        .read("reviewed_profile")
        .where(F.col("value_type") == CATEGORICAL)
    )
    return to_wide(
        categorical_df,
        ["table_name", "value_string"],
        "weight",
        slot_column_names("diag_4", 20),
    )


def lookup_parent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich line items with order, customer, nation and region columns by following foreign keys.

    The supplier's nation is only looked up for suppliers with a positive account balance.
    """
    inputs = Inputs(spark, data_dir)

    def read_keyed_table(name: str, *foreign_keys: ForeignKey) -> KeyedTable:
        return KeyedTable(name, inputs.read(name), foreign_keys)

    nation = read_keyed_table(
        "nation", ForeignKey(read_keyed_table("region"), {"n_regionkey": "r_regionkey"})
    )
    customer = read_keyed_table(
        "customer", ForeignKey(nation, {"c_nationkey": "n_nationkey"})
    )
    supplier = read_keyed_table(
        "supplier", ForeignKey(nation, {"s_nationkey": "n_nationkey"})
    )
    orders = read_keyed_table(
        "orders", ForeignKey(customer, {"o_custkey": "c_custkey"})
    )
    line_items = read_keyed_table(
        "lineitem",
        ForeignKey(orders, {"l_orderkey": "o_orderkey"}),
        ForeignKey(supplier, {"l_suppkey": "s_suppkey"}, where="s_acctbal > 0"),
    )
    fields = {
        "o_orderpriority": "o_orderpriority",
        "c_mktsegment": "c_mktsegment",
        "customer_nation": "customer.n_name",
        "customer_region": "customer.r_name",
        "supplier_nation": "supplier.n_name",
    }
    return add_parent_fields(line_items, fields).select(
        "l_orderkey", "l_linenumber", "l_suppkey", *fields
    )
