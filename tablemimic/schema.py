"""Schema of the profile table, the only link between real records and mock data.

=======================  ===========================================================  ==================
``value_type``           one row per                                                  ``weight`` counts
=======================  ===========================================================  ==================
CATEGORICAL              string in ``value_string``, including null                   records
DISCRETE                 number in ``value_numeric``, including null                  records
DATE                     date in ``value_date``, including null                       records
CONTINUOUS               field, with its percentiles in ``value_numeric_array``       nothing (null)
DEMOGRAPHIC_CATEGORICAL  distribution of values within an entity                      entities
DEMOGRAPHIC_DATE         most frequent value of an entity, with its mean proportion   entities
RELATIONSHIP             number of records per entity, in ``value_numeric``           entities
=======================  ===========================================================  ==================
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

CATEGORICAL = "CATEGORICAL"
DISCRETE = "DISCRETE"
DATE = "DATE"
CONTINUOUS = "CONTINUOUS"
DEMOGRAPHIC_CATEGORICAL = "DEMOGRAPHIC_CATEGORICAL"
DEMOGRAPHIC_DATE = "DEMOGRAPHIC_DATE"
RELATIONSHIP = "RELATIONSHIP"
ID = "ID"
DERIVED = "DERIVED"

# Value types that can be declared for a source column.
COLUMN_TYPES = (
    CATEGORICAL,
    DISCRETE,
    DATE,
    CONTINUOUS,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    ID,
    DERIVED,
)

# Identifiers are generated and derived columns are recomputed, so their values are never profiled.
UNPROFILED_TYPES = (ID, DERIVED)

# Value types that describe an entity rather than an individual record.
ENTITY_TYPES = (DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE)

# Maps each value type profiled by frequency counts to the column that stores its values.
VALUE_COLUMN_BY_TYPE = {
    CATEGORICAL: "value_string",
    DISCRETE: "value_numeric",
    DATE: "value_date",
}

# The lowest and highest percentiles are excluded because extreme values can identify individuals.
PERCENTILES = range(2, 100)

FIELD_KEYS = ["table_name", "field_name", "value_type"]

PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("field_name", StringType()),
        StructField("value_type", StringType()),
        StructField("value_string", StringType()),
        StructField("value_numeric", DoubleType()),
        StructField("value_date", DateType()),
        StructField("value_string_array", ArrayType(StringType())),
        StructField("value_numeric_array", ArrayType(DoubleType())),
        StructField("weight", DoubleType()),
        StructField("weight_array", ArrayType(DoubleType())),
    ]
)
PROFILE_COLUMNS = PROFILE_SCHEMA.fieldNames()
