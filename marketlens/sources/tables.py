"""Readers for the customer-marketing tables and their column lists.

Tables are Parquet, one folder per data set. Readers only name the table; the
columns a job needs are selected afterwards so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Attribute columns of a customer record in export order.
ATTRIBUTES = [
    "ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
    "Dt_Customer", "Recency", "MntWines", "MntMeatProducts", "MntDairy", "MntSnacks",
    "NumWebVisits", "NumStorePurchases", "Complain",
]

# The three label columns, and the index columns they become.
LABEL_COLUMNS = ["Education", "Marital_Status", "Dt_Customer"]
INDEX_NAMES = {"Marital_Status": "Mar_st", "Education": "Edu", "Dt_Customer": "Dt"}

# Numeric attribute columns in export order (the record key excluded).
NUMERIC_ATTRIBUTES = [c for c in ATTRIBUTES if c not in LABEL_COLUMNS]

# Columns that take part in imputation: numeric attributes, then the three indices.
IMPUTE_COLUMNS = NUMERIC_ATTRIBUTES + ["Mar_st", "Edu", "Dt"]

# Missing-value indicator for each column that the cleaning reports, by name.
INDICATORS = {
    "KNN_INC": "Income",
    "KNN_ID": "ID",
    "KNN_DAIRY": "MntDairy",
    "KNN_STORE": "NumStorePurchases",
}

# Implausible values that cleaning blanks out: closed ranges per column.
IMPLAUSIBLE_RANGES = {"ID": (1, 1000), "Income": (0, 10000)}

# Household and spending features of every education model, in model order, and the label.
MODEL_FEATURES = ["Kidhome", "Teenhome", "Income", "Mar_st", "MntWines", "MntMeatProducts"]
MODEL_LABEL = "Edu"

_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()

ATTRIBUTE_TYPES = {
    "ID": _LONG, "Year_Birth": _INT, "Education": _STRING, "Marital_Status": _STRING,
    "Income": _DOUBLE, "Kidhome": _INT, "Teenhome": _INT, "Dt_Customer": _STRING,
    "Recency": _INT, "MntWines": _INT, "MntMeatProducts": _INT, "MntDairy": _INT,
    "MntSnacks": _INT, "NumWebVisits": _INT, "NumStorePurchases": _INT, "Complain": _INT,
}

ATTRIBUTE_SCHEMA = T.StructType([T.StructField(c, ATTRIBUTE_TYPES[c], True) for c in ATTRIBUTES])

CAMPAIGN_RAW_SCHEMA = T.StructType(
    [T.StructField("record_id", _LONG, False)] + list(ATTRIBUTE_SCHEMA.fields)
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", _LONG, False),
        T.StructField("ID", _LONG, False),
        T.StructField("op", _STRING, False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [f for f in ATTRIBUTE_SCHEMA.fields if f.name != "ID"]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _STRING, False),
        T.StructField("line_no", _INT, False),
        T.StructField("line", _STRING, False),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def campaign_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer export, columns in export order."""
    return read_table(spark, data_dir, "campaign_raw").select("record_id", *ATTRIBUTES)


def campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of customer records."""
    return read_table(spark, data_dir, "campaign_updates").select(*UPDATES_SCHEMA.fieldNames())


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the exported tab-separated files."""
    return read_table(spark, data_dir, "export_lines").select("file_name", "line_no", "line")


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled customer records to score."""
    return read_table(spark, data_dir, "prospects")
