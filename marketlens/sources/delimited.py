"""Delimited text in and out: the raw export reader and the cleaned-stage hand-off.

The cleaned table is handed from the cleaning job to the modelling jobs as a
folder of headed comma-separated part files. Reading it back uses the schema it
was written with, so no inference pass runs and types never drift.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Suffix of the folder that holds a CSV stage's schema, next to the stage folder.
_SCHEMA_SUFFIX = ".schema"


# Quotes keep separators, line breaks and white space in a field, and tell an empty text
# from a missing one. A quote within a field is doubled.
_QUOTING = {"header": True, "quote": '"', "escape": '"', "nullValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Line breaks, and what stands for them in files that many tasks read at once.
_BREAKS = {"\n": "%0A", "\r": "%0D"}


def _texts(df: DataFrame, change) -> DataFrame:
    """The table with ``change`` applied to its text columns."""
    return df.withColumns({name: change(F.col(name)) for name, kind in df.dtypes if kind == "string"})


def _escaped(text: F.Column) -> F.Column:
    text = F.replace(text, F.lit("%"), F.lit("%25"))
    for character, code in _BREAKS.items():
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def _unescaped(text: F.Column) -> F.Column:
    for character, code in _BREAKS.items():
        text = F.replace(text, F.lit(code), F.lit(character))
    return F.replace(text, F.lit("%25"), F.lit("%"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", escape_breaks: bool = False) -> None:
    """Write headed delimited text that `read_delimited` reads back unchanged.

    ``escape_breaks`` writes line breaks as %0A and %0D and a percent sign as %25, so that each row is
    one line and many tasks can read one file.
    """
    rows = _texts(df, _escaped) if escape_breaks else df
    rows.write.options(**_QUOTING, emptyValue='""', sep=sep).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", schema: T.StructType | None = None,
                   escaped_breaks: bool = False) -> DataFrame:
    """Delimited text with a header line; types inferred only when no schema is given.

    Empty fields are null, quoted empty fields are empty text, short rows are padded
    with nulls and long rows cut. ``escaped_breaks`` reads what `write_delimited` has written
    with ``escape_breaks``; without it, one task reads each file, as a field may hold line breaks.
    """
    # What a quoted empty field is read as at first: a text that no file can hold by chance.
    empty = f"empty-{uuid.uuid4()}"
    reader = spark.read.options(**_QUOTING, sep=sep, emptyValue=empty, multiLine=not escaped_breaks,
                                mode="PERMISSIVE")
    read = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = _texts(read.csv(path), lambda text: F.when(text == empty, "").otherwise(text))
    return _texts(df, _unescaped) if escaped_breaks else df


def write_stage(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a stage table to a folder, replacing earlier output there.

    CSV stages get a header line, no index column, and a small schema file
    next to the stage folder so that the stage reads back with its exact types.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "").option("emptyValue", '""').csv(path)
        spark = df.sparkSession
        spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path.rstrip('/')}{_SCHEMA_SUFFIX}")
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported stage format: {fmt}")


def stage_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema a CSV stage was written with."""
    rows = spark.read.text(f"{path.rstrip('/')}{_SCHEMA_SUFFIX}").collect()
    return T.StructType.fromJson(json.loads(rows[0][0]))


def read_stage(spark: SparkSession, path: str, fmt: str = "csv",
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stage table back with an explicit schema (the written one by default)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported stage format: {fmt}")
    schema = schema or stage_schema(spark, path)
    return (
        spark.read.option("header", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
