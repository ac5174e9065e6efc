"""Readers for delimited permit files and the manual override list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLEAN_PERMIT_SCHEMA = T.StructType([
    T.StructField("permit_number", T.StringType()), T.StructField("geocode", T.StringType()),
    T.StructField("permit_type", T.StringType()), T.StructField("dwellings", T.IntegerType()),
    T.StructField("address", T.StringType()), T.StructField("permit_issued_date", T.TimestampNTZType()),
    T.StructField("construction_type", T.StringType()), T.StructField("city", T.StringType()),
])

OVERRIDE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["permit_number", "address", "geocode"]])


def read_permits(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned permits written by ``write_csv_by``; types fixed, never inferred."""
    return (spark.read.schema(CLEAN_PERMIT_SCHEMA).option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS]").csv(path))


def read_overrides(spark: SparkSession, path: str) -> DataFrame:
    """The headerless override list: permit number, address, geocode, each
    field after a comma and usually a tab; the geocode may be blank. Fields
    are read as typed; ``normalize_overrides`` trims them."""
    return (spark.read.schema(OVERRIDE_SCHEMA).option("header", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
