"""Raw worksheet jobs over a permit data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.operators import clean, sheets
from permitflow.sources.tables import read_table


def report_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_cells")


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook and column: values held, whether kept, header text."""
    return sheets.column_profile(report_cells(spark, root))


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    return sheets.promote_header(report_cells(spark, root))


def clean_city_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Raw city worksheets -> cleaned new residential permits."""
    return clean.clean_city(sheets.city_sheet_lines(report_cells(spark, root)))
