"""Raw worksheet grids: file catalogue, empty columns, header promotion and
conversion of city sheets into report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.text import file_extension, file_year, report_name


def tag_files(df: DataFrame, source: str) -> DataFrame:
    """One row per distinct ``src_file``: report name, extension, whether it
    is an accepted workbook, the year in its name, and its line count."""
    return (df.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(source).alias("source"), "src_file",
                    report_name("src_file").alias("report_name"),
                    file_extension("src_file").alias("extension"),
                    (file_extension("src_file") == "xlsx").alias("accepted"),
                    file_year("src_file").alias("file_year"),
                    "n_rows"))


# Canonical report columns read from a city worksheet, by normalized header.
CITY_SHEET_FIELDS = ["permit_number", "geocode", "address", "subtype", "number_of_dwellings",
                     "permit_issued_date", "construction_type"]

HEADER_ROW = 5

# Normalized header names renamed when a sheet becomes named cells.
HEADER_RENAMES = {"number_of_dwellings": "dwellings", "subtype": "permit_type"}


def accepted_workbooks(grid: DataFrame) -> DataFrame:
    return grid.where(file_extension("src_file") == "xlsx")


def _cells(grid: DataFrame) -> DataFrame:
    return grid.select("src_file", "src_row", F.posexplode("cells").alias("_pos", "value")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def normalize_header(name) -> F.Column:
    """Header text lower-cased with every space turned into '_'."""
    return F.regexp_replace(F.lower(name), " ", "_")


def column_profile(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Per accepted workbook and column position: non-null cells over all
    rows (banners and header included), whether the column is kept, and its
    header text."""
    cells = _cells(accepted_workbooks(grid))
    return (cells.groupBy("src_file", "position")
            .agg(F.count("value").alias("n_values"),
                 F.max(F.when(F.col("src_row") == header_row, F.col("value"))).alias("header"))
            .withColumn("kept", F.col("n_values") > 0)
            .select("src_file", "position", "n_values", "kept", "header"))


def header_map(grid: DataFrame, header_row: int = HEADER_ROW, renames: dict | None = None) -> DataFrame:
    """Per accepted workbook, the normalized name of every kept column."""
    prof = column_profile(grid, header_row).where("kept")
    name = normalize_header(F.col("header"))
    for old, new in (renames or {}).items():
        name = F.when(name == old, F.lit(new)).otherwise(name)
    return prof.select("src_file", "position", name.alias("column"))


def promote_header(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Data rows as (src_file, src_row, column, value) at kept positions.

    A row that ends before the sheet's last column has nulls there.
    """
    layout = (header_map(grid, header_row, HEADER_RENAMES).groupBy("src_file")
              .agg(F.collect_list(F.struct("position", "column")).alias("_layout")))
    rows = accepted_workbooks(grid).where(F.col("src_row") > header_row).join(layout, "src_file")
    return (rows.select("src_file", "src_row", "cells", F.explode("_layout").alias("_at"))
            .select("src_file", "src_row", F.col("_at.column").alias("column"),
                    F.get("cells", F.col("_at.position") - 1).alias("value")))


def city_sheet_lines(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """City worksheets as report lines with the columns cleaning reads.

    Each file's header row names its columns, in any order and case; every
    data row picks its cells by those positions. Dates are text timestamps,
    month/day/year, or spreadsheet day serials.
    """
    from permitflow.functions.text import CITY_SHEET_DATE_FORMATS, parse_timestamp
    names = (header_map(grid, header_row).where(F.col("column").isin(CITY_SHEET_FIELDS))
             .groupBy("src_file", "column").agg(F.min("position").alias("position")))
    layout = (names.groupBy("src_file")
              .agg(F.map_from_entries(F.collect_list(F.struct("column", "position"))).alias("_layout")))
    rows = accepted_workbooks(grid).where(F.col("src_row") > header_row).join(layout, "src_file")

    def cell(field):
        pos = F.try_element_at(F.col("_layout"), F.lit(field))
        return F.when(pos.isNotNull(), F.get(F.col("cells"), pos - 1))

    fields = {f: cell(f) for f in CITY_SHEET_FIELDS}
    fields["permit_issued_date"] = parse_timestamp(fields["permit_issued_date"], CITY_SHEET_DATE_FORMATS)
    return rows.select("src_file", "src_row", *[v.alias(k) for k, v in fields.items()])
