"""Jobs that write their result for other tools and return it.

Each takes ``(spark, root, out)`` and writes below ``out``, or below a fresh
folder of the shared checkpoint root when none is given. The same tables
without the files come from the jobs of the other modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.functions.text import report_name
from permitflow.operators import clean, county, density, regions, sheets, suggest
from permitflow.plans import cleaning, locating
from permitflow.plans import county as county_jobs
from permitflow.session import materialize, new_run_folder
from permitflow.sources import housing_html, layers, sinks
from permitflow.sources.tables import read_table

BASE_LAYERS = ["parcels", "addrs", "condos", "nhoods", "annexations"]


def _folder(spark: SparkSession, out: str | None, purpose: str) -> str:
    return (out or new_run_folder(spark, purpose)).rstrip("/")


def _write_city(spark: SparkSession, lines: DataFrame, out: str, strict: bool) -> DataFrame:
    sinks.save_table(clean.check_single_year(lines), f"{out}/single_year")
    if strict:
        clean.assert_single_year(spark.read.parquet(f"{out}/single_year"), f"{out}/single_year")
    permits = materialize(clean.clean_city(lines))
    sinks.write_csv_by(permits, f"{out}/permits", ["year"])
    return permits


def clean_city_report(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Cleaned city permits, as CSV per year in ``permits/``, and the one-year
    check of every report file in ``single_year/``."""
    return _write_city(spark, cleaning.city_lines(spark, root), _folder(spark, out, "city-report"), strict)


def clean_city_sheets(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Raw city worksheets to the same files; ``files/`` tells which were accepted as workbooks."""
    out, grid = _folder(spark, out, "city-sheets"), read_table(spark, root, "report_cells")
    sinks.save_table(sheets.tag_files(grid, "report_cells"), f"{out}/files")
    return _write_city(spark, sheets.city_sheet_lines(grid), out, strict)


def city_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines that cleaning drops, whole and with the reason, in ``quarantine/``."""
    out = _folder(spark, out, "city-rejects")
    sinks.save_table(clean.city_reject_lines(cleaning.city_lines(spark, root)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("src_file", "src_row", "permit_number", "reason")


def classify_construction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Residential, commercial and public permits, as one CSV report per category and year."""
    permits = materialize(cleaning.classify_construction(spark, root))
    sinks.write_csv_by(permits, f"{_folder(spark, out, 'construction')}/reports", ["category", "year"])
    return permits


def clean_county_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned county permits, as CSV per extract; ``files/`` tells which extracts were accepted as workbooks."""
    out = _folder(spark, out, "county")
    extracts = read_table(spark, root, "county_permits").withColumnRenamed("extract", "src_file")
    sinks.save_table(sheets.tag_files(extracts, "county_permits"), f"{out}/files")
    permits = materialize(county_jobs.clean_county_report(spark, root))
    sinks.write_csv_by(permits.withColumn("report", report_name("extract")), f"{out}/permits",
                       ["report"], county.COUNTY_CSV_COLUMNS)
    return permits


def combine_county_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One county report per year. Its part files, in the order of their names, hold the rows by position."""
    permits = materialize(county_jobs.combine_county_extracts(spark, root))
    ordered = permits.repartitionByRange("year", "position").sortWithinPartitions("year", "position")
    sinks.write_csv_by(ordered, f"{_folder(spark, out, 'county-years')}/permits", ["year"],
                       ["position", *county.COUNTY_CSV_COLUMNS])
    return permits


def permit_density(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dwelling units per acre of every located permit, as a table by year."""
    permits = materialize(locating.permit_density(spark, root))
    sinks.save_table(permits, f"{_folder(spark, out, 'density')}/density", ["year"])
    return permits


def export_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """GeoJSON features of the density table, one per line of a text folder."""
    features = materialize(locating.export_features(spark, root))
    sinks.write_lines(features, f"{_folder(spark, out, 'features')}/features")
    return features


def refresh_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the stored copy of every base layer and return the annexations,
    the layer that had to be reprojected into feet."""
    written = layers.refresh_layers({n: read_table(spark, root, n) for n in BASE_LAYERS}, _folder(spark, out, "layers"))
    return spark.read.parquet(written["annexations"])


def suggest_overrides(spark: SparkSession, root: str, out: str | None = None, max_edits: int = 2) -> DataFrame:
    """Proposed corrections of permits that could not be located, in
    ``suggested/`` in the form of the correction list, for review."""
    found = materialize(suggest.suggest_overrides(locating.locate_with_overrides(spark, root), read_table(spark, root, "overrides"),
                                                  read_table(spark, root, "addrs"), max_edits))
    sinks.write_overrides(found, f"{_folder(spark, out, 'suggestions')}/suggested")
    return found


def export_new_units(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """GeoJSON polygons of all parcels with new dwellings for web maps, one per line of ``new_units/``."""
    units = materialize(locating.units_per_parcel(spark, root))
    features = materialize(density.export_new_units(units, read_table(spark, root, "parcels")))
    sinks.write_lines(features, f"{_folder(spark, out, 'new-units')}/new_units")
    return features


def housing_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New units by neighbourhood and year, also as one web page per year in ``reports/``."""
    located = materialize(locating.locate_with_overrides(spark, root))
    nhoods = read_table(spark, root, "nhoods")
    report = materialize(regions.housing_by_year(density.permits_nulls_last(located), regions.assign_region(regions.permit_points(located), nhoods), nhoods))
    housing_html.write_reports(report, f"{_folder(spark, out, 'housing')}/reports")
    return report
