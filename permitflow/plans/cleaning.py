"""City report cleaning jobs and their data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators import clean, summary
from permitflow.session import materialize
from permitflow.sources.tables import read_table


def city_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_permits")


def clean_city_report(spark: SparkSession, root: str) -> DataFrame:
    """New residential city permits, one row per permit and geocode."""
    return clean.clean_city(city_lines(spark, root))


def keep_residential_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning with the earlier rule: at least one dwelling."""
    return clean.clean_city(city_lines(spark, root), dwellings_rule="positive")


def check_single_year(spark: SparkSession, root: str) -> DataFrame:
    """Per report file: does it cover exactly one calendar year?"""
    return clean.check_single_year(city_lines(spark, root))


def city_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines cleaning drops, with the first rule each fails."""
    return clean.city_rejects(city_lines(spark, root))


def classify_construction(spark: SparkSession, root: str) -> DataFrame:
    """Residential, commercial and public construction reports."""
    return clean.classify_construction(city_lines(spark, root))


def type_code_profile(spark: SparkSession, root: str) -> DataFrame:
    return clean.type_code_profile(city_lines(spark, root))


def late_report_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.late_report_rows(city_lines(spark, root))


def duplicate_report_loads(spark: SparkSession, root: str) -> DataFrame:
    return clean.duplicate_report_loads(city_lines(spark, root))


def permits_multi_parcel(spark: SparkSession, root: str) -> DataFrame:
    return clean.permits_multi_parcel(clean_city_report(spark, root))


def jurisdiction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly city summary with the source's class formulas."""
    return summary.jurisdiction_summary(clean_city_report(spark, root), "city", basis="total")


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whether the classes of each year add up, with a warning for every year they don't."""
    checked = materialize(summary.reconcile_summary(jurisdiction_summary(spark, root)))
    summary.warn_unbalanced(checked)
    return checked


def monthly_new_units(spark: SparkSession, root: str) -> DataFrame:
    """Monthly new residential permits and units, each permit counted once
    in the month of its representative row."""
    from permitflow.operators.dedupe import representative_order, representative_row
    permits = clean_city_report(spark, root)
    rep = representative_row(permits, ["permit_number"], representative_order(),
                             ["dwellings", "permit_issued_date"])
    d = F.col("dwellings")
    return (rep.withColumn("month", F.trunc(F.to_date("permit_issued_date"), "month"))
            .where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_permits"),
                 F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias("dwellings"),
                 F.coalesce(F.sum(F.when(d >= 3, d)), F.lit(0)).cast("bigint").alias("multi_units")))


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct normalized permit addresses per year (HyperLogLog)."""
    from permitflow.functions.text import normalize_spaces
    permits = clean_city_report(spark, root)
    addr = normalize_spaces("address")
    from permitflow.operators.approx import distinct_estimate
    df = permits.where(F.col("year").isNotNull()).withColumn("_a", F.when(addr != "", addr))
    return distinct_estimate(df, ["year"], "_a", "est_addresses")


def tag_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of report files in both report tables."""
    from permitflow.operators.sheets import tag_files
    cells = read_table(spark, root, "report_cells").select("src_file")
    lines = city_lines(spark, root).select("src_file")
    return tag_files(cells, "report_cells").unionByName(tag_files(lines, "city_permits"))
