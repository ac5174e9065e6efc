"""Cleaning of city construction report lines.

A report line becomes part of a cleaned permit when its dwelling count reads
as a non-zero number, its address is not a master-plan placeholder, its type
code is residential and it carries a permit number. Lines are then reduced to
one row per permit and geocode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.constants import (CITY_NAME, COMMERCIAL_CODES, MASTER_PLAN_PATTERN, PUBLIC_CODES,
                                  RESIDENTIAL_CODES)
from permitflow.functions.text import dwellings_from_text, file_year, type_code
from permitflow.operators.dedupe import first_non_null_per_key

CLEAN_CITY_COLUMNS = ["permit_number", "geocode", "permit_type", "dwellings", "address",
                      "permit_issued_date", "year", "construction_type", "city"]

# Report columns cleaning reads; every one is text except the issue date.
CITY_LINE_COLUMNS = ["src_file", "src_row", "permit_number", "geocode", "address", "subtype",
                     "number_of_dwellings", "permit_issued_date", "construction_type"]


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Add the derived fields every city rule reads.

    ``code`` is the type code, ``dwellings`` the truncated count (null cell
    = 0), ``readable`` whether the count parsed, and ``address`` has null
    replaced by ''.
    """
    dwellings, readable = dwellings_from_text("number_of_dwellings")
    return lines.withColumns({
        "code": type_code("subtype"),
        "dwellings": dwellings,
        "readable": readable,
        "address": F.coalesce(F.col("address"), F.lit("")),
    })


def master_plan(address: Column, pattern: str = MASTER_PLAN_PATTERN) -> Column:
    return F.instr(address, pattern) > 0


def passes_line_rules(dwellings_rule: str = "nonzero", pattern: str = MASTER_PLAN_PATTERN) -> Column:
    """The dwellings and master-plan rules, on lines with ``with_line_fields``.

    ``nonzero`` keeps any readable count other than 0 (negatives stay);
    ``positive`` is the earlier rule, at least one dwelling.
    """
    d = F.col("dwellings")
    keep_d = (d != 0) if dwellings_rule == "nonzero" else (d >= 1)
    return F.col("readable") & keep_d & ~master_plan(F.col("address"), pattern)


def residential_lines(lines: DataFrame, codes: list[str] | None = None,
                      dwellings_rule: str = "nonzero") -> DataFrame:
    """City lines that feed cleaned permits, before deduplication."""
    df = with_line_fields(lines)
    return df.where(passes_line_rules(dwellings_rule)
                    & F.col("code").isin(codes or RESIDENTIAL_CODES)
                    & F.col("permit_number").isNotNull())


def dedupe_city_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per permit and geocode, first non-null values in the order
    address, dwellings, src_file, src_row; a null geocode is its own group."""
    keys = keys or ["permit_number", "geocode"]
    values = [c for c in ["geocode", "permit_type", "dwellings", "address", "permit_issued_date",
                          "construction_type"] if c not in keys]
    df = lines.withColumn("permit_type", F.col("code"))
    return first_non_null_per_key(df, keys, ["address", "dwellings", "src_file", "src_row"], values)


def clean_city(lines: DataFrame, codes: list[str] | None = None, dwellings_rule: str = "nonzero",
               city: str = CITY_NAME) -> DataFrame:
    """City report lines -> cleaned new residential permits.

    One row per (permit_number, geocode) with columns ``CLEAN_CITY_COLUMNS``.
    Exact repeated lines do not change the result.
    """
    kept = residential_lines(lines, codes, dwellings_rule)
    return (dedupe_city_lines(kept)
            .withColumns({"year": F.year("permit_issued_date"), "city": F.lit(city)})
            .select(*CLEAN_CITY_COLUMNS))


def check_single_year(lines: DataFrame) -> DataFrame:
    """Per report file, the calendar years of issue dates of lines passing the
    dwellings and master-plan rules (repeats counted)."""
    df = with_line_fields(lines).where(passes_line_rules())
    yr = F.year("permit_issued_date")
    return (df.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(yr).alias("n_years"),
                 F.min(yr).alias("min_year"), F.max(yr).alias("max_year"),
                 F.count_if(F.col("permit_issued_date").isNull()).alias("null_dates"))
            .withColumn("single_year", F.col("n_years") == 1))


class MixedYearReport(ValueError):
    """A report spans more or fewer than one calendar year."""


def assert_single_year(report: DataFrame, stored_at: str = "the single-year check") -> None:
    """Raise when any file of a single-year check spans other than one year.

    The error counts the files and names where the check lists them all."""
    bad = report.where(~F.col("single_year")).count()
    if bad:
        raise MixedYearReport(f"{bad} reports do not cover exactly one year; "
                              f"{stored_at} lists them with single_year false")


def city_rejects(lines: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Every line cleaning drops, with the first rule it fails."""
    df = with_line_fields(lines)
    reason = (F.when(~F.col("readable"), "bad_dwellings")
              .when(F.col("dwellings") == 0, "no_dwellings")
              .when(master_plan(F.col("address")), "master_plan_address")
              .when(~F.col("code").isin(codes or RESIDENTIAL_CODES), "not_residential")
              .when(F.col("permit_number").isNull(), "no_permit_number"))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("src_file", "src_row", "permit_number", "reason"))


def city_reject_lines(lines: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Rejected lines with every original column and the reason, for quarantine."""
    original = lines.columns
    df = with_line_fields(lines.withColumn("_address", F.col("address")))
    reason = (F.when(~F.col("readable"), "bad_dwellings")
              .when(F.col("dwellings") == 0, "no_dwellings")
              .when(master_plan(F.col("address")), "master_plan_address")
              .when(~F.col("code").isin(codes or RESIDENTIAL_CODES), "not_residential")
              .when(F.col("permit_number").isNull(), "no_permit_number"))
    df = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return df.select(*[F.col("_address").alias("address") if c == "address" else F.col(c) for c in original],
                     "reason")


def classify_construction(lines: DataFrame) -> DataFrame:
    """Split lines into residential, commercial and public reports.

    Residential rows are the cleaned permits; commercial and public keep one
    row per permit number per category. A mixed-use code lands in both
    residential and commercial.
    """
    df = with_line_fields(lines).where(passes_line_rules())
    resid = (dedupe_city_lines(df.where(F.col("code").isin(RESIDENTIAL_CODES) & F.col("permit_number").isNotNull()))
             .withColumn("category", F.lit("residential")))
    other_codes = {"commercial": COMMERCIAL_CODES, "public": PUBLIC_CODES}
    cats = F.create_map(*[x for name, codes in other_codes.items() for x in (F.lit(name), F.array(*map(F.lit, codes)))])
    tagged = (df.where(F.col("permit_number").isNotNull())
              .withColumn("category", F.explode(F.map_keys(F.map_filter(cats, lambda k, v: F.array_contains(v, F.col("code")))))))
    others = dedupe_city_lines(tagged, keys=["category", "permit_number"])
    cols = ["category", "permit_number", "geocode", "permit_type", "dwellings", "address", "year"]
    return (resid.unionByName(others)
            .withColumn("year", F.year("permit_issued_date"))
            .select(*cols))


def type_code_profile(lines: DataFrame) -> DataFrame:
    """Lines, permits and dwellings per issue year and type code."""
    df = with_line_fields(lines)
    return (df.withColumn("year", F.year("permit_issued_date"))
            .groupBy("year", "code")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("permit_number").alias("n_permits"),
                 F.sum(F.coalesce(F.col("dwellings"), F.lit(0))).cast("bigint").alias("dwellings"))
            .withColumn("residential", F.col("code").isin(RESIDENTIAL_CODES)))


def late_report_rows(lines: DataFrame) -> DataFrame:
    """Lines dated outside the year named in their report's file name."""
    df = lines.withColumns({"file_year": file_year("src_file"), "issue_year": F.year("permit_issued_date")})
    return (df.where(F.col("permit_issued_date").isNotNull() & ~F.col("issue_year").eqNullSafe(F.col("file_year")))
            .select("src_file", "src_row", "permit_number", "permit_issued_date", "file_year", "issue_year"))


def duplicate_report_loads(lines: DataFrame) -> DataFrame:
    """Sheet rows loaded more than once, and whether the copies are identical."""
    row = F.struct(*[F.col(c) for c in lines.columns])
    return (lines.groupBy("src_file", "src_row")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("src_file", "src_row", "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def permits_multi_parcel(permits: DataFrame) -> DataFrame:
    """Cleaned permits spanning two or more distinct non-null geocodes."""
    g = F.col("geocode")
    return (permits.groupBy("permit_number")
            .agg(F.count_distinct(g).alias("n_geocodes"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.sum("dwellings").cast("bigint").alias("total_dwellings"),
                 F.min_by("year", F.when(g.isNotNull(), g)).alias("year"))
            .where(F.col("n_geocodes") >= 2)
            .select("permit_number", "year", "n_geocodes", "n_rows", "total_dwellings"))
