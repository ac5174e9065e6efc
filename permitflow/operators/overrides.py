"""Manual permit corrections applied before locating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMOVE = "REMOVE"


def _trim_tabs(c):
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def normalize_overrides(overrides: DataFrame) -> DataFrame:
    """Trim spaces and tabs from every field; an empty geocode is null."""
    geo = _trim_tabs(F.col("geocode"))
    return overrides.select(_trim_tabs(F.col("permit_number")).alias("permit_number"),
                            _trim_tabs(F.col("address")).alias("address"),
                            F.when(geo != "", geo).alias("geocode"))


def override_counts(overrides: DataFrame) -> DataFrame:
    return normalize_overrides(overrides).groupBy("permit_number").agg(F.count(F.lit(1)).alias("n_rows"))


def rejected_overrides(overrides: DataFrame) -> DataFrame:
    """Permit numbers listed more than once; their corrections are not applied."""
    return override_counts(overrides).where(F.col("n_rows") > 1)


def apply_overrides(permits: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace address and geocode of every row of each listed permit, then
    delete rows whose geocode is ``REMOVE``.

    A blank override geocode clears the row's geocode. Permits listed twice
    are rejected and stay unchanged. ``overridden`` marks corrected rows.
    """
    ov = normalize_overrides(overrides)
    valid = (ov.groupBy("permit_number")
             .agg(F.count(F.lit(1)).alias("_n"), F.first("address").alias("_oa"), F.first("geocode").alias("_og"))
             .where(F.col("_n") == 1).drop("_n").withColumn("_hit", F.lit(True)))
    df = permits.join(valid, "permit_number", "left")
    hit = F.col("_hit").isNotNull()
    df = df.withColumns({
        "address": F.when(hit, F.col("_oa")).otherwise(F.col("address")),
        "geocode": F.when(hit, F.col("_og")).otherwise(F.col("geocode")),
        "overridden": hit,
    }).drop("_oa", "_og", "_hit")
    return df.where(~F.col("geocode").eqNullSafe(F.lit(REMOVE)))


def override_conflicts(overrides: DataFrame, permits: DataFrame) -> DataFrame:
    """Permits listed more than once, and overrides naming no cleaned permit."""
    counts = override_counts(overrides)
    known = permits.select("permit_number").distinct().withColumn("_known", F.lit(True))
    df = counts.join(known, "permit_number", "left")
    dup = df.where(F.col("n_rows") > 1).select("permit_number", F.lit("duplicate").alias("issue"), "n_rows")
    unknown = df.where(F.col("_known").isNull()).select("permit_number", F.lit("unknown_permit").alias("issue"), "n_rows")
    return dup.unionByName(unknown)
