"""Locating, density and layer jobs over a permit data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.operators import density as dens
from permitflow.operators import layers, locate, overrides
from permitflow.plans.cleaning import clean_city_report
from permitflow.sources.tables import read_table


def _layers(spark, root):
    return read_table(spark, root, "parcels"), read_table(spark, root, "addrs")


def parcel_acres(spark: SparkSession, root: str) -> DataFrame:
    return layers.parcel_acres(read_table(spark, root, "parcels"))


def parcel_interior_points(spark: SparkSession, root: str) -> DataFrame:
    return layers.parcel_interior_points(read_table(spark, root, "parcels"))


def address_in_parcel(spark: SparkSession, root: str) -> DataFrame:
    parcels, addrs = _layers(spark, root)
    return layers.address_in_parcel(addrs, parcels)


def parcel_layer_quality(spark: SparkSession, root: str) -> DataFrame:
    return layers.parcel_layer_quality(read_table(spark, root, "parcels"))


def address_layer_quality(spark: SparkSession, root: str) -> DataFrame:
    parcels, addrs = _layers(spark, root)
    return layers.address_layer_quality(addrs, parcels)


def apply_overrides(spark: SparkSession, root: str) -> DataFrame:
    return overrides.apply_overrides(clean_city_report(spark, root), read_table(spark, root, "overrides"))


def override_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return overrides.override_conflicts(read_table(spark, root, "overrides"), clean_city_report(spark, root))


LOCATED_COLUMNS = ["permit_number", "geocode", "permit_type", "dwellings", "address", "permit_issued_date",
                   "year", "notes", "x", "y"]


def locate_permits(spark: SparkSession, root: str) -> DataFrame:
    parcels, addrs = _layers(spark, root)
    return locate.locate(clean_city_report(spark, root), parcels, addrs).select(*LOCATED_COLUMNS)


def located_table(spark: SparkSession, root: str) -> DataFrame:
    """The located permits for jobs that read them more than once; the
    cascade itself is materialized inside ``locate``."""
    return locate_permits(spark, root)


def locate_with_overrides(spark: SparkSession, root: str) -> DataFrame:
    parcels, addrs = _layers(spark, root)
    located = locate.locate(apply_overrides(spark, root), parcels, addrs)
    return located.select(*LOCATED_COLUMNS[:7], "overridden", "notes", "x", "y")


def unlocated_permits(spark: SparkSession, root: str) -> DataFrame:
    return locate.unlocated(locate_permits(spark, root))


def tier_hit_report(spark: SparkSession, root: str) -> DataFrame:
    return locate.tier_hit_report(locate_permits(spark, root))


def collect_permit_points(spark: SparkSession, root: str) -> DataFrame:
    return dens.collect_permit_points(located_table(spark, root))


def permit_density(spark: SparkSession, root: str) -> DataFrame:
    parcels = read_table(spark, root, "parcels")
    return dens.permit_density(located_table(spark, root), parcels)


def permit_density_clamped(spark: SparkSession, root: str) -> DataFrame:
    return dens.clamp_density(permit_density(spark, root))


def units_per_parcel(spark: SparkSession, root: str) -> DataFrame:
    return dens.units_per_parcel(permit_density(spark, root), read_table(spark, root, "parcels"))


def density_by_type_code(spark: SparkSession, root: str) -> DataFrame:
    return dens.density_by_type_code(located_table(spark, root), read_table(spark, root, "parcels"))


def top_density_permits(spark: SparkSession, root: str) -> DataFrame:
    return dens.top_density_permits(permit_density(spark, root))


def approx_duac_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dens.approx_duac_quantiles(permit_density(spark, root))


def export_features(spark: SparkSession, root: str) -> DataFrame:
    located = located_table(spark, root)
    parcels = read_table(spark, root, "parcels")
    return dens.export_features(dens.permit_density(located, parcels), dens.collect_permit_points(located))


def summarize_density_table(spark: SparkSession, root: str) -> DataFrame:
    from permitflow.operators.summary import summarize_density_table as summarize
    return summarize(permit_density(spark, root))


def override_effects(spark: SparkSession, root: str) -> DataFrame:
    """What the manual corrections change for every listed permit."""
    from permitflow.operators.quality import override_effects as effects
    return effects(locate_permits(spark, root), locate_with_overrides(spark, root),
                   read_table(spark, root, "overrides"))


def unlocated_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each unlocated permit row failed every locating tier."""
    from permitflow.operators.quality import unlocated_reasons as reasons
    parcels, addrs = _layers(spark, root)
    return reasons(unlocated_permits(spark, root), parcels, addrs)
