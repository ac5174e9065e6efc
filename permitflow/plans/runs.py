"""The full yearly city run, storing every intermediate table.

``process_city_year`` cleans all city reports, applies the manual
corrections, locates the permits, measures density and summarizes, and
writes each stage below an output folder:

* ``cleaned/`` -- cleaned permits before locating, partitioned by year
* ``single_year/`` -- the one-year check of every report file
* ``rejected_overrides/`` -- permits whose corrections were listed twice
* ``located/`` -- located permits, partitioned by year
* ``unlocated/`` -- rows needing a manual correction
* ``density/`` -- the density table, partitioned by year
* ``summary/`` -- the stored yearly summary, replaced atomically

Partitioned tables are rewritten only for the years computed, and the
summary keeps the time of rows whose values did not change, so a rerun
leaves identical stored data. Stages are checkpointed before they are
written: a run goes on with its own rows only, not with years that an earlier
run left in the folder, and a lost executor recomputes from the last stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators import clean, density, locate, overrides, summary
from permitflow.plans import county
from permitflow.session import materialize, new_run_folder
from permitflow.sources import sinks
from permitflow.sources.tables import read_table

# Time stamp of merged summary rows unless the caller gives the time of the run.
SUMMARY_TIME = _dt.datetime(2018, 7, 1)


def city_year_summary(fixed: DataFrame) -> DataFrame:
    """Yearly city summary of corrected permits, every permit classed by its
    picked dwellings, with the balance flag."""
    return summary.with_balance(summary.jurisdiction_summary(fixed, "city", basis="picked"))


def county_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return county.county_summary(spark, root)


def corrected_permits(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean.clean_city(read_table(spark, root, "city_permits"))
    return overrides.apply_overrides(cleaned, read_table(spark, root, "overrides"))


def stored_summary(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The summary kept in ``store``, or the earlier one of the data folder before the first run."""
    stored = sinks.read_versioned(spark, store)
    return read_table(spark, root, "prior_summary") if stored is None else stored


def merge_summary(spark: SparkSession, root: str, out: str | None = None,
                  run_time: _dt.datetime = SUMMARY_TIME) -> DataFrame:
    """Upsert this run's city and county rows into the stored summary,
    replace it atomically and return it. The fixed default time makes two
    runs over the same tables return the same rows."""
    store = f"{(out or new_run_folder(spark, 'summary')).rstrip('/')}/summary"
    new = materialize(city_year_summary(corrected_permits(spark, root)).drop("balanced").unionByName(
        county_year_summary(spark, root)))
    sinks.write_versioned(summary.merge_summary(stored_summary(spark, root, store), new, run_time), store)
    return sinks.read_versioned(spark, store)


def process_city_year(spark: SparkSession, root: str, out: str | None = None,
                      run_time: _dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Run the whole city job and return this run's yearly city summary."""
    out = (out or new_run_folder(spark, "city-run")).rstrip("/")
    lines = read_table(spark, root, "city_permits")

    year_check = clean.check_single_year(lines)
    sinks.save_table(year_check, f"{out}/single_year")
    if strict:
        clean.assert_single_year(spark.read.parquet(f"{out}/single_year"), f"{out}/single_year")

    cleaned = materialize(clean.clean_city(lines))
    sinks.save_table(cleaned, f"{out}/cleaned", ["year"])

    ov = read_table(spark, root, "overrides")
    sinks.save_table(overrides.rejected_overrides(ov), f"{out}/rejected_overrides")
    fixed = overrides.apply_overrides(cleaned, ov)

    parcels, addrs = read_table(spark, root, "parcels"), read_table(spark, root, "addrs")
    located = materialize(locate.locate(fixed, parcels, addrs))
    sinks.save_table(located, f"{out}/located", ["year"])

    sinks.save_table(locate.unlocated(located), f"{out}/unlocated")
    sinks.save_table(density.permit_density(located, parcels), f"{out}/density", ["year"])

    city = materialize(city_year_summary(located))
    new = city.drop("balanced").unionByName(county_year_summary(spark, root))
    merged = summary.merge_summary(stored_summary(spark, root, f"{out}/summary"), new, run_time)
    sinks.write_versioned(merged, f"{out}/summary")
    summary.warn_unbalanced(summary.reconcile_summary(city))
    return city.select(*summary.SUMMARY_COLUMNS, "balanced")


def process_county(spark: SparkSession, root: str, out: str | None = None,
                   run_time: _dt.datetime | None = None) -> DataFrame:
    """The whole county job: one row per permit, located or not, with the
    parcels it touches and its density.

    Below ``out`` it keeps the same tables as the city run: ``cleaned/``,
    ``located/`` and ``density/`` by year, ``unlocated/`` and ``summary/``.
    Permits of unknown dwellings stay in every table without a density.
    """
    out = (out or new_run_folder(spark, "county-run")).rstrip("/")
    cleaned = materialize(county.clean_county_report(spark, root).where(F.col("permit_number").isNotNull()))
    sinks.save_table(cleaned, f"{out}/cleaned", ["year"])

    parcels = read_table(spark, root, "parcels")
    located = materialize(locate.locate(cleaned, parcels, read_table(spark, root, "addrs")))
    sinks.save_table(located, f"{out}/located", ["year"])
    sinks.save_table(locate.unlocated(located), f"{out}/unlocated")

    permits = materialize(density.density_of_all(located, parcels))
    sinks.save_table(permits.where(F.col("n_parcels") > 0), f"{out}/density", ["year"])

    new = materialize(county_year_summary(spark, root))
    sinks.write_versioned(summary.merge_summary(stored_summary(spark, root, f"{out}/summary"), new, run_time), f"{out}/summary")
    summary.warn_unbalanced(summary.reconcile_summary(new))
    return permits


def process_city_three_tiers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The original three-tier run: stores cleaned permits, the unlocated list
    and the density table, and returns the density table."""
    out = (out or new_run_folder(spark, "three-tier-run")).rstrip("/")
    cleaned = materialize(clean.clean_city(read_table(spark, root, "city_permits")))
    sinks.save_table(cleaned, f"{out}/cleaned", ["year"])
    parcels, addrs = read_table(spark, root, "parcels"), read_table(spark, root, "addrs")
    located = materialize(locate.locate(cleaned, parcels, addrs, tiers=locate.THREE_TIERS))
    sinks.save_table(locate.unlocated(located), f"{out}/unlocated")
    table = materialize(density.permit_density(located, parcels).drop("n_parcels"))
    sinks.save_table(table, f"{out}/density", ["year"])
    return table
