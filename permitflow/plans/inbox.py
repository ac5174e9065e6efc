"""Taking in new report workbooks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators import clean, density, locate, overrides, sheets, summary
from permitflow.plans.runs import city_year_summary, stored_summary
from permitflow.session import materialize, new_run_folder
from permitflow.sources import sinks, xlsx
from permitflow.sources.tables import read_table

COUNTS = ["n_lines", "kept_lines", "n_permits", "new_permits", "located_permits", "dwellings"]


def account_for_files(grid: DataFrame, kept: DataFrame, earlier: DataFrame, located: DataFrame) -> DataFrame:
    """What came of every file of a worksheet grid; files that are no workbooks have zeros.

    ``kept`` are the lines that cleaning keeps, ``earlier`` the permits known
    before, and ``located`` the corrected permits. A permit counts in every file
    it comes from.
    """
    files = grid.groupBy("src_file").agg(F.count_if(F.col("src_row") > sheets.HEADER_ROW).alias("n_lines"))
    accepted = sheets.tag_files(grid, "inbox").select("src_file", "accepted")
    known = (density.permits_nulls_last(located).select("permit_number", "dwellings")
             .join(located.groupBy("permit_number").agg((F.count("x") > 0).alias("placed")), "permit_number"))
    permits = (kept.groupBy("src_file", "permit_number").agg(F.count(F.lit(1)).alias("lines"))
               .join(earlier.select("permit_number").distinct().withColumn("old", F.lit(True)), "permit_number", "left")
               .join(known, "permit_number", "left"))
    found = permits.groupBy("src_file").agg(
        F.sum("lines").alias("kept_lines"), F.count(F.lit(1)).alias("n_permits"), F.count_if(F.col("old").isNull()).alias("new_permits"),
        F.count_if("placed").alias("located_permits"), F.sum("dwellings").alias("dwellings"))
    counts = [F.when(F.col("accepted"), F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in COUNTS]
    return accepted.join(files, "src_file").join(found, "src_file", "left").select("src_file", "accepted", *counts)


def process_inbox(spark: SparkSession, root: str, out: str | None = None, inbox: str | None = None,
                  run_time: _dt.datetime | None = None) -> DataFrame:
    """Clean, correct and locate the permits of new report workbooks together
    with the stored ones, and account for every file.

    ``inbox`` is a folder of workbooks; without it the data folder's
    ``report_cells`` are taken in. A workbook replaces all stored rows of its
    permits. Below ``out``: ``files/``, ``quarantine/`` with dropped lines and
    the first rule they fail, ``cleaned/``, ``located/`` and ``density/`` by year,
    ``unlocated/`` and ``summary/``.
    """
    out = (out or new_run_folder(spark, "inbox-run")).rstrip("/")
    grid = materialize(xlsx.read_inbox(spark, inbox)) if inbox else read_table(spark, root, "report_cells")
    lines = materialize(sheets.city_sheet_lines(grid))
    sinks.save_table(clean.city_reject_lines(lines), f"{out}/quarantine")

    earlier = materialize(clean.clean_city(read_table(spark, root, "city_permits")))
    taken = materialize(clean.clean_city(lines))
    known = taken.unionByName(earlier.join(taken.select("permit_number"), "permit_number", "left_anti"))
    sinks.save_table(known, f"{out}/cleaned", ["year"])

    parcels = read_table(spark, root, "parcels")
    fixed = overrides.apply_overrides(known, read_table(spark, root, "overrides"))
    located = materialize(locate.locate(fixed, parcels, read_table(spark, root, "addrs")))
    sinks.save_table(located, f"{out}/located", ["year"])
    sinks.save_table(locate.unlocated(located), f"{out}/unlocated")
    sinks.save_table(density.permit_density(located, parcels), f"{out}/density", ["year"])

    new = materialize(city_year_summary(located).drop("balanced"))
    sinks.write_versioned(summary.merge_summary(stored_summary(spark, root, f"{out}/summary"), new, run_time), f"{out}/summary")
    files = materialize(account_for_files(grid, clean.residential_lines(lines), earlier, located))
    sinks.save_table(files, f"{out}/files")
    return files
