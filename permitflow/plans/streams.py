"""Streaming jobs over a permit data folder.

A table of the data folder, one file or a folder of part files, is read as a
stream of arriving files, processed with an available-now trigger, and the
maintained table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.session import new_run_folder
from permitflow.sources.tables import read_table, table_path
from permitflow.streaming import appends, city


def _arriving(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as a stream. The path is given as a pattern (its last letter in
    brackets), since by a plain path a stream reads folders only."""
    path = table_path(root, name)
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(f"{path[:-1]}[{path[-1]}]")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return _arriving(spark, root, "city_permits")


def stream_clean_city(spark: SparkSession, root: str) -> DataFrame:
    tables = city.run_city_stream(spark, _lines(spark, root), new_run_folder(spark, "stream-clean-city"), maintain=())
    return city.current_table(spark, tables.cleaned)


def stream_jurisdiction_summary(spark: SparkSession, root: str) -> DataFrame:
    tables = city.run_city_stream(spark, _lines(spark, root), new_run_folder(spark, "stream-summary"),
                                  maintain=("summary",))
    return city.current_table(spark, tables.summary)


def stream_unlocated_permits(spark: SparkSession, root: str) -> DataFrame:
    tables = city.run_city_stream(spark, _lines(spark, root), new_run_folder(spark, "stream-unlocated"),
                                  maintain=("unlocated",), parcels=read_table(spark, root, "parcels"),
                                  addrs=read_table(spark, root, "addrs"))
    return city.current_table(spark, tables.unlocated)


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "stream-late-rows")
    alerts = appends.late_line_alerts(_lines(spark, root))
    return appends.run_append(spark, alerts, f"{out}/alerts", f"{out}/_checkpoint")


def stream_clean_county(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "stream-clean-county")
    rows = appends.cleaned_county_rows(_arriving(spark, root, "county_permits"))
    return appends.run_append(spark, rows, f"{out}/cleaned", f"{out}/_checkpoint")
