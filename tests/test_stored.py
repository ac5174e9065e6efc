"""Written results read back as returned; reruns, stops and odd rows change nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from permitflow.functions.text import COUNTY_DATE_FORMATS, parse_timestamp
from permitflow.operators import clean, sheets
from permitflow.operators.ordering import dense_position
from permitflow.plans import cleaning, runs, stored, streams
from permitflow.sources import sinks
from permitflow.sources.tables import read_table
from permitflow.streaming import city
from tests.conftest import rows_of


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="stored-")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _csv(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def test_positions_of_large_groups(spark):
    rows = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("k"),
                                       F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("payload"))
    got = dense_position(rows, ["g"], [F.col("k").asc()], partitions=8)
    stats = got.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("position").alias("d"),
                                 F.min("position").alias("lo"), F.max("position").alias("hi")).collect()
    assert sum(r.n for r in stats) == 400_000
    assert all(r.n == r.d == r.hi and r.lo == 1 for r in stats)
    by_place = {r.position: r.k for r in got.where("g = 1").collect()}
    assert [by_place[i] for i in range(1, len(by_place) + 1)] == sorted(by_place.values())


def test_dates_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        df = spark.createDataFrame([("3/8/2015 02:30",), ("2015-03-08",), ("42370",), ("000042370",), ("99999999",), ("x",),
                                    (None,)], "t string")
        got = [r.d for r in df.select(parse_timestamp("t", COUNTY_DATE_FORMATS).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    day = dt.datetime(2016, 1, 1)
    assert got == [dt.datetime(2015, 3, 8, 2, 30), dt.datetime(2015, 3, 8), day, day, None, None, None]


def test_short_sheet_rows_keep_their_missing_cells(spark):
    grid = spark.createDataFrame([("a.xlsx", 5, ["Permit Number", "Address"]), ("a.xlsx", 6, ["P1"]),
                                  ("a.xlsx", 7, ["P2", "1 A ST"])], "src_file string, src_row int, cells array<string>")
    got = {(r.src_row, r.column): r.value for r in sheets.promote_header(grid).collect()}
    assert got == {(6, "permit_number"): "P1", (6, "address"): None, (7, "permit_number"): "P2", (7, "address"): "1 A ST"}


def test_city_files(spark, odd, out):
    permits = stored.clean_city_report(spark, odd, out)
    assert rows_of(permits) == rows_of(cleaning.clean_city_report(spark, odd), permits.columns)
    back = _csv(spark, f"{out}/permits")
    assert back.count() == permits.count()
    assert rows_of(back.select("geocode").distinct()) == rows_of(permits.select("geocode").distinct())
    assert rows_of(spark.read.parquet(f"{out}/single_year")) == rows_of(cleaning.check_single_year(spark, odd))


def test_strict_run_names_the_full_list(spark, odd, out):
    with pytest.raises(clean.MixedYearReport, match="single_year"):
        stored.clean_city_report(spark, odd, out, strict=True)


def test_sheet_files_and_quarantine(spark, odd, out):
    permits = stored.clean_city_sheets(spark, odd, f"{out}/sheets")
    assert _csv(spark, f"{out}/sheets/permits").count() == permits.count()
    assert spark.read.parquet(f"{out}/sheets/files").where("NOT accepted").count() > 0
    rejects = stored.city_rejects(spark, odd, out)
    assert rows_of(rejects) == rows_of(cleaning.city_rejects(spark, odd))
    lines = read_table(spark, odd, "city_permits")
    assert spark.read.parquet(f"{out}/quarantine").columns == [*lines.columns, "reason"]


def test_construction_reports(spark, odd, out):
    permits = stored.classify_construction(spark, odd, out)
    assert _csv(spark, f"{out}/reports").groupBy("category").count().count() == permits.select("category").distinct().count()


def test_county_extracts_other_than_workbooks_are_reported(spark, odd, out):
    rows = read_table(spark, odd, "county_permits")
    names = {r.extract: r.extract.replace(".xlsx", ".csv" if i else ".XLSX") for i, r in enumerate(rows.select("extract").distinct().orderBy("extract").limit(2).collect())}
    rows.replace(names, subset=["extract"]).write.parquet(f"{out}/tables/county_permits.parquet")
    got = stored.clean_county_report(spark, f"{out}/tables", out)
    files = {r.src_file: r.accepted for r in spark.read.parquet(f"{out}/files").collect()}
    assert sorted(files.values()).count(False) == 1 and set(names.values()) < files.keys()
    assert {r.extract for r in got.select("extract").distinct().collect()} == {f for f, accepted in files.items() if accepted}


def test_county_files_in_position_order(spark, odd, out):
    permits = stored.combine_county_extracts(spark, odd, out)
    years = [r.year for r in permits.select("year").distinct().where("year IS NOT NULL").collect()]
    for year in years:
        folder = f"{out}/permits/year={year}"
        places = []
        for name in sorted(n for n in os.listdir(folder) if n.endswith(".csv")):
            places += [int(r.position) for r in _csv(spark, f"{folder}/{name}").collect()]
        assert places == list(range(1, permits.where(F.col("year") == year).count() + 1))
    county = stored.clean_county_report(spark, odd, f"{out}/extracts")
    assert _csv(spark, f"{out}/extracts/permits").count() == county.count() == permits.count()


def test_density_features_and_layers(spark, odd, out):
    density = stored.permit_density(spark, odd, out)
    back = spark.read.parquet(f"{out}/density")
    assert rows_of(back, density.columns) == rows_of(density)
    features = stored.export_features(spark, odd, out)
    lines = [json.loads(r.value) for r in spark.read.text(f"{out}/features").collect()]
    assert len(lines) == features.count() == density.count()
    assert {x["properties"]["permit_number"] for x in lines} == {r.permit_number for r in density.collect()}
    for _ in range(2):
        areas = stored.refresh_layers(spark, odd, f"{out}/layers")
    assert areas.count() == read_table(spark, odd, "annexations").count()
    assert rows_of(spark.read.parquet(f"{out}/layers/addrs")) == rows_of(read_table(spark, odd, "addrs"))


def test_summary_store_is_replaced(spark, odd, out):
    when = dt.datetime(2020, 1, 1)
    merged = rows_of(runs.merge_summary(spark, odd, out, when))
    assert rows_of(runs.merge_summary(spark, odd, out, when)) == merged
    assert rows_of(sinks.read_versioned(spark, f"{out}/summary")) == merged


def test_later_run_goes_on_with_its_own_years(spark, data_root, out):
    root = f"{data_root}/sf0.001"
    full = rows_of(runs.process_city_year(spark, root, out))
    part = tempfile.mkdtemp(prefix="one-year-")
    for name in ["county_permits", "overrides", "parcels", "addrs", "prior_summary"]:
        os.symlink(f"{root}/{name}.parquet", f"{part}/{name}.parquet")
    (read_table(spark, root, "city_permits").where("year(permit_issued_date) = 2015")
     .repartition(3).write.parquet(f"{part}/city_permits.parquet"))
    got = rows_of(runs.process_city_year(spark, part, out))
    assert [r[1] for r in got] == [2015]
    stored_years = {r.year for r in spark.read.parquet(f"{out}/cleaned").select("year").distinct().collect()}
    assert stored_years == {r[1] for r in full}


def test_streams_read_folders_of_part_files(spark, odd):
    root = tempfile.mkdtemp(prefix="parts-")
    for name in ["city_permits", "county_permits"]:
        read_table(spark, odd, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    for source in [root, odd]:
        for job, same in [(streams.stream_clean_city, cleaning.clean_city_report),
                          (streams.stream_late_rows, cleaning.late_report_rows)]:
            want = same(spark, odd)
            assert rows_of(job(spark, source), want.columns) == rows_of(want)


@pytest.mark.parametrize("stop", ["before upsert", "after upsert"])
def test_summary_survives_a_stop_within_a_batch(spark, out, monkeypatch, stop):
    schema = ("permit_number string, geocode string, permit_type string, dwellings int, address string, "
              "permit_issued_date timestamp_ntz, construction_type string")
    row = lambda year: spark.createDataFrame([("P", "g", "BNSFR", 1, "1 A ST", dt.datetime(year, 5, 1), None)], schema)
    tables = city.CityTables(out)
    write = city.make_batch_writer(spark, tables, ["summary"])
    write(row(2014), 0)
    upsert = sinks.BucketedTable.upsert

    def stopped(self, changes, deletes=None):
        if stop == "after upsert":
            upsert(self, changes, deletes)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(sinks.BucketedTable, "upsert", stopped)
        with pytest.raises(InterruptedError):
            write(row(2015), 1)
    write(row(2015), 1)
    assert [(r.year, r.tot_permits) for r in city.current_table(spark, tables.summary).collect()] == [(2015, 1)]
