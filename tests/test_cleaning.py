"""City cleaning: hand-built cases and a row-for-row check against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from permitflow.operators import clean
from permitflow.plans import cleaning, cleaning_sql
from tests.conftest import assert_same

LINE_SCHEMA = ("src_file string, src_row int, permit_number string, geocode string, address string, "
               "subtype string, number_of_dwellings string, permit_issued_date timestamp_ntz, "
               "construction_type string")

D = dt.datetime(2015, 3, 4)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.mark.parametrize("name, job, sql", [
    ("clean_city_report", cleaning.clean_city_report, cleaning_sql.CLEAN_CITY_REPORT_SQL),
    ("keep_residential_by_size", cleaning.keep_residential_by_size, cleaning_sql.KEEP_RESIDENTIAL_BY_SIZE_SQL),
    ("check_single_year", cleaning.check_single_year, cleaning_sql.CHECK_SINGLE_YEAR_SQL),
    ("city_rejects", cleaning.city_rejects, cleaning_sql.CITY_REJECTS_SQL),
    ("type_code_profile", cleaning.type_code_profile, cleaning_sql.TYPE_CODE_PROFILE_SQL),
    ("late_report_rows", cleaning.late_report_rows, cleaning_sql.LATE_REPORT_ROWS_SQL),
    ("duplicate_report_loads", cleaning.duplicate_report_loads, cleaning_sql.DUPLICATE_REPORT_LOADS_SQL),
    ("permits_multi_parcel", cleaning.permits_multi_parcel, cleaning_sql.PERMITS_MULTI_PARCEL_SQL),
    ("jurisdiction_summary", cleaning.jurisdiction_summary, cleaning_sql.JURISDICTION_SUMMARY_SQL),
    ("reconcile_summary", cleaning.reconcile_summary, cleaning_sql.RECONCILE_SUMMARY_SQL),
    ("monthly_new_units", cleaning.monthly_new_units, cleaning_sql.MONTHLY_NEW_UNITS_SQL),
    ("tag_report_files", cleaning.tag_report_files, cleaning_sql.TAG_REPORT_FILES_SQL),
    ("classify_construction", cleaning.classify_construction, cleaning_sql.CLASSIFY_CONSTRUCTION_SQL),
])
def test_matches_reference_sql(spark, sf01, duck01, name, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def test_type_code_and_residential_rule(spark):
    df = lines(spark, [
        ("f.xlsx", 6, "P1", "g", "1 A ST", "BNSFR - House", "1", D, None),
        ("f.xlsx", 7, "P2", "g", "1 A ST", None, "1", D, None),
        ("f.xlsx", 8, "P3", "g", "1 A ST", " BNCOP", "1", D, None),
        ("f.xlsx", 9, "P4", "g", "1 A ST", "BNCOP", "1", D, None),
    ])
    got = {r.permit_number: r.permit_type for r in clean.clean_city(df).collect()}
    assert got == {"P1": "BNSFR", "P2": "None", "P3": ""}


def test_dwellings_rule(spark):
    df = lines(spark, [
        ("f.xlsx", 6, "P1", "g", "1 A ST", "BNSFR", "2.7", D, None),
        ("f.xlsx", 7, "P2", "g", "1 A ST", "BNSFR", "0.5", D, None),
        ("f.xlsx", 8, "P3", "g", "1 A ST", "BNSFR", None, D, None),
        ("f.xlsx", 9, "P4", "g", "1 A ST", "BNSFR", "-1", D, None),
        ("f.xlsx", 10, "P5", "g", "1 A ST", "BNSFR", "abc", D, None),
        ("f.xlsx", 11, "P6", "g", "1 A ST", "BNSFR", " 3 ", D, None),
    ])
    got = {r.permit_number: r.dwellings for r in clean.clean_city(df).collect()}
    assert got == {"P1": 2, "P4": -1, "P6": 3}
    positive = {r.permit_number for r in clean.clean_city(df, dwellings_rule="positive").collect()}
    assert positive == {"P1", "P6"}


def test_master_plan_is_case_sensitive_substring(spark):
    df = lines(spark, [
        ("f.xlsx", 6, "P1", "g", "MSTR PLAN", "BNSFR", "1", D, None),
        ("f.xlsx", 7, "P2", "g", "9 ARMSTRONG ST", "BNSFR", "1", D, None),
        ("f.xlsx", 8, "P3", "g", "mstr plan", "BNSFR", "1", D, None),
    ])
    assert [r.permit_number for r in clean.clean_city(df).collect()] == ["P3"]


def test_first_non_null_values_mix_rows(spark):
    df = lines(spark, [
        ("f.xlsx", 6, "P1", "g", "1 A ST", "BNSFR", "1", D, None),
        ("f.xlsx", 7, "P1", "g", "2 B ST", "BNSFR", "2", D, "x"),
        ("f.xlsx", 7, "P1", "g", "2 B ST", "BNSFR", "2", D, "x"),
    ])
    (row,) = clean.clean_city(df).collect()
    assert (row.address, row.dwellings, row.construction_type) == ("1 A ST", 1, "x")


def test_null_geocode_is_own_group_and_null_permit_dropped(spark):
    df = lines(spark, [
        ("f.xlsx", 6, "P1", None, "1 A ST", "BNSFR", "1", D, None),
        ("f.xlsx", 7, "P1", "g", "1 A ST", "BNSFR", "1", D, None),
        ("f.xlsx", 8, None, "g", "1 A ST", "BNSFR", "1", D, None),
    ])
    assert sorted((r.permit_number, r.geocode or "") for r in clean.clean_city(df).collect()) == [("P1", ""), ("P1", "g")]


def test_single_year_check_and_strict_mode(spark):
    df = lines(spark, [
        ("f.xlsx", 6, "P1", "g", "1 A ST", "BNSFR", "1", dt.datetime(2015, 1, 1), None),
        ("f.xlsx", 7, "P2", "g", "1 A ST", "BNSFR", "1", dt.datetime(2016, 1, 1), None),
        ("h.xlsx", 6, "P3", "g", "1 A ST", "BNSFR", "1", dt.datetime(2016, 1, 1), None),
    ])
    report = clean.check_single_year(df)
    flags = {r.src_file: r.single_year for r in report.collect()}
    assert flags == {"f.xlsx": False, "h.xlsx": True}
    with pytest.raises(clean.MixedYearReport):
        clean.assert_single_year(report)


def test_reference_sql_on_odd_tables(spark, data_root):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    from tests.conftest import duck_views
    con = duck_views(f"{data_root}/odd")
    for job, sql in [(cleaning.clean_city_report, cleaning_sql.CLEAN_CITY_REPORT_SQL),
                     (cleaning.permits_multi_parcel, cleaning_sql.PERMITS_MULTI_PARCEL_SQL),
                     (cleaning.duplicate_report_loads, cleaning_sql.DUPLICATE_REPORT_LOADS_SQL),
                     (cleaning.jurisdiction_summary, cleaning_sql.JURISDICTION_SUMMARY_SQL)]:
        assert_same(job(spark, f"{data_root}/odd"), con, sql)


def test_approx_distinct_addresses_within_bound(spark, sf01, duck01):
    exact = dict(duck01.sql(
        "WITH " + cleaning_sql.CLEAN_CITY_CTE + r""" SELECT year, count(DISTINCT a) FROM (
          SELECT year, trim(regexp_replace(upper(address), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g')) AS a FROM clean)
          WHERE year IS NOT NULL AND a <> '' GROUP BY year""").fetchall())
    got = {r.year: r.est_addresses for r in cleaning.approx_distinct_addresses(spark, sf01).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.03 * n
