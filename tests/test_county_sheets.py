"""County extracts and raw worksheets: hand-built cases and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from permitflow.operators import sheets
from permitflow.plans import county_sql
from permitflow.plans import sheets as sheet_jobs
from tests.conftest import assert_same

COUNTY_SCHEMA = ("extract string, permit_id string, geo_code string, issued_date string, property_address string, "
                 "type_of_work string, description string, property_city string, status string, valuation string")


@pytest.mark.parametrize("job, sql", [
    (sheet_jobs.drop_empty_columns, county_sql.DROP_EMPTY_COLUMNS_SQL),
    (sheet_jobs.promote_header, county_sql.PROMOTE_HEADER_SQL),
])
def test_matches_reference_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def test_sheet_columns_in_any_order(spark):
    header_a = ["Permit Number", "Geocode", "Address", "SubType", "Number Of Dwellings", "Permit Issued Date", None]
    header_b = [None, "NUMBER OF DWELLINGS", "PERMIT ISSUED DATE", "ADDRESS", "GEOCODE", "SUBTYPE", "PERMIT NUMBER"]
    banner = [["Report"] + [None] * 6, [None] * 7, [None] * 7, [None] * 7]
    data_a = ["P1", "4000", "1 A ST", "BNSFR", "1", "2015-03-04 00:00:00", None]
    data_b = [None, "2", "3/4/2015", "2 B ST", "4001", "BNRDX", "P2"]
    rows = []
    for f, header, data in [("a.xlsx", header_a, data_a), ("b.XLSX", header_b, data_b), ("c.csv", header_a, data_a)]:
        for i, r in enumerate(banner + [header, data], start=1):
            rows.append((f, i, r))
    grid = spark.createDataFrame(rows, "src_file string, src_row int, cells array<string>")
    lines = {r.permit_number: r for r in sheets.city_sheet_lines(grid).collect()}
    assert sorted(lines) == ["P1", "P2"]
    assert (lines["P2"].geocode, lines["P2"].subtype, lines["P2"].number_of_dwellings) == ("4001", "BNRDX", "2")
    assert lines["P1"].permit_issued_date == lines["P2"].permit_issued_date == dt.datetime(2015, 3, 4)
    prof = {(r.src_file, r.position): r.kept for r in sheets.column_profile(grid).collect()}
    # Column 7 of a.xlsx holds nothing; column 1 of b.XLSX holds only the banner text and is kept.
    assert prof[("a.xlsx", 7)] is False and prof[("b.XLSX", 1)] is True and ("c.csv", 1) not in prof
