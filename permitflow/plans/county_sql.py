"""Reference SQL (DuckDB dialect) for the county and worksheet jobs, used by
the test suite to check the Spark jobs row for row."""

from permitflow.plans.cleaning_sql import _clean_city_cte


def _clean_sheet_cte() -> str:
    return _clean_city_cte("nonzero", "sheet_lines")

_TOKENS = "('na','n/a','NA','N/A','nan')"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


CLEAN_COUNTY_CTE = f"""
county_raw AS (
  SELECT extract, {_nt('permit_id')}, {_nt('geo_code')}, {_nt('issued_date')}, {_nt('property_address')},
    {_nt('type_of_work')}, {_nt('description')}, {_nt('property_city')}
  FROM county_permits
),
county_kept AS (
  SELECT *, regexp_extract(lower(description), '(sfr|sf|single|duplex|multi)', 1) AS kw FROM county_raw
  WHERE NOT (permit_id IS NULL AND geo_code IS NULL AND issued_date IS NULL AND property_address IS NULL
             AND type_of_work IS NULL AND description IS NULL AND property_city IS NULL)
    AND type_of_work = 'New Construction' AND lower(property_city) IN ('missoula', 'bonner')
    AND regexp_matches(lower(description), '(sfr|sf|single|duplex|multi)')
),
county_clean AS (
  SELECT extract, permit_id AS permit_number, replace(geo_code, '-', '') AS geocode,
    CAST(coalesce(
      CASE WHEN regexp_full_match(issued_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(issued_date, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(issued_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(issued_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(issued_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') THEN try_strptime(issued_date, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(issued_date, '[0-9]{{1,7}}') THEN DATE '1899-12-30' + CAST(issued_date AS INTEGER) END
    ) AS TIMESTAMP) AS permit_issued_date,
    upper(property_address) AS address,
    CAST(CASE kw WHEN 'sfr' THEN 1 WHEN 'sf' THEN 1 WHEN 'single' THEN 1 WHEN 'duplex' THEN 2 END AS INTEGER) AS dwellings,
    type_of_work AS permit_type, description, property_city AS city, kw = 'multi' AS units_unknown, kw
  FROM county_kept
),
county AS (SELECT *, CAST(year(permit_issued_date) AS INTEGER) AS year FROM county_clean)"""

CLEAN_COUNTY_REPORT_SQL = "WITH " + CLEAN_COUNTY_CTE + "\nSELECT * EXCLUDE (kw) FROM county"

COUNTY_UNIT_KEYWORDS_SQL = "WITH " + CLEAN_COUNTY_CTE + r"""
SELECT year, kw AS keyword, count(*) AS n_rows, CAST(coalesce(sum(dwellings), 0) AS BIGINT) AS dwellings,
  count(*) FILTER (WHERE units_unknown) AS unknown
FROM county GROUP BY year, kw"""

COMBINE_COUNTY_EXTRACTS_SQL = "WITH " + CLEAN_COUNTY_CTE + r"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY permit_issued_date ASC NULLS LAST,
  permit_number ASC NULLS LAST, extract ASC NULLS LAST) AS position, * EXCLUDE (kw, year)
FROM county"""


def county_summary_sql() -> str:
    from permitflow.plans.cleaning_sql import _summary_sql
    return "WITH " + CLEAN_COUNTY_CTE + "," + _summary_sql("county", "county", "t", "t", nulls_last_d=True) + \
        "\nSELECT * FROM summary"


COUNTY_SUMMARY_SQL = county_summary_sql()

SHEET_CELLS_CTE = r"""
wb AS (SELECT * FROM report_cells WHERE lower(regexp_extract(src_file, '\.([^./]*)$', 1)) = 'xlsx'
       AND position('.' IN regexp_replace(src_file, '^.*/', '')) > 0),
cells AS (
  SELECT src_file, src_row, CAST(p AS INTEGER) AS position, cells[p] AS value
  FROM (SELECT *, generate_subscripts(cells, 1) AS p FROM wb)
),
profile AS (
  SELECT src_file, position, count(value) AS n_values, count(value) > 0 AS kept,
    max(value) FILTER (WHERE src_row = 5) AS header
  FROM cells GROUP BY src_file, position
)"""

DROP_EMPTY_COLUMNS_SQL = "WITH " + SHEET_CELLS_CTE + "\nSELECT * FROM profile"

PROMOTE_HEADER_SQL = "WITH " + SHEET_CELLS_CTE + r""",
names AS (
  SELECT src_file, position, CASE replace(lower(header), ' ', '_')
    WHEN 'number_of_dwellings' THEN 'dwellings' WHEN 'subtype' THEN 'permit_type'
    ELSE replace(lower(header), ' ', '_') END AS "column"
  FROM profile WHERE kept
)
SELECT c.src_file, c.src_row, n."column", c.value
FROM cells c JOIN names n USING (src_file, position) WHERE c.src_row > 5"""


CLEAN_CITY_SHEETS_SQL = "WITH " + SHEET_CELLS_CTE + r""",
sheet_names AS (
  SELECT src_file, replace(lower(header), ' ', '_') AS col, min(position) AS position
  FROM profile WHERE kept GROUP BY 1, 2
),
sheet_cells AS (
  SELECT c.src_file, c.src_row, n.col, c.value
  FROM cells c JOIN sheet_names n USING (src_file, position) WHERE c.src_row > 5
),
sheet_rows AS (
  SELECT DISTINCT src_file, src_row FROM wb WHERE src_row > 5
),
sheet_wide AS (
  SELECT r.src_file, r.src_row,
    max(value) FILTER (WHERE col = 'permit_number') AS permit_number,
    max(value) FILTER (WHERE col = 'geocode') AS geocode,
    max(value) FILTER (WHERE col = 'address') AS address,
    max(value) FILTER (WHERE col = 'subtype') AS subtype,
    max(value) FILTER (WHERE col = 'number_of_dwellings') AS number_of_dwellings,
    max(value) FILTER (WHERE col = 'permit_issued_date') AS date_text,
    max(value) FILTER (WHERE col = 'construction_type') AS construction_type
  FROM sheet_rows r LEFT JOIN sheet_cells c USING (src_file, src_row)
  GROUP BY r.src_file, r.src_row
),
sheet_lines AS (
  SELECT src_file, src_row, permit_number, geocode, address, subtype, number_of_dwellings, construction_type,
    CAST(coalesce(
      CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_text, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(date_text, '[0-9]{1,7}') THEN DATE '1899-12-30' + CAST(date_text AS INTEGER) END
    ) AS TIMESTAMP) AS permit_issued_date
  FROM sheet_wide
),""" + _clean_sheet_cte() + "\nSELECT * FROM clean"
