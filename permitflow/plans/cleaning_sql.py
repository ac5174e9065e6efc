"""Reference SQL (DuckDB dialect) stating what the city cleaning jobs return.

Each constant reads the raw tables as views named after them and is used by
the test suite to check the Spark jobs row for row.
"""

# City lines with the derived fields every rule reads.
def city_lines_cte(source: str = "city_permits") -> str:
    return CITY_LINES_CTE_TEMPLATE.replace("{source}", source)


CITY_LINES_CTE_TEMPLATE = r"""
city_lines AS (
  SELECT *,
    CASE WHEN subtype IS NULL THEN 'None' ELSE split_part(subtype, ' ', 1) END AS code,
    coalesce(address, '') AS addr,
    regexp_replace(number_of_dwellings, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g') AS dtxt
  FROM {source}
),
city_parsed AS (
  SELECT *,
    CASE WHEN number_of_dwellings IS NULL THEN 0
         WHEN regexp_full_match(dtxt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(dtxt AS DOUBLE)) AS INTEGER) END AS dw
  FROM city_lines
),
city_parsed_ok AS (
  SELECT * FROM city_parsed WHERE dw IS NOT NULL
)"""

CITY_LINES_CTE = city_lines_cte()

RESIDENTIAL_SQL_LIST = "('BNMRA','BNMRB','BNCON','BNRDX','BNSFR','BNSFT','BNROS','BAARC','','None')"


def _clean_city_cte(dwellings_rule: str, source: str = "city_permits") -> str:
    keep = "dw <> 0" if dwellings_rule == "nonzero" else "dw >= 1"
    return city_lines_cte(source) + f""",
city_kept AS (
  SELECT * FROM city_parsed_ok
  WHERE {keep} AND position('MSTR' IN addr) = 0 AND code IN {RESIDENTIAL_SQL_LIST}
    AND permit_number IS NOT NULL
),
clean_city AS (
  SELECT permit_number, geocode,
    first(code ORDER BY addr, dw, src_file, src_row) AS permit_type,
    first(dw ORDER BY addr, dw, src_file, src_row) AS dwellings,
    first(addr ORDER BY addr, dw, src_file, src_row) AS address,
    first(permit_issued_date ORDER BY addr, dw, src_file, src_row)
      FILTER (WHERE permit_issued_date IS NOT NULL) AS permit_issued_date,
    first(construction_type ORDER BY addr, dw, src_file, src_row)
      FILTER (WHERE construction_type IS NOT NULL) AS construction_type
  FROM city_kept GROUP BY permit_number, geocode
),
clean AS (
  SELECT permit_number, geocode, permit_type, dwellings, address, permit_issued_date,
    CAST(year(permit_issued_date) AS INTEGER) AS year, construction_type, 'Missoula' AS city
  FROM clean_city
)"""


CLEAN_CITY_CTE = _clean_city_cte("nonzero")

CLEAN_CITY_REPORT_SQL = "WITH " + CLEAN_CITY_CTE + "\nSELECT * FROM clean"

KEEP_RESIDENTIAL_BY_SIZE_SQL = "WITH " + _clean_city_cte("positive") + "\nSELECT * FROM clean"

CHECK_SINGLE_YEAR_SQL = "WITH " + CITY_LINES_CTE + r"""
SELECT src_file, count(*) AS n_rows,
  count(DISTINCT year(permit_issued_date)) AS n_years,
  CAST(min(year(permit_issued_date)) AS INTEGER) AS min_year,
  CAST(max(year(permit_issued_date)) AS INTEGER) AS max_year,
  count(*) FILTER (WHERE permit_issued_date IS NULL) AS null_dates,
  count(DISTINCT year(permit_issued_date)) = 1 AS single_year
FROM city_parsed_ok WHERE dw <> 0 AND position('MSTR' IN addr) = 0
GROUP BY src_file"""

CITY_REJECTS_SQL = "WITH " + CITY_LINES_CTE + f"""
SELECT src_file, src_row, permit_number, reason FROM (
  SELECT *, CASE
    WHEN dw IS NULL THEN 'bad_dwellings'
    WHEN dw = 0 THEN 'no_dwellings'
    WHEN position('MSTR' IN addr) > 0 THEN 'master_plan_address'
    WHEN code NOT IN {RESIDENTIAL_SQL_LIST} THEN 'not_residential'
    WHEN permit_number IS NULL THEN 'no_permit_number' END AS reason
  FROM city_parsed) WHERE reason IS NOT NULL"""

TYPE_CODE_PROFILE_SQL = "WITH " + CITY_LINES_CTE + f"""
SELECT CAST(year(permit_issued_date) AS INTEGER) AS year, code, count(*) AS n_lines,
  count(DISTINCT permit_number) AS n_permits, CAST(coalesce(sum(coalesce(dw, 0)), 0) AS BIGINT) AS dwellings,
  code IN {RESIDENTIAL_SQL_LIST} AS residential
FROM city_parsed GROUP BY 1, 2"""

LATE_REPORT_ROWS_SQL = r"""
SELECT * FROM (
  SELECT src_file, src_row, permit_number, permit_issued_date,
    CAST(nullif(regexp_extract(regexp_replace(src_file, '^.*/', ''), '([0-9]{4})[0-9]*', 1), '') AS INTEGER) AS file_year,
    CAST(year(permit_issued_date) AS INTEGER) AS issue_year
  FROM city_permits WHERE permit_issued_date IS NOT NULL)
WHERE file_year IS DISTINCT FROM issue_year"""

DUPLICATE_REPORT_LOADS_SQL = r"""
SELECT src_file, src_row, count(*) AS copies,
  count(DISTINCT (permit_number, geocode, address, subtype, number_of_dwellings, permit_issued_date,
                  construction_type, valuation, contractor, work_description)) = 1 AS identical
FROM city_permits GROUP BY src_file, src_row HAVING count(*) > 1"""

PERMITS_MULTI_PARCEL_SQL = "WITH " + CLEAN_CITY_CTE + r"""
SELECT permit_number, (list(year ORDER BY geocode) FILTER (WHERE geocode IS NOT NULL))[1] AS year,
  count(DISTINCT geocode) AS n_geocodes, count(*) AS n_rows, CAST(sum(dwellings) AS BIGINT) AS total_dwellings
FROM clean GROUP BY permit_number HAVING count(DISTINCT geocode) >= 2"""


def _summary_sql(source: str, jurisdiction: str, single: str, multi: str, nulls_last_d: bool = False,
                 balanced: bool = False) -> str:
    d_order = "dwellings NULLS LAST" if nulls_last_d else "dwellings"
    bal = (",\n  tot_dwellings = sd + dup_units + md_units AS balanced" if balanced else "")
    return f"""
per AS (
  SELECT year, permit_number,
    first(dwellings ORDER BY geocode IS NULL, geocode, address, {d_order}) AS d,
    sum(dwellings) AS t
  FROM {source} GROUP BY year, permit_number
),
summ AS (
  SELECT '{jurisdiction}' AS jurisdiction, year, count(DISTINCT permit_number) AS tot_permits,
    CAST(coalesce(sum(d), 0) AS BIGINT) AS tot_dwellings,
    CAST(coalesce(sum(d) FILTER (WHERE {single} = 1), 0) AS BIGINT) AS sd,
    CAST(coalesce(sum(d) FILTER (WHERE d = 2), 0) AS BIGINT) AS dup_units,
    count(*) FILTER (WHERE d = 2) AS dup_permits,
    CAST(coalesce(sum(d) FILTER (WHERE {multi} >= 3), 0) AS BIGINT) AS md_units,
    count(*) FILTER (WHERE d >= 3) AS md_permits
  FROM per GROUP BY year
),
summary AS (SELECT *{bal} FROM summ)"""


JURISDICTION_SUMMARY_CTE = CLEAN_CITY_CTE + "," + _summary_sql("clean", "city", "t", "t")

JURISDICTION_SUMMARY_SQL = "WITH " + JURISDICTION_SUMMARY_CTE + "\nSELECT * FROM summary"

RECONCILE_SUMMARY_SQL = "WITH " + JURISDICTION_SUMMARY_CTE + r"""
SELECT jurisdiction, year, tot_dwellings, sd + dup_units + md_units AS class_sum,
  tot_dwellings - (sd + dup_units + md_units) AS difference,
  tot_dwellings = sd + dup_units + md_units AS balanced
FROM summary"""

MONTHLY_NEW_UNITS_SQL = "WITH " + CLEAN_CITY_CTE + r""",
rep AS (
  SELECT permit_number,
    first(dwellings ORDER BY geocode IS NULL, geocode, address, dwellings) AS d,
    first(permit_issued_date ORDER BY geocode IS NULL, geocode, address, dwellings) AS ts
  FROM clean GROUP BY permit_number
)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_permits,
  CAST(coalesce(sum(d), 0) AS BIGINT) AS dwellings,
  CAST(coalesce(sum(d) FILTER (WHERE d >= 3), 0) AS BIGINT) AS multi_units
FROM rep WHERE ts IS NOT NULL GROUP BY 1"""

TAG_REPORT_FILES_SQL = r"""
WITH files AS (
  SELECT 'report_cells' AS source, src_file, count(*) AS n_rows FROM report_cells GROUP BY src_file
  UNION ALL
  SELECT 'city_permits', src_file, count(*) FROM city_permits GROUP BY src_file
),
named AS (SELECT *, regexp_replace(src_file, '^.*/', '') AS base FROM files)
SELECT source, src_file,
  CASE WHEN position('.' IN base) > 0 THEN regexp_replace(base, '\.[^.]*$', '') ELSE base END AS report_name,
  CASE WHEN position('.' IN base) > 0 THEN lower(regexp_extract(base, '\.([^.]*)$', 1)) ELSE '' END AS extension,
  (CASE WHEN position('.' IN base) > 0 THEN lower(regexp_extract(base, '\.([^.]*)$', 1)) ELSE '' END) = 'xlsx' AS accepted,
  CAST(nullif(regexp_extract(base, '([0-9]{4})[0-9]*', 1), '') AS INTEGER) AS file_year,
  n_rows
FROM named"""

CLASSIFY_CONSTRUCTION_SQL = "WITH " + CLEAN_CITY_CTE + r""",
cats AS (
  SELECT 'commercial' AS category, unnest(['BNCON','BNCOP','BNCSC','BNCSS','BNCID','BNRHM','BO/S/C']) AS c
  UNION ALL SELECT 'public', unnest(['BNCCR','BNCHI','BNCPG','BNCPW','BNCSE','BNCSR'])
),
rule_lines AS (
  SELECT * FROM city_parsed_ok WHERE dw <> 0 AND position('MSTR' IN addr) = 0 AND permit_number IS NOT NULL
),
others AS (
  SELECT category, permit_number,
    first(geocode ORDER BY addr, dw, src_file, src_row) FILTER (WHERE geocode IS NOT NULL) AS geocode,
    first(code ORDER BY addr, dw, src_file, src_row) AS permit_type,
    first(dw ORDER BY addr, dw, src_file, src_row) AS dwellings,
    first(addr ORDER BY addr, dw, src_file, src_row) AS address,
    first(permit_issued_date ORDER BY addr, dw, src_file, src_row)
      FILTER (WHERE permit_issued_date IS NOT NULL) AS permit_issued_date
  FROM rule_lines JOIN cats ON code = c GROUP BY category, permit_number
)
SELECT 'residential' AS category, permit_number, geocode, permit_type, dwellings, address, year FROM clean
UNION ALL
SELECT category, permit_number, geocode, permit_type, dwellings, address,
  CAST(year(permit_issued_date) AS INTEGER) FROM others"""
