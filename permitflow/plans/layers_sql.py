"""Reference SQL (DuckDB dialect) for the override, parcel and condominium
jobs, used by the test suite to check the Spark jobs row for row."""

from permitflow.plans.cleaning_sql import CLEAN_CITY_CTE

OVERRIDES_CTE = r"""
ov AS (
  SELECT regexp_replace(permit_number, '^[ \t]+|[ \t]+$', '', 'g') AS permit_number,
    regexp_replace(address, '^[ \t]+|[ \t]+$', '', 'g') AS address,
    nullif(regexp_replace(geocode, '^[ \t]+|[ \t]+$', '', 'g'), '') AS geocode
  FROM overrides
),
ov_counts AS (SELECT permit_number, count(*) AS n_rows FROM ov GROUP BY permit_number),
ov_valid AS (SELECT o.* FROM ov o JOIN ov_counts c USING (permit_number) WHERE c.n_rows = 1)"""

APPLY_OVERRIDES_SQL = "WITH " + CLEAN_CITY_CTE + "," + OVERRIDES_CTE + r"""
SELECT c.permit_number,
  CASE WHEN v.permit_number IS NOT NULL THEN v.geocode ELSE c.geocode END AS geocode,
  c.permit_type, c.dwellings,
  CASE WHEN v.permit_number IS NOT NULL THEN v.address ELSE c.address END AS address,
  c.permit_issued_date, c.year, c.construction_type, c.city, v.permit_number IS NOT NULL AS overridden
FROM clean c LEFT JOIN ov_valid v USING (permit_number)
WHERE (CASE WHEN v.permit_number IS NOT NULL THEN v.geocode ELSE c.geocode END) IS DISTINCT FROM 'REMOVE'"""

OVERRIDE_CONFLICTS_SQL = "WITH " + CLEAN_CITY_CTE + "," + OVERRIDES_CTE + r"""
SELECT permit_number, 'duplicate' AS issue, n_rows FROM ov_counts WHERE n_rows > 1
UNION ALL
SELECT permit_number, 'unknown_permit', n_rows FROM ov_counts
WHERE permit_number NOT IN (SELECT permit_number FROM clean)"""

# Twice the signed shoelace area of ring r, coordinates shifted by its first vertex.
_RING2 = ("list_sum(list_transform(range(1, len(r) + 1), lambda i: "
          "(r[i].x - r[1].x) * (r[(i % len(r)) + 1].y - r[1].y) - "
          "(r[(i % len(r)) + 1].x - r[1].x) * (r[i].y - r[1].y)))")

_PART_AREA = ("list_sum(list_transform(range(1, len(p) + 1), lambda k: "
              "CASE WHEN k = 1 THEN abs(coalesce(list_transform([p[k]], lambda r: " + _RING2 + ")[1], 0)) "
              "ELSE -abs(coalesce(list_transform([p[k]], lambda r: " + _RING2 + ")[1], 0)) END)) / 2.0")

POLYGON_AREA_EXPR = "coalesce(list_sum(list_transform(geometry, lambda p: coalesce(" + _PART_AREA + ", 0.0))), 0.0)"

PARCEL_ACRES_SQL = f"""
SELECT objectid, parcelid, geocode, {POLYGON_AREA_EXPR} / 43560.0 AS acres FROM parcels"""

PARCEL_LAYER_QUALITY_SQL = f"""
WITH flags AS (
  SELECT objectid, parcelid,
    {POLYGON_AREA_EXPR} = 0 AS zero_area,
    len(list_filter(geometry, lambda p: len(p) > 1)) > 0 AS has_hole,
    len(geometry) > 1 AS multipart,
    count(*) OVER (PARTITION BY parcelid) > 1 AS repeated_parcelid,
    geocode IS NULL AS geocode_null,
    geocode IS NOT NULL AND geocode <> parcelid AS geocode_differs
  FROM parcels
)
SELECT * FROM flags
WHERE zero_area OR has_hole OR multipart OR repeated_parcelid OR geocode_null OR geocode_differs"""

DISSOLVE_CONDOS_SQL = f"""
WITH pieces AS (SELECT DISTINCT name, geometry FROM condos WHERE name IS NOT NULL)
SELECT name, count(*) AS n_pieces, sum({POLYGON_AREA_EXPR}) / 43560.0 AS acres FROM pieces GROUP BY name"""
