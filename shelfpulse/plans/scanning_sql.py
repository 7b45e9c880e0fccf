"""DuckDB queries for scan point filtering and scan plan coverage."""

from shelfpulse.plans.common_sql import STORE_ID

_VALID_POINTS = """(
    SELECT * FROM (
        SELECT DISTINCT point_id,
            coalesce(nullif(latitude, 0), lat) AS point_lat, coalesce(nullif(longitude, 0), lng) AS point_lng
        FROM scan_candidates
    ) WHERE isfinite(point_lat) AND isfinite(point_lng)
)"""

DENSITY_PROXIMITY_FILTER = f"""
    WITH dense AS (SELECT * FROM geo_clusters WHERE cluster_kind = 'density'), points AS (
        SELECT * FROM {_VALID_POINTS}
        UNION ALL SELECT cluster_id, lat, lng FROM dense WHERE NOT EXISTS (SELECT * FROM scan_candidates)
    )
    SELECT points.*, cluster_id, sqrt((point_lat - lat) ** 2 + (point_lng - lng) ** 2) AS distance_deg
    FROM points JOIN dense ON sqrt((point_lat - lat) ** 2 + (point_lng - lng) ** 2) <= 0.05
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance_deg, cluster_id) = 1
"""

DENSITY_GRID_FILTER = f"""
    SELECT point_id, point_lat, point_lng, people_per_km2, people_per_km2 IS NULL AS lookup_failed
    FROM {_VALID_POINTS} LEFT JOIN density_grid ON cell_row = floor(point_lat * 128) AND cell_col = floor(point_lng * 128)
    WHERE people_per_km2 IS NULL OR (people_per_km2 >= 500 AND NOT isnan(people_per_km2))
"""

DENSITY_REDUCTION = f"""
    WITH points AS (
        SELECT DISTINCT point_id,
            point_id IN (SELECT point_id FROM ({DENSITY_PROXIMITY_FILTER})) AS near,
            point_id IN (SELECT point_id FROM ({DENSITY_GRID_FILTER})) AS dense
        FROM scan_candidates
    ), filters AS (
        SELECT 'proximity' AS filter_mode, count(*) AS input_points, count(*) FILTER (near) AS kept_points,
            count(*) FILTER (near AND NOT dense) AS kept_only_here
        FROM points
        UNION ALL
        SELECT 'grid', count(*), count(*) FILTER (dense), count(*) FILTER (dense AND NOT near) FROM points
    )
    SELECT *, if(input_points = 0, 0, 100 * (1 - kept_points / input_points)) AS reduction_pct FROM filters
"""

SCAN_PLAN_COVERAGE = f"""
    WITH scans AS (
        SELECT cluster_id, coalesce(zone_code, 'Unknown') AS zone_code,
            unnest(['Quivvo', 'Tarrop', 'Nimbel Pantry']) AS platform_name
        FROM geo_clusters WHERE cluster_kind = 'scan'
    ), planned AS (
        SELECT *, unnest((SELECT list(DISTINCT run_ts) FROM raw_payloads)) AS run_ts FROM scans
    )
    SELECT run_ts, cluster_id, platform_name, zone_code, {STORE_ID} AS store_id,
        count(DISTINCT payload_id) AS payloads,
        count(DISTINCT payload_id) FILTER (http_status IN (200, 201)) AS ok_payloads,
        count(DISTINCT payload_id) FILTER (http_status = 429) AS rate_limited,
        count(DISTINCT payload_id) FILTER (coalesce(http_status, 0) NOT IN (200, 201, 429)) AS failed,
        CASE WHEN payloads = 0 THEN 'missing' WHEN ok_payloads > 0 THEN 'ok' ELSE 'failed' END AS coverage
    FROM planned LEFT JOIN raw_payloads USING (run_ts, platform_name, zone_code)
    GROUP BY run_ts, cluster_id, platform_name, zone_code
"""
