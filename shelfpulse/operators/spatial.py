"""Spatial filtering of candidate scan points, scan planning and coverage checks against received responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnan,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from shelfpulse.functions.numbers import is_finite, percent
from shelfpulse.functions.text import canonical_store_id
from shelfpulse.operators.keyed import first_per_key
from shelfpulse.operators.screening import OK_STATUSES, RATE_LIMITED_STATUS
from shelfpulse.platforms import PLATFORM_LAYOUTS

RADIUS_DEG = 0.05
MIN_PEOPLE_PER_KM2 = 500
CELLS_PER_DEGREE = 128
UNKNOWN_ZONE = "Unknown"

# Number of shards used to parallelise the join between runs and the scan plan.
_SCAN_PLAN_SHARDS = 64

_POINT_COLUMNS = ["point_id", "point_lat", "point_lng"]
_CELL_KEY = ["cell_row", "cell_col"]


def _get_valid_points(candidates: DataFrame) -> DataFrame:
    """Return candidates with finite coordinates, using ``lat``/``lng`` if ``latitude``/``longitude`` is null or 0."""

    def resolve_coordinate(column: str, fallback_column: str) -> Column:
        return when(col(column) != 0, col(column)).otherwise(col(fallback_column))

    points = candidates.select(
        "point_id",
        resolve_coordinate("latitude", "lat").alias("point_lat"),
        resolve_coordinate("longitude", "lng").alias("point_lng"),
    )
    return points.filter(is_finite("point_lat") & is_finite("point_lng"))


def _with_cell(
    df: DataFrame, lat_column: str, lng_column: str, cells_per_degree: float
) -> DataFrame:
    return df.withColumns(
        {
            axis: floor(col(column) * cells_per_degree)
            for axis, column in zip(_CELL_KEY, (lat_column, lng_column))
        }
    )


def _join_nearest_cluster(
    points: DataFrame, dense_clusters: DataFrame, radius: float
) -> DataFrame:
    """Join each point to its nearest cluster within ``radius``, dropping unmatched points.

    Grid cells are slightly wider than the radius and each cluster is replicated across its 3x3 cell
    neighbourhood, so an equi-join on the cell key finds every pair that could be within range.
    """
    cells_per_degree = 0.99 / radius
    cluster_cells = _with_cell(dense_clusters, "lat", "lng", cells_per_degree)
    for axis in _CELL_KEY:
        cluster_cells = cluster_cells.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    dlat = col("point_lat") - col("lat")
    dlng = col("point_lng") - col("lng")
    pairs = (
        _with_cell(points, "point_lat", "point_lng", cells_per_degree)
        .join(cluster_cells, _CELL_KEY)
        .select(
            *_POINT_COLUMNS,
            "cluster_id",
            sqrt(dlat * dlat + dlng * dlng).alias("distance_deg"),
        )
    )
    return first_per_key(
        pairs.filter(col("distance_deg") <= radius),
        ["point_id"],
        "distance_deg",
        "cluster_id",
    )


def _filter_clusters_by_kind(clusters: DataFrame, kind: str) -> DataFrame:
    return clusters.filter(col("cluster_kind") == kind)


def filter_near_dense_clusters(
    candidates: DataFrame, clusters: DataFrame, radius: float = RADIUS_DEG
) -> DataFrame:
    """Return candidates within ``radius`` degrees of a dense cluster, each with its nearest cluster.

    If ``candidates`` is empty, the dense clusters themselves are used as the scan points.
    """
    dense_clusters = _filter_clusters_by_kind(clusters, "density")
    if candidates.isEmpty():
        return _join_nearest_cluster(
            dense_clusters.select("cluster_id", "lat", "lng").toDF(*_POINT_COLUMNS),
            dense_clusters,
            radius,
        )
    return _join_nearest_cluster(_get_valid_points(candidates), dense_clusters, radius)


def filter_by_cell_density(
    candidates: DataFrame,
    grid: DataFrame,
    min_density: float = MIN_PEOPLE_PER_KM2,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Keep candidates whose raster cell meets ``min_density`` or has no data, so raster gaps do not drop points."""
    density = col("people_per_km2")
    return (
        _with_cell(
            _get_valid_points(candidates), "point_lat", "point_lng", cells_per_degree
        )
        .join(grid, _CELL_KEY, "left")
        .filter(density.isNull() | ((density >= min_density) & ~isnan(density)))
        .select(*_POINT_COLUMNS, density, density.isNull().alias("lookup_failed"))
        .distinct()
    )


def compute_filter_reduction(
    candidates: DataFrame, clusters: DataFrame, grid: DataFrame
) -> DataFrame:
    """Compute the retained candidate count and percentage reduction for the proximity and grid filters."""
    points_by_mode = {
        "proximity": _join_nearest_cluster(
            _get_valid_points(candidates),
            _filter_clusters_by_kind(clusters, "density"),
            RADIUS_DEG,
        ),
        "grid": filter_by_cell_density(candidates, grid),
    }
    point_sources = candidates.select("point_id", lit("input").alias("source"))
    for mode, filtered_points in points_by_mode.items():
        point_sources = point_sources.union(
            filtered_points.select("point_id", lit(mode))
        )
    point_flags = point_sources.groupBy("point_id").agg(
        *(bool_or(col("source") == m).alias(m) for m in points_by_mode)
    )

    filters_disagree = col("proximity") != col("grid")
    filter_metrics = [
        struct(
            lit(mode).alias("filter_mode"),
            count("*").alias("input_points"),
            count_if(mode).alias("kept_points"),
            count_if(col(mode) & filters_disagree).alias("kept_only_here"),
        )
        for mode in points_by_mode
    ]
    reduction_pct = percent(col("input_points") - col("kept_points"), "input_points")
    report = point_flags.agg(array(*filter_metrics).alias("figures")).select(
        inline("figures")
    )
    return report.withColumn("reduction_pct", coalesce(reduction_pct, lit(0.0)))


def build_scan_plan(
    clusters: DataFrame, platforms: Sequence[str] = tuple(PLATFORM_LAYOUTS)
) -> DataFrame:
    """Build the scan plan for a single run, with one row per scan cluster and platform."""
    planned_scans = _filter_clusters_by_kind(clusters, "scan").select(
        "cluster_id",
        explode(lit(list(platforms))).alias("platform_name"),
        coalesce("zone_code", lit(UNKNOWN_ZONE)).alias("zone_code"),
    )
    return planned_scans.withColumn("store_id", canonical_store_id())


def compute_plan_coverage(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compute response counts and coverage status per run and planned scan. Any successful response means 'ok'."""
    scan_key = ["run_ts", "platform_name", "zone_code"]
    status = col("http_status")
    response_counts = (
        payloads.select("payload_id", *scan_key, "http_status")
        .distinct()
        .groupBy(*scan_key)
        .agg(
            count("*").alias("payloads"),
            count_if(status.isin(*OK_STATUSES)).alias("ok_payloads"),
            count_if(status == RATE_LIMITED_STATUS).alias("rate_limited"),
        )
    )
    # Cross join by replicating each run to every plan shard, so neither side has to fit in a single task.
    shards = sequence(lit(0), lit(_SCAN_PLAN_SHARDS - 1))
    runs = payloads.select("run_ts").distinct().withColumn("shard", explode(shards))
    expected_scans = runs.join(
        plan.withColumn("shard", pmod(F.hash("cluster_id"), _SCAN_PLAN_SHARDS)), "shard"
    )

    count_columns = ["payloads", "ok_payloads", "rate_limited"]
    total_count, ok_count, rate_limited_count = map(col, count_columns)
    return (
        expected_scans.join(response_counts, scan_key, "left")
        .fillna(0, count_columns)
        .select(
            "run_ts",
            *plan.columns,
            *count_columns,
            (total_count - ok_count - rate_limited_count).alias("failed"),
            when(total_count == 0, "missing")
            .when(ok_count > 0, "ok")
            .otherwise("failed")
            .alias("coverage"),
        )
    )
