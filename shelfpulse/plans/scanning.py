"""Plans for selecting scan points and checking scan coverage."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import spatial
from shelfpulse.sources.tables import read_tables


def density_proximity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter candidate scan points to those near a known high-density cluster."""
    return spatial.filter_near_dense_clusters(
        *read_tables(spark, data_dir, "scan_candidates", "geo_clusters")
    )


def density_grid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep candidate scan points whose raster cell's population density meets the threshold or is unknown."""
    return spatial.filter_by_cell_density(
        *read_tables(spark, data_dir, "scan_candidates", "density_grid")
    )


def density_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each of the two density filters reduces the candidate scan grid."""
    tables = read_tables(
        spark, data_dir, "scan_candidates", "geo_clusters", "density_grid"
    )
    return spatial.compute_filter_reduction(*tables)


def scan_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each planned scan in each run succeeded, failed, was rate-limited or is missing."""
    clusters, payloads = read_tables(spark, data_dir, "geo_clusters", "raw_payloads")
    return spatial.compute_plan_coverage(spatial.build_scan_plan(clusters), payloads)
