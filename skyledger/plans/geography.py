"""Plans for geospatial analysis of locations and their weather."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import areas, estimates, maps
from skyledger.plans import inputs
from skyledger.sources.tables import read_table


def nearest_locations(
    spark: SparkSession, data_dir: str, neighbour_table: str | None = None
) -> DataFrame:
    """Find each location's three nearest neighbours, as fallbacks if its feed fails."""
    return inputs.load_or_compute_neighbours(spark, data_dir, neighbour_table, 3)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by single linkage within 5 km to identify redundant polling."""
    return areas.cluster_locations(read_table(spark, data_dir, "locations"))


def cell_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by one-degree cell and month, with subtotals and a grand total."""
    locations = read_table(spark, data_dir, "locations")
    return maps.aggregate_by_cell_and_month(inputs.readings(spark, data_dir), locations)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles for each one-degree cell and month."""
    table_names = ("observations", "locations")
    return estimates.estimate_temperature_quantiles(
        *inputs.read_tables(spark, data_dir, *table_names)
    )


def grid_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures from scattered locations onto a quarter-degree grid."""
    locations = read_table(spark, data_dir, "locations")
    return maps.interpolate_to_grid(inputs.readings(spark, data_dir), locations)


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing interior and border cells of daily one-degree grids by smooth interpolation."""
    locations = read_table(spark, data_dir, "locations")
    return maps.fill_gaps(inputs.readings(spark, data_dir), locations)


def wind_roses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by direction for each one-degree cell."""
    return maps.compute_wind_roses(
        *inputs.read_tables(spark, data_dir, "responses", "locations")
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precipitation systems as connected components in space and time."""
    table_names = ("observations", "locations", "weather_codes")
    return areas.find_rain_systems(*inputs.read_tables(spark, data_dir, *table_names))
