"""Spatial reports: per-cell statistics, wind roses and daily temperature grids."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import minute_to_date
from skyledger.functions.geo import (
    EARTH_RADIUS_METRES,
    great_circle_distance,
    to_cartesian,
)
from skyledger.functions.measures import is_finite
from skyledger.operators.locations import CELL, assign_grid_cells, get_valid_coordinates
from skyledger.operators.readings import (
    daily_temperatures,
    get_latest_versions,
    with_date,
)
from skyledger.operators.replies import WIND_COLUMNS, classify_responses

NODES_PER_DEGREE = 4
MAX_NODE_LATITUDE = 80
INTERPOLATION_RADIUS_METRES = 30_000
FULL_WEIGHT_METRES = 1_000

GAP_FILL_STEPS = 2
_GAP_FILL_TOLERANCE = 1e-6

COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
CALM_WIND_THRESHOLD = 1.0


def aggregate_by_cell_and_month(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute temperature statistics at four grains: cell and month, cell, month, and overall.

    Readings are pre-aggregated per location and month to reduce the input to the join and the four
    grouping sets.
    """
    monthly_stats = readings.groupBy(
        "location_id", F.trunc(minute_to_date(F.col("minute")), "month").alias("month")
    ).agg(
        F.count("*").alias("count"),
        F.sum("temperature").alias("total"),
        F.sum(F.pow("temperature", 2)).alias("squares"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )
    count, total = F.sum("count"), F.sum("total")
    min_temp = F.min("lowest")
    max_temp = F.max("highest")
    sum_sq_deviations = F.when(
        min_temp < max_temp, F.abs(F.sum("squares") - total * total / count)
    ).otherwise(0)
    grains = F.lit(["cell_month", "cell", "month", "all"])
    grain = grains[2 * F.grouping("cell_lat") + F.grouping("obs_month")]
    aggregates = {
        "readings": count,
        "locations": F.count_distinct("location_id"),
        "mean_temperature": total / count,
        "min_temperature": min_temp,
        "max_temperature": max_temp,
        "stddev_temperature": F.sqrt(F.try_divide(sum_sq_deviations, count - 1)),
    }
    return (
        monthly_stats.withColumn(
            "obs_month", F.col("month").cast("string").substr(1, len("yyyy-MM"))
        )
        .join(assign_grid_cells(locations), "location_id")
        .groupingSets(
            [[*CELL, "obs_month"], CELL, ["obs_month"], []], *CELL, "obs_month"
        )
        .agg(
            grain.alias("grain"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select("grain", *CELL, "obs_month", *aggregates)
    )


def interpolate_to_grid(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Interpolate daily temperatures onto a quarter-degree grid.

    Uses inverse distance weighting (power 2) over the locations within 30 km of each node.
    """
    weight = F.col("weight")
    return (
        daily_temperatures(readings)
        .join(_compute_node_weights(get_valid_coordinates(locations)), "location_id")
        .groupBy("obs_date", "node_lat", "node_lon")
        .agg(
            F.count("*").alias("sources"),
            (F.sum(weight * F.col("mean_temperature")) / F.sum(weight)).alias(
                "temperature"
            ),
        )
    )


def _compute_node_weights(locations: DataFrame) -> DataFrame:
    """Enumerate and weight the nodes near each location, avoiding a search or a node table."""
    radius_radians = (INTERPOLATION_RADIUS_METRES + 1) / EARTH_RADIUS_METRES
    lat, lon = F.col("lat"), F.col("lon")
    lon_radius = F.degrees(F.asin(math.sin(radius_radians) / F.cos(F.radians(lat))))
    extents = {
        "node_lat": (lat, math.degrees(radius_radians)),
        "node_lon": (lon, lon_radius),
    }
    nodes = locations.where(
        F.abs(lat) <= MAX_NODE_LATITUDE + math.degrees(radius_radians)
    )
    for name, (centre, radius) in extents.items():
        first = (centre - radius) * NODES_PER_DEGREE
        last = (centre + radius) * NODES_PER_DEGREE
        nodes = nodes.withColumn(
            name, F.explode(F.sequence(F.ceil(first), F.floor(last)))
        )
        nodes = nodes.withColumn(name, F.col(name) / NODES_PER_DEGREE)
    distance_metres = great_circle_distance(
        to_cartesian(lat, lon), to_cartesian(F.col("node_lat"), F.col("node_lon"))
    )
    return nodes.where(
        (distance_metres <= INTERPOLATION_RADIUS_METRES)
        & (F.abs("node_lat") <= MAX_NODE_LATITUDE)
    ).select(
        "location_id",
        "node_lat",
        (F.pmod(F.col("node_lon") + 180, F.lit(360)) - 180).alias("node_lon"),
        F.pow(F.greatest(distance_metres, F.lit(FULL_WEIGHT_METRES)), -2).alias(
            "weight"
        ),
    )


def fill_gaps(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Build daily one-degree grids, with gaps near known cells ``filled`` by Laplace interpolation.

    Readings are aggregated to cell means, then each date is solved in a single task. This is safe
    at any scale because the global grid has only 181 by 361 cells.
    """
    cell_means = (
        with_date(readings)
        .join(assign_grid_cells(locations), "location_id")
        .groupBy("obs_date", *CELL)
        .agg(F.avg("temperature").alias("temperature"))
    )
    schema = (
        "obs_date date, cell_lat int, cell_lon int, filled boolean, temperature double"
    )
    return cell_means.groupBy("obs_date").applyInPandas(_fill_gaps_for_date, schema)


def _fill_gaps_for_date(known: pd.DataFrame) -> pd.DataFrame:
    """Fill gaps by Jacobi iteration, setting each to its neighbours' mean until convergence."""
    # Cells are indexed in row-major order on a padded grid, so neighbours are at fixed offsets.
    origin = np.array([[90 + GAP_FILL_STEPS], [180 + GAP_FILL_STEPS]])
    valid_mask = np.pad(np.ones((181, 361), bool), GAP_FILL_STEPS)
    width = valid_mask.shape[1]
    known_idx = np.ravel_multi_index(
        known[list(CELL)].to_numpy().T + origin, valid_mask.shape
    )
    offsets = np.arange(-GAP_FILL_STEPS, GAP_FILL_STEPS + 1)
    gap_idx = np.setdiff1d(
        known_idx[:, None, None] + offsets[:, None] * width + offsets, known_idx
    )
    gap_idx = gap_idx[valid_mask.flat[gap_idx]]
    output_idx = np.concatenate([known_idx, gap_idx])

    values = np.zeros(valid_mask.size)
    values[known_idx], values[gap_idx] = (
        known["temperature"],
        known["temperature"].mean(),
    )
    neighbour_idx = gap_idx + np.array([[-width], [-1], [1], [width]])
    neighbour_counts = np.isin(neighbour_idx, output_idx).sum(axis=0)
    max_delta = np.inf
    while max_delta > _GAP_FILL_TOLERANCE:
        means = values[neighbour_idx].sum(axis=0) / neighbour_counts
        max_delta = np.abs(means - values[gap_idx]).max(initial=0)
        values[gap_idx] = means

    cell_lat, cell_lon = np.unravel_index(output_idx, valid_mask.shape) - origin
    return pd.DataFrame(
        {
            "obs_date": known["obs_date"].iloc[0],
            "cell_lat": cell_lat,
            "cell_lon": cell_lon,
            "filled": np.arange(len(output_idx)) >= len(known_idx),
            "temperature": values[output_idx],
        }
    )


def compute_wind_roses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per one-degree cell and compass sector.

    Wind data is only available in the fetch log. Readings are deduplicated to the latest fetched
    version, so that frequently polled locations do not bias their cell.
    """
    speed, direction, gust = map(F.col, WIND_COLUMNS)
    wind_readings = (
        classify_responses(responses, with_wind=True)
        .where(is_finite(speed) & (speed >= 0) & direction.between(0, 360))
        .withColumnRenamed("timestamp", "ingest_ts")
    )
    sector_index = F.floor(direction * len(COMPASS_SECTORS) / 360 + 0.5) % len(
        COMPASS_SECTORS
    )
    sector = F.when(speed < CALM_WIND_THRESHOLD, "calm").otherwise(
        F.lit(COMPASS_SECTORS)[sector_index]
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy(*CELL))
    return (
        get_latest_versions(wind_readings, *WIND_COLUMNS)
        .join(assign_grid_cells(locations), "location_id")
        .groupBy(*CELL, sector.alias("sector"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(speed).alias("mean_speed"),
            F.max(F.when(is_finite(gust), gust)).alias("max_gust"),
        )
        .withColumn("share", share)
    )
