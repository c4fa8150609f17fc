"""Connected-component reports: clusters of nearby locations and spatiotemporal rain systems."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, floor_div, format_minute
from skyledger.operators.chains import cluster_by_distance
from skyledger.operators.codes import join_weather_codes
from skyledger.operators.components import (
    find_component_roots,
    encode_grid_node,
    encode_grid_offset,
    replace_by_root,
)
from skyledger.operators.locations import assign_grid_cells, get_valid_coordinates
from skyledger.operators.readings import filter_valid_keys
from skyledger.operators.skew import Measure, with_group_aggregates
from skyledger.sources.workspace import materialize

CLUSTER_DISTANCE_METRES = 5_000

GRID_CELL_MINUTES = 3 * HOUR
GRID_CELLS_PER_DEGREE = 4


def cluster_locations(
    locations: DataFrame, max_metres: int = CLUSTER_DISTANCE_METRES
) -> DataFrame:
    """Return the cluster id (smallest member id) and size per location with valid coordinates."""
    aggregates = {
        "cluster_id": Measure(F.col("location_id"), F.min),
        "cluster_size": Measure(F.lit(1), F.sum),
    }
    clustered = cluster_by_distance(get_valid_coordinates(locations), max_metres)
    return with_group_aggregates(clustered, ["group"], aggregates, "location_id").drop(
        "group"
    )


def find_rain_systems(
    observations: DataFrame, locations: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Find connected components of precipitation on a three-hour, quarter-degree grid.

    Cells are adjacent if they share a face, edge or corner. Each system is identified by its cell
    with the smallest node id.
    """
    wet_observations = filter_valid_keys(
        join_weather_codes(observations, weather_codes.filter("is_wet"))
    )
    # The offsets keep every coordinate positive back to year 1, with a margin for neighbour cells.
    node_id = encode_grid_node(
        F.col("block") + 2**23, F.col("cell_lat") + 2**10, F.col("cell_lon") + 2**10
    )
    location_cells = materialize(
        wet_observations.groupBy(
            "location_id", floor_div(F.col("minute"), GRID_CELL_MINUTES).alias("block")
        )
        .agg(F.max("severity").alias("severity"))
        .join(assign_grid_cells(locations, GRID_CELLS_PER_DEGREE), "location_id")
        .withColumn("box", node_id)
    )

    nodes = location_cells.select(F.col("box").alias("b")).distinct()
    forward_offsets = [
        encode_grid_offset(*delta)
        for delta in product((-1, 0, 1), repeat=3)
        if delta > (0, 0, 0)
    ]
    candidates = nodes.select(
        F.col("b").alias("a"), F.explode(F.lit(forward_offsets)).alias("step")
    )
    edges = candidates.withColumn("b", F.col("a") + F.col("step")).join(
        nodes, "b", "left_semi"
    )

    systems = (
        replace_by_root(
            location_cells.withColumn("root", F.col("box")),
            find_component_roots(edges),
            "root",
        )
        .groupBy("root")
        .agg(
            format_minute(F.min("block") * GRID_CELL_MINUTES).alias("first_block"),
            F.min_by("cell_lat", "box").alias("cell_y"),
            F.min_by("cell_lon", "box").alias("cell_x"),
            format_minute(F.max("block") * GRID_CELL_MINUTES).alias("last_block"),
            F.count_distinct("box").alias("boxes"),
            F.count_distinct("location_id").alias("locations"),
            F.max("severity").alias("max_severity"),
        )
    )
    return systems.drop("root")
