"""Parse and validate location coordinates, and assign locations to grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import Measure, with_group_aggregates

CELL = ("cell_lat", "cell_lon")

_DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"


def get_valid_coordinates(locations: DataFrame) -> DataFrame:
    """Return ``location_id``, ``lat`` and ``lon`` for locations with in-range decimal degrees."""
    return (
        parse_coordinates(locations)
        .filter(is_in_range())
        .select("location_id", "lat", "lon")
    )


def assign_grid_cells(locations: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Return ``location_id``, ``cell_lat`` and ``cell_lon`` for each valid location."""
    return get_valid_coordinates(locations).select(
        "location_id",
        F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * cells_per_degree).cast("int").alias("cell_lon"),
    )


def with_validation_status(locations: DataFrame) -> DataFrame:
    """Assign each location a ``status``: missing, malformed, out_of_range, duplicate or ok.

    ``canonical_id`` is the smallest id with the same coordinates, and is the one to poll.
    """
    is_blank = [F.coalesce(name, F.lit("")) == "" for name in ("latitude", "longitude")]
    error_status = (
        F.when(is_blank[0] | is_blank[1], "missing")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "malformed")
        .when(~is_in_range(), "out_of_range")
    )
    invalid_df = (
        parse_coordinates(locations)
        .select("location_id", error_status.alias("status"))
        .dropna()
    )

    measures = {"canonical_id": Measure(F.col("location_id"), F.min)}
    status = F.when(F.col("location_id") == F.col("canonical_id"), "ok").otherwise(
        "duplicate"
    )
    valid_df = with_group_aggregates(
        get_valid_coordinates(locations), ("lat", "lon"), measures, "location_id"
    ).select("location_id", status.alias("status"), "lat", "lon", "canonical_id")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def parse_coordinates(locations: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` as doubles, each null unless its input is plain decimal degrees."""

    def parse_degrees(name: str) -> Column:
        return F.when(
            F.col(name).rlike(_DECIMAL_PATTERN), F.col(name).try_cast("double")
        )

    return locations.withColumns(
        {"lat": parse_degrees("latitude"), "lon": parse_degrees("longitude")}
    )


def is_in_range() -> Column:
    """Return whether ``lat`` and ``lon`` are within the valid coordinate ranges."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
