"""Brute-force reference implementations for verifying the library on small inputs."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime
from pathlib import Path

import numpy as np

from tests.support import read_table_rows


def group_by_key(pairs: Iterable[tuple[Hashable, object]]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def parse_wall_time(raw_time: str | None) -> datetime | None:
    try:
        parsed = datetime.strptime(raw_time or "", "%Y-%m-%dT%H:%M")
    except ValueError:
        return None
    return parsed if parsed.isoformat(timespec="minutes") == raw_time else None


def is_plausible(temperature: float | None) -> bool:
    return temperature is not None and -90 <= temperature <= 60


def has_valid_ingest_ts(row: dict) -> bool:
    return row["ingest_ts"] is not None and math.isfinite(row["ingest_ts"])


def read_valid_rows(data_dir: Path) -> list[dict]:
    """Return archive rows with a non-null location and a valid parsed ``time``."""
    raw_rows = read_table_rows(data_dir, "observations")
    rows = [row | {"time": parse_wall_time(row["raw_time"])} for row in raw_rows]
    return [row for row in rows if row["time"] and row["location_id"] is not None]


def readings(data_dir: Path) -> dict[tuple[int, datetime], float]:
    versions_by_key = group_by_key(
        ((row["location_id"], row["time"]), (row["ingest_ts"], row["temperature"]))
        for row in read_valid_rows(data_dir)
        if is_plausible(row["temperature"]) and has_valid_ingest_ts(row)
    )
    return {key: max(versions)[1] for key, versions in versions_by_key.items()}


def read_coordinates(data_dir: Path) -> dict[int, tuple[float, float]]:
    coordinates = {}
    for row in read_table_rows(data_dir, "locations"):
        raw_coordinates = row["latitude"], row["longitude"]
        if all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") for text in raw_coordinates
        ):
            lat, lon = map(float, raw_coordinates)
            if abs(lat) <= 90 and abs(lon) <= 180:
                coordinates[row["location_id"]] = lat, lon
    return coordinates


def read_grid_cells(
    data_dir: Path, cells_per_degree: int = 1
) -> dict[int, tuple[int, int]]:
    return {
        location_id: (
            math.floor(lat * cells_per_degree),
            math.floor(lon * cells_per_degree),
        )
        for location_id, (lat, lon) in read_coordinates(data_dir).items()
    }


def haversine_distance_matrix(points: Iterable[tuple[float, float]]) -> np.ndarray:
    """Return pairwise haversine distances, rounded to the nearest metre."""
    lat, lon = np.radians(np.array(list(points))).T
    sin_half_dlat = np.sin((lat - lat[:, None]) / 2)
    sin_half_dlon = np.sin((lon - lon[:, None]) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat) * np.cos(lat)[:, None] * sin_half_dlon**2
    return np.rint(2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1)))).astype(int)


def connected_components(
    nodes: Iterable, get_neighbours: Callable[[Hashable], Iterable]
) -> list[list]:
    """Find connected components by breadth-first search, ignoring neighbours not in ``nodes``."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(component)
    return components
