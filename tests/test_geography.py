"""Check nearest neighbours, clustering, rain systems and grid interpolation against brute force."""

import itertools
import random
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from skyledger.analytics.areas import cluster_locations
from skyledger.operators import chains, components, neighbours
from skyledger.operators.components import find_component_roots, encode_grid_offset
from skyledger.operators.locations import get_valid_coordinates
from skyledger.plans import geography
from tests import brute_force
from tests.support import assert_rows_equal, create_df, read_table_rows


def generate_edge_case_points() -> dict[int, tuple[float, float]]:
    """Generate duplicates, dense and sparse clusters, polar points and a path across the date line."""
    rng = random.Random(4)

    def sample_cluster(lat, lon, stddev_degrees, count):
        return [
            (rng.gauss(lat, stddev_degrees), rng.gauss(lon, stddev_degrees))
            for _ in range(count)
        ]

    points = [
        *[(-34.6, -58.4)] * 120,
        *sample_cluster(0, 0, 0.00001, 60),
        *sample_cluster(-34.6, -58.4, 0.02, 150),
        *sample_cluster(-34.6, -58.5, 0.003, 80),
        *sample_cluster(-36, -60, 0.3, 150),
        *[(10.0, (179 + 0.04 * step + 180) % 360 - 180) for step in range(50)],
        *[(rng.choice([90, 89.98, -89.9]), rng.uniform(-180, 180)) for _ in range(20)],
        *[(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(6)],
    ]
    location_ids = rng.sample(range(-(2**40), 2**40), len(points))
    return {
        location_id: (round(lat, 8), round(lon, 8))
        for location_id, (lat, lon) in zip(location_ids, points)
    }


def create_locations_df(spark, points: dict):
    rows = [
        dict(location_id=location_id, latitude=f"{lat:.8f}", longitude=f"{lon:.8f}")
        for location_id, (lat, lon) in points.items()
    ]
    return create_df(spark, "locations", rows)


def brute_force_nearest_neighbours(
    points: dict, count: int, max_metres: int | None
) -> list[tuple]:
    rows = []
    for location_id, distances in zip(
        points, brute_force.haversine_distance_matrix(points.values()).tolist()
    ):
        nearest = sorted(
            pair for pair in zip(distances, points) if pair[1] != location_id
        )[:count]
        rows += [
            (location_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
        ]
    return [row for row in rows if max_metres is None or row[3] <= max_metres]


def brute_force_clusters(points: dict) -> list[tuple]:
    location_ids = np.array(list(points))
    adjacency = dict(
        zip(points, brute_force.haversine_distance_matrix(points.values()) <= 5000)
    )
    clusters = brute_force.connected_components(
        points, lambda node: location_ids[adjacency[node]].tolist()
    )
    return [
        (location_id, min(cluster), len(cluster))
        for cluster in clusters
        for location_id in cluster
    ]


@pytest.mark.parametrize(
    ("capacity", "count", "max_metres"),
    [(990, 3, None), (256, 3, None), (4, 3, None), (12, 8, 25_000)],
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, capacity, count, max_metres
):
    monkeypatch.setattr(neighbours, "_CUBE_CAPACITY", capacity)
    points = generate_edge_case_points()
    actual_df = neighbours.nearest_neighbours(
        get_valid_coordinates(create_locations_df(spark, points)), count, max_metres
    )
    assert_rows_equal(
        actual_df, brute_force_nearest_neighbours(points, count, max_metres)
    )


@pytest.mark.parametrize("points", [{1: (5, 5)}, {1: (0, 0), 2: (1, 179), 3: (90, 0)}])
def test_returns_all_neighbours_when_fewer_than_requested(spark, points):
    actual_df = neighbours.nearest_neighbours(
        get_valid_coordinates(create_locations_df(spark, points)), 3
    )
    assert_rows_equal(actual_df, brute_force_nearest_neighbours(points, 3, None))


@pytest.mark.parametrize("capacity", [32, 1])
def test_clusters_match_brute_force(spark, monkeypatch, capacity):
    monkeypatch.setattr(chains, "_CUBE_CAPACITY", capacity)
    points = generate_edge_case_points()
    assert_rows_equal(
        cluster_locations(create_locations_df(spark, points)),
        brute_force_clusters(points),
    )


@pytest.mark.parametrize(("metres", "expected"), [(5000.4, 1), (5000.6, 2)])
def test_dense_clusters_merge_only_if_closest_pair_is_within_threshold(
    spark, metres, expected
):
    gap_degrees = np.degrees(metres / 6_371_000)
    lon_offsets = [0.00002 * step for step in reversed(range(150))]
    points = dict(
        enumerate(
            [(0, -d) for d in lon_offsets] + [(0, gap_degrees + d) for d in lon_offsets]
        )
    )
    actual_df = cluster_locations(create_locations_df(spark, points))
    assert actual_df.select("cluster_id").distinct().count() == expected


def test_location_clusters_plan_matches_brute_force(spark, data_dir):
    actual_df = geography.location_clusters(spark, str(data_dir))
    assert_rows_equal(
        actual_df, brute_force_clusters(brute_force.read_coordinates(data_dir))
    )


def test_path_spanning_many_tiles_is_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_FOR_ONE_TASK", 0)
    nodes = [
        encode_grid_offset(abs(step - 2500), step, step // 2) for step in range(6000)
    ]
    paths = nodes[:4500], nodes[4500:]
    edges = [edge for path in paths for edge in itertools.pairwise(path)]
    expected = [
        (node, root)
        for root, *other_nodes in map(sorted, paths)
        for node in other_nodes
    ]
    assert_rows_equal(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_rain_systems_match_brute_force(spark, data_dir):
    codes = read_table_rows(data_dir, "weather_codes")
    cells = brute_force.read_grid_cells(data_dir, 4)
    severity_by_code = {
        code["weathercode"]: code["severity"] for code in codes if code["is_wet"]
    }
    rows_by_voxel = brute_force.group_by_key(
        (
            (
                time.replace(hour=time.hour // 3 * 3, minute=0),
                *cells[row["location_id"]],
            ),
            row,
        )
        for row in brute_force.read_valid_rows(data_dir)
        if row["location_id"] in cells
        and row["weathercode"] in severity_by_code
        and (time := row["time"])
    )

    def iter_adjacent_voxels(voxel):
        for hours, dy, dx in itertools.product((-3, 0, 3), (-1, 0, 1), (-1, 0, 1)):
            yield voxel[0] + timedelta(hours=hours), voxel[1] + dy, voxel[2] + dx

    expected = []
    for system in brute_force.connected_components(rows_by_voxel, iter_adjacent_voxels):
        first_window, last_window = (
            voxel[0].isoformat(timespec="minutes")
            for voxel in (min(system), max(system))
        )
        rows = [row for voxel in system for row in rows_by_voxel[voxel]]
        location_ids = {row["location_id"] for row in rows}
        max_severity = max(severity_by_code[row["weathercode"]] for row in rows)
        expected.append(
            (
                first_window,
                *min(system)[1:],
                last_window,
                len(system),
                len(location_ids),
                max_severity,
            )
        )
    assert_rows_equal(geography.rain_systems(spark, str(data_dir)), expected)


def test_grid_gap_fill_matches_direct_laplace_solution(spark, data_dir):
    cells = brute_force.read_grid_cells(data_dir)
    readings_by_date = brute_force.group_by_key(
        (time.date(), (cells[location_id], temperature))
        for (location_id, time), temperature in brute_force.readings(data_dir).items()
        if location_id in cells
    )
    expected = []
    for day, readings in readings_by_date.items():
        observed = {
            cell: fmean(values)
            for cell, values in brute_force.group_by_key(readings).items()
        }
        offsets = list(itertools.product(range(-2, 3), repeat=2))
        nearby_cells = {(y + dy, x + dx) for y, x in observed for dy, dx in offsets}
        gaps = [
            (y, x)
            for y, x in nearby_cells - observed.keys()
            if abs(y) <= 90 and abs(x) <= 180
        ]
        laplacian = np.zeros((len(gaps), len(gaps)))
        rhs = np.zeros(len(gaps))
        for row, (y, x) in enumerate(gaps):
            for neighbour in [(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)]:
                laplacian[row, row] += neighbour in observed or neighbour in gaps
                rhs[row] += observed.get(neighbour, 0)
                if neighbour in gaps:
                    laplacian[row, gaps.index(neighbour)] = -1
        solution = np.linalg.solve(laplacian, rhs).tolist()
        expected += [(day, *cell, False, value) for cell, value in observed.items()]
        expected += [(day, *cell, True, value) for cell, value in zip(gaps, solution)]
    assert_rows_equal(
        geography.grid_gap_fill(spark, str(data_dir)), expected, tolerance=1e-3
    )
