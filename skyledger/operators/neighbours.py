"""Exact k-nearest-neighbour search at any distance, using :mod:`skyledger.operators.cubes`."""

import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    EARTH_RADIUS_METRES,
    NANOS_PER_METRE,
    get_enclosing_cube,
    great_circle_distance,
    min_cube_distance,
)
from skyledger.operators import cubes
from skyledger.operators.frames import with_fields
from skyledger.operators.skew import salted_join, repartition_for_compute
from skyledger.sources.workspace import materialize

# About 17 metres. Distances are whole metres, so the search radius must exceed one metre.
_MIN_START_CUBE_EDGE = 2**34
# Spark only pushes a window group limit below the shuffle for limits up to 1,000.
_CUBE_CAPACITY = 990


def nearest_neighbours(
    locations: DataFrame, count: int, max_metres: int | None = None
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each location, breaking ties by the smaller id.

    ``locations`` has ``location_id``, ``lat`` and ``lon``. The result has ``location_id``,
    ``ranking``, ``neighbour_id`` and ``distance_m``.
    """
    points = cubes.with_points(locations)
    max_distance = (
        math.ceil(math.pi * EARTH_RADIUS_METRES) if max_metres is None else max_metres
    )
    # Locations at the same point share a search. Fetch one extra to allow for the self-match.
    search_results = _NeighbourSearch(points, count + 1, max_distance).run()
    neighbours = F.filter(
        "best", lambda candidate: candidate["neighbour_id"] != F.col("location_id")
    )
    return (
        salted_join(points, search_results, ["point"], spread_by=F.col("location_id"))
        .select(
            "location_id",
            F.posexplode(F.slice(neighbours, 1, count)).alias("index", "found"),
        )
        .withColumn("ranking", F.col("index") + 1)
        .select("location_id", "ranking", "found.neighbour_id", "found.distance_m")
    )


class _NeighbourSearch:
    """Find ``best``, the ``wanted`` nearest locations within ``limit`` metres, per distinct point.

    Each search starts in the point's *home* cube, the smallest enclosing cube with enough
    locations. These give an upper bound on the search radius, which determines the cubes of that
    size to probe. Cubes over capacity are subdivided iteratively for the few points that need it.
    """

    def __init__(self, points: DataFrame, count: int, max_distance: int):
        self.located = points
        self.wanted = count
        self.limit = max_distance
        self.home_edges = [_MIN_START_CUBE_EDGE]
        while self.home_edges[-1] < min(
            max_distance * NANOS_PER_METRE, cubes.WORLD_EDGE
        ):
            self.home_edges.append(self.home_edges[-1] * cubes.SUBDIVISION_FACTOR)

    def run(self) -> DataFrame:
        index = self._index(self.home_edges)
        min_indexed_edge = _MIN_START_CUBE_EDGE
        home_cubes = self._homes(index).join(index, "cube")
        initial_candidates = home_cubes.select(
            "point", self._best_at_home().alias("best"), "cube.edge"
        )
        nearby_cubes = cubes.explode_nearby_cubes(
            initial_candidates, self._farthest_needed + 1, F.col("edge")
        )
        steps = [self._visit(nearby_cubes, index)]
        while (
            edge := steps[-1].select(F.min(F.array_min("unfinished.edge"))).first()[0]
        ):
            if edge == min_indexed_edge:
                min_indexed_edge //= cubes.SUBDIVISION_FACTOR
                index = index.unionByName(self._index([min_indexed_edge]))
            pending_cubes = steps[-1].select(
                "point", "best", F.explode("unfinished").alias("cube")
            )
            steps.append(self._visit(cubes.subdivide_cubes(pending_cubes), index))
        numbered_steps = [
            step.withColumn("step", F.lit(i)) for i, step in enumerate(steps)
        ]
        latest_best = F.max_by("best", "step").alias("best")
        return (
            reduce(DataFrame.unionByName, numbered_steps)
            .groupBy("point")
            .agg(latest_best)
        )

    def _index(self, edges: list[int]) -> DataFrame:
        """Index the ``wanted`` smallest ids at each point, as larger ids always lose the tie."""
        candidates = cubes.take_smallest_ids(self.located, "point", self.wanted)
        return materialize(
            cubes.list_cubes(candidates, edges, max(_CUBE_CAPACITY, self.wanted))
        )

    def _homes(self, index: DataFrame) -> DataFrame:
        expanded_edges = index.filter(F.size("members") < self.wanted).select(
            F.explode("members.point").alias("point"),
            (F.col("cube.edge") * cubes.SUBDIVISION_FACTOR).alias("edge"),
        )
        edge = F.least(F.max("edge"), F.lit(self.home_edges[-1]))
        home_cubes = (
            self.located.select("point", F.lit(self.home_edges[0]).alias("edge"))
            .unionByName(expanded_edges)
            .groupBy("point")
            .agg(get_enclosing_cube(F.col("point"), edge).alias("cube"))
        )
        return repartition_for_compute(home_cubes, "cube", "point")

    def _visit(self, probes: DataFrame, index: DataFrame) -> DataFrame:
        """Update ``best`` from the probed cubes, and list those to subdivide in ``unfinished``."""
        # Members truncated from a cube over capacity are no nearer than the cube itself, and
        # have greater ids than its last listed member.
        lower_bound = _candidate_struct(
            F.col("at_least"), F.col("member.location_id")
        ).alias("unlisted")
        is_truncation_point = F.col("crowded") & (
            F.col("place") == F.size("members") - 1
        )
        probe_result = F.struct(
            F.when(
                self._found["distance_m"] <= self._farthest_needed, self._found
            ).alias("found"),
            F.when(is_truncation_point, F.struct("cube", lower_bound)).alias("rest"),
        )
        kth_best = F.get("best", self.wanted - 1)
        pending_cubes = F.filter(
            "rests",
            lambda remainder: kth_best.isNull() | (remainder["unlisted"] < kth_best),
        )
        return materialize(
            probes.withColumn("at_least", self._distance_to_cube)
            .filter(F.col("at_least") <= self._farthest_needed)
            .join(index, "cube")
            .select("*", F.posexplode("members").alias("place", "member"))
            .transform(with_fields, probe_result)
            .filter("found is not null or rest is not null")
            .groupBy("point", "best")
            .agg(
                F.collect_list("found").alias("found"),
                F.collect_list("rest").alias("rests"),
            )
            .withColumn("best", self._best_of(F.concat("best", "found")))
            .select("point", "best", pending_cubes["cube"].alias("unfinished"))
        )

    def _best_at_home(self) -> Column:
        candidates = F.transform("members", _member_to_candidate)
        return F.filter(
            self._best_of(candidates),
            lambda candidate: candidate["distance_m"] <= self.limit,
        )

    def _best_of(self, candidates: Column) -> Column:
        # Each location appears at most twice, so only the top 2 * wanted need deduplicating.
        top_candidates = F.slice(F.sort_array(candidates), 1, 2 * self.wanted)
        return F.slice(F.array_distinct(top_candidates), 1, self.wanted)

    @cached_property
    def _found(self) -> Column:
        return _member_to_candidate(F.col("member"))

    @cached_property
    def _distance_to_cube(self) -> Column:
        return min_cube_distance(
            get_enclosing_cube(F.col("point"), F.lit(1)), F.col("cube")
        )

    @cached_property
    def _farthest_needed(self) -> Column:
        return F.coalesce(
            F.get("best", self.wanted - 1)["distance_m"], F.lit(self.limit)
        )


def _member_to_candidate(member: Column) -> Column:
    return _candidate_struct(
        great_circle_distance(F.col("point"), member["point"]), member["location_id"]
    )


def _candidate_struct(distance_m: Column, location_id: Column) -> Column:
    return F.struct(distance_m.alias("distance_m"), location_id.alias("neighbour_id"))
