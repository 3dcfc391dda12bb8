"""K-means clustering of requests into compact geographic zones for crew dispatch.

Each iteration of Lloyd's algorithm is one aggregation over the distinct locations, weighted by
request count. To converge faster, it is initialized from the best of several runs on a coarse grid.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.city import METERS_PER_DEGREE_LATITUDE, METERS_PER_DEGREE_LONGITUDE
from civicline.functions.geo import IN_CITY_BOUNDS, grid_cell, squared_distance_meters
from civicline.functions.sql import exprs, literal
from civicline.models.fitting import NotConvergedError
from civicline.scratch import materialize

# The coarse grid has fewer than 3,200 cells of this size, regardless of the number of requests.
_COARSE_GRID_METERS = 1000
_NUM_INIT_TRIALS = 10
_TRIAL_ITERATIONS = 25

_METERS_PER_DEGREE = np.array([METERS_PER_DEGREE_LATITUDE, METERS_PER_DEGREE_LONGITUDE])
_CENTROID = (
    "sum(latitude * weight) / sum(weight) AS latitude",
    "sum(longitude * weight) / sum(weight) AS longitude",
)
_FARTHEST_POINT = """struct(max(squared_distance),
                     max_by(latitude, squared_distance),
                     max_by(longitude, squared_distance)) AS outlier"""

Center = tuple[float, float]


def build_service_zones(requests: DataFrame, zones: int = 20) -> DataFrame:
    """Cluster the requests within city bounds and add each one's zone ID and center."""
    located = requests.filter(IN_CITY_BOUNDS)
    return assign_zones(located, fit_centers(located, zones)).drop("squared_distance")


def fit_centers(
    located: DataFrame,
    zones: int,
    tolerance_meters: float = 100,
    max_passes: int = 1000,
) -> list[Center]:
    """Fit `zones` centers, or one per location if there are fewer; no cluster is empty.

    Converges when every center is within `tolerance_meters` of its cluster's centroid. Raises
    `NotConvergedError` if that takes more than `max_passes` iterations.
    """
    points = materialize(
        located.groupBy("latitude", "longitude").agg(F.expr("count(*) AS weight"))
    )
    centers = _init_centers(points, zones)
    if not centers:
        return []
    for _ in range(max_passes):
        zone_stats = (
            assign_zones(points, centers)
            .groupBy("zone_id")
            .agg(*exprs(*_CENTROID, _FARTHEST_POINT))
        )
        nonempty_zones = sorted(zone_stats.collect())
        centers = [centers[zone.zone_id] for zone in nonempty_zones]
        centroids = [(zone.latitude, zone.longitude) for zone in nonempty_zones]

        # Reseed missing or empty clusters at the points farthest from their assigned centers.
        outliers = sorted((zone.outlier for zone in nonempty_zones), reverse=True)
        reseeded = [(y, x) for distance, y, x in outliers if distance > 1e-12][
            : zones - len(nonempty_zones)
        ]
        shifts = np.linalg.norm(
            np.subtract(centroids, centers) * _METERS_PER_DEGREE, axis=1
        )
        if not reseeded and shifts.max() <= tolerance_meters:
            return centers
        centers = centroids + reseeded
    raise NotConvergedError(f"the zones were still moving after {max_passes} passes")


def assign_zones(located: DataFrame, centers: list[Center]) -> DataFrame:
    """Add the nearest center's `zone_id`, coordinates and `squared_distance` without a shuffle."""
    distances = (
        squared_distance_meters(
            f"latitude - {literal(y)}", f"longitude - ({literal(x)})"
        )
        for y, x in centers
    )
    return located.selectExpr(
        "*",
        f"{_double_array_sql(distances)} AS distances",
        "array_min(distances) AS squared_distance",
        "int(array_position(distances, squared_distance)) - 1 AS zone_id",
        f"{_double_array_sql(literal(y) for y, _ in centers)}[zone_id] AS center_latitude",
        f"{_double_array_sql(literal(x) for _, x in centers)}[zone_id] AS center_longitude",
    ).drop("distances")


def _double_array_sql(items: Iterable[str]) -> str:
    return f"CAST(array({', '.join(items)}) AS array<double>)"


def _init_centers(points: DataFrame, zones: int) -> list[Center]:
    grid_rows = (
        points.groupBy(*exprs(*grid_cell(_COARSE_GRID_METERS)))
        .agg(*exprs(*_CENTROID, "sum(weight) AS weight"))
        .collect()
    )
    if not grid_rows:
        return []
    cells = np.array(
        [(cell.latitude, cell.longitude, cell.weight) for cell in sorted(grid_rows)]
    )
    coords = cells[:, :2] * _METERS_PER_DEGREE
    weights = cells[:, 2]
    trials = (
        _run_kmeans_trial(coords, weights, min(zones, len(cells)), seed)
        for seed in range(_NUM_INIT_TRIALS)
    )
    _, best_centers = min(trials, key=lambda trial: trial[0])
    return sorted(map(tuple, (best_centers / _METERS_PER_DEGREE).tolist()))


def _run_kmeans_trial(
    coords: np.ndarray, weights: np.ndarray, zones: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the coarse grid and return the cost and centers."""
    rng = np.random.default_rng(seed)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centers) ** 2).sum(axis=2)

    centers, sampling_weights = np.empty((0, 2)), weights
    while len(centers) < zones and sampling_weights.any():
        centers = np.vstack(
            [centers, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=1)
    for _ in range(_TRIAL_ITERATIONS):
        zone_ids = squared_distances(centers).argmin(axis=1)
        member_weights = (zone_ids == np.unique(zone_ids)[:, None]) * weights
        centers = member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
    return weights @ squared_distances(centers).min(axis=1), centers
