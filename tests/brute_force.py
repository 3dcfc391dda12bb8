"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a graph."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def distance_meters(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Return the planar distance between two (latitude, longitude) points."""
    return math.hypot(
        (point_a[0] - point_b[0]) * 111_200, (point_a[1] - point_b[1]) * 84_300
    )
