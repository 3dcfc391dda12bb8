"""Planar geometry for the city's bounding box, which is small enough to ignore Earth curvature."""

from civicline.city import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    METERS_PER_DEGREE_LATITUDE,
    METERS_PER_DEGREE_LONGITUDE,
)

# Filters out null, zero and swapped coordinates.
IN_CITY_BOUNDS = (
    f"latitude BETWEEN {LATITUDE_RANGE[0]}D AND {LATITUDE_RANGE[1]}D"
    f" AND longitude BETWEEN {LONGITUDE_RANGE[0]}D AND {LONGITUDE_RANGE[1]}D"
)


def squared_distance_meters(latitude_delta: str, longitude_delta: str) -> str:
    """Return the squared distance in meters for coordinate differences given in degrees."""
    north = f"(({latitude_delta}) * {METERS_PER_DEGREE_LATITUDE})"
    east = f"(({longitude_delta}) * {METERS_PER_DEGREE_LONGITUDE})"
    return f"({north} * {north} + {east} * {east})"


def grid_cell(cell_size_meters: float) -> list[str]:
    """Return `cell_y` and `cell_x` expressions, indexed from the bounding box's SW corner."""
    north = f"(latitude - {LATITUDE_RANGE[0]}D) * {METERS_PER_DEGREE_LATITUDE}"
    east = f"(longitude - ({LONGITUDE_RANGE[0]}D)) * {METERS_PER_DEGREE_LONGITUDE}"
    return [
        f"floor({north} / {cell_size_meters}D) AS cell_y",
        f"floor({east} / {cell_size_meters}D) AS cell_x",
    ]
